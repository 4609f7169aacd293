import random

import numpy as np
import pytest

from fleetscope.llm.suffix_dedup import common_prefix_breaks, remove_earlier_strings, suffix_order
from fleetscope.llm.window_dedup import remove_repeated_windows


def made_up_texts(rng, n, join=" "):
    """Random texts that share passages, copies and runs; invented for the test."""
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randrange(1, 7))) for _ in range(200)]
    passages = [join.join(rng.choices(words, k=rng.randrange(5, 60))) for _ in range(6)]
    texts = []
    for _ in range(n):
        pieces = [join.join(rng.choices(words, k=rng.randrange(0, 60))) for _ in range(3)]
        pieces.insert(rng.randrange(4), rng.choice(passages))
        texts.append(join.join(pieces))
    return [*texts, texts[0], texts[1][3:], texts[2] + " x", "a" * 700, "ab" * 300, None, "", " ", "short", texts[3] * 3, passages[0], "x " * 4000]


def test_repeated_windows_equal_brute_force(spark):
    texts = made_up_texts(random.Random(5), 40)
    rows = [(i * 3, t, 7) for i, t in enumerate(texts)] + [(0, texts[0], 7), (None, texts[4], 7)]
    size, seen = 12, {}
    split = [[w for w in (t or "").replace("\n", " ").split(" ") if w] for _, t, _ in rows]
    for w in split:
        for i in range(len(w) - size + 1):
            seen[tuple(w[i:i + size])] = seen.get(tuple(w[i:i + size]), 0) + 1
    want = []
    for (i, _, _), w in zip(rows, split, strict=True):
        gone = {j for a in range(len(w) - size + 1) if seen[tuple(w[a:a + size])] > 1 for j in range(a, a + size)}
        want.append((-1 if i is None else i, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words int")
    got = [(-1 if r.doc_id is None else r.doc_id, r.n_words, sum(s.end - s.start for s in r.removed), r.text) for r in remove_repeated_windows(docs, window=size).collect()]
    assert sorted(got) == sorted(want)
    assert remove_repeated_windows(docs.limit(0), window=size).collect() == []


def earlier_strings(rows, least):
    seen, out = set(), []
    for i, t in sorted(rows, key=lambda r: (r[0], r[1] or "")):
        data = (t or "").encode()
        gone = np.zeros(len(data), dtype=bool)
        for a in range(len(data) - least + 1):
            s = data[a:a + least]
            if s in seen:
                gone[a:a + least] = True
            seen.add(s)
        out.append((i, len(data), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    return out


@pytest.mark.parametrize(("least", "part_bytes"), [(100, 4_000_000), (40, 3_000)])
def test_earlier_strings_equal_brute_force(spark, least, part_bytes):
    texts = made_up_texts(random.Random(least), 60)
    rows = [((i * 7) % 101 - 3, t) for i, t in enumerate(texts)] + [(-3, texts[0])]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    got = remove_earlier_strings(docs, least=least, part_bytes=part_bytes).collect()
    assert sorted((r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.removed), len(r.removed), bytes(r.kept)) for r in got) == sorted(earlier_strings(rows, least))
    assert remove_earlier_strings(docs.limit(0)).collect() == []


def test_breaks_are_the_short_common_prefixes():
    rng = np.random.default_rng(2)
    symbols = rng.integers(1, 4, 3000)
    symbols[1000:1200] = symbols[200:400]
    symbols[[0, 700, 1100, 2999]] = 0
    order = suffix_order(symbols, 12)
    breaks = common_prefix_breaks(symbols, order, 12)
    text = [tuple(symbols[i:i + 12]) for i in order]
    for r in range(1, len(order)):
        if 0 not in text[r] and 0 not in text[r - 1] and len(text[r]) == len(text[r - 1]) == 12:
            assert breaks[r] == (text[r] != text[r - 1])
