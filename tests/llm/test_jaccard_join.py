import random

import pytest

from fleetscope.llm import jaccard_join
from fleetscope.llm.jaccard_join import similar_texts


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    root = {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets)


@pytest.mark.parametrize("block", [100, 3])
def test_links_equal_brute_force(spark, monkeypatch, block):
    # Made up: chains of ever more edited copies, so that many texts are near each other but not near the first.
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(400)]
    texts = []
    for _ in range(8):
        text = rng.choices(words, k=rng.choice([12, 60, 150]))
        for _ in range(12):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, "", "  ", "one two", "ONE two", "one two three", texts[0].upper(), texts[0], "a b c d e", "a b c d e a b c d e", "x " * 500, "x " * 9, " ".join(words) * 20]
    rows = [(i, t) for i, t in zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True)]
    docs = spark.createDataFrame([(i, t, 5) for i, t in rows], "doc_id long, text string, pivot int")
    assert sorted(tuple(r) for r in similar_texts(docs).collect()) == expected(rows)


def test_empty_table_and_repeated_keys(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "d"), (None, "a b c")], "doc_id long, text string")
    assert sorted(((r.doc_id or 0, r.component_id) for r in similar_texts(docs).collect())) == [(0, None), (1, 1), (1, 1), (2, 2)]
    assert similar_texts(docs.limit(0)).collect() == []
