import hashlib
import random
import re
import time

import numpy as np
import pytest

from fleetscope.llm import personal_data, queries
from fleetscope.llm.personal_data import KINDS, WINDOW, all_spans, find_personal_data, labelled_pieces, pattern_spans, train

# All names and numbers in these tests are made up.
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
WORDS = ["the river ran past an old mill ", "ÉTÉ à la plage, encore! ", "A SHORT walk.\n", "$$$ win *** "]


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            total = sum(int(d) if i % 2 == 0 else sum(map(int, str(2 * int(d)))) for i, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind != "ip" or all(int(p) <= 255 for p in m.group().split(".")), "card": 14 <= len(digits) <= 19 and total % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


@pytest.fixture(scope="module")
def model():
    return train(*labelled_pieces(WORDS, 1_500), epochs=12)


def test_patterns_equal_the_plain_ones():
    rng = random.Random(2)
    hits = 0
    for _ in range(20_000):
        text = "".join(rng.choice(["a", "@", ".", "_", "-", " ", "+", "(", "%", "é", "1", "25", "300", "0", "b.c", "x@y.z", "1.2.3", "4111 1111 1111 1111", "49927398716000"]) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == plain_spans(text), text
        hits += len(pattern_spans(text))
    assert hits > 5_000


def test_long_runs_take_linear_time():
    began = time.time()
    for text in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "+1" * 100_000, "a." * 100_000 + "@", "1 " * 100_000):
        pattern_spans(text)
    assert time.time() - began < 5


def test_tags_of_unseen_pieces(model):
    classes, tags = labelled_pieces(WORDS, 400, seed=99)
    found = np.zeros_like(tags)
    some, paths = model.decode(classes.T)
    found[some] = paths.T
    assert (found == tags).mean() > 0.95


def test_model_adds_what_patterns_miss(model):
    wrong_card, phone = "4111111111111112", "+1 (826) 555-4081"
    for lead in (0, 20, WINDOW - 40, WINDOW - 20, WINDOW - 5, 5 * WINDOW + 3):
        text = (WORDS[0] * 60)[:lead] + f" {wrong_card} of them {phone} 190.137.223.204 there"
        spans = {(s["kind"], text[s["start"]:s["end"]], s["by_pattern"]) for s in all_spans(model, ["x", text])[1]}
        assert spans == {("card", wrong_card, False), ("phone", phone, False), ("ip", "190.137.223.204", True)}, lead
    clean = [w * 100 for w in WORDS] + ["In 2024 it cost 1,204 and took 12.5 days."]
    assert not any(all_spans(model, clean))


def test_spans_do_not_depend_on_other_texts(model):
    texts = ["", "a@b.example.org", *(f"{w * 9} 411111111111111{i} {w}" for i, w in enumerate(WORDS * 3))]
    assert all_spans(model, texts) == [all_spans(model, [t])[0] for t in texts]


def test_tables(spark, model):
    rows = [(1, None), (2, ""), (3, "mail und.34@mail7.example.com now"), (3, "mail und.34@mail7.example.com now"), (None, "é\U0001f600 10.0.0.1"), (5, "word " * 200_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "7 as personal_data", "8 as kind")
    got = find_personal_data(docs, model).collect()
    assert sorted((r["doc_id"] or 0, [(s["kind"], s["start"], s["end"]) for s in r["personal_data"]]) for r in got) == [
        (0, [("ip", 3, 11)]), (1, []), (2, []), (3, [("email", 5, 29)]), (3, [("email", 5, 29)]), (5, [])]
    assert find_personal_data(docs.limit(0), model).count() == 0


def test_query_counts_and_digests(spark, scratch, monkeypatch, model):
    monkeypatch.setattr(personal_data, "fit", lambda docs: model)
    text = "Call +1 (017) 555-7713 or write to a.b@c.example.org, not to 4111111111111112."
    spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    one, two = sorted(queries.document_personal_data(spark, scratch).collect())
    assert one[:5] == (1, 1, 0, 0, 1) and one["spans"] == "phone:5:22,email:35:52,card:61:77"
    assert one["base_sha256"] == hashlib.sha256(b"phone:5:22,email:35:52").hexdigest()
    assert two[:5] == (2, 0, 0, 0, 0) and two["spans"] == "" and two["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_fit_on_a_table(spark):
    docs = spark.createDataFrame([(w * 5,) for w in WORDS] + [(None,), ("",)], "text string")
    assert personal_data.fit(docs, pieces=50).decode(np.zeros((4, 2), dtype=np.uint8))[1].shape[0] == 4
    assert personal_data.fit(docs.limit(0), pieces=10)


def test_texts_are_read_as_in_learning():
    x = np.array([-200, -3, -0.01, 0, 0.5, 4, 200], dtype=np.float32)
    assert np.allclose(personal_data.quick_tanh(x), np.tanh(x), rtol=0, atol=1e-6)
    rng = np.random.default_rng(0)
    reader = personal_data.Reader(*(rng.normal(0, 0.5, shape).astype(np.float32) for shape in ((12, 3), (12, 9))))
    classes = rng.integers(0, 9, (40, 5)).astype(np.uint8)
    # All states are kept until the end, so none may be overwritten by a later step.
    read, learnt = list(reader.run(classes)), list(reader.run(classes, keep=True))
    assert np.allclose([s[0] for s in read], [s[0] for s in learnt], rtol=0, atol=1e-5)
    for (_, _, _, *before), (state, _, _, _, memory) in zip(learnt[1:], learnt, strict=False):
        assert np.array_equal(before[0], state) and not np.array_equal(before[1], memory)
