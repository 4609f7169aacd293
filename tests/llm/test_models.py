import numpy as np

from fleetscope.llm import langid, quality

# Made up for the test.
GOOD = ["the river ran past the old mill and into the wide valley below", "a short walk through the woods brought them to the lake"]
JUNK = ["BUY!! NOW!! CHEAP!!", "$$$ win *** money %%% fast", "spam spam spam spam spam"]
ODD = [None, "", " \n", "x", "long words " * 30_000]


def test_quality_separates_classes_and_scores_odd_texts(spark):
    rows = [(i, f"{GOOD[i % 2]} {i}") for i in range(60)] + [(100 + i, f"{JUNK[i % 3]} {i}") for i in range(40)]
    docs = spark.createDataFrame([*rows, *((900 + i, t) for i, t in enumerate(ODD))], "doc_id long, text string").selectExpr("*", "1 as score", "2 as label")
    labels = spark.createDataFrame([*((i, int(i < 100)) for i, _ in rows), (900, None), (0, 1), (5000, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert len(got) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] > 0.5) == (i < 100) for i, _ in rows]) > 0.95
    assert got[900] == got[901]


def test_quality_learns_from_the_end_of_long_texts(spark):
    # Made up for the test: texts differ only after a long common part.
    start = "the same plain words again and so on " * 150
    rows = [(i, start + (GOOD[i % 2] if i % 2 else JUNK[i % 3]) * 40) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i, _ in rows], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    ends = model.score([(GOOD[1] * 40).encode(), *((x * 40).encode() for x in JUNK)])
    assert ends[0] > 0.5 and (ends[1:] < 0.5).all()


def test_quality_without_two_classes():
    assert quality.train([], []).score([b"x"])[0] == 0.5
    assert quality.train(quality.bags([b"x"]), [1]).score([b"y", None]).min() > 0.9


def test_dictionaries_hold_different_pieces_from_anywhere(spark):
    # Made up for the test: many copies of a few texts, and texts that share their opening.
    copies = [(f"copy{i} kalo", "aa") for i in range(20) for _ in range(50)]
    docs = spark.createDataFrame([*copies, *((f"single{i}", "aa") for i in range(30)), *(("mitra " * 100 + f"senu{i} " * 400, "bb") for i in range(60))], "text string, lang string")
    model = langid.fit_dictionaries(docs, docs_per_language=50)
    assert len(set(model["aa"].split(b"\n"))) == 50
    assert len({w for w in model["bb"].split() if w.startswith(b"senu")}) > 40


def test_language_by_smallest_encoding(spark):
    words = {"aa": "kalo mitra senu pavi", "bb": "wurz blenk grosch thimm"}
    rng = np.random.default_rng(3)
    text = lambda lang: " ".join(rng.choice(words[lang].split(), 30))
    docs = spark.createDataFrame([(text(k), k) for k in words for _ in range(40)] + [(None, "aa"), ("kalo", None), (" ", "cc")], "text string, lang string")
    model = langid.fit_dictionaries(docs)
    assert list(model) == ["aa", "bb"]
    asked = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 20)] + [(100 + i, t, None) for i, t in enumerate([None, "", "12 !!", "kalo mitra " * 20_000])]
    got = {r.doc_id: r for r in langid.predict(spark.createDataFrame(asked, "doc_id long, text string, score string"), model).collect()}
    assert len(got) == len(asked) and all(got[i].lang_pred == k for i, _, k in asked if k)
    assert [got[i].lang_pred for i in range(100, 104)] == ["und", "und", "und", "aa"]
    assert got[102].score == 0 and not got[102].accepted
    assert {r.lang_pred for r in langid.predict(docs, {}).collect()} == {"und"}
