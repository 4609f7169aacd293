import random

import corpus_pipeline


def test_stages_keep_clean_documents_once(spark, scratch):
    # Made-up corpus: clean texts, junk, a near copy, a leaked item and a shared passage.
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklm", k=rng.randrange(2, 8))) for _ in range(2000)]
    draw = lambda n: " ".join(rng.choices(words, k=n))
    docs = {i: draw(120) for i in range(60)}
    junk = {100 + i: " ".join(w.upper() + "!!" for w in draw(100).split()) for i in range(30)}
    item, passage = draw(40), draw(60)
    docs |= {200: docs[5] + " more", 201: draw(80) + " " + item, 202: docs[7], 203: draw(100) + " é" + passage, 204: draw(100) + " è" + passage, 205: None, 206: ""}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in {**docs, **junk}.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100)) for i in [*range(60), *junk]], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert set(range(60)) <= set(got) and {203, 204} <= set(got)
    assert not set(junk) & set(got) and not {200, 201, 202} & set(got)
    assert all(r.decodes for r in got.values())
    assert got[204].n_tokens < got[203].n_tokens * 0.8
