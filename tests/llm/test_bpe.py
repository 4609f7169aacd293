import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetscope.llm import bpe

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
LOADED = (Tokenizer.from_file(PATH), bpe.Encoder(bpe.Vocabulary.read(PATH), cache_words=20)) if os.path.exists(PATH) else ()
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR names no vocabulary")

# Made up for the test: odd characters, runs, a spelled-out special token.
TEXTS = [None, "", " ", "a", "aaaaaaa", "It's  two   spaces\n\n and\ttabs  x", "<|endoftext|>x <|endoftext|>",
         "naïve café 東京 🙂🙂 ​ \x1c \x85 ½ ٣٤", "word " * 3000, "z" * 5000, "don't WE'LL 12345 !!! ***"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_encode_and_decode_equal_the_library(spark, library):
    rows = [(i, t, "kept") for i, t in enumerate([*TEXTS, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, PATH), PATH).collect()}
    assert len(got) == len(rows)
    for i, t, _ in rows:
        ids = library.encode(t or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False) == (t or "")


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.decode(bpe.encode(docs, PATH), PATH).collect() == []


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(), min_size=1, max_size=5))
def test_any_text(texts):
    library, encoder = LOADED
    ids, counts = encoder.encode(texts)
    want = [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert ids.tolist() == sum(want, [])
    assert counts.tolist() == [len(w) for w in want]
    assert bpe.decode_ids(ids, counts, encoder.v) == texts
