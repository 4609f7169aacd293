"""Language identification by compression.

Each language has a raw-content zstandard dictionary of its own text. A text is
encoded with every dictionary, piece by piece so that the dictionary matters
throughout, and belongs to the language whose encoding is smallest. Letter case
is ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

UNDETERMINED = "und"
PIECE_BYTES = 1_000


def fit_dictionaries(docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 400,
                     bytes_per_text: int = 600, max_languages: int = 200) -> dict[str, bytes]:
    """Dictionary content of every language: a piece of at most ``docs_per_language`` of its texts.

    The sample is bounded by the three limits. A hash of the text says where its piece starts; equal pieces count once,
    and a hash of the piece chooses among them. Rows without text or language are not used; more than ``max_languages``
    languages raise an error.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).where("lang is not null and length(trim(text)) > 0")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    places = F.greatest(F.length("text") - bytes_per_text, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("text"), places) + 1).cast("int")
    sample = (rows.select("lang", F.col("text").substr(start, F.lit(bytes_per_text)).alias("text")).distinct()
              .withColumn("n", F.row_number().over(order)).where(F.col("n") <= docs_per_language))
    texts: dict[str, list[str]] = {}
    for r in sample.limit(docs_per_language * (max_languages + 1)).toLocalIterator():
        texts.setdefault(r["lang"], []).append(r["text"])
    if len(texts) > max_languages:
        raise ValueError(f"more than {max_languages} languages")
    return {k: "\n".join(sorted(v)).lower().encode() for k, v in sorted(texts.items())}


class LanguageModel:
    def __init__(self, dictionaries: dict[str, bytes], level: int = 3):
        self.languages = list(dictionaries)
        self.letter = regex.compile(r"\p{L}")
        self.compressors = []
        for content in dictionaries.values():
            d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            d.precompute_compress(level=level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=d, level=level, write_content_size=False))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and the relative lead of its encoding over the runner-up, 0 to 1."""
        if not text or not self.compressors or not self.letter.search(text):
            return UNDETERMINED, 0.0
        data = text.lower().encode()
        pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]
        sizes = np.array([sum(len(c.compress(p)) for p in pieces) for c in self.compressors])
        best = int(np.argmin(sizes))
        rest = np.delete(sizes, best)
        return self.languages[best], 1.0 - sizes[best] / rest.min() if len(rest) else 1.0


def predict(docs: DataFrame, dictionaries: dict[str, bytes], text: str = "text", least_margin: float = 0.02) -> DataFrame:
    """Add lang_pred, score and accepted to each row, from its whole text.

    Null texts and texts without a letter are ``und`` with score 0. ``accepted`` is false where the lead over the
    second language is below ``least_margin``. Columns of these names are replaced. Equal encodings go to the
    alphabetically first language.
    """
    new = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
           T.StructField("accepted", T.BooleanType())]
    kept = [f for f in docs.schema.fields if f.name not in {n.name for n in new}]
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = LanguageModel(shared.value)
        for batch in batches:
            found = [model.predict(t.as_py()) for t in batch.column(text)]
            scores = np.array([s for _, s in found], dtype=float)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), pa.array([x for x, _ in found], pa.string()),
                 pa.array(scores), pa.array(scores >= least_margin)], names=[f.name for f in [*kept, *new]])

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, T.StructType([*kept, *new]))
