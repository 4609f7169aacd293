"""Removal of word passages that occur more than once in a corpus.

Every window of a fixed number of words gets a Rabin-Karp hash. The hashes of all
documents are counted; windows seen more than once merge into maximal intervals,
whose words are removed wherever they stand.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetscope.llm.parts import PART, SPAN_TYPE, all_repeats, deal_into_parts, in_order, repeated_elsewhere, runs, span_column
from fleetscope.llm.words import Words


def kept_texts(words: Words, removed: np.ndarray) -> list[bytes]:
    """The words that stay, joined by one space."""
    edge = np.zeros(len(words.data) + 2, dtype=np.int8)
    edge[words.start[~removed]] += 1
    edge[words.end[~removed] + 1] -= 1
    mask = np.cumsum(edge[:-2], dtype=np.int8).astype(bool)
    data = words.data.copy()
    data[words.end] = 32
    out = data[mask].tobytes()
    length = np.concatenate([[0], np.cumsum((words.end - words.start + 1) * ~removed)])[words.first].tolist()
    return [out[a:max(a, b - 1)] for a, b in zip(length, length[1:], strict=False)]


def remove_repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", window: int = 35) -> DataFrame:
    """Each row with its text cut to the words outside repeated windows, plus n_words and the removed word spans.

    Kept words are joined by single spaces. A window is repeated if its words also start anywhere else, in the same
    text included; rows that repeat count as further texts. Null texts have no words and become empty. Equal 64-bit
    hashes count as equal windows. Columns named n_words or removed are replaced.
    """
    docs = docs.drop("n_words", "removed")
    parted, n = deal_into_parts(docs, key, text)

    def read(part: pa.Table) -> tuple[pa.Table, Words]:
        part = in_order(part, key, text)
        return part, Words(part[text].cast(pa.binary()).to_pylist())

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return to_arrow_schema(schema).empty_table()
        part, words = read(part)
        edge = np.zeros(len(words.hash) + window + 1, dtype=np.int32)
        repeated = all_repeats(words.windows(window), answers)
        edge[repeated] += 1
        edge[repeated + window] -= 1
        removed = np.cumsum(edge)[: len(words.hash)] > 0
        new = {text: pa.array(kept_texts(words, removed), pa.binary()).cast(pa.string()), "n_words": pa.array(np.diff(words.first)),
               "removed": span_column(*runs(removed, words.first), words.first)}
        return pa.table({f.name: new[f.name] if f.name in new else part[f.name] for f in schema})

    schema = T.StructType([*(T.StructField(f.name, T.StringType()) if f.name == text else f for f in docs.schema),
                           T.StructField("n_words", T.LongType()), T.StructField("removed", T._parse_datatype_string(SPAN_TYPE))])
    answers = repeated_elsewhere(parted, n, lambda part: read(part)[1].windows(window))
    return parted.groupBy(PART).cogroup(answers.groupBy(PART)).applyInArrow(cut, schema)
