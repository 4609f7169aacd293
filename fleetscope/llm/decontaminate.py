"""Benchmark items found inside corpus documents.

Items are partitioned by size. For each partition, documents are cut into
overlapping windows about as long as its items, so that an item inside a long
document still makes up a large part of some window. A window and an item that
share a MinHash value are a candidate pair; exact containment of the item's word
shingles in the whole document decides. Items of few shingles make up too little of
any window, so theirs are looked up one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from fleetscope.llm.words import LOWER_CODES, Words, small_batches

HASHES = 48
MARK_BITS = 18
FEW = 3  # shingles: items with no more are looked up exactly


def permuted(hashes: np.ndarray, i: int) -> np.ndarray:
    """The i-th random order of all shingles."""
    return (hashes ^ np.uint64(0x9E3779B97F4A7C15 * (i + 1) % 2**64)) * np.uint64(0xD6E8FEB86659FD93 + 2 * i)


@dataclass
class Partition:
    """Items with at most ``size`` shingles and more than half of that, and their MinHash values, sorted."""

    size: int
    values: np.ndarray
    items: np.ndarray
    marks: np.ndarray


class ItemIndex:
    def __init__(self, texts: list[str | None], shingle_words: int):
        self.shingle_words = shingle_words
        words = Words([(t or "").encode() for t in texts], LOWER_CODES)
        hashes, first = words.shingle_sets(shingle_words)
        self.sets = [hashes[a:b] for a, b in zip(first, first[1:], strict=False)]
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        # An item shorter than a shingle is looked up whole, among the document's runs of as many words.
        self.lengths = np.minimum(np.diff(words.first), shingle_words)
        self.few = {}
        for n in np.unique(self.lengths[(sizes > 0) & (sizes <= FEW)]):
            runs, at = words.windows(int(n))
            item = np.searchsorted(words.first, at, side="right") - 1
            keep = (self.lengths[item] == n) & (sizes[item] <= FEW)
            order = np.argsort(runs[keep])
            self.few[int(n)] = runs[keep][order], item[keep][order]
        sizes[sizes <= FEW] = 0
        self.partitions = []
        classes = np.ceil(np.log2(np.maximum(sizes, 8))).astype(int)
        for c in np.unique(classes[sizes > 0]):
            items = np.flatnonzero((classes == c) & (sizes > 0))
            values = np.array([permuted(self.sets[i], h).min() for i in items for h in range(HASHES)], dtype=np.uint64)
            order = np.argsort(values)
            marks = np.zeros(1 << MARK_BITS, dtype=bool)
            marks[values >> np.uint64(64 - MARK_BITS)] = True
            self.partitions.append(Partition(1 << int(c), values[order], np.repeat(items, HASHES)[order], marks))

    def candidates(self, hashes: np.ndarray, owner: np.ndarray) -> set[tuple[int, int]]:
        """Pairs (text, item) of which some window and the item share a MinHash value."""
        found = []
        starts = [np.flatnonzero((np.arange(len(owner)) - np.searchsorted(owner, owner)) % p.size == 0) for p in self.partitions]
        for i in range(HASHES if len(hashes) else 0):
            order = permuted(hashes, i)
            for p, start in zip(self.partitions, starts, strict=True):
                # A window is two neighbouring blocks, so every run of a block's length lies inside one window.
                least = np.minimum.reduceat(order, start)
                text = owner[start]
                least[:-1] = np.where(text[1:] == text[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                hit = np.flatnonzero(p.marks[least >> np.uint64(64 - MARK_BITS)])
                low, high = np.searchsorted(p.values, least[hit], "left"), np.searchsorted(p.values, least[hit], "right")
                found += [(int(text[h]), int(p.items[j])) for h, a, b in zip(hit, low, high, strict=True) for j in range(a, b)]
        return set(found)

    def search(self, texts: list[bytes | None], least: float) -> list[list[tuple[int, float]]]:
        """For each text the items of which it contains at least the share ``least``, and that share."""
        words = Words(texts, LOWER_CODES)
        hashes, at = words.windows(self.shingle_words)
        owner = np.searchsorted(words.first, at, side="right") - 1
        out: list[list[tuple[int, float]]] = [[] for _ in texts]
        ends = np.searchsorted(owner, np.arange(len(texts) + 1))
        pairs = self.candidates(hashes, owner)
        for n, (values, items) in self.few.items():
            runs, at = words.windows(n)
            low, high = np.searchsorted(values, runs, "left"), np.searchsorted(values, runs, "right")
            hit = np.flatnonzero(high > low)
            text_of = np.searchsorted(words.first, at[hit], side="right") - 1
            pairs |= {(int(t), int(items[j])) for t, a, b in zip(text_of, low[hit], high[hit], strict=True) for j in range(a, b)}
        for text, item in sorted(pairs):
            whole = self.lengths[item] < self.shingle_words
            share = 1.0 if whole else float(np.isin(self.sets[item], hashes[ends[text]:ends[text + 1]]).mean())
            if share >= least:
                out[text].append((item, share))
        return out


def find_items(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text",
               least: float = 0.75, shingle_words: int = 5, out: str = "found_items", block_chars: int = 20_000_000) -> DataFrame:
    """Add to each row the items that its text contains, as a list of (item, containment).

    An item is found if at least ``least`` of its distinct shingles, A-Z in lower case, are in the text; one shorter
    than a shingle if it is there word for word. Null and empty items are never found; null texts contain none. Of repeated items each row is listed. The
    items pass through the driver in blocks of about ``block_chars`` characters, each searched in one pass over the
    texts. A column already named ``out`` is replaced.
    """
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    blocks = max(1, math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars))
    found_type = T.ArrayType(T.StructType([T.StructField("item", items.schema["item"].dataType), T.StructField("containment", T.DoubleType())]))
    docs = docs.withColumn(out, F.array().cast(found_type))
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        docs = _search_block(docs, [r["item"] for r in rows], [r["text"] for r in rows], text, least, shingle_words, out)
    return docs


def _search_block(docs: DataFrame, keys: list, texts: list[str | None], text: str, least: float, shingle_words: int, out: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast((keys, ItemIndex(texts, shingle_words)))
    schema = docs.schema
    found_type = to_arrow_type(schema[out].dataType)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, index = shared.value
        for batch in small_batches(batches, text):
            found = index.search(batch.column(text).cast(pa.binary()).to_pylist(), least)
            lists = [(old or []) + [{"item": keys[i], "containment": c} for i, c in new] for old, new in zip(batch.column(out).to_pylist(), found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(lists, found_type) if f.name == out else batch.column(f.name) for f in schema], names=schema.names)

    return docs.mapInArrow(run, schema)
