"""Document quality from supervised subword embeddings.

Every word and every character n-gram hashes to a learned vector; a document is
the average of its vectors and a softmax layer gives the class. Training is
stochastic gradient descent in numpy over a bounded sample of labelled texts.
Since averaging and the output layer are both linear, scoring needs one number
per vector and class only, so whole texts of any length are scored in one pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.words import BYTE_CODES, SPACES, Words, chunks, mix, small_batches

BUCKETS = 1 << 16
NGRAMS = (2, 3, 4)
PIECE_BYTES = 400_000  # of text hashed at a time; each byte takes some 100 bytes of memory meanwhile
SAME_WORD = np.uint64(1)  # the word pair "a word and itself again", whatever the word


def features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every word and character n-gram, and the text that each belongs to."""
    words = Words(texts)
    word_of = np.searchsorted(words.first, np.arange(len(words.hash)), side="right") - 1
    again = np.flatnonzero((words.hash[1:] == words.hash[:-1]) & (word_of[1:] == word_of[:-1]))
    keys = [words.hash, np.full(len(again), SAME_WORD)]
    owners = [word_of, word_of[again]]
    rolling = np.zeros(len(words.data), dtype=np.uint64)
    text_of = np.repeat(np.arange(len(texts)), np.diff(words.text_start))
    codes = BYTE_CODES[np.where(SPACES[words.data], 32, words.data)]
    for n in range(1, max(NGRAMS) + 1):
        rolling = rolling[: len(codes) - n + 1] * np.uint64(0x100000001B3) + codes[n - 1:]
        if n in NGRAMS:
            inside = text_of[: len(rolling)] == text_of[n - 1:]
            keys.append(mix(rolling + np.uint64(n))[inside])
            owners.append(text_of[: len(rolling)][inside])
    return (np.concatenate(keys) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """``weight[bucket]`` is the log-odds that the bucket's vector adds for the good class; ``bias`` the constant."""

    weight: np.ndarray
    bias: float

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        """Probability of the good class, per text."""
        keys, owner = features(texts)
        n = np.bincount(owner, minlength=len(texts))
        odds = np.bincount(owner, self.weight[keys], len(texts)) / np.maximum(n, 1) + self.bias
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def bags(texts: list[bytes | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """The distinct buckets of each text and the share of its features in each."""
    out = []
    for a, b in chunks(texts, PIECE_BYTES):
        keys, owner = features(texts[a:b])
        pair, count = np.unique(owner * BUCKETS + keys, return_counts=True)
        ends = np.searchsorted(pair // BUCKETS, np.arange(b - a + 1))
        buckets, count = (pair % BUCKETS).astype(np.uint16), count.astype(np.float32)
        out += [(buckets[i:j], count[i:j] / max(1, count[i:j].sum())) for i, j in zip(ends, ends[1:], strict=False)]
    return out


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], dim: int = 16, epochs: int = 6, rate: float = 2.0,
          seed: int = 1) -> QualityModel:
    """Fit vectors and output layer; with one class only, the model always predicts that class."""
    y = np.array(labels, dtype=np.int64)
    if len(set(labels)) < 2:
        return QualityModel(np.zeros(BUCKETS), 0.0 if not labels else 5.0 if y[0] else -5.0)
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    output, bias = np.zeros((dim, 2)), np.zeros(2)
    # Both classes weigh the same in the gradient, then the bias takes the share of the classes back in.
    share = np.bincount(y, minlength=2) / len(y)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(len(y)):
            keys, part = bags[i]
            hidden = part @ vectors[keys]
            logits = hidden @ output + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[y[i]] -= 1
            error *= 0.5 / share[y[i]]
            back = output @ error
            output -= step * np.outer(hidden, error)
            bias -= 0.05 * step * error
            vectors[keys] -= step * part[:, None] * back
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0] + np.log(share[1] / share[0])))


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        max_rows: int = 4_000) -> QualityModel:
    """Train on the whole texts of at most ``max_rows`` labelled rows, chosen by a hash of the key.

    The driver receives no text, only the buckets of each row: at most ``BUCKETS`` of 6 bytes. Rows without a label are
    not used; of repeated labels the larger one counts.
    """
    known = labels.where(F.col(label).isin(0, 1)).groupBy(key).agg(F.max(label).cast("int").alias("label"))
    sample = known.orderBy(F.xxhash64(key), key).limit(max_rows)
    rows = docs.select(key, F.col(text).alias("text")).join(F.broadcast(sample), key).select(F.col(key).alias("key"), "label", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", PIECE_BYTES):
            found = bags(batch.column("text").cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("label"), *(pa.array([x.tobytes() for x in part], pa.binary()) for part in zip(*found, strict=True))],
                                             names=["key", "label", "buckets", "shares"])

    schema = T.StructType([*rows.schema.fields[:2], T.StructField("buckets", T.BinaryType()), T.StructField("shares", T.BinaryType())])
    held, marks = [], []
    for r in rows.mapInArrow(count, schema).orderBy(F.xxhash64("key"), "key").limit(max_rows).toLocalIterator():
        held.append((np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)))
        marks.append(r["label"])
    return train(held, marks)


def score(docs: DataFrame, model: QualityModel, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability of good quality of each row's whole text; null and empty texts get the model's constant."""
    kept = [f for f in docs.schema.fields if f.name != out]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text, PIECE_BYTES):
            found = shared.value.score(batch.column(text).cast(pa.binary()).to_pylist())
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in kept), pa.array(found)],
                                             names=[*(f.name for f in kept), out])

    return docs.select(*(F.col(f"`{f.name}`") for f in kept)).mapInArrow(run, T.StructType([*kept, T.StructField(out, T.DoubleType())]))
