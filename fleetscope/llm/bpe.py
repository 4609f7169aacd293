"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many distinct words lie in one flat array. A round looks up every
neighbouring pair by binary search over the sorted pair keys of the vocabulary
and merges, in each word, all places of its lowest-ranked pair. Rounds go on until
no word has a pair to merge.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetscope.llm.words import ragged, small_batches

# White space as Unicode defines it; contractions, letters, digits and other signs split as the vocabulary was built.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
WORD_PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+"
                rf"|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")
NO_RANK = np.int64(1 << 40)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary file."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


@dataclass
class Vocabulary:
    """Arrays of a vocabulary file; its size is that of the vocabulary, whatever the corpus."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    special: dict[str, int]
    token_bytes: np.ndarray
    token_start: np.ndarray
    token_length: np.ndarray

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        ids = spec["model"]["vocab"]
        symbols = byte_symbols()
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        keys = np.array([ids[a] << 32 | ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = {s: b for b, s in enumerate(symbols)}
        tokens = {i: bytes(byte_of[c] for c in t) for t, i in ids.items() if t not in special}
        tokens |= {i: t.encode() for t, i in special.items()}
        length = np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])
        return cls(np.array([ids[s] for s in symbols], dtype=np.int64), keys[order], order,
                   np.array([ids[a + b] for a, b in pairs], dtype=np.int64)[order], special,
                   np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), dtype=np.uint8),
                   np.cumsum(length) - length, length)


def merge_words(words: list[bytes], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of every word, flat, and how many each word has."""
    lengths = np.array([len(w) for w in words], dtype=np.int64)
    symbols = v.byte_ids[np.frombuffer(b"".join(words), dtype=np.uint8)]
    owner = np.repeat(np.arange(len(words)), lengths)
    done: list[tuple[np.ndarray, np.ndarray]] = []
    while len(symbols):
        key = np.full(len(symbols), -1, dtype=np.int64)
        key[:-1] = np.where(owner[1:] == owner[:-1], symbols[:-1] << 32 | symbols[1:], -1)
        found = np.minimum(np.searchsorted(v.pair_keys, key), len(v.pair_keys) - 1)
        rank = np.where(v.pair_keys[found] == key, v.pair_ranks[found], NO_RANK)
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        sizes = np.diff(np.append(first, len(owner)))
        lowest = np.repeat(np.minimum.reduceat(rank, first), sizes)
        ready = lowest == NO_RANK
        done.append((symbols[ready], owner[ready]))
        merge = (rank == lowest) & ~ready
        # In a run such as "aaaa" the places overlap: every second one merges, from the left.
        at = np.flatnonzero(merge)
        runs = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        offset = np.arange(len(at)) - np.repeat(runs, np.diff(np.append(runs, len(at))))
        at = at[offset % 2 == 0]
        symbols[at] = v.pair_ids[found[at]]
        keep = ~ready
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    ids = np.concatenate([d[0] for d in done]) if done else symbols
    owners = np.concatenate([d[1] for d in done]) if done else owner
    return ids[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=len(words))


class Encoder:
    """Encodes texts; keeps the ids of words already seen, up to ``cache_words`` of them."""

    def __init__(self, v: Vocabulary, cache_words: int = 200_000):
        self.v, self.cache_words = v, cache_words
        self.split = regex.compile(WORD_PATTERN).findall
        self.special = regex.compile("(" + "|".join(map(regex.escape, v.special)) + ")") if v.special else None
        self.clear()

    def clear(self) -> None:
        """Forget all words; special tokens stay, keyed by their id as no word can be."""
        ids = list(self.v.special.values())
        self.known: dict[str | int, int] = {i: n for n, i in enumerate(ids)}
        self.pool = np.array(ids, dtype=np.int32)
        self.length = np.ones(len(ids), dtype=np.int64)

    def words(self, text: str) -> list[str | int]:
        if self.special is None or not self.special.search(text):
            return self.split(text)
        out: list[str | int] = []
        for piece in self.special.split(text):
            out += [self.v.special[piece]] if piece in self.v.special else self.split(piece)
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, flat, and how many each text has."""
        if len(self.known) > self.cache_words:
            self.clear()
        split = [self.words(t) for t in texts]
        new = list({w for words in split for w in words if w not in self.known})
        if new:
            ids, lengths = merge_words([w.encode() for w in new], self.v)
            self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
            self.pool = np.concatenate([self.pool, ids.astype(np.int32)])
            self.length = np.concatenate([self.length, lengths])
        start = np.cumsum(self.length) - self.length
        word = np.fromiter((self.known[w] for words in split for w in words), dtype=np.int64)
        size = self.length[word]
        ends = np.concatenate([[0], np.cumsum(size)])[np.cumsum([0, *map(len, split)])]
        return self.pool[ragged(start[word], size)], np.diff(ends)


def decode_ids(ids: np.ndarray, counts: np.ndarray, v: Vocabulary) -> list[str]:
    """Text of each run of ids; bytes that are not UTF-8 become the replacement character."""
    length = v.token_length[ids]
    data = v.token_bytes[ragged(v.token_start[ids], length)].tobytes()
    ends = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    return [data[a:b].decode("utf-8", "replace") for a, b in zip(ends, ends[1:], strict=False)]


def encode(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "token_ids") -> DataFrame:
    """Replace column ``text`` by its token ids; all other columns stay.

    ``vocabulary`` is the path of a byte-level BPE file on the driver. Null and empty texts give no ids. Special
    tokens spelled out in a text become their own id. A column already named ``out`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))
    rest = [f for f in docs.schema.fields if f.name not in (text, out)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(shared.value)
        for batch in small_batches(batches, text):
            ids, counts = encoder.encode([t or "" for t in batch.column(text).to_pylist()])
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*(batch.column(f.name) for f in rest), column], names=[*(f.name for f in rest), out])

    return docs.select(*(F.col(f"`{f.name}`") for f in rest), F.col(f"`{text}`").cast("string").alias(text)).mapInArrow(
        run, T.StructType([*rest, T.StructField(out, T.ArrayType(T.IntegerType()))]))


def decode(docs: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add column ``out`` with the text of the token ids in column ``ids``; null ids give an empty text."""
    shared = docs.sparkSession.sparkContext.broadcast(Vocabulary.read(vocabulary))
    rest = [f for f in docs.schema.fields if f.name != out]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(ids)
            counts = np.array([len(x) if x.is_valid else 0 for x in column], dtype=np.int64)
            flat, ends = np.asarray(column.flatten()), np.concatenate([[0], np.cumsum(counts)])
            begin = 0
            while begin < len(counts):  # about a million ids at a time
                end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + 1_000_000)) - 1)
                texts = decode_ids(flat[ends[begin]:ends[end]], counts[begin:end], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(f.name)[begin:end] for f in rest), pa.array(texts, pa.string())],
                    names=[*(f.name for f in rest), out])
                begin = end

    return docs.select(*(F.col(f"`{f.name}`") for f in rest)).mapInArrow(
        run, T.StructType([*rest, T.StructField(out, T.StringType())]))
