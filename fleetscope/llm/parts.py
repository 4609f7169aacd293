"""Texts dealt into parts that fit one task, and blobs of numbers that travel between parts.

A part is a bounded share of the table, fixed by the document key. An operator
that looks for repeats over all documents works in turns: each part sends what
it holds, by hash, to buckets; each bucket compares and answers the parts. The
shuffled texts serve every turn, as the plan reads the same exchange again.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART = "_part"


def deal_into_parts(docs: DataFrame, key: str, text: str, part_bytes: int = 2_000_000) -> tuple[DataFrame, int]:
    """``docs`` with a part number, and how many parts there are.

    There are at least twice as many parts as shuffle partitions, so that small tables also use all cores.
    """
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n = max(math.ceil(total / part_bytes), 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return docs.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(n)).cast("int")), n


def in_order(part: pa.Table, key: str, text: str) -> pa.Table:
    """Rows of a part by key and text, nulls first, so that each turn sees them in the same places."""
    return part.take(pc.sort_indices(part, sort_keys=[(key, "ascending"), (text, "ascending")], null_placement="at_start"))


def pack(values: np.ndarray) -> bytes:
    """An integer array byte by byte: all lowest bytes first, so that compression finds the empty high ones."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def unpack(blobs: list[bytes], dtype: type) -> np.ndarray:
    """The arrays of several blobs, one after another."""
    size = np.dtype(dtype).itemsize
    arrays = [np.ascontiguousarray(np.frombuffer(b, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel() for b in blobs]
    return np.concatenate(arrays) if arrays else np.zeros(0, dtype=dtype)


def by_target(target: np.ndarray, columns: list[np.ndarray]) -> tuple[np.ndarray, list[list[bytes]]]:
    """Distinct targets, and for every column the blob that goes to each of them."""
    order = np.argsort(target, kind="stable")
    found, first = np.unique(target[order], return_index=True)
    ends = np.append(first, len(order)).tolist()
    ordered = [c[order] for c in columns]
    return found, [[pack(c[a:b]) for a, b in zip(ends, ends[1:], strict=False)] for c in ordered]


def distinct_hashes(hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes of a part, one place of each, and all places of those that the part itself repeats."""
    order = np.argsort(hashes)
    hashes, at = hashes[order], at[order]
    first = np.ones(len(hashes), dtype=bool)
    first[1:] = hashes[1:] != hashes[:-1]
    last = np.append(first[1:], True) if len(first) else first
    return hashes[first], at[first], at[~(first & last)]


def repeated_elsewhere(parted: DataFrame, n: int, hashed: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """Rows (part, places): places of a part whose hash another part also has.

    ``hashed`` gives the hashes of a part and the place of each. A hash that a part holds many times leaves it once, so
    no frequent one gathers more than a row per part; the part itself knows its own repeats from ``distinct_hashes``.
    """
    def send(part: pa.Table) -> pa.Table:
        hashes, at, _ = distinct_hashes(*hashed(part))
        bucket, (h, p) = by_target((hashes % np.uint64(n)).astype(np.int64), [hashes, at.astype(np.int32)])
        return pa.table({"bucket": bucket.astype(np.int32), "source": np.full(len(bucket), part[PART][0].as_py(), dtype=np.int32),
                         "hashes": pa.array(h, pa.binary()), "places": pa.array(p, pa.binary())})

    def count(bucket: pa.Table) -> pa.Table:
        blobs = bucket["hashes"].to_pylist()
        hashes, places = unpack(blobs, np.uint64), unpack(bucket["places"].to_pylist(), np.int32)
        _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
        again = times[which] > 1
        target, (p,) = by_target(np.repeat(bucket["source"].to_numpy(), [len(b) // 8 for b in blobs])[again], [places[again]])
        return pa.table({PART: target.astype(np.int32), "places": pa.array(p, pa.binary())})

    sent = parted.groupBy(PART).applyInArrow(send, "bucket int, source int, hashes binary, places binary")
    return sent.groupBy("bucket").applyInArrow(count, f"{PART} int, places binary")


def all_repeats(hashed: tuple[np.ndarray, np.ndarray], answers: pa.Table) -> np.ndarray:
    """Places of a part whose hash is found more than once, in the part or elsewhere."""
    return np.unique(np.concatenate([distinct_hashes(*hashed)[2], unpack(answers["places"].to_pylist(), np.int32)])).astype(np.int64)


def runs(covered: np.ndarray, text_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of true values that stays inside one text."""
    edge = np.diff(covered.astype(np.int8), prepend=0, append=0)
    start, end = edge == 1, edge == -1
    inner = text_start[(text_start > 0) & (text_start < len(covered))]
    cut = inner[covered[inner] & covered[inner - 1]]
    start[cut] = end[cut] = True
    return np.flatnonzero(start), np.flatnonzero(end)


def span_column(start: np.ndarray, end: np.ndarray, text_start: np.ndarray) -> pa.Array:
    """For each text the list of its runs, as places inside the text."""
    owner = np.searchsorted(text_start, start, side="right") - 1
    # A text without any place shares its start with the next one; the last of them owns the run.
    offsets = np.searchsorted(owner, np.arange(len(text_start)))
    spans = pa.StructArray.from_arrays([pa.array(start - text_start[owner]), pa.array(end - text_start[owner])], names=["start", "end"])
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), spans)


SPAN_TYPE = "array<struct<start: bigint, end: bigint>>"


def address(hashes: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket out of ``n`` that each hash goes to, and four bytes that name it there.

    A bucket holds a bounded share of all hashes however many there are, so the few that share a name do not become more
    in a larger table. Only for steps that stay right when two hashes are taken for one.
    """
    return (hashes % np.uint64(n)).astype(np.int32), (hashes // np.uint64(n)).astype(np.uint32)


def marks(chosen: np.ndarray, sent: list[int]) -> list[bytes]:
    """For each sender, who sent that many of the values, one bit per value: whether it is chosen."""
    return [np.packbits(x).tobytes() for x in np.split(chosen, np.cumsum(sent)[:-1])]


def marked(bucket: np.ndarray, answers: pa.Table) -> np.ndarray:
    """Places of the marked ones among the values that a part sent to ``bucket``, in the order of the answers."""
    order = np.argsort(bucket, kind="stable")
    found = [np.flatnonzero(np.unpackbits(np.frombuffer(b, dtype=np.uint8))) for b in answers["marks"].to_pylist()]
    first = np.searchsorted(bucket[order], answers["bucket"].to_numpy())
    return order[np.concatenate([np.zeros(0, dtype=np.int64), *[a + at for a, at in zip(first, found, strict=True)]])]
