"""Removal of byte strings that a corpus has already shown earlier.

Strings of a set length that occur twice are found on suffix arrays: backward
extension on the Burrows-Wheeler transform, breadth first, yields the common
prefixes of neighbouring suffixes by increasing value and stops at that length;
suffixes that are still together then share a prefix of at least the length.

No machine holds the suffix array of a large corpus, so the corpus is dealt out
first. Every string takes the smallest hash among its short substrings as its
anchor, so equal strings have equal anchors and meet in one bucket. Neighbouring
strings with the same anchor travel as one segment; segments equal as a whole are
merged before the transform is built over those that differ.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetscope.llm.parts import PART, SPAN_TYPE, by_target, deal_into_parts, in_order, runs, span_column, unpack
from fleetscope.llm.words import BASE, BASE_INVERSE, BYTE_CODES, HASHED_BYTES, chunks, mix, powers, ragged, small_batches

ANCHOR = 24
COMMON_BITS = 20
PLACE_BITS = 24


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` symbols, by doubling the sorted length."""
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(7, dtype=np.int64)])
    key, length = np.zeros(len(symbols), dtype=np.int64), 7
    for i in range(length):
        key = key << 9 | padded[i:i + len(symbols)]
    while True:
        order = np.argsort(key)
        if length >= depth:
            return order
        ordered = key[order]
        rank = np.empty(len(key), dtype=np.int64)
        rank[order] = np.cumsum(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
        key = rank << 32
        key[:-length] |= rank[length:]
        length *= 2


def common_prefix_breaks(symbols: np.ndarray, order: np.ndarray, least: int) -> np.ndarray:
    """True at every rank whose suffix shares fewer than ``least`` symbols with the one before.

    ``order`` sorts the suffixes by at least ``least`` symbols; symbol 0 separates texts. An interval of ranks holds the
    suffixes that start with one string. Each level extends the strings of the last level by one symbol to the left and
    keeps only intervals that end at a new break, so the whole search visits each break once.
    """
    n = len(symbols)
    transform = symbols[order - 1]
    by_symbol = np.argsort(transform, kind="stable")
    step = np.empty(n, dtype=np.int64)
    step[by_symbol] = np.arange(n)
    same = transform[by_symbol[1:]] == transform[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]] = by_symbol[1:][same]
    previous[by_symbol[1:][same]] = by_symbol[:-1][same]
    breaks = np.zeros(n + 1, dtype=bool)
    breaks[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        rows, size = ragged(low, high - low), high - low
        rows_low, rows_high = np.repeat(low, size), np.repeat(high, size)
        text = transform[rows] > 0
        low = np.sort(step[rows[text & (previous[rows] < rows_low)]])
        high = np.sort(step[rows[text & (following[rows] >= rows_high)]]) + 1
        new = ~breaks[high]
        low, high = low[new], high[new]
        breaks[high] = True
        if not len(low):
            break
    return breaks[:n]


def later_occurrences(segments: list[bytes], place: np.ndarray, least: int) -> list[np.ndarray]:
    """For each segment the starts of its strings of ``least`` bytes that also start at a smaller place.

    ``place`` orders the segments' first bytes; the string at offset i of a segment has place + i.
    """
    lengths = np.array([len(s) + 1 for s in segments])
    joined = np.frombuffer(b"\0" + b"\0".join(segments) + b"\0", dtype=np.uint8)
    start = np.cumsum(lengths) - lengths + 1
    symbols = joined.astype(np.uint16) + 1
    symbols[0] = 0
    symbols[start + lengths - 1] = 0
    order = suffix_order(symbols, least)
    group = np.cumsum(common_prefix_breaks(symbols, order, least)) - 1
    windows = lengths - least
    at = ragged(start, windows)
    where = np.full(len(symbols), np.iinfo(np.int64).max)
    where[at] = np.repeat(place, windows) + at - np.repeat(start, windows)
    ordered = where[order]
    earliest = np.minimum.reduceat(ordered, np.flatnonzero(np.diff(group, prepend=-1)))
    later = np.zeros(len(symbols), dtype=bool)
    later[order] = ordered > earliest[group]
    return [np.flatnonzero(later[a:a + w]) for a, w in zip(start.tolist(), windows.tolist(), strict=True)]


class Texts:
    """Texts in one byte array; ``start[i]:start[i + 1]`` are the bytes of text i."""

    def __init__(self, texts: list[bytes | None]):
        self.chunks = list(chunks(texts, HASHED_BYTES))
        self.data = np.frombuffer(b"".join([t or b"" for t in texts]), dtype=np.uint8)
        self.start = np.concatenate([[0], np.cumsum([len(t or b"") for t in texts], dtype=np.int64)]).astype(np.int64)

    def segments(self, least: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Anchor hash, content hash, first string and number of strings of every segment.

        ``common`` marks hashes of frequent substrings; a string takes one of those only if it has no other. So a text
        around a frequent passage is not anchored in the passage, and no anchor gathers all its surroundings.
        """
        found = [self._segments(self.data[self.start[a]:self.start[b]], self.start[a:b + 1] - self.start[a], least, common) for a, b in self.chunks]
        for (a, _), part in zip(self.chunks, found, strict=True):
            part[2][:] += self.start[a]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else self._segments(self.data, self.start, least, common)

    @staticmethod
    def _segments(data: np.ndarray, start: np.ndarray, least: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
        n = len(data)
        span = least - ANCHOR + 1
        if n < least:
            empty = np.zeros(0, dtype=np.int64)
            return empty.astype(np.uint64), empty.astype(np.uint64), empty, empty
        sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_CODES[data] * powers(BASE, n), dtype=np.uint64)])
        back = powers(BASE_INVERSE, n)
        short = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * back[: n - ANCHOR + 1])
        low = np.uint64((1 << PLACE_BITS) - 1)
        best = (short >> np.uint64(1) & ~low) | (np.arange(len(short), dtype=np.uint64) & low)
        best |= common[short >> np.uint64(64 - COMMON_BITS)].astype(np.uint64) << np.uint64(63)
        width = 1
        while 2 * width <= span:
            best = np.minimum(best[:-width], best[width:])
            width *= 2
        if width < span:
            best = np.minimum(best[: width - span], best[span - width:])
        left = np.repeat(start[1:], np.diff(start))[: len(best)] - np.arange(len(best))
        at = np.flatnonzero(left >= least)
        anchor = at + ((best[at] & low).astype(np.int64) - at) % (1 << PLACE_BITS)
        first = np.flatnonzero((np.diff(at, prepend=-2) != 1) | (np.diff(anchor, prepend=-1) != 0))
        begin, count = at[first], np.diff(np.append(first, len(at)))
        whole = lambda i: (sums[i + least] - sums[i]) * back[i]
        content = mix(mix(whole(begin)) + whole(begin + count - 1) * np.uint64(3) + count.astype(np.uint64))
        return short[anchor[first]], content, begin, count


def frequent_substrings(docs: DataFrame, text: str, least: int, most: int = 50_000) -> np.ndarray:
    """A table of 2**COMMON_BITS marks for the anchors that texts repeat most; any choice of marks gives the same result."""
    nothing = np.zeros(1 << COMMON_BITS, dtype=bool)

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(held), return_counts=True)
        often = times > 1
        return pa.RecordBatch.from_arrays([pa.array((found[often] >> np.uint64(64 - COMMON_BITS)).astype(np.int32)), pa.array(times[often])], names=["mark", "times"])

    def tally(batches):
        held, size = [], 0
        for batch in small_batches(batches, text):
            held.append(Texts(batch.column(text).cast(pa.binary()).to_pylist()).segments(least, nothing)[0])
            size += len(held[-1])
            if size > 3_000_000:
                yield count(held)
                held, size = [], 0
        if held:
            yield count(held)

    counted = docs.select(text).mapInArrow(tally, "mark int, times long").groupBy("mark").agg(F.sum("times").alias("times"))
    marks = [r["mark"] for r in counted.where("times >= 200").orderBy(F.desc("times"), "mark").limit(most).collect()]
    table = nothing.copy()
    table[marks] = True
    return table


def remove_earlier_strings(docs: DataFrame, key: str = "doc_id", text: str = "text", least: int = 100, part_bytes: int = 2_000_000,
                           whole_characters: bool = False) -> DataFrame:
    """Each row with the bytes of its text that no earlier string covers, plus n_bytes and the removed byte spans.

    A byte goes if a string of ``least`` bytes that covers it also starts earlier: in a row with a smaller key, or
    further left in the same text. Strings never cross rows, and all are judged on the input. Rows with equal keys are
    ordered by text, and of equal rows one comes first. Null texts are empty. The new column ``kept`` is binary, since
    a cut may fall inside a character; with ``whole_characters`` it is a string without the remains of cut characters. The
    text stays as it was. Existing columns of the new names are replaced.
    """
    docs = docs.drop("kept", "n_bytes", "removed")
    common = docs.sparkSession.sparkContext.broadcast(np.packbits(frequent_substrings(docs, text, least)))
    parted, n = deal_into_parts(docs, key, text, part_bytes)
    smallest = np.iinfo(np.int64).min

    def read(part: pa.Table) -> tuple[pa.Table, Texts, np.ndarray]:
        rows = in_order(part, key, text)
        keys = np.array([smallest if k is None else k for k in rows[key].to_pylist()], dtype=np.int64)
        return rows, Texts(rows[text].cast(pa.binary()).to_pylist()), keys

    def table(columns: dict[str, object]) -> pa.Table:
        blank = pa.nulls(len(next(iter(columns.values()))), pa.binary())
        return pa.table({c: columns.get(c, blank) for c in names})

    def send(part: pa.Table) -> pa.Table:
        """Segments by anchor. Of equal segments in a part only the first goes out; the later ones are known to be covered."""
        _, texts, keys = read(part)
        anchor, content, begin, count = texts.segments(least, np.unpackbits(common.value).astype(bool))
        owner = np.searchsorted(texts.start, begin, side="right") - 1
        order = np.lexsort((begin, content, anchor))
        again = np.zeros(len(order), dtype=bool)
        again[1:] = (anchor[order][1:] == anchor[order][:-1]) & (content[order][1:] == content[order][:-1])
        first, later = order[~again], order[again]
        this = part[PART][0].as_py()
        bucket, blobs = by_target((anchor[first] % np.uint64(n)).astype(np.int64), [anchor[first], content[first], keys[owner[first]], begin[first].astype(np.int32), count[first].astype(np.int16)])
        out = table(dict(zip(["anchor", "content", "keys", "begin", "count"], blobs, strict=True)) | {"target": bucket.astype(np.int32), "source": np.full(len(bucket), this, dtype=np.int32)})
        _, (b, c) = by_target(np.zeros(len(later), dtype=np.int64), [begin[later].astype(np.int32), count[later].astype(np.int16)])
        known = table({"target": np.full(len(b), this, dtype=np.int32), "source": np.full(len(b), this, dtype=np.int32), "covered_begin": b, "covered_count": c})
        return pa.concat_tables([out.cast(arrow), known.cast(arrow)])

    def merge(bucket: pa.Table) -> pa.Table:
        """Answers: equal segments but the first are covered; first ones with a different segment at the same anchor are wanted."""
        forward = bucket.filter(bucket["covered_begin"].is_valid())
        bucket = bucket.filter(bucket["anchor"].is_valid())
        blobs = bucket["anchor"].to_pylist()
        source = np.repeat(bucket["source"].to_numpy(), [len(b) // 8 for b in blobs])
        anchor, content, keys, begin, count = (unpack(bucket[c].to_pylist(), t) for c, t in (("anchor", np.uint64), ("content", np.uint64), ("keys", np.int64), ("begin", np.int32), ("count", np.int16)))
        order = np.lexsort((begin, keys, content, anchor))
        anchor, content, begin, count, source = (x[order] for x in (anchor, content, begin, count, source))
        new_anchor = np.ones(len(order), dtype=bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        head = new_anchor.copy()
        head[1:] |= content[1:] != content[:-1]
        group = np.cumsum(new_anchor) - 1
        wanted = head & (np.bincount(group, head, minlength=1)[group] > 1)
        out = []
        for rows, columns in ((~head, {"covered_begin": begin, "covered_count": count}), (wanted, {"anchor": anchor, "begin": begin, "count": count})):
            target, packed = by_target(source[rows], [c[rows] for c in columns.values()])
            out.append(table(dict(zip(columns, packed, strict=True)) | {"target": target.astype(np.int32), "source": target.astype(np.int32)}).cast(arrow))
        back = forward.set_column(names.index("target"), "target", forward["source"])
        return pa.concat_tables([*out, back.select(names).cast(arrow)])

    def fetch(part: pa.Table, answers: pa.Table) -> pa.Table:
        """The bytes of the wanted segments, by anchor; what is known to be covered goes along."""
        forward = answers.filter(answers["covered_begin"].is_valid()).select(names).cast(arrow)
        answers = answers.filter(answers["anchor"].is_valid())
        if not part.num_rows or not answers.num_rows:
            return forward
        _, texts, keys = read(part)
        anchor, begin, count = (unpack(answers[c].to_pylist(), t) for c, t in (("anchor", np.uint64), ("begin", np.int32), ("count", np.int16)))
        owner = np.searchsorted(texts.start, begin, side="right") - 1
        keys = keys[owner]
        target = (anchor % np.uint64(n)).astype(np.int64)
        order = np.argsort(target, kind="stable")
        bucket, blobs = by_target(target, [anchor, keys, begin, count])
        length = (count.astype(np.int64) + least - 1)[order]
        data = texts.data[ragged(begin[order].astype(np.int64), length)].tobytes()
        ends = np.concatenate([[0], np.cumsum(length)])[np.searchsorted(target[order], [*bucket, n])].tolist()
        out = table(dict(zip(["anchor", "keys", "begin", "count"], blobs, strict=True)) | {"bytes": [data[a:b] for a, b in zip(ends, ends[1:], strict=False)],
                    "target": bucket.astype(np.int32), "source": np.full(len(bucket), part[PART][0].as_py(), dtype=np.int32)})
        return pa.concat_tables([out.cast(arrow), forward])

    def compare(bucket: pa.Table) -> pa.Table:
        """Strings of the segments that start earlier elsewhere, found on a suffix array for each few megabytes of anchors."""
        forward = bucket.filter(bucket["covered_begin"].is_valid())
        back = forward.set_column(names.index("target"), "target", forward["source"]).select(names).cast(arrow)
        bucket = bucket.filter(bucket["anchor"].is_valid())
        if not bucket.num_rows:
            return back
        blobs = bucket["anchor"].to_pylist()
        source = np.repeat(bucket["source"].to_numpy(), [len(b) // 8 for b in blobs])
        anchor, keys, begin, count = (unpack(bucket[c].to_pylist(), t) for c, t in (("anchor", np.uint64), ("keys", np.int64), ("begin", np.int32), ("count", np.int16)))
        length = count.astype(np.int64) + least - 1
        ends = np.cumsum(length)
        data = b"".join(bucket["bytes"].to_pylist())
        rank = np.unique(keys, return_inverse=True)[1].astype(np.int64)
        order = np.argsort(anchor, kind="stable")
        new = np.flatnonzero(np.concatenate([[True], anchor[order][1:] != anchor[order][:-1]]))
        size = np.add.reduceat(length[order], new)
        block = np.cumsum(size) // (part_bytes // 2)
        cuts = [*new[np.flatnonzero(np.diff(block, prepend=-1))].tolist(), len(order)]
        found_source, found_begin = [], []
        for a, b in zip(cuts, cuts[1:], strict=False):
            some = order[a:b]
            later = later_occurrences([data[ends[i] - length[i]:ends[i]] for i in some], rank[some] << 32 | begin[some], least)
            sizes = [len(x) for x in later]
            found_source.append(np.repeat(source[some], sizes))
            found_begin.append(np.repeat(begin[some], sizes) + np.concatenate(later))
        starts = np.concatenate(found_begin).astype(np.int32)
        target, (b, c) = by_target(np.concatenate(found_source), [starts, np.ones(len(starts), dtype=np.int16)])
        return pa.concat_tables([back, table({"covered_begin": b, "covered_count": c, "target": target.astype(np.int32), "source": target.astype(np.int32)}).cast(arrow)])

    def cut(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return result.empty_table()
        rows, texts, _ = read(part)
        begin, count = unpack(answers["covered_begin"].to_pylist(), np.int32), unpack(answers["covered_count"].to_pylist(), np.int16)
        edge = np.bincount(begin, minlength=len(texts.data) + 1) - np.bincount(begin + count.astype(np.int64) + least - 1, minlength=len(texts.data) + 1)
        removed = np.cumsum(edge)[: len(texts.data)] > 0
        kept = texts.data[~removed].tobytes()
        ends = np.concatenate([[0], np.cumsum(~removed)])[texts.start].tolist()
        pieces = [kept[a:b] for a, b in zip(ends, ends[1:], strict=False)]
        new = {"kept": pa.array([x.decode("utf-8", "ignore") for x in pieces] if whole_characters else pieces, result.field("kept").type),
               "n_bytes": pa.array(np.diff(texts.start)),
               "removed": span_column(*runs(removed, texts.start), texts.start)}
        return pa.table({f.name: new[f.name] if f.name in new else rows[f.name] for f in result})

    sent = T._parse_datatype_string("target int, source int, anchor binary, content binary, keys binary, begin binary, count binary, bytes binary, covered_begin binary, covered_count binary")
    arrow, names = to_arrow_schema(sent), sent.names
    schema = T.StructType([*docs.schema, *T._parse_datatype_string(f"kept {'string' if whole_characters else 'binary'}, n_bytes bigint, removed {SPAN_TYPE}")])
    result = to_arrow_schema(schema)
    step = parted.groupBy(PART).applyInArrow(send, sent).groupBy("target").applyInArrow(merge, sent)
    step = parted.groupBy(PART).cogroup(step.groupBy("target")).applyInArrow(fetch, sent).groupBy("target").applyInArrow(compare, sent)
    return parted.groupBy(PART).cogroup(step.groupBy("target")).applyInArrow(cut, schema)
