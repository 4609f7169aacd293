"""Exact similarity join of texts by the Jaccard distance of their word shingles.

The distance is a metric, so texts are compared within regions around pivots. A
text joins the regions of the pivots with which it shares a rare shingle; its
distance to the pivot either links it there or places it in the region. Two texts
of a region can only be close if their distances to the pivot differ by no more
than the limit, and need no comparison if both are linked to the pivot.

In a large corpus nearly all texts lie at distance 1 from each other and from any
pivot, where the triangle inequality separates nothing. Regions are therefore
formed only among texts that can have a partner at all: a text of which more
than a quarter of the shingles occur nowhere else has none at a similarity of 0.75.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fleetscope.llm.graph import connected_components, merge_links
from fleetscope.llm.parts import PART, address, by_target, deal_into_parts, in_order, marked, marks, pack, unpack
from fleetscope.llm.steps import store
from fleetscope.llm.words import LOWER_CODES, Words
from fleetscope.session import fresh_dir

COUNTED_SHARE = 0.4
BLOCK = 100
SALTS = 256


def prefix_size(n, percent: int):
    """How many shingles of a set of n can be missing from a similar set, plus one."""
    return n - (n * percent + 99) // 100 + 1


def _split_address(hashes: np.ndarray, n: int, *columns: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Buckets of the hashes, and what to send there: their names and the given columns."""
    bucket, names = address(hashes, n)
    return bucket, [names, *columns]


def candidate_sets(docs: DataFrame, key: str, text: str, shingle_words: int, percent: int) -> DataFrame:
    """One row per text: key, n_shingles, and the sorted shingles if the text can have a partner, else null.

    Of every text, the shingles in a fixed share of the hash range are counted over the whole corpus. If enough of them
    occur nowhere else, no other text can be similar.
    """
    parted, n = deal_into_parts(docs.select(F.col(key).alias("key"), F.col(text).alias("text")), "key", "text")
    limit = np.uint64(int(COUNTED_SHARE * 2**64))

    def read(part: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray]:
        part = in_order(part, "key", "text")
        hashes, first = Words(part["text"].cast(pa.binary()).to_pylist(), LOWER_CODES).shingle_sets(shingle_words)
        return part, hashes, first, np.flatnonzero(hashes < limit)

    def send(part: pa.Table) -> pa.Table:
        _, hashes, _, at = read(part)
        bucket, (names,) = by_target(*_split_address(np.unique(hashes[at]), n))
        return pa.table({"bucket": bucket, "source": np.full(len(bucket), part[PART][0].as_py(), dtype=np.int32), "names": pa.array(names, pa.binary())})

    def count(bucket: pa.Table) -> pa.Table:
        blobs = bucket["names"].to_pylist()
        _, which, parts = np.unique(unpack(blobs, np.uint32), return_inverse=True, return_counts=True)
        return pa.table({PART: bucket["source"], "bucket": bucket["bucket"], "marks": pa.array(marks(parts[which] > 1, [len(b) // 4 for b in blobs]), pa.binary())})

    def choose(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return to_arrow_schema(schema).empty_table()
        part, hashes, first, at = read(part)
        found, which, times = np.unique(hashes[at], return_inverse=True, return_counts=True)
        times[marked(address(found, n)[0], answers)] += 1
        alone = np.zeros(len(hashes) + 1, dtype=np.int64)
        alone[at + 1] = times[which] == 1
        unique = np.diff(np.cumsum(alone)[first])
        size = np.diff(first)
        open_ = (size > 0) & (unique < prefix_size(size, percent))
        keep = np.repeat(open_, size)
        offsets = np.concatenate([[0], np.cumsum(size * open_)]).astype(np.int32)
        sets = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes[keep].view(np.int64)), mask=pa.array(~open_))
        return pa.table({"key": part["key"], "n_shingles": size, "shingles": sets})

    schema = T.StructType([parted.schema["key"], T.StructField("n_shingles", T.LongType()), T.StructField("shingles", T.ArrayType(T.LongType()))])
    sent = parted.groupBy(PART).applyInArrow(send, "bucket int, source int, names binary")
    answers = sent.groupBy("bucket").applyInArrow(count, f"{PART} int, bucket int, marks binary")
    return parted.groupBy(PART).cogroup(answers.groupBy(PART)).applyInArrow(choose, schema)


def overlap(a: list[np.ndarray], b: list[np.ndarray], columns: int = 16_384) -> np.ndarray:
    """Size of the intersection of every set in ``a`` with every set in ``b``."""
    flat, which = np.unique(np.concatenate([*a, *b]), return_inverse=True)
    row = np.repeat(np.arange(len(a) + len(b)), [len(x) for x in [*a, *b]])
    order = np.argsort(which, kind="stable")
    row, which = row[order], which[order]
    out = np.zeros((len(a), len(b)), dtype=np.float32)
    for low in range(0, len(flat), columns):
        i, j = np.searchsorted(which, [low, low + columns])
        there = np.zeros((len(a) + len(b), columns), dtype=np.float32)
        there[row[i:j], which[i:j] - low] = 1
        out += there[: len(a)] @ there[len(a):].T
    return out.astype(np.int64)


def region_members(sets: DataFrame, percent: int, part_shingles: int = 500_000) -> DataFrame:
    """Rows (pivot, key): the regions of every text, each named by the smallest key that has the shingle they share.

    Each part of the table sends its distinct shingles, packed, to be counted, and gets back the number of texts and the
    smallest key of those that others have too. It then ranks them by rarity and keeps the few that the join needs.
    """
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n = max(-(-total // part_shingles), 2 * int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parted = sets.select("key", "shingles", F.pmod(F.xxhash64("key"), F.lit(n)).cast("int").alias(PART))

    def read(part: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Keys and set sizes, and for all shingles of the part their text and value."""
        lists = part["shingles"].combine_chunks()
        size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        return np.asarray(part["key"]), size, np.repeat(np.arange(len(size)), size), np.asarray(lists.flatten()).view(np.uint64)

    def send(part: pa.Table) -> pa.Table:
        keys, _, owner, hashes = read(part)
        order = np.lexsort((keys[owner], hashes))
        found, first, count = np.unique(hashes[order], return_index=True, return_counts=True)
        bucket, blobs = by_target(*_split_address(found, n, count.astype(np.int32), keys[owner[order[first]]].astype(np.int64)))
        return pa.table({"bucket": bucket, "source": np.full(len(bucket), part[PART][0].as_py(), dtype=np.int32),
                         **{name: pa.array(b, pa.binary()) for name, b in zip(("names", "texts", "least"), blobs, strict=True)}})

    def count(bucket: pa.Table) -> pa.Table:
        blobs = bucket["names"].to_pylist()
        found, which = np.unique(unpack(blobs, np.uint32), return_inverse=True)
        total = np.bincount(which, unpack(bucket["texts"].to_pylist(), np.int32), len(found)).astype(np.int32)
        pivot = np.full(len(found), np.iinfo(np.int64).max)
        np.minimum.at(pivot, which, unpack(bucket["least"].to_pylist(), np.int64))
        sent = [len(b) // 4 for b in blobs]
        again = [w[total[w] > 1] for w in np.split(which, np.cumsum(sent)[:-1])]
        return pa.table({PART: bucket["source"], "bucket": bucket["bucket"], "marks": pa.array(marks(total[which] > 1, sent), pa.binary()),
                         "texts": pa.array([pack(total[w]) for w in again], pa.binary()), "pivots": pa.array([pack(pivot[w]) for w in again], pa.binary())})

    def choose(part: pa.Table, answers: pa.Table) -> pa.Table:
        if not part.num_rows:
            return pa.table({"pivot": pa.array([], pa.int64()), "key": pa.array([], pa.int64())})
        keys, size, owner, hashes = read(part)
        found, which = np.unique(hashes, return_inverse=True)
        texts, pivots = np.ones(len(found), dtype=np.int32), np.zeros(len(found), dtype=np.int64)
        places = marked(address(found, n)[0], answers)
        texts[places], pivots[places] = unpack(answers["texts"].to_pylist(), np.int32), unpack(answers["pivots"].to_pylist(), np.int64)
        again = texts[which] > 1
        owner, which = owner[again], which[again]
        repeated = np.bincount(owner, minlength=len(size))
        order = np.lexsort((which, texts[which], owner))
        owner, which = owner[order], which[order]
        rank = np.arange(len(owner)) - (np.cumsum(repeated) - repeated)[owner]
        # Shingles that no other text has come first in the order of rarity.
        keep = rank < (prefix_size(size, percent) - (size - repeated))[owner]
        pairs = np.unique(np.stack([pivots[which[keep]], keys[owner[keep]].astype(np.int64)]), axis=1)
        pairs = pairs[:, pairs[0] != pairs[1]]
        return pa.table({"pivot": pairs[0], "key": pairs[1]})

    sent = parted.groupBy(PART).applyInArrow(send, "bucket int, source int, names binary, texts binary, least binary")
    answers = sent.groupBy("bucket").applyInArrow(count, f"{PART} int, bucket int, marks binary, texts binary, pivots binary")
    return parted.groupBy(PART).cogroup(answers.groupBy(PART)).applyInArrow(choose, "pivot long, key long").distinct()


def similar_texts(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 5, percent: int = 75) -> DataFrame:
    """One row per text: the key, n_shingles and component_id, the smallest key among the texts linked to it.

    Two texts are linked if 100 * intersection >= ``percent`` * union of their distinct shingles, A-Z in lower case. A
    text with fewer words than a shingle is one shingle; one without words links with nothing. Keys are whole numbers;
    rows with equal keys count as one node, and null keys are in no component (component_id null).
    """
    folder = fresh_dir(docs.sparkSession, "similar-texts")
    texts = store(candidate_sets(docs, key, text, shingle_words, percent), f"{folder}/sets")
    similar = lambda both, m, n: 100 * both >= percent * (m + n - both)

    # Equal sets: one text stands for all. A large group of copies is dealt by salt, so that no task holds all of it.
    named = texts.where("shingles is not null and key is not null").withColumns({"name": F.xxhash64("shingles"), "salt": F.pmod(F.xxhash64("key"), F.lit(SALTS))})
    salted = named.groupBy("name", "n_shingles", "salt").agg(F.min("key").alias("least"))
    first = salted.groupBy("name", "n_shingles").agg(F.min("least").alias("first"))
    copies = store(named.select("key", "name", "n_shingles", "salt").join(
        salted.join(first, ["name", "n_shingles"]), ["name", "n_shingles", "salt"]).where("key != first").select("key", "name", "n_shingles", "first"), f"{folder}/copies")
    sets = named.join(copies.select("key", "name", "n_shingles").distinct(), ["key", "name", "n_shingles"], "left_anti").select("key", "n_shingles", "shingles")

    # The rarest shingles of a text decide which regions it joins; similar texts share at least one of them.
    members = region_members(sets, percent)
    members = store(members, f"{folder}/members")

    pivots = sets.select(F.col("key").alias("pivot"), F.col("n_shingles").alias("m"), F.col("shingles").alias("of_pivot"))
    both = F.size(F.array_intersect("shingles", "of_pivot"))
    placed = members.join(sets, "key").join(pivots, "pivot").withColumn("both", both).select(
        "pivot", "key", similar(F.col("both"), F.col("n_shingles"), F.col("m")).alias("linked"), (1 - F.col("both") / (F.col("n_shingles") + F.col("m") - F.col("both"))).alias("distance"))
    placed = store(placed, f"{folder}/placed")
    within = store(region_links(placed, sets, percent), f"{folder}/links")

    links = copies.select(F.col("key").alias("a"), F.col("first").alias("b")).unionByName(placed.where("linked").select(F.col("key").alias("a"), F.col("pivot").alias("b"))).unionByName(within)
    groups = connected_components(links)
    return texts.join(groups, F.col("key") == F.col("node"), "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component", "key").alias("component_id"))


def region_links(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) in each region between texts of which one at least is not linked to the pivot.

    A region is compared in blocks of at most about BLOCK texts on either side, so a large one spreads over many tasks.
    Of the links in a block only a spanning forest is returned.
    """
    sizes = placed.groupBy("pivot").agg(F.count("*").alias("n"), F.count_if(~F.col("linked")).alias("open")).where("open > 0 and n > 1")
    there = placed.join(sizes, "pivot")
    blocks = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n: F.pmod(F.xxhash64("key"), blocks(n)).cast("int")
    # Every open text meets all texts of its region: it goes to its row of blocks, and each text to its column.
    rows = there.where("not linked").select("*", own("open").alias("row"), F.explode(F.sequence(F.lit(0), blocks("n") - 1)).alias("column"), F.lit(True).alias("left"))
    columns = there.select("*", F.explode(F.sequence(F.lit(0), blocks("open") - 1)).alias("row"), own("n").alias("column"), F.lit(False).alias("left"))
    dealt = rows.unionByName(columns).select("pivot", "row", "column", "left", "key", "linked", "distance").join(sets, "key")

    none = pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})

    def compare(block: pa.Table) -> pa.Table:
        left, linked = np.asarray(block["left"]), np.asarray(block["linked"])
        keys, distance, size = (np.asarray(block[c]) for c in ("key", "distance", "n_shingles"))
        of = [np.asarray(x.values) for x in block["shingles"]]
        a, b = np.flatnonzero(left), np.flatnonzero(~left)
        if not len(a) or not len(b):
            return none
        # The triangle inequality leaves out pairs whose distances to the pivot differ too much.
        near = np.abs(distance[a][:, None] - distance[b][None]) <= 1 - percent / 100 + 1e-9
        near &= (keys[a][:, None] < keys[b][None]) | linked[b][None] & (keys[a][:, None] != keys[b][None])
        a, b, near = a[near.any(1)], b[near.any(0)], near[near.any(1)][:, near.any(0)]
        if not len(a):
            return none
        both = overlap([of[i] for i in a], [of[i] for i in b])
        i, j = np.nonzero(near & (100 * both >= percent * (size[a][:, None] + size[b][None] - both)))
        return pa.table(dict(zip("ab", merge_links(keys[a[i]], keys[b[j]]), strict=True)))

    return dealt.groupBy("pivot", "row", "column").applyInArrow(compare, "a long, b long")
