"""Hard negatives for training embedding models, found with an inverted multi-index.

A hard negative of an anchor and one of its positives is a vector of another label that
scores almost as high as the positive, but not so high that its label is in doubt.

Two codebooks, one for each half of the vectors, divide every shard of the table into
cells. For an anchor, each half of a cell has an upper bound of its share of the inner
product: that of the codeword, plus what the codeword's radius can add. A heap visits the
cells by the sum of both bounds, highest first, and the search of a score window ends as
soon as no cell left can change its result. Results are therefore exact.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetscope.llm.steps import store
from fleetscope.session import fresh_dir

EXACT = 1 << 24  # whole numbers below it are exact in single precision
LARGEST = 4_000_000  # of a component, so that inner products of up to 512 of them are exact in double precision
ANY_SCORE = np.array([[-np.inf, np.inf]])


def codebook(points: np.ndarray, codewords: int, steps: int = 12, seed: int = 1) -> np.ndarray:
    """K-means centres of ``points``; fewer than ``codewords`` if there are fewer different points."""
    different = np.unique(points, axis=0)
    centres = different[np.random.default_rng(seed).permutation(len(different))[:codewords]].astype(np.float64)
    for _ in range(steps):
        code = nearest(points, centres)
        size = np.bincount(code, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, code, points)
        centres[size > 0] = sums[size > 0] / size[size > 0, None]
    return centres


def nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The nearest centre of every point."""
    return np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)


class MultiIndex:
    """The vectors of one shard, ordered by cell and label; a cell is a pair of codewords."""

    def __init__(self, keys: np.ndarray, labels: np.ndarray, vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        half = vectors.shape[1] // 2
        self.halves = (slice(0, half), slice(half, None))
        self.books, self.radii, codes = [], [], []
        for part, book in zip(self.halves, books, strict=True):
            # Only codewords that have vectors in this shard are kept.
            used, code = np.unique(nearest(vectors[:, part], book), return_inverse=True)
            radius = np.zeros(len(used))
            np.maximum.at(radius, code, np.linalg.norm(vectors[:, part] - book[used][code], axis=1))
            self.books.append(book[used])
            self.radii.append(radius)
            codes.append(code)
        self.marks, mark = np.unique(labels, return_inverse=True)
        self.group = (codes[0] * len(self.books[1]) + codes[1]) * len(self.marks) + mark
        order = np.lexsort((keys, self.group))
        self.keys, self.group, vectors = keys[order], self.group[order], vectors[order]
        self.length = np.linalg.norm(vectors, axis=1).max()
        self.vectors = vectors.astype(np.float32) if np.abs(vectors).max() < EXACT else vectors

    def parts(self, label, same: bool) -> list[list[tuple[int, int]]]:
        """For every cell, the ranges of its vectors with this label, or of those with another."""
        cells, n = np.arange(len(self.books[0]) * len(self.books[1]) + 1), len(self.marks)
        start = np.searchsorted(self.group, cells * n).tolist()
        at = int(np.searchsorted(self.marks, label))
        if at == n or self.marks[at] != label:
            return [[]] * len(cells) if same else [[(a, b)] for a, b in zip(start, start[1:], strict=False)]
        low, high = (np.searchsorted(self.group, cells * n + at + i).tolist() for i in (0, 1))
        if same:
            return [[(i, j)] for i, j in zip(low, high, strict=True)]
        return [[(a, i), (j, b)] for a, i, j, b in zip(start, low, high, start[1:], strict=False)]

    def cells(self, query: np.ndarray) -> Iterator[tuple[float, int]]:
        """Every cell after an upper bound of the inner product of ``query`` with its vectors, highest bound first."""
        bounds, codes = [], []
        for part, book, radius in zip(self.halves, self.books, self.radii, strict=True):
            bound = book @ query[part] + np.linalg.norm(query[part]) * radius
            order = np.argsort(-bound)
            bounds.append(bound[order].tolist())
            codes.append(order.tolist())
        (first, second), width = bounds, len(bounds[1])
        heap = [(-(first[0] + second[0]), 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            yield -bound, codes[0][i] * width + codes[1][j]
            if j + 1 < width:
                heapq.heappush(heap, (-(first[i] + second[j + 1]), i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (-(first[i + 1] + second[0]), i + 1, 0))

    def search(self, query: np.ndarray, parts: list[list[tuple[int, int]]], windows: np.ndarray, count: int, but=None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (least, highest) of scores, the places and scores of the first ``count`` vectors in ``parts``.

        Higher scores come first, then smaller keys; the key ``but`` is left out. Results are merged after more and more cells.
        """
        places, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
        least, highest = windows[:, 0], windows[:, 1]
        needed, top = least.min(), highest.max()
        # Single precision is exact while no sum can leave its range of whole numbers.
        vectors = self.vectors if self.length * np.linalg.norm(query) < EXACT else self.vectors.astype(np.float64)
        asked = query.astype(vectors.dtype)
        new, ranges, held, enough = [], [], 0, 256
        for bound, cell in chain(self.cells(query), [(-np.inf, None)]):
            if cell is not None:
                for a, b in parts[cell]:
                    if a < b:
                        new.append(vectors[a:b] @ asked)
                        ranges.append((a, b))
                        held += b - a
                bound += 1e-3  # of rounding; scores are whole numbers
                if held < enough and bound >= needed:
                    continue
            if new:
                score = np.concatenate(new)
                inside = np.flatnonzero((score >= needed) & (score <= top))
                start, end = np.array(ranges).T
                ends = np.cumsum(end - start)
                of = np.searchsorted(ends, inside, side="right")
                places, scores = np.concatenate([places, inside - ends[of] + end[of]]), np.concatenate([scores, score[inside].astype(np.float64)])
                if but is not None:
                    other = self.keys[places] != but
                    places, scores = places[other], scores[other]
                order = np.lexsort((self.keys[places], -scores))
                places, scores = places[order], scores[order]
                keep = np.unique(np.searchsorted(-scores, -highest)[:, None] + np.arange(count))
                places, scores = places[keep[keep < len(scores)]], scores[keep[keep < len(scores)]]
            worst = np.append(scores, np.full(count, -np.inf))[np.searchsorted(-scores, -highest) + count - 1]
            # Certified: no cell left has a vector that could enter a window or displace one in it.
            if np.all((least > bound) | (worst > bound)):
                break
            needed = np.maximum(least, worst).min()
            new, ranges, held, enough = [], [], 0, 2 * enough
        out = []
        for a, low in zip(np.searchsorted(-scores, -highest), least, strict=True):
            inside = scores[a:a + count] >= low
            out.append((places[a:a + count][inside], scores[a:a + count][inside]))
        return out


def mine_hard_negatives(vectors: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: int = 256,
                        positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95, codewords: int = 8,
                        sample_rows: int = 8_192, shard_numbers: int = 1 << 22, batch_rows: int = 8_192) -> DataFrame:
    """One row per hard negative: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Scores are inner products of the components times ``scale``, rounded down. An anchor is a row for which the condition
    ``anchors`` holds; its positives are the ``positives`` highest-scoring other rows of its label. Negatives have another
    label and a score of ``least_percent`` to ``most_percent`` of the positive's. Ties go to the smaller key.

    Rows with a null key, label or vector, and vectors that are empty or hold null or non-finite numbers, take no part. Of
    rows with equal keys the one with the least label and vector counts. Only vectors of one length are compared. Scaled
    components are limited to 4,000,000 either way. Keys are whole numbers. The codebooks are fitted to about ``sample_rows``
    rows of each length; all rows are indexed, in shards of about ``shard_numbers`` components.
    """
    spark = vectors.sparkSession
    folder = fresh_dir(spark, "hard-negatives")
    scaled = F.transform(vector, lambda x: F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), F.floor(scale * x.cast("double")))).cast("int"))
    usable = vectors.where(F.expr(f"size(`{vector}`) > 0 and forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    rows = usable.where(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("key"), F.struct(F.col(label).alias("label"), scaled.alias("vector"), F.coalesce(anchors, F.lit(False)).alias("asks")).alias("row"))
    rows = rows.groupBy("key").agg(F.min("row").alias("row")).select("key", "row.*", F.size("row.vector").alias("length"))
    rows = store(rows, f"{folder}/rows")
    sizes = rows.groupBy("length").agg(F.count("*").alias("total"), F.ceil(F.count("*") * F.col("length") / shard_numbers).cast("int").alias("shards"), F.count_if("asks").alias("anchors"))
    # A table with few shards is asked in more batches, so that all cores have work.
    batches = F.greatest(F.ceil(F.col("anchors") / batch_rows), F.least(F.ceil(F.col("anchors") / 64), F.ceil(2 * spark.sparkContext.defaultParallelism / F.col("shards"))))
    sizes = store(sizes.where("anchors > 0").withColumn("batches", batches.cast("int")).drop("anchors"), f"{folder}/sizes")
    rows = rows.join(sizes, "length")

    def fit(sample: pa.Table) -> pa.Table:
        points = matrix(sample["vector"])
        half = points.shape[1] // 2
        books = pickle.dumps((codebook(points[:, :half], codewords), codebook(points[:, half:], codewords)))
        return pa.table({"length": sample["length"].slice(0, 1), "books": pa.array([books], pa.binary())})

    drawn = rows.where(F.pmod(F.xxhash64("key", F.lit(2)), "total") < sample_rows)
    books = drawn.select("length", "vector").groupBy("length").applyInArrow(fit, "length int, books binary")

    def build(shard: pa.Table, books: pa.Table) -> pa.Table:
        if not shard.num_rows:
            return pa.table({"length": pa.array([], pa.int32()), "shard": pa.array([], pa.int32()), "batches": pa.array([], pa.int32()), "index": pa.array([], pa.binary())})
        index = MultiIndex(np.asarray(shard["key"]), np.asarray(shard["label"]), matrix(shard["vector"]), pickle.loads(books["books"][0].as_py()))
        return shard.select(["length", "shard", "batches"]).slice(0, 1).append_column("index", pa.array([pickle.dumps(index, protocol=5)], pa.binary()))

    shard = F.pmod(F.xxhash64("key"), "shards").cast("int").alias("shard")
    everywhere = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    of_shard = books.join(sizes, "length").select("length", "books", everywhere)
    built = rows.select("length", shard, "batches", "key", "label", "vector").groupBy("length", "shard").cogroup(of_shard.groupBy("length", "shard")).applyInArrow(
        build, "length int, shard int, batches int, index binary")
    built = store(built, f"{folder}/index")
    indexes = built.select("length", "shard", "index", F.explode(F.sequence(F.lit(1), "batches")).alias("batch"))
    asking = rows.where("asks").withColumn("batch", 1 + F.pmod(F.xxhash64("key", F.lit(1)), "batches").cast("int"))

    def ask(asking: DataFrame, search, columns: str) -> DataFrame:
        """Every batch of anchors meets every shard."""
        return asking.select("*", everywhere).groupBy("length", "shard", "batch").cogroup(indexes.groupBy("length", "shard", "batch")).applyInArrow(search, columns)

    def same_label(asking: pa.Table, index: pa.Table) -> pa.Table:
        found, names = [], ["anchor_id", "positive_id", "positive_score"]
        if not asking.num_rows or not index.num_rows:
            return table(found, names)
        index = pickle.loads(index["index"][0].as_py())
        for name, mark, query in zip(asking["key"].to_pylist(), asking["label"].to_pylist(), matrix(asking["vector"]), strict=True):
            places, scores = index.search(query, index.parts(mark, same=True), ANY_SCORE, positives, but=name)[0]
            found += [(name, int(index.keys[p]), int(s)) for p, s in zip(places, scores, strict=True)]
        return table(found, names)

    def other_labels(asking: pa.Table, index: pa.Table) -> pa.Table:
        found, names = [], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        if not asking.num_rows or not index.num_rows:
            return table(found, names)
        index = pickle.loads(index["index"][0].as_py())
        for name, mark, query, near in zip(asking["key"].to_pylist(), asking["label"].to_pylist(), matrix(asking["vector"]), asking["near"].to_pylist(), strict=True):
            score = [p["positive_score"] for p in near]
            windows = np.array([(-(-least_percent * s // 100), most_percent * s // 100) for s in score], dtype=np.float64)
            for p, (places, scores) in zip(near, index.search(query, index.parts(mark, same=False), windows, negatives), strict=True):
                found += [(name, p["positive_id"], p["positive_score"], int(index.keys[i]), int(s)) for i, s in zip(places, scores, strict=True)]
        return table(found, names)

    near = ask(asking, same_label, "anchor_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).where(F.col("place") <= positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("near"))
    near = store(near.withColumnRenamed("anchor_id", "key"), f"{folder}/positives")
    far = ask(asking.join(near, "key"), other_labels, "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id"))
    return far.withColumn("rank", rank).where(F.col("rank") <= negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors of a column, one per row, in double precision."""
    column = column.combine_chunks()
    return np.asarray(column.flatten()).astype(np.float64).reshape(len(column), -1)


def table(rows: list[tuple], names: list[str]) -> pa.Table:
    """A table of whole numbers."""
    return pa.table(dict(zip(names, np.array(rows, dtype=np.int64).reshape(-1, len(names)).T, strict=True)))
