"""Ranking and top-k helpers.

Ranks are computed over a report's rows, which are already aggregated
(one row per region, type, airline or category), so a single ordered window
over the report is bounded by the number of groups, not by the fleet.
Top-k uses ``orderBy().limit()``, which Spark plans as a partial top-k on
every partition followed by one small merge.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, order: Sequence[Column], partition: Sequence[str | Column] = (),
              name: str = "rank") -> DataFrame:
    """Add a 1-based position by ``order`` (a total order: callers add key tie-breaks).

    Meant for reports whose rows are bounded by a small label set (regions,
    categories, makers, countries): without ``partition`` the window runs in
    one task. Use ``global_rank`` for rows that grow with the data.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_k(df: DataFrame, order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` with their position; all rows when fewer."""
    head = df.orderBy(*order).limit(n)
    return with_rank(head, order, name=name)


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based position by ``order`` without moving every row to one task.

    Rows are range-partitioned on the sort key and sorted within each
    partition; a row's position is the number of rows in earlier partitions
    (one small count per partition) plus its index inside its own partition.
    ``order`` must be a total order so the positions are deterministic.
    """
    from fleetscope.session import fresh_dir

    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range partitioning samples its input first; keep the input cached so the
    # sampling pass does not recompute the plan that produced it.
    staged = df.persist()
    ranged = (
        staged.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    # Written once so the partition ids and positions are fixed for both passes.
    path = fresh_dir(spark, "ranked")
    ranged.write.parquet(path)
    staged.unpersist()
    ranged = spark.read.parquet(path)
    sizes = sorted((r["_part"], r["count"]) for r in ranged.groupBy("_part").count().collect())
    offsets, running = [], 0
    for part, count in sizes:
        offsets.extend([F.lit(part), F.lit(running)])
        running += count
    offset = F.element_at(F.create_map(*offsets), F.col("_part")) if offsets else F.lit(0)
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return ranged.withColumn(name, (offset + local + 1).cast("int")).drop("_part", "_mono")
