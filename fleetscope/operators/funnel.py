"""Row funnel: how many rows each preparation step removes.

Each step compares the row count before and after it. Both counts are
one-row aggregates; they are stacked with a union and summed, so the report
needs no join and every count is a partial aggregation over its stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.operators.airlines import feature_eligible
from fleetscope.operators.clean import conform_columns, drop_blank_keys, tidy_fleet_rows


def _step(order: int, step: str, unit: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """removed = rows(before) - rows(after); remaining = rows(after)."""
    counts = before.agg(F.count("*").alias("n")).select(F.col("n").alias("before"), F.lit(0).cast("long").alias("after"))
    counts = counts.unionByName(
        after.agg(F.count("*").alias("n")).select(F.lit(0).cast("long").alias("before"), F.col("n").alias("after"))
    )
    return counts.agg(
        (F.sum("before") - F.sum("after")).cast("long").alias("removed"), F.sum("after").cast("long").alias("remaining")
    ).select(F.lit(order).alias("_order"), F.lit(step).alias("step"), F.lit(unit).alias("unit"), "removed", "remaining")


def row_funnel(raw: DataFrame, clean: DataFrame, enriched: DataFrame, features: DataFrame,
               scores: DataFrame) -> DataFrame:
    """One row per step, in order: blank_keys, duplicates, no_year, no_geography, small_fleet.

    ``remaining`` is what is left after the step: clean-stage rows for the
    first two, then enriched rows with a year, then the rows airline features
    keep, and for the last step the scored airlines.
    """
    survivors = drop_blank_keys(tidy_fleet_rows(conform_columns(raw)))
    dated = enriched.where(F.col("entry_year").isNotNull())
    kept = feature_eligible(enriched).where(F.col("airline_name").isNotNull())
    steps = [
        _step(1, "blank_keys", "rows", raw, survivors),
        _step(2, "duplicates", "rows", survivors, clean),
        _step(3, "no_year", "rows", enriched, dated),
        _step(4, "no_geography", "rows", dated, kept),
        _step(5, "small_fleet", "airlines", features, scores),
    ]
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.orderBy("_order").drop("_order")
