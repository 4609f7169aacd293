"""Tables between the steps of one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame

CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it from there.

    A lost executor then repeats no earlier step, and Spark deletes the step's shuffle files at once instead of whenever
    the driver next collects its garbage, so disks hold one step's shuffles at a time.
    """
    conf = df.sparkSession.conf
    before = conf.get(CLEAN_UP, None)
    conf.set(CLEAN_UP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(CLEAN_UP)
        else:
            conf.set(CLEAN_UP, before)
    return df.sparkSession.read.parquet(path)
