"""Writers and readers for exchanged files: CSV reports, Parquet tables, snapshots and key lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# RFC 4180 quoting with doubled quotes inside quoted fields.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

# Text that pandas-style CSV readers treat as missing.
MISSING_TOKENS = ("", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
                  "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null")


def write_csv_table(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a UTF-8 CSV dataset with a header row; one file when ``single_file``."""
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV dataset with a header and an explicit schema."""
    # Nulls are written as empty unquoted fields and empty strings as "", so a
    # null marker that never occurs keeps the two apart on the way back.
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("nullValue", "\u0000").csv(path)


def read_csv_text(spark: SparkSession, path: str, missing_tokens: Sequence[str] = ()) -> DataFrame:
    """Read CSV files with a header as text columns, named by it; cells that are one of ``missing_tokens`` become null.

    Quoted cells may hold line feeds, so each file is read by one task.
    """
    df = spark.read.options(**CSV_OPTIONS, multiLine="true").csv(path)
    return df.select(*[F.when(~F.col(f"`{c}`").isin(*missing_tokens), F.col(f"`{c}`")).alias(c) for c in df.columns])


def write_parquet_table(df: DataFrame, path: str) -> None:
    """Drop and recreate a Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_key_list(df: DataFrame, column: str, path: str) -> None:
    """Write one key per line in ascending order."""
    df.select(column).orderBy(column).coalesce(1).write.mode("overwrite").text(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbered_folders(spark: SparkSession, folder: str, name: str) -> list[int]:
    """The numbers n of all folders ``<name>=<n>`` in ``folder``, ascending; none if it does not exist."""
    fs, p = _fs(spark, folder)
    names = [st.getPath().getName() for st in fs.listStatus(p)] if fs.exists(p) else []
    return sorted(int(n[len(name) + 1:]) for n in names if n.startswith(f"{name}=") and n[len(name) + 1:].isdigit())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the dataset at ``path`` was written to its end."""
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


def _snapshot_numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and fs.exists(st.getPath().suffix("/_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def latest_snapshot(spark: SparkSession, folder: str) -> str | None:
    """Path of the newest complete snapshot (one with a success marker), if any."""
    nums = _snapshot_numbers(spark, folder)
    return f"{folder.rstrip('/')}/v={nums[-1]}" if nums else None


def next_snapshot_path(spark: SparkSession, folder: str) -> str:
    nums = _snapshot_numbers(spark, folder)
    return f"{folder.rstrip('/')}/v={(nums[-1] + 1) if nums else 1}"
