"""Cleaning of scraped aircraft rows into the clean fleet.

The clean fleet has one row per aircraft: canonical column names, tidy
text, a numeric declared fleet size, no blank keys and no duplicates.
Duplicates are resolved by the lowest ``row_id`` (file order) per key with a
single keyed aggregation: Spark combines each key map-side before the
shuffle, so a key that holds a large share of the rows never lands whole on
one task.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.numeric import whole_number
from fleetscope.functions.text import clean_text

# Canonical column -> header spellings recognised after header normalisation.
HEADER_SYNONYMS: dict[str, list[str]] = {
    "airline_name": ["airline", "airline_name", "operator", "company", "carrier", "airlines"],
    "country": ["country", "nation", "country_name", "state"],
    "aircraft_type": ["aircraft_type", "type", "aircraft", "model", "aircraft_model"],
    "registration": ["registration", "reg", "tail", "tail_number", "immatriculation", "immat"],
    "msn": ["msn", "manufacturer_serial_number", "serial", "serial_number"],
    "total_fleet_size": ["total_fleet_size", "fleet_size", "fleet", "nb_aircraft", "aircraft_count", "count"],
}

TEXT_COLUMNS = ("airline_name", "country", "aircraft_type", "registration", "msn")
REQUIRED_COLUMNS = ("airline_name", "aircraft_type")
CLEAN_COLUMNS = (
    "row_id", "airline_name", "country", "aircraft_type", "registration", "msn", "total_fleet_size", "cleaned_at",
)


class MissingColumnsError(ValueError):
    """Raised when a table lacks columns an operator needs."""

    def __init__(self, missing: Sequence[str], where: str = ""):
        self.missing = list(missing)
        super().__init__(f"missing required columns{(' in ' + where) if where else ''}: {', '.join(self.missing)}")


def require_columns(df: DataFrame, columns: Iterable[str], where: str = "") -> DataFrame:
    """Fail, listing every missing column, unless ``df`` has all ``columns``; no job runs."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(missing, where)
    return df


def header_key(name: str) -> str:
    """A header as it is compared with the known spellings: lower case, with ``_`` for space, dash and slash."""
    return re.sub("[ /-]", "_", name.strip().lower()).replace("__", "_")


def match_headers(columns: Sequence[str], synonyms: Mapping[str, Sequence[str]] = HEADER_SYNONYMS,
                  forced: Mapping[str, str] | None = None) -> dict[str, str]:
    """The source column of each canonical column that has one.

    A forced rename decides its canonical column. Any other gets the leftmost
    free source column that is spelled in one of its known ways.
    """
    found = {target: source for source, target in (forced or {}).items() if source in columns}
    for target in (t for t in synonyms if t not in found):
        fitting = [c for c in columns if c not in found.values() and header_key(c) in {target, *synonyms[target]}]
        found |= {target: c for c in fitting[:1]}
    return found


def conform_columns(raw: DataFrame, synonyms: Mapping[str, Sequence[str]] = HEADER_SYNONYMS,
                    forced: Mapping[str, str] | None = None, order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Rename recognised headers to canonical names and keep only those plus the columns that order the rows.

    Canonical columns the input lacks are added as nulls, except the required
    ones, whose absence fails with the full list.
    """
    by_target = match_headers([c for c in raw.columns if c not in order], synonyms, forced)
    missing = [c for c in (*order, *REQUIRED_COLUMNS) if c not in by_target and c not in set(order) & set(raw.columns)]
    if missing:
        raise MissingColumnsError(missing, "scraped fleet rows")
    cols: list[Column] = [F.col(c).cast("long").alias(c) if c == "row_id" else F.col(c) for c in order]
    for target in synonyms:
        if target in by_target:
            cols.append(F.col(f"`{by_target[target]}`").alias(target))
        else:
            cols.append(F.lit(None).cast("string").alias(target))
    return raw.select(*cols)


def country_spellings(raw: DataFrame) -> DataFrame:
    """The distinct countries of scraped rows as they are after cleaning; reads one column."""
    return conform_columns(raw).select(clean_text("country").alias("country")).distinct()


def tidy_fleet_rows(conformed: DataFrame) -> DataFrame:
    """Clean the text columns and parse the declared fleet size (row by row, no shuffle)."""
    return conformed.select(
        *[c for c in conformed.columns if c not in HEADER_SYNONYMS],
        *[clean_text(c).alias(c) for c in TEXT_COLUMNS],
        whole_number("total_fleet_size").alias("total_fleet_size"),
    )


def drop_blank_keys(df: DataFrame) -> DataFrame:
    """Drop rows without an airline or an aircraft type (blank text is already null)."""
    return df.where(F.col("airline_name").isNotNull() & F.col("aircraft_type").isNotNull())


def dedup_fleet(df: DataFrame, order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Keep one row per aircraft: the first by the columns ``order``, which tell all rows apart.

    Rows with a registration are keyed by (airline, registration); rows
    without one by (airline, aircraft type). Comparisons are exact. ``min`` of
    a struct led by the order columns picks the whole first row, and as a
    declarative aggregate it is combined map-side, so hot keys are reduced
    before the shuffle. Airline and registration are grouping columns, so
    filters on them reach the scan; all other columns of ``df`` are shuffled.
    """
    unregistered_type = F.when(F.col("registration").isNull(), F.col("aircraft_type"))
    others = [c for c in df.columns if c not in (*order, "airline_name", "registration")]
    first = df.groupBy("airline_name", "registration", unregistered_type.alias("_type")).agg(
        F.min(F.struct(*order, *others)).alias("_first"))
    return first.select("airline_name", "registration", "_first.*").select(df.columns)


def stamp_cleaned_at(df: DataFrame, now: _dt.datetime | Column | None = None) -> DataFrame:
    """Add ``cleaned_at``: one UTC time, truncated to the second, equal on all rows."""
    if now is None:
        ts = F.current_timestamp()
    elif isinstance(now, Column):
        ts = now
    else:
        ts = F.lit(now).cast("timestamp")
    return df.withColumn("cleaned_at", F.date_trunc("second", ts))


def clean_fleet(raw: DataFrame, now: _dt.datetime | Column | None = None,
                synonyms: Mapping[str, Sequence[str]] = HEADER_SYNONYMS,
                forced: Mapping[str, str] | None = None, columns: Sequence[str] = CLEAN_COLUMNS,
                order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Scraped rows -> clean fleet: canonical columns, tidy text, no blank keys, no duplicates.

    Of the rows for one aircraft the first by the columns ``order`` stays. Only
    ``columns`` and those that tell aircraft apart are read and shuffled.
    """
    tidy = drop_blank_keys(tidy_fleet_rows(conform_columns(raw, synonyms, forced, order)))
    needed = {*order, "airline_name", "aircraft_type", "registration", *columns}
    return stamp_cleaned_at(dedup_fleet(tidy.select([c for c in tidy.columns if c in needed]), order), now).select(*columns)


# The clean fleet in DuckDB SQL (without cleaned_at), the shared start of the
# SQL queries below. The white-space class matches Java's Unicode \s.
CLEAN_FLEET_SQL_CTE = r"""
collapsed AS (
  SELECT row_id,
    trim(regexp_replace(operator, '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS airline_name,
    trim(regexp_replace(nation, '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS country,
    trim(regexp_replace(aircraft, '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS aircraft_type,
    trim(regexp_replace(tail_number, '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS registration,
    trim(regexp_replace(serial, '[\s\pZ\x{0b}\x{85}]+', ' ', 'g')) AS msn,
    regexp_replace(fleet_size, '^[\s\pZ\x{0b}\x{85}]+|[\s\pZ\x{0b}\x{85}]+$', '', 'g') AS fs
  FROM fleet_rows
),
tidy AS (
  SELECT row_id,
    CASE WHEN airline_name IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE airline_name END AS airline_name,
    CASE WHEN country IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE country END AS country,
    CASE WHEN aircraft_type IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE aircraft_type END AS aircraft_type,
    CASE WHEN registration IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE registration END AS registration,
    CASE WHEN msn IN ('', 'nan', 'NaN', 'None') THEN NULL ELSE msn END AS msn,
    CASE WHEN regexp_full_match(fs, '[+-]?([0-9]+(\.0*)?|\.0+)') THEN
      CASE WHEN regexp_matches(regexp_extract(fs, '^[+-]?[0-9]*'), '[0-9]')
           THEN TRY_CAST(regexp_extract(fs, '^[+-]?[0-9]*') AS INTEGER) ELSE 0 END
    END AS total_fleet_size
  FROM collapsed
),
clean AS (
  SELECT * FROM tidy
  WHERE airline_name IS NOT NULL AND aircraft_type IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY airline_name, registration IS NOT NULL, coalesce(registration, aircraft_type)
    ORDER BY row_id) = 1
)
"""

# Clean fleet rows without the processing time stamp.
CLEAN_FLEET_ROWS_SQL = ("WITH " + CLEAN_FLEET_SQL_CTE +
                        "SELECT row_id, airline_name, country, aircraft_type, registration, msn, total_fleet_size "
                        "FROM clean")
