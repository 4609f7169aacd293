"""Airline names that may denote one airline, for review before their fleets are merged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetscope.functions.text import fold_key


def airline_name_aliases(clean: DataFrame) -> DataFrame:
    """Pairs of names of which one begins with all words of the other, or that have the same words.

    Words are runs of letters and digits; letter case and accents do not matter. The shorter name needs two words, unless
    the words are the same. Columns: name (the shorter, or the smaller of equal ones), longer_name, same_words, and the
    aircraft rows with exactly each name. Names meet by equal words only, so no name is compared with all others.
    """
    counts = clean.where(F.col("airline_name").isNotNull()).groupBy("airline_name").agg(F.count("*").alias("rows"))
    words = F.regexp_extract_all(fold_key("airline_name"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    names = counts.withColumn("words", words).where(F.size("words") > 0)
    whole = names.select(F.col("airline_name").alias("name"), F.col("rows").alias("name_rows"), F.array_join("words", " ").alias("start"))
    lengths = F.when(F.size("words") > 2, F.sequence(F.lit(2), F.size("words"))).otherwise(F.array(F.size("words")))
    starts = names.select(F.col("airline_name").alias("longer_name"), F.col("rows").alias("longer_name_rows"), "words", F.explode(lengths).alias("n")).select(
        "longer_name", "longer_name_rows", F.array_join(F.slice("words", F.lit(1), F.col("n")), " ").alias("start"), (F.col("n") == F.size("words")).alias("same_words"))
    pairs = whole.join(starts, "start").where(~F.col("same_words") | (F.col("name") < F.col("longer_name")))
    return pairs.select("name", "longer_name", "same_words", "name_rows", "longer_name_rows")
