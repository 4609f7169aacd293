"""Raw documents to training tokens, in five stages.

Each stage takes (spark, docs, tables_dir), where ``docs`` is what the stage before
kept, and returns the documents it keeps; the last one returns their tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, quality
from fleetscope.llm.decontaminate import find_items
from fleetscope.llm.jaccard_join import similar_texts
from fleetscope.llm.queries import GOOD_SCORE, vocabulary_path
from fleetscope.llm.steps import store
from fleetscope.llm.suffix_dedup import remove_earlier_strings
from fleetscope.session import fresh_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    model = quality.fit(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return quality.score(docs, model, out="_score").where(F.col("_score") >= GOOD_SCORE).drop("_score")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id; documents without an id stay."""
    others = similar_texts(docs).where("component_id != doc_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, without the passages of 100 bytes or more that an earlier one has shown."""
    kept = remove_earlier_strings(docs, whole_characters=True)
    length = F.length("kept").cast(docs.schema["n_chars"].dataType)
    return kept.withColumns({"text": F.when(F.col("text").isNotNull(), F.col("kept")), "n_chars": F.when(F.col("text").isNotNull(), length)}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    found = find_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"), out="_items")
    return found.where(F.size("_items") == 0).drop("_items")


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    path = vocabulary_path()
    both = bpe.decode(bpe.encode(docs.select("doc_id", "lang", "source", "text", F.col("text").alias("_whole")), path), path)
    return both.select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
                       (F.col("decoded") == F.coalesce("_whole", F.lit(""))).alias("decodes"))


STAGES = [
    ("quality", keep_good),
    ("similar documents", keep_one_of_similar),
    ("repeated text", remove_repeated_text),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for n, (_, stage) in enumerate(STAGES):
        docs = store(stage(spark, docs, tables), f"{folder}/{n}")
    return docs
