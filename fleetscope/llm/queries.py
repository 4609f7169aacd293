"""Each corpus operator applied to a whole table; every function takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm import bpe, langid, personal_data, quality, url_filter, warc
from fleetscope.llm.decontaminate import find_items
from fleetscope.llm.jaccard_join import similar_texts
from fleetscope.llm.suffix_dedup import remove_earlier_strings
from fleetscope.llm.window_dedup import remove_repeated_windows
from fleetscope.session import fresh_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
GOOD_SCORE = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the documents, fixed by their id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _span_length() -> Column:
    return F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every benchmark item that stands in a document, with the share of the item found there."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = find_items(docs, _table(spark, tables, "benchmark")).select("doc_id", F.explode("found_items").alias("f"))
    return found.select("doc_id", F.col("f.item").alias("item_id"), "f.containment")


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group of every document at a shingle similarity of 0.75 or more."""
    return similar_texts(_table(spark, tables, "documents"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Encode and decode every document: token count, and SHA-256 of the ids and of the decoded text."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    texts = bpe.decode(bpe.encode(docs, vocabulary_path()), vocabulary_path())
    return texts.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def unseen_bytes(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once all 100-byte strings shown earlier are removed."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return remove_earlier_strings(docs).select(
        "doc_id", "n_bytes", _span_length().alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def unrepeated_words(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document once all 35-word passages that occur more than once are removed."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return remove_repeated_windows(docs).select(
        "doc_id", "n_words", _span_length().alias("n_removed"), F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Judge every page's address by the standing rules, and its aliases where no rule fits."""
    pages = _table(spark, tables, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, url_filter.page_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "via_alias")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document, from a model that never saw the held-out fifth."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    model = quality.fit(docs.where(~_held_out()), _table(spark, tables, "labels"))
    scored = quality.score(docs, model)
    return scored.select("doc_id", _held_out().alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, from dictionaries that hold no text of the held-out fifth."""
    docs = _table(spark, tables, "documents")
    dictionaries = langid.fit_dictionaries(docs.where(~_held_out()))
    found = langid.predict(docs.select("doc_id", "text"), dictionaries)
    return found.select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "accepted")


def page_archive_records(spark: SparkSession, tables: str) -> DataFrame:
    """Archive every page, read the archives back and list their records."""
    folder = fresh_dir(spark, "warc")
    warc.archive_pages(_table(spark, tables, "pages"), folder)
    key = lambda c: F.regexp_extract(c, r"^urn:page:(-?\d+)$", 1).try_cast("long")
    return warc.read_archives(spark, folder).select(
        key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", key("refers_to").alias("refers_to"), "digest_ok")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and digest of the well-formed finds, and all spans with those of the model."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit(docs))
    formed = F.filter("personal_data", lambda s: s["by_pattern"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(formed, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(listed(formed).cast("binary"), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))
