"""Queries ``(spark, tables_dir) -> DataFrame`` that apply the corpus operators to whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (byte_bpe, decontaminate, divergence, exact_dedup, jaccard_join, language_id, line_dedup, main_text, phrases,
                          toxicity, url_filter, web_archive)
from tickloom.session import fresh_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_dedup.exact_groups(_table(spark, tables_dir, "documents"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 85 percent alike."""
    return jaccard_join.similar_groups(_table(spark, tables_dir, "documents"), width=4, percent=85)


def without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the later copies of line runs of 50 words and more."""
    return line_dedup.remove_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and describe the records as they are read back."""
    folder = fresh_path(spark, "web_archive")
    web_archive.write_archive(_table(spark, tables_dir, "pages"), folder)
    return web_archive.read_archive(spark, folder).select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    tried = language_id.held_out(F.col("doc_id"))
    model = language_id.fit(docs.where(~tried))
    return (language_id.identify(docs.select("doc_id", "text"), model)
            .select("doc_id", tried.alias("held_out"), "lang_pred", F.col("lang_score").alias("score")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document lie inside a benchmark item's windows."""
    found = decontaminate.contamination(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    encoded = byte_bpe.encode(_table(spark, tables_dir, "documents"), decoded=True)
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed, by rule or by the trust in its host."""
    rules = [url_filter.Rule("allow", "com"), url_filter.Rule("block", "example.com", "/en/"),
             url_filter.Rule("allow", "www.example.com", "/en/"), url_filter.Rule("block", "net", "/es/"),
             url_filter.Rule("block", "net", "/fr/")]
    return url_filter.judge(_table(spark, tables_dir, "pages"), rules)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = main_text.extract(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def divergent_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the words of each source are from every other source of its language, and by which terms."""
    return divergence.source_divergence(_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of the held-out fifth."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tried = language_id.held_out(F.col("doc_id"))
    model = toxicity.fit(docs.where(~tried), _table(spark, tables_dir, "labels"))
    return toxicity.score(docs, model).select("doc_id", tried.alias("held_out"), F.col("toxicity").alias("score"),
                                              (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language."""
    return phrases.collocations(_table(spark, tables_dir, "documents"))
