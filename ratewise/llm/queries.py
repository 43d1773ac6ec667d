"""The corpus operators applied to whole tables with production settings.

Each function takes a session and the folder of the tables, and returns one
row for each document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import (
    decontaminate,
    language_id,
    line_dedup,
    page_text,
    piece_sampling,
    quality_classifier,
    quality_rules,
    simhash_dedup,
    suffix_dedup,
    token_files,
    url_filter,
)
from ratewise.session import run_folder
from ratewise.sources.tables import table_path

URL_RULES = [
    ("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/es/", "block"), ("net/fr/", "block"),
]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def piece_model() -> str:
    """The tokenizer model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold for held-out tests, from 0 up."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def sampled_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's sampled piece ids, and whether they decode to its text."""
    return piece_sampling.encoded(_table(spark, tables_dir, "documents"), piece_model())


def page_url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_filter.url_verdicts(_table(spark, tables_dir, "pages"), rules)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text."""
    found = decontaminate.benchmark_overlap(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), "contaminated",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document for quality with a classifier learned from four fifths of the labelled ones."""
    docs, labels = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    learned = labels.where(fold(F.col("doc_id"), 5) > 0).select("doc_id", F.col("quality").alias("label"))
    model = quality_classifier.train(docs.select("doc_id", "text").join(learned, "doc_id"))
    return quality_classifier.quality_scores(docs, model).select(
        "doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without passages of 400 bytes and more that occur elsewhere; the rest as a hash."""
    found = suffix_dedup.without_repeats(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return page_text.main_text(_table(spark, tables_dir, "pages"))


def documents_without_shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    found = line_dedup.without_shared_lines(_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "n_lines", "n_removed")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule measurements, and whether it passes the policy for running text."""
    ledger = quality_rules.rule_ledger(_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        quality_rules.fails(quality_rules.BASE).alias("base_failed"), (~quality_rules.fails(quality_rules.PROSE)).alias("kept"), "failures",
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = _table(spark, tables_dir, "documents")
    filters = language_id.train_filters(docs.where(~fold(F.col("doc_id"), 4).isin(-1, 2)))
    predicted = docs.select("doc_id", (fold(F.col("doc_id"), 4) == 2).alias("held_out"), language_id.language_of(F.col("text"), filters).alias("p"))
    return predicted.select("doc_id", "held_out", "p.lang_pred", "p.score")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return simhash_dedup.near_duplicates(_table(spark, tables_dir, "documents"))


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and checksum in binary token files, read back from them."""
    folder = run_folder(spark, "token-ids")
    token_files.write_token_files(_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    read = token_files.read_token_files(spark, folder)
    found = read.select("doc_id", "place", "first", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
    starts = token_files.file_starts(spark, folder)
    return found.join(starts, "place").select("doc_id", (F.col("start") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
