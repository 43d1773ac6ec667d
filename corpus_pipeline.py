"""From raw documents to token ids: the corpus operators in a row.

Each stage takes a session, the documents that the stage before it kept, and
the folder of the tables, and returns the documents it keeps with the same
columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import decontaminate, language_id, line_dedup, piece_sampling, simhash_dedup
from ratewise.llm.queries import piece_model
from ratewise.llm.storage import stored
from ratewise.sources.tables import table_path

#: A document stays if its language explains at least this share of its n-grams.
LEAST_LANGUAGE_SCORE = 0.5


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are in."""
    filters = language_id.train_filters(docs)
    judged = docs.withColumn("_judged", language_id.language_of(F.col("text"), filters))
    kept = judged.where((F.col("_judged.lang_pred") != language_id.UNKNOWN) & (F.col("_judged.score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that many sources share."""
    cut = line_dedup.without_shared_lines(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.without_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark text."""
    items = spark.read.parquet(table_path(sf_dir, "benchmark"))
    gone = decontaminate.benchmark_overlap(docs, items).where("contaminated").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' sampled token ids, for training."""
    return piece_sampling.encoded(docs, piece_model())


STAGES = [
    ("language ID", known_language),
    ("line dedup", own_lines),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus-pipeline")
    return STAGES[-1][1](spark, docs, sf_dir)
