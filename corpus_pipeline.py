"""Prepare a corpus for training: quality rules, near-duplicates, secrets, packing.

Each stage takes (spark, docs, data_dir) and returns a DataFrame. Between stages
the rows are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import near_dedup, packing, quality, secrets
from curato.llm.jobs import WORD_VOCABULARY, vocabulary
from curato.sources.raw import read_table
from curato.sources.storage import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares 80 per cent of its five-word shingles."""
    return near_dedup.drop_copies(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, secrets in their texts replaced by a mark."""
    ratios = secrets.fit_ratios(secrets.labelled_samples(docs))
    spans = "_spans"  # a column of its own, so that texts are scanned once
    found = docs.withColumn(spans, secrets.secret_spans(F.col("text"), ratios))
    found = found.withColumn("text", F.when(F.col("text").isNotNull(), secrets.redact(F.col("text"), F.col(spans))))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids."""
    return packing.pack_documents(docs, vocabulary(WORD_VOCABULARY), end_token=2)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
