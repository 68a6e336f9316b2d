"""The training-data jobs over a data folder, with their production settings.

Each takes (spark, data_dir) and covers the whole table. Vocabulary files come
from the folder that ``TOKENIZER_DIR`` names, unless one is given.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curato.llm import bpe, licenses, near_dedup, packing, quality, rank_bpe, secrets, vectors, warc
from curato.llm.int_vectors import usable_vectors
from curato.llm.vector_codes import VectorCodes
from curato.sources.raw import read_table
from curato.sources.storage import materialize, output_dir

BYTE_VOCABULARY, WORD_VOCABULARY = "byte_bpe_50k.json", "word_bpe_49k.json"
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def vocabulary(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"), words_each=3, percent=85)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives say of each."""
    folder = output_dir(spark, "archives")
    index = materialize(warc.write_archives(read_table(spark, data_dir, "pages"), folder), "archive-index")
    return warc.read_records(index, folder, with_payload=False).drop("payload")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_documents(read_table(spark, data_dir, "documents"))


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, a digest of the pattern matches, and all spans."""
    docs = read_table(spark, data_dir, "documents")
    found = secrets.scan_secrets(docs, secrets.fit_ratios(secrets.labelled_samples(docs))).select("doc_id", "secrets")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter("secrets", _is_kind(kind))).cast("long").alias(f"n_{kind}") for kind in secrets.PATTERNS]
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def _is_kind(kind: str):
    return lambda s: s["kind"] == kind


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of the token ids and of the text decoded from them."""
    encoded = bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary(BYTE_VOCABULARY))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_multilingual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of the multilingual vocabulary, and digests of the ids and of the bytes decoded from them."""
    encoded = rank_bpe.encode_documents(read_table(spark, data_dir, "documents"), vocabulary(MULTILINGUAL_RANKS))
    return encoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licences(docs, licenses.fit_classifier(docs))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.95 or more."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), 0.95)


def compress_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of 16 bytes for all embeddings, their errors, also summed by label, and a digest of the codebooks."""
    rows = materialize(usable_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", F.col("label")), "usable-vectors")
    codes = VectorCodes.fit(rows)
    coded = materialize(codes.encode(rows), "codes")
    by_label = materialize(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codes.codebooks.ravel().tolist())).encode()).hexdigest()
    joined = coded.join(by_label, coded["label"].eqNullSafe(by_label["label"]))
    return joined.select(F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of sequences of at most 4096 tokens."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), vocabulary(WORD_VOCABULARY), end_token=2)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
