"""Jobs over the corpus tables of a data folder: each applies one operator to the whole table."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .benchmark_overlap import benchmark_matches
from .class_ngrams import score_documents
from .curve_shards import shard_by_curve
from .packing import pack_documents
from .personal_data import BASE_KINDS, find_personal_data, fit_span_model
from .quality_votes import base_failed, quality_verdicts
from .repeated_bytes import remove_repeated_bytes
from .simhash_dedup import near_duplicate_groups
from .source_divergence import source_divergence
from .training_order import write_training_order
from .vector_codes import compress_vectors
from .warc_bundles import archive_pages


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document, whether it fails the hard limits, and whether the quality rules keep it."""
    judged = quality_verdicts(_table(spark, data_dir, "documents"))
    counts = [f"features.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("doc_id", *counts, base_failed(F.col("features")).alias("base_failed"), "kept", "quality")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document goes in training sequences of 2048 token ids."""
    packed = pack_documents(_table(spark, data_dir, "documents"), tokenizer_path(), with_ids=False)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that repeat a benchmark item, with the place of the repeated stretch."""
    matches = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return matches.drop("row_key")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and credentials in every document."""
    docs = _table(spark, data_dir, "documents")
    found = find_personal_data(docs, fit_span_model(docs))
    counts = [F.regexp_count("base", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2("base", 256).alias("base_sha256"), "spans")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def training_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each sequence of token ids lies in the shard files of a shuffled training run."""
    return write_training_order(_table(spark, data_dir, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of equal row counts along a curve through language, source, length and id."""
    placed = shard_by_curve(_table(spark, data_dir, "documents"), ["lang", "source", "n_chars", "doc_id"], shards=8)
    size = F.coalesce(F.octet_length("row.text"), F.lit(0)) + 1
    columns = ["shard", "slot", F.lit(None).cast("int").alias("grown_shard"), F.col("index").alias("curve_index")]
    return placed.select("row.doc_id", size.cast("long").alias("size"), F.col("crc").alias("text_crc32"), F.lit("rows").alias("law"), *columns)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive record of every web page, as read back from the archives."""
    return archive_pages(_table(spark, data_dir, "pages"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under unigrams and under the class-based model."""
    return score_documents(_table(spark, data_dir, "documents"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, with its error and the summed error of its label."""
    coded, books = compress_vectors(_table(spark, data_dir, "embeddings"))
    by_label = coded.groupBy(F.col("row.label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    digest = sha256(",".join(str(int(x)) for x in books.ravel()).encode()).hexdigest()
    summed = coded.join(by_label, F.col("row.label").eqNullSafe(F.col("of_label")))
    return summed.select("row.vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats strings of 200 bytes, and a digest of what is left."""
    left = remove_repeated_bytes(_table(spark, data_dir, "documents"), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each source's word frequencies differ from its language and from the language's other sources."""
    return source_divergence(_table(spark, data_dir, "documents"))
