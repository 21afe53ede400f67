"""The text operators applied to the stored tables: fn(spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.llm.bpe import round_trip_digests
from authlytics.llm.language import fit_languages, identify
from authlytics.llm.language_model import fit_language_model, score_texts
from authlytics.llm.near_duplicates import near_duplicate_groups
from authlytics.llm.packing import pack
from authlytics.llm.passages import remove_repeats
from authlytics.llm.quality import fit_quality, verdict, with_statistics
from authlytics.llm.search import top_matches
from authlytics.llm.toxicity import fit_severity, severity
from authlytics.llm.warc import read_archives, write_archives


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """The fold of a key, for holding documents out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def toxic_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected toxicity grade of every document, learned from the labelled ones."""
    docs = table(spark, data_dir, "documents")
    return severity(docs, fit_severity(docs, table(spark, data_dir, "labels")))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens packed into training sequences of 2048, with a checksum of each piece."""
    pieces = pack(table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    return round_trip_digests(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of those with a known language."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    found = identify(docs.select("doc_id", "text"), fit_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document, and whether base limits and the learned rules keep it."""
    docs = table(spark, data_dir, "documents")
    rules = fit_quality(docs, table(spark, data_dir, "labels"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return with_statistics(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document; the first of each group is kept."""
    groups = near_duplicate_groups(table(spark, data_dir, "documents"), percent=85)
    return groups.select("doc_id", "n_shingles", F.col("component").alias("component_id"), (F.col("doc_id") == F.col("component")).alias("kept"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives and read them back: payload size, digest and revisits."""
    found = read_archives(write_archives(table(spark, data_dir, "pages")))
    number = lambda name: F.col(name).cast("bigint")
    return found.select(number("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to").alias("refers_to"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 50 bytes that an earlier one has."""
    found = remove_repeats(table(spark, data_dir, "documents"), length=50)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("starts").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a word-pair model of six sevenths of them, beside a unigram base."""
    docs = table(spark, data_dir, "documents")
    held_out = fold("doc_id", 7) == 2
    model = fit_language_model(docs.where(~held_out), order=2)
    found = score_texts(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth one."""
    rows = table(spark, data_dir, "embeddings")
    return top_matches(rows, rows.where("vec_id % 100 = 0"), k=10, scale=1024)
