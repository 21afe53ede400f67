"""Prepare a document collection for training: filter, deduplicate and pack it, stage by stage.

Each stage takes the documents that the one before has kept and works on all of
them.  Its result is written as Parquet and read again, so that a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from authlytics.llm.files import new_folder, sent_if_small
from authlytics.llm.language import fit_languages, in_known_language
from authlytics.llm.near_duplicates import near_duplicate_groups
from authlytics.llm.packing import pack
from authlytics.llm.passages import remove_repeats
from authlytics.llm.queries import table, tokenizer_file
from authlytics.llm.toxicity import fit_severity, without_toxic
from authlytics.session import send_in_small_batches

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """All stages share their workers' memory, so none hands them many texts at once."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        return stage(send_in_small_batches(spark), docs, data_dir)

    return run_stage


@in_small_batches
def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with toxic language, as learned from the labelled ones."""
    return without_toxic(docs, fit_severity(docs, table(spark, data_dir, "labels")))


@in_small_batches
def drop_unknown_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those in none of the collection's languages."""
    return in_known_language(docs, fit_languages(docs))


@in_small_batches
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    groups = near_duplicate_groups(docs, percent=80)
    return docs.join(sent_if_small(groups.where("doc_id != component").select("doc_id")), "doc_id", "left_anti").select(docs.columns)


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut out passages of 50 bytes and more that an earlier document has; characters cut in half go too."""
    found = remove_repeats(docs, length=50, carry=tuple(c for c in docs.columns if c not in ("doc_id", "text", "n_chars")), characters=True)
    return found.withColumn("text", F.col("kept").cast("string")).withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


@in_small_batches
def pack_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences; workers keep few tokens, since all stages share them."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), kept_parts=200_000)


STAGES = [
    ("toxicity", drop_toxic),
    ("languages", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; one row per piece of a document in a training sequence."""
    folder, docs = new_folder(spark, "corpus"), table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
