"""From raw documents to token files: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, source_dir)`` and works on everything the stage before it
kept.  ``run`` stores each stage's result before the next one reads it, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, quality_rules, simhash, token_files
from tidemark.llm.queries import MIXTURE_SHARE, source_schedules, word_tokenizer
from tidemark.llm.storage import stored
from tidemark.sources.store import new_run_folder


def keep_sound(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_sound_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def cut_test_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of the test set out of the texts."""
    return decontamination.cut_test_passages(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Take each source up to its target, in training order; documents may come twice."""
    return mixing.mixed(docs, source_schedules(docs), MIXTURE_SHARE)


def write_tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Write token files in training order, which is the order of the stored rows, and read them back."""
    ordered = docs.select("doc_id", "text", "_metadata.file_name", "_metadata.row_index")
    folder = new_run_folder(spark, "tokens")
    files = token_files.write_token_files(ordered, folder, word_tokenizer(), end_id=1, order=["file_name", "row_index"])
    return token_files.read_token_files(files).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", keep_sound),
    ("near duplicates", drop_near_duplicates),
    ("test passages", cut_test_passages),
    ("source mixture", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over ``documents``; returns where each document stands in the token files."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
