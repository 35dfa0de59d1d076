"""Prepare a text corpus for language-model training, stage by stage.

Every stage takes the documents that the one before kept and returns those
that it keeps; ``run`` writes each result as Parquet and reads it back, so a
failed run loses one stage at most. The last stage writes the token files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.decontamination import find_contained
from triplake.llm.near_documents import near_documents
from triplake.llm.source_mixing import mix_positions, mixed
from triplake.llm.tables import settle
from triplake.llm.token_files import read_token_files, write_token_files
from triplake.llm.toxicity import drop_toxic, learn_toxicity
from triplake.session import work_dir


def _without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """The documents whose id is not among ``doc_id`` of ``unwanted``."""
    listed = settle(unwanted.select("doc_id").distinct(), "unwanted-documents")
    return docs.join(listed, docs["doc_id"] == listed["doc_id"], "left_anti")


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier rejects."""
    known = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return drop_toxic(docs, learn_toxicity(known, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates."""
    return _without(docs, near_documents(docs).where("not kept"))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    return _without(docs, find_contained(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sort the documents so that the sources interleave by their weights."""
    return mixed(docs, mix_positions(docs))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files in the order of the mixture and read them back.

    That order is the order of the rows in the files that ``docs`` reads.
    """
    part = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    order = [F.expr("try_cast(part as bigint)"), F.col("file"), F.col("row")]
    placed = docs.select("doc_id", "text", part.alias("part"), F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(placed, work_dir(spark, "tokens"), tokenizer, order=order))


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
