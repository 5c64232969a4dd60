"""From raw documents to packed training sequences, one written table per stage.

Each stage takes (spark, docs, folder), where `folder` holds the labels and
benchmark tables, and returns a DataFrame.  It is written as Parquet to the
cluster's shared work folder and read again as the next stage's documents, so
lost executors never repeat more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blotter.llm.decontamination import decontaminate
from blotter.llm.line_dedup import drop_repeated_chunks
from blotter.llm.near_duplicates import keep_one_per_group
from blotter.llm.packing import packed_pieces
from blotter.llm.quality_rules import keep_good_documents
from blotter.sources.files import read_table, run_folder

#: Documents that share so many per cent of their shingles are near duplicates.
NEAR_DUPLICATE_PERCENT = 80


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the base rules and the rules learned from the labels keep."""
    return keep_good_documents(spark, docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of lines that occur earlier."""
    return drop_repeated_chunks(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    return keep_one_per_group(docs, NEAR_DUPLICATE_PERCENT)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of the documents in the training sequences."""
    return packed_pieces(spark, docs)


STAGES = [
    ("quality rules", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        folder = run_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
