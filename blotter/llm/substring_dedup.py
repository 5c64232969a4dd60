"""Removing long word passages that occur more than once in a corpus.

Every word inside a run of 35 words that also starts elsewhere, in the same or
another document, is removed; all occurrences go.  Null texts have no words.
Rows that repeat a text repeat its passages.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.repeats import Repeats, without_repeats
from blotter.sources.files import read_table

PASSAGES = Repeats(width=35, gram=8, words=True, keep_first=False, shard=1000)


def without_passages(docs: DataFrame, rule: Repeats = PASSAGES) -> DataFrame:
    """doc_id, n_words, n_removed and `text`: the words that are left, joined by single spaces."""
    return without_repeats(docs, rule).select(
        "doc_id", F.col("n_units").alias("n_words"), "n_removed", F.decode("kept", "UTF-8").alias("text"))


def documents_without_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document, as counts and a checksum."""
    return without_passages(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
