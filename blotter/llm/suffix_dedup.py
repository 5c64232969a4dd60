"""Removing byte strings that occur earlier in a corpus.

Every byte inside a string of 100 bytes that also starts earlier, in a document
with a smaller id or further up in the same one, is removed; the first
occurrence stays.  Null texts are empty.  Of rows that share an id any may
count as the earlier one.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.repeats import Repeats, without_repeats
from blotter.sources.files import read_table

STRINGS = Repeats(width=100, gram=20, words=False, keep_first=True)


def without_repeated_strings(docs: DataFrame, rule: Repeats = STRINGS) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and `kept`, the bytes that are left."""
    return without_repeats(docs, rule).withColumnRenamed("n_units", "n_bytes")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document, as counts and a checksum."""
    return without_repeated_strings(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
