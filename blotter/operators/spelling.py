"""Misspelt labels: rare texts within two edits of a common one."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Two texts may differ by so many inserted, deleted or replaced characters.
MOST_EDITS = 2


def _segment(length: Column, index: Column) -> tuple[Column, Column]:
    """Start (from 0) and size of one of the MOST_EDITS + 1 segments that a text of some length is cut into."""
    start, end = (F.floor(length * (index + k) / (MOST_EDITS + 1)).cast("int") for k in (0, 1))
    return start, end - start


def misspelt_labels(labels: DataFrame, ratio: int = 10) -> DataFrame:
    """(source, field, text, likely_text, edits, n_text, n_likely) of texts close to one that is ``ratio`` times as common.

    ``labels`` has a row per source, field and text, and its number of rows
    ``n``.  Letters a-z equal A-Z.  Two edits leave one of three segments of a
    text whole, at most two characters off its place, so texts only meet others
    that share such a segment; long texts cost no more than short ones.
    """
    group = ["source", "field"]
    texts = labels.where("text IS NOT NULL").select(
        *group, "text", "n", F.translate("text", string.ascii_uppercase, string.ascii_lowercase).alias("folded")).withColumn(
        "size", F.char_length("folded"))
    start, size = _segment(F.col("size"), F.col("index"))
    common = texts.withColumn("index", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))).select(
        *group, "index", "size", F.substr("folded", start + 1, size).alias("segment"),
        F.col("text").alias("likely_text"), F.col("folded").alias("likely_folded"), F.col("n").alias("n_likely"))
    # The same segment in a text that is up to two characters shorter or longer, moved by up to two characters.
    off = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    tried = texts.withColumns({"own_size": F.col("size"), "longer": F.explode(off)}).withColumn(
        "size", F.col("own_size") + F.col("longer")).where("size >= 0").withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS)))).withColumn("moved", F.explode(off))
    place = start + F.col("moved")
    rare = tried.where((place >= 0) & (place + size <= F.col("own_size"))).select(
        *group, "index", "size", F.substr("folded", place + 1, size).alias("segment"), "text", "folded", F.col("n").alias("n_text")).distinct()
    pairs = rare.join(common, [*group, "index", "size", "segment"]).where(
        (F.col("text") != F.col("likely_text")) & (F.col("n_likely") >= ratio * F.col("n_text"))).select(
        *group, "text", "likely_text", "folded", "likely_folded", "n_text", "n_likely").distinct()
    return pairs.withColumn("edits", F.levenshtein("folded", "likely_folded", MOST_EDITS)).where("edits >= 0").select(
        *group, "text", "likely_text", "edits", "n_text", "n_likely")
