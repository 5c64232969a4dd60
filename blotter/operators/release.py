"""Figures for the public in which no small group of cases can be singled out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.files import read_back, write_parquet

COLUMNS = ["city", "year", "crime_category", "area_name", "victim_age_group", "victim_sex", "victim_race_group"]
#: The columns that each level shows, finest first.
LEVELS = (COLUMNS, COLUMNS[:6], COLUMNS[:4], COLUMNS[:3], [])


def public_release(enriched: DataFrame, folder: str, min_cases: int = 10) -> DataFrame:
    """(level, the columns, n_rows, n_cases): groups of at least ``min_cases`` distinct cases, as finely as possible.

    Groups that are too small at one level meet again at the next, which shows
    fewer columns.  The last level releases what is left as one group, so every
    row is counted once.  Published as ``folder/release``.
    """
    spark = enriched.sparkSession
    # A case counts once in a group however many rows it has there.
    left = enriched.withColumn("year", F.year("occurred_date")).groupBy(*COLUMNS, "source", "case_id").agg(F.count("*").alias("n"))
    released = []
    for level, shown in enumerate(LEVELS, 1):
        left = read_back(spark, left, write_parquet(left, f"{folder}/left/level={level}"))
        groups = left.groupBy(*shown).agg(F.sum("n").alias("n_rows"), F.count_distinct(F.struct("source", "case_id")).alias("n_cases"))
        large = F.col("n_cases") >= min_cases if shown else F.col("n_rows") > 0
        hidden = {name: F.lit(None).cast(left.schema[name].dataType) for name in COLUMNS if name not in shown}
        released.append(groups.where(large).withColumns({"level": F.lit(level), **hidden}).select("level", *COLUMNS, "n_rows", "n_cases"))
        if shown:
            small = groups.where(~large).select(*[F.col(name).alias(f"_{name}") for name in shown])
            left = left.join(small, reduce(lambda a, b: a & b, [F.col(name).eqNullSafe(F.col(f"_{name}")) for name in shown]), "left_semi")
    release = reduce(DataFrame.union, released)
    return read_back(spark, release, write_parquet(release, f"{folder}/release"))
