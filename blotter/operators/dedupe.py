"""Latest report per case: deduplication and an idempotent batch merge.

Both keep, per key, the row with the latest report date (null or unreadable
dates are older than any date).  The choice is one ``max`` over a struct of
(has date, date, whole row) per key: an aggregation with partial aggregation
in every task, so a case id repeated across a third of the rows is reduced
before the shuffle, and ties on the date are settled by the row's values --
the same row wins on every run, whatever the input order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from blotter.functions import scalars

CASE_KEYS = ["source", "case_id"]


def report_order(report_date_text: Column) -> Column:
    """Recency of a report: the date before the first space, read as MM/dd/yyyy."""
    return scalars.report_date(report_date_text)


def latest_per_key(df: DataFrame, keys: list[str] = CASE_KEYS,
                   recency: Column | None = None, preferred: Column | None = None) -> DataFrame:
    """One row per key: the row with the latest ``recency`` (nulls oldest), unchanged.

    ``recency`` defaults to the master ``report_date`` text parsed as a date.
    Of rows equally recent, one for which ``preferred`` is true wins.
    """
    order = report_order(F.col("report_date")) if recency is None else recency
    row = F.struct(*[F.col(c) for c in df.columns])
    best = F.max(F.struct(order.isNotNull().alias("_known"), order.alias("_at"),
                          F.lit(False).alias("_first") if preferred is None else preferred.alias("_first"), row.alias("_row")))
    return df.groupBy(*keys).agg(best.alias("_best")).select("_best._row.*")


def deduplicate_incidents(master: DataFrame) -> DataFrame:
    """Master rows with only the latest report of each (source, case_id)."""
    return latest_per_key(master, CASE_KEYS)


_LOG_SCHEMA = "part string, version int, batch_id string"


def _read_log(spark: SparkSession, root: str) -> list:
    """The merge log: one (part, version, batch_id) row per committed part of a batch."""
    try:
        return spark.read.schema(_LOG_SCHEMA).parquet(f"{root}/_log").collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _latest_versions(log: list) -> dict[str, int]:
    latest: dict[str, int] = {}
    for r in log:
        latest[r.part] = max(latest.get(r.part, 0), r.version)
    return latest


def _part_path(root: str, part: str, version: int) -> str:
    safe = part if re.fullmatch(r"[A-Za-z0-9_-]+", part) else part.encode().hex()
    return f"{root}/part-{safe}/v{version:06d}"


def _table_at(spark: SparkSession, root: str, latest: dict[str, int],
              schema: StructType | None = None) -> DataFrame | None:
    if not latest:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(*[_part_path(root, p, v) for p, v in sorted(latest.items())])


def read_case_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The current merged case table (the latest logged version of every part), or None."""
    return _table_at(spark, root, _latest_versions(_read_log(spark, root)))


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, batch_id: str,
                 keys: list[str] = CASE_KEYS, part_col: str = "source",
                 parts: list[str] | None = None) -> DataFrame:
    """Upserts ``batch`` into the case table at ``root``; returns the new current table.

    A new key is inserted; an existing key is replaced only by a row with a
    strictly later report date.  The table is kept per ``part_col`` value (one part per
    source, which every key contains), so a batch rewrites only the parts it
    touches.  Each touched part is written as a complete new version folder,
    and then one append to the table's log commits all of them together:

    * a batch already in the log is not applied again (re-applying it would
      change nothing anyway, as the merge is idempotent);
    * a run stopped mid-batch leaves the last logged versions intact; the
      retry rewrites the unlogged version folders from scratch.

    ``parts`` names the part values the batch holds when the caller knows
    them (a feed file holds one source); otherwise they are looked up.
    """
    log = _read_log(spark, root)
    latest = _latest_versions(log)
    if batch_id in {r.batch_id for r in log}:
        return _table_at(spark, root, latest)
    if parts is None:
        # The part values of one batch: a handful of source tags.
        parts = sorted(r[0] for r in batch.select(part_col).distinct().collect())
    entries = []
    for part in parts:
        rows = batch.where(F.col(part_col) == part).withColumn("_stored", F.lit(False))
        version = latest.get(part, 0)
        if version:
            current = spark.read.schema(batch.schema).parquet(_part_path(root, part, version))
            rows = current.withColumn("_stored", F.lit(True)).unionByName(rows)
        latest_per_key(rows, keys, preferred=F.col("_stored")).drop("_stored").write.mode("overwrite").parquet(_part_path(root, part, version + 1))
        entries.append((part, version + 1, batch_id))
    if entries:
        entry = spark.createDataFrame(entries, _LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(f"{root}/_log")
    latest.update({part: version for part, version, _ in entries})
    return _table_at(spark, root, latest, batch.schema)
