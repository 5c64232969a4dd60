"""Format checks on the raw feeds, with a quarantine of failing rows.

Row-level checks are computed once per row as boolean columns next to the
master values; the report counts them per source in one aggregation, and the
two duplicate measures (repeated rows, repeated case ids) come from two
grouped counts with partial aggregation.  Failing rows carry the names of
the checks they failed, ready for a quarantine table; the rest continue
unchanged into curation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.functions import scalars
from blotter.plans.curation import THREE_CITY, Profile, occurred_time
from blotter.sources.feeds import MASTER_NAMES, FeedSpec, harmonize

# Row-level checks, in report order.  victim_age_invalid applies only to
# feeds that carry a victim age.
ROW_CHECKS = ["report_date_invalid", "occurred_date_invalid", "coordinates_missing",
              "coordinates_zero", "victim_age_invalid", "time_invalid"]
TABLE_CHECKS = ["duplicate_rows", "repeated_case_ids"]
AGE_CHECK = "victim_age_invalid"


def _unreadable(text: Column) -> Column:
    """Present but not a readable date (text before the first space, as MM/dd/yyyy)."""
    return text.isNotNull() & scalars.report_date(text).isNull()


def flag_rows(feeds: list[tuple[FeedSpec, DataFrame]], profile: Profile = THREE_CITY) -> DataFrame:
    """Master rows of all feeds plus one boolean column per row-level check.

    Also adds ``failed_checks``: the names of the row-level checks the row fails.
    """
    parts = []
    for spec, raw in feeds:
        age_col = spec.ints.get("victim_age")
        master = harmonize(raw, spec, {"_raw_age": age_col} if age_col else None)
        if not age_col:
            master = master.withColumn("_raw_age", F.lit(None).cast("string"))
        parts.append(master)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    lat, lon = F.col("latitude"), F.col("longitude")
    flags = {
        "report_date_invalid": _unreadable(F.col("report_date")),
        "occurred_date_invalid": _unreadable(F.col("occurrence_start_date")),
        "coordinates_missing": lat.isNull() | lon.isNull(),
        "coordinates_zero": F.coalesce((lat == 0) & (lon == 0), F.lit(False)),
        AGE_CHECK: F.col("_raw_age").isNotNull() & F.col("victim_age").isNull(),
        "time_invalid": F.coalesce(~occurred_time(profile).rlike(scalars.CLOCK_PATTERN), F.lit(True)),
    }
    flagged = rows.withColumns(flags).drop("_raw_age")
    names = F.array(*[F.when(F.col(c), F.lit(c)) for c in ROW_CHECKS])
    return flagged.withColumn("failed_checks", F.filter(names, lambda x: x.isNotNull()))


def quality_report(flagged: DataFrame, age_sources: list[str]) -> DataFrame:
    """(source, check, rows_checked, rows_failed) for every check that applies to a source."""
    per_source = flagged.groupBy("source").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c)).alias(c) for c in ROW_CHECKS])
    # Two hashes stand for a row, so that wide rows need not be shuffled.  Hashes skip nulls, hence the marks of where they are.
    values = [*MASTER_NAMES, *[F.col(c).isNull() for c in MASTER_NAMES]]
    distinct_rows = (flagged.select("source", F.xxhash64(*values), F.hash(*values)).dropDuplicates().groupBy("source")
                     .agg(F.count(F.lit(1)).alias("_distinct_rows")))
    distinct_ids = (flagged.select("source", "case_id").dropDuplicates().groupBy("source")
                    .agg(F.count(F.lit(1)).alias("_distinct_ids")))
    joined = per_source.join(distinct_rows, "source").join(distinct_ids, "source")
    measures = {c: F.col(c) for c in ROW_CHECKS}
    measures["duplicate_rows"] = F.col("_rows") - F.col("_distinct_rows")
    measures["repeated_case_ids"] = F.col("_rows") - F.col("_distinct_ids")
    checks = ROW_CHECKS + TABLE_CHECKS
    rows = F.inline(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col("_rows").alias("rows_checked"),
                 measures[c].cast("long").alias("rows_failed")) for c in checks]))
    report = joined.select("source", rows)
    applies = (F.col("check") != AGE_CHECK) | F.col("source").isin(*age_sources)
    return report.where(applies)


def quarantine_rows(flagged: DataFrame) -> DataFrame:
    """Rows failing at least one row-level check: master columns plus ``failed_checks``."""
    return flagged.where(F.size("failed_checks") > 0).select(*MASTER_NAMES, "failed_checks")


def valid_rows(flagged: DataFrame) -> DataFrame:
    """Rows passing every row-level check, as unchanged master rows."""
    return flagged.where(F.size("failed_checks") == 0).select(*MASTER_NAMES)


def checked_rows(quarantine: DataFrame, valid: DataFrame) -> DataFrame:
    """The rows of :func:`quarantine_rows` and :func:`valid_rows` together, with a boolean column per row-level check."""
    rows = quarantine.unionByName(valid.withColumn("failed_checks", F.array().cast("array<string>")))
    return rows.withColumns({c: F.array_contains("failed_checks", c) for c in ROW_CHECKS})
