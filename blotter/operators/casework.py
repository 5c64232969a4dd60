"""Reports that follow single cases: status history, joint behaviour codes, and positions for maps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import scalars
from blotter.operators.graph import components
from blotter.sources.files import read_back, run_folder, write_parquet


def case_status_history(master: DataFrame) -> DataFrame:
    """(source, case_id, valid_from, valid_to, status, is_current): each status of a case and when it held.

    A case has one status per report day, the greatest of that day's rows.
    Unreadable report dates form one day before all others.
    """
    case = ["source", "case_id"]
    days = master.groupBy(*case, scalars.report_date(F.col("report_date")).alias("valid_from")).agg(
        F.max("crime_completed").alias("status"))
    in_order = Window.partitionBy(*case).orderBy(F.asc_nulls_first("valid_from"))
    changed = days.withColumns({
        "_first": F.row_number().over(in_order) == 1, "_before": F.lag("status").over(in_order)}).where(
        F.col("_first") | ~F.col("status").eqNullSafe(F.col("_before")))
    # Only the first version can start on the null day, so a missing next start means there is no next version.
    return changed.withColumn("valid_to", F.lead("valid_from").over(in_order)).select(
        *case, "valid_from", "valid_to", "status", F.col("valid_to").isNull().alias("is_current"))


def case_status_on_dates(history: DataFrame, dates: list[dt.date]) -> DataFrame:
    """(as_of, source, case_id, status, days_held): the status that each case had on each of the dates.

    ``history`` comes from :func:`case_status_history`.  Every version picks the
    dates that it covers, so no rows are joined.
    """
    asked = F.array(*map(F.lit, sorted({*dates}))).cast("array<date>")
    held = F.filter(asked, lambda day: (F.col("valid_from").isNull() | (F.col("valid_from") <= day)) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day)))
    return history.select(F.explode(held).alias("as_of"), "source", "case_id", "status", "valid_from").select(
        "as_of", "source", "case_id", "status", F.date_diff("as_of", "valid_from").alias("days_held"))


def modus_operandi_pairs(reports: DataFrame) -> DataFrame:
    """(code_a, code_b, n_a, n_b, n_both, lift) of behaviour codes that occur in one case.

    A case has every code that any of its rows names, once.  Lift is how many
    times more often than by chance two codes meet.
    """
    codes = reports.select("DR_NO", F.explode(F.array_remove(F.split("Mocodes", " "), "")).alias("code"))
    cases = codes.groupBy("DR_NO").agg(F.sort_array(F.collect_set("code")).alias("codes")).select("codes")
    single = cases.select(F.explode("codes").alias("code")).groupBy("code").agg(F.count("*").alias("n"))
    pairs = F.flatten(F.transform("codes", lambda a: F.transform(
        F.filter("codes", lambda b: b > a), lambda b: F.struct(a.alias("code_a"), b.alias("code_b")))))
    both = cases.select(F.inline(pairs)).groupBy("code_a", "code_b").agg(F.count("*").alias("n_both"))
    total = cases.agg(F.count("*")).scalar()
    return (both.join(single.toDF("code_a", "n_a"), "code_a").join(single.toDF("code_b", "n_b"), "code_b")
            .select("code_a", "code_b", "n_a", "n_b", "n_both",
                    (F.col("n_both").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift")))


def fill_coordinates(master: DataFrame) -> DataFrame:
    """Master rows with `method`; unusable coordinates become the mean of their district, or else of their area.

    Coordinates are usable if both are given and not both 0.  Method is
    reported, district, area or none.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    usable = lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))

    def means(column: str, prefix: str) -> DataFrame:
        return master.where(usable & F.col(column).isNotNull()).groupBy("source", column).agg(
            F.avg("latitude").alias(f"{prefix}_lat"), F.avg("longitude").alias(f"{prefix}_lon"))

    placed = master.join(means("reporting_district", "_district"), ["source", "reporting_district"], "left").join(
        means("area_name", "_area"), ["source", "area_name"], "left")
    method = (F.when(usable, "reported").when(F.col("_district_lat").isNotNull(), "district")
              .when(F.col("_area_lat").isNotNull(), "area").otherwise("none"))
    filled = {name: F.when(F.col("method") == "reported", F.col(name)).when(
        F.col("method") == "district", F.col(f"_district_{short}")).when(F.col("method") == "area", F.col(f"_area_{short}"))
        for name, short in (("latitude", "lat"), ("longitude", "lon"))}
    return placed.withColumn("method", method).withColumns(filled).select(*master.columns, "method")


def near_repeat_series(enriched: DataFrame, days: int = 7, cells_per_degree: int = 500) -> DataFrame:
    """(source, crime_code, first_case_id, n_cases, first_date, last_date) of cases that follow each other closely.

    Two cases of one offence are linked if they have rows at most ``days``
    apart in the same or touching grid cells; a series is all that links
    join.  The cases of a cell that follow each other without a longer pause are
    one run, and only runs are linked.  Any two of four cells around a corner
    touch, so there each run needs a link only to the one before that lasts longest.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    offence = ["source", "crime_code"]
    usable = F.col("occurred_date").isNotNull() & F.col("crime_code").isNotNull() & F.col("case_id").isNotNull() & (
        lat.between(-90, 90) & lon.between(-180, 180) & ~((lat == 0) & (lon == 0)))
    rows = enriched.where(usable).select(
        *offence, "case_id", F.floor(lat * cells_per_degree).alias("x"), F.floor(lon * cells_per_degree).alias("y"), "occurred_date")
    in_cell = Window.partitionBy(*offence, "x", "y").orderBy("occurred_date")
    paused = F.coalesce(F.date_diff("occurred_date", F.lag("occurred_date").over(in_cell)) > days, F.lit(True))
    rows = rows.withColumn("start", F.when(paused, F.col("occurred_date"))).withColumn(
        "start", F.max("start").over(in_cell)).withColumn("run", F.xxhash64(*offence, "x", "y", "start")).drop("start")
    # Everything below starts from these rows again and again, so the feeds are read for them once.
    spark, folder = enriched.sparkSession, run_folder(enriched.sparkSession, "near-repeats")
    rows = read_back(spark, rows, write_parquet(rows, f"{folder}/rows"))
    runs = rows.groupBy(*offence, "x", "y", "run").agg(F.min("occurred_date").alias("since"), F.max("occurred_date").alias("until"))
    corners = F.array(*[F.xxhash64(*offence, F.col("x") + dx, F.col("y") + dy) for dx in (0, 1) for dy in (0, 1)])
    before = Window.partitionBy("corner").orderBy("since", "run").rowsBetween(Window.unboundedPreceding, -1)
    followed = runs.select("run", "since", "until", F.explode(corners).alias("corner")).withColumn(
        "last", F.max(F.struct("until", "run")).over(before)).where(F.date_diff("since", "last.until") <= days).select(
        "run", F.col("last.run").alias("other"))
    # A case with rows in several runs links them.
    spread = rows.groupBy(*offence, "case_id").agg(F.min("run").alias("other"), F.max("run").alias("run")).where("run != other")
    shared = rows.join(spread.drop("run"), [*offence, "case_id"]).select("run", "other")
    links = followed.union(shared).where("run != other").distinct()
    linked = components(read_back(spark, links, write_parquet(links, f"{folder}/links")))
    return rows.join(linked.toDF("run", "root"), "run", "left").groupBy(*offence, F.coalesce("root", "run").alias("series")).agg(
        F.min("case_id").alias("first_case_id"), F.count_distinct("case_id").alias("n_cases"), F.min("occurred_date").alias("first_date"),
        F.max("occurred_date").alias("last_date")).where("n_cases > 1").drop("series")
