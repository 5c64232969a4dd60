"""The live daily counts: stream equals batch, across a stop and restart."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from blotter.plans.curation import FEED_TABLES, enrich, master_from_folder
from blotter.sources import files
from blotter.sources.feeds import FEEDS
from blotter.streaming.live import GROUP, STEPS, arriving_incidents, feed_stream, start_live_counts, table_streams
from blotter.streaming.surges import cases_by_day, publish_alerts, start_surge_alerts, surge_alerts
from tests.conftest import assert_same_rows, rows_of_spark


def _arrive(spark, folder, landing, source, table):
    feed = files.read_feed_table(spark, folder, table)
    feed.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{source}/{table}")


def test_stream_equals_batch_across_restart(spark, odd, tmp_path):
    landing, checkpoint, table = str(tmp_path / "landing"), str(tmp_path / "cp"), str(tmp_path / "counts")
    sources = {s: f"{landing}/{s}/*/*.parquet" for s in FEED_TABLES}
    arrivals = [(s, t) for s in FEED_TABLES for t in FEED_TABLES[s]]
    for source in FEED_TABLES:
        # An empty file per source lets every stream start before its first arrival.
        spark.createDataFrame([], files.text_schema(FEEDS[source].raw_columns)).write.parquet(
            f"{landing}/{source}/empty")
    waves = [arrivals[:2], arrivals[2:]]
    seen = []
    for wave in waves:
        for source, tbl in wave:
            _arrive(spark, odd, landing, source, tbl)
        start_live_counts(spark, sources, checkpoint, table).awaitTermination()
        seen.append(files.read_current(spark, table).agg(F.sum("n")).first()[0])
    batch = enrich(master_from_folder(spark, odd)).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))
    assert_same_rows(rows_of_spark(files.read_current(spark, table)), rows_of_spark(batch))
    # The first wave's counts were published before the restart; nothing was counted twice.
    assert seen[0] < seen[1] == batch.agg(F.sum("n")).first()[0]


def test_restart_without_new_files_changes_nothing(spark, odd, tmp_path):
    landing, checkpoint, table = str(tmp_path / "landing"), str(tmp_path / "cp"), str(tmp_path / "counts")
    sources = {s: f"{landing}/{s}/*/*.parquet" for s in FEED_TABLES}
    for source in FEED_TABLES:
        _arrive(spark, odd, landing, source, FEED_TABLES[source][0])
    start_live_counts(spark, sources, checkpoint, table).awaitTermination()
    first = rows_of_spark(files.read_current(spark, table))
    start_live_counts(spark, sources, checkpoint, table).awaitTermination()
    assert_same_rows(rows_of_spark(files.read_current(spark, table)), first)


def test_columns_are_found_as_they_are_spelled(spark, small, tmp_path):
    feed = files.read_feed_table(spark, small, "la_reports_recent")
    spaced = feed.withColumnsRenamed({"DATE_OCC": "DATE OCC", "AREA_NAME": "AREA NAME"})
    spaced.write.parquet(str(tmp_path / "spaced"))
    feed.drop("DATE_OCC").write.parquet(str(tmp_path / "lacking"))
    sources = {"lapd": str(tmp_path / "spaced")}
    start_live_counts(spark, sources, str(tmp_path / "cp"), str(tmp_path / "counts")).awaitTermination()
    counts = files.read_current(spark, str(tmp_path / "counts"))
    assert counts.agg(F.sum("n")).first()[0] == feed.count() and counts.where("occurred_date IS NULL").count() == 0
    with pytest.raises(ValueError, match="DATE_OCC"):
        start_live_counts(spark, {"lapd": str(tmp_path / "lacking")}, str(tmp_path / "cp2"), str(tmp_path / "none"))


def test_many_waiting_files_take_few_steps(spark, small, tmp_path):
    for source, tables in FEED_TABLES.items():
        for table in tables:
            files.read_feed_table(spark, small, table).repartition(2 * STEPS + 1 if table == "chi_incidents" else 1).write.parquet(f"{tmp_path}/{table}.parquet")
    steps = []
    incidents = arriving_incidents(table_streams(spark, str(tmp_path))).select("case_id")
    incidents.writeStream.option("checkpointLocation", f"{tmp_path}/cp").foreachBatch(
        lambda batch, _: steps.append(batch.count())).trigger(availableNow=True).start().awaitTermination()
    assert 1 < len(steps) <= STEPS and sum(steps) == master_from_folder(spark, small).count()


def test_surges_by_definition(spark):
    """Made-up counts: each day is compared with the 28 days before it."""
    pick, day = random.Random(3), dt.date(2024, 1, 1)
    n = {(area, i): pick.choice([0, 1, 2, 3, 12]) for area in "ab" for i in range(90)}
    daily = spark.createDataFrame([("C", area, day + dt.timedelta(i), k) for (area, i), k in n.items() if k], "city string, area_name string, report_date date, n long")
    first = min(i for (_, i), k in n.items() if k)
    expected = []
    for (area, i), k in n.items():
        usual = sum(n.get((area, j), 0) for j in range(i - 28, i)) / 28
        if k >= 3 and k > usual + 4 * usual ** 0.5 and i >= first + 28:
            expected.append(("C", area, day + dt.timedelta(i), k, usual))
    assert expected and sorted(map(tuple, surge_alerts(daily).collect())) == sorted(expected)


def test_alerts_survive_restarts_repeats_and_late_rows(spark, odd, tmp_path):
    """Files arrive in waves, one of them twice; a batch that was stopped is repeated."""
    landing, root = str(tmp_path / "landing"), str(tmp_path / "alerts")
    source, tables = "lapd", FEED_TABLES["lapd"]
    for wave in ([(tables[1], "first")], [(tables[0], "late"), (tables[1], "again")]):
        for table, name in wave:
            files.read_feed_table(spark, odd, table).coalesce(1).write.parquet(f"{landing}/{name}")
        incidents = arriving_incidents([(FEEDS[source], feed_stream(spark, FEEDS[source], f"{landing}/*/*.parquet", max_files_per_trigger=1))])
        start_surge_alerts(incidents, root).awaitTermination()
    batch = enrich(master_from_folder(spark, odd)).where(F.col("source") == source)
    expected = surge_alerts(cases_by_day(batch).groupBy("city", "area_name", "report_date").agg(F.count("*").alias("n")))
    assert_same_rows(rows_of_spark(files.read_current(spark, f"{root}/alerts")), rows_of_spark(expected))
    publish_alerts(root)(batch, 2)
    assert_same_rows(rows_of_spark(files.read_current(spark, f"{root}/alerts")), rows_of_spark(expected))


def test_stored_cases_take_one_file_a_month(spark, tmp_path):
    cases = spark.range(4000).selectExpr("'C' AS city", "'a' AS area_name", "date_add(DATE'2024-01-01', int(id % 90)) AS report_date", "string(id) AS case_id")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish_alerts(str(tmp_path))(cases, 0)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([*tmp_path.glob("cases/batch=0/month=*/*.parquet")]) == 3
