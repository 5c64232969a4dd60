"""Alerts while feed files arrive: areas that report far more cases in a day than usual.

Each micro-batch keeps the cases that no earlier one had on the same area and
day, and how many these are.  Stored cases lie in folders by month, and only the
months that a batch touches are read again.  The alerts follow from the small
table of daily numbers and are published as a whole after every batch, so an
alert that late rows refute is gone in the next version.

All folders carry the number of their batch.  A batch that is repeated after a
stop replaces its own folders and ignores them as earlier ones, so no case is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from blotter.sources import files
from blotter.streaming.live import arriving_incidents, table_streams

AREA = ["city", "area_name"]
CASES = "city string, area_name string, report_date date, case_id string, batch long, month string"
COUNTS = "city string, area_name string, report_date date, n long, batch long"


def surge_alerts(daily: DataFrame, days: int = 28, fewest: int = 3, deviations: float = 4.0) -> DataFrame:
    """(city, area_name, report_date, n, usual) of the days on which an area reports far more cases than usual.

    ``daily`` has the number of cases ``n`` per area and day.  Usual is the mean
    of the days before, and counts vary by about its square root.  A city's first
    days have nothing to be compared with.
    """
    before = Window.partitionBy(*AREA).orderBy(F.unix_date("report_date")).rangeBetween(-days, -1)
    first = F.min("report_date").over(Window.partitionBy("city"))
    usual = F.coalesce(F.sum("n").over(before), F.lit(0)) / days
    return daily.withColumns({"usual": usual, "_first": first}).where(
        (F.col("n") >= fewest) & (F.col("n") > F.col("usual") + deviations * F.sqrt("usual")) & (
            F.col("report_date") >= F.date_add("_first", days))).select(*AREA, "report_date", "n", "usual")


def cases_by_day(incidents: DataFrame) -> DataFrame:
    """The distinct cases that an area reports on a day."""
    return incidents.where("report_date IS NOT NULL AND area_name IS NOT NULL AND case_id IS NOT NULL").select(
        *AREA, "report_date", "case_id").distinct()


def publish_alerts(root: str):
    """foreachBatch sink that adds a batch's cases below ``root`` and publishes the alerts as they now are."""
    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # The folders exist from the first batch on, with or without rows.
        for name, schema in (("cases/batch=-1/month=none", CASES), ("counts/batch=-1", COUNTS)):
            files.write_parquet(spark.createDataFrame([], schema).drop("batch", "month"), f"{root}/{name}")
        arrived = cases_by_day(batch).withColumn("month", F.date_format("report_date", "yyyy-MM"))
        arrived = files.read_back(spark, arrived, files.write_parquet(arrived, f"{root}/arrived/batch={batch_id}"))
        months = [row.month for row in arrived.select("month").distinct().collect()]
        earlier = spark.read.schema(CASES).parquet(f"{root}/cases").where((F.col("batch") < batch_id) & F.col("month").isin(months))
        new = f"{root}/cases/batch={batch_id}"
        # A month goes to few tasks, or else each task would write a file for every month.
        files.write_parquet(arrived.join(earlier, arrived.drop("month").columns, "left_anti").hint("rebalance", "month"), new, ["month"])
        added = spark.read.schema(CASES).parquet(new).groupBy(*AREA, "report_date").agg(F.count("*").alias("n"))
        files.write_parquet(added, f"{root}/counts/batch={batch_id}")
        daily = spark.read.schema(COUNTS).parquet(f"{root}/counts").where(F.col("batch") <= batch_id).groupBy(
            *AREA, "report_date").agg(F.sum("n").alias("n"))
        files.publish_version(surge_alerts(daily), f"{root}/alerts", batch_id)
    return add


def start_surge_alerts(incidents: DataFrame, root: str, available_now: bool = True) -> StreamingQuery:
    """Starts, or resumes, the alerts over a stream of labelled incidents; everything is kept below ``root``.

    ``available_now`` reads what has arrived and stops; otherwise the job runs until stopped.
    """
    # Batches are computed with all columns that the stream has.
    writer = incidents.select(*AREA, "report_date", "case_id").writeStream.option("checkpointLocation", f"{root}/checkpoint").foreachBatch(publish_alerts(root))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def live_surge_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the feed tables of ``folder`` step by step; returns the alerts that stand in the end."""
    root = files.run_folder(spark, "live_surge_alerts")
    start_surge_alerts(arriving_incidents(table_streams(spark, folder)), root).awaitTermination()
    return files.read_current(spark, f"{root}/alerts")
