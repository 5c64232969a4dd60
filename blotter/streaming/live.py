"""Incident counts per occurrence day, city and crime category, kept current as files arrive.

One file stream per feed layout reads newly arrived files with a declared
all-text schema; rows are mapped and labelled by the same stateless
enrichment as the batch curation, unioned, and counted.  The running counts
live in the stream's state (one entry per day, city and category -- bounded
by the calendar, not by the rows), and the checkpoint records which files
were read, so a restarted job neither loses nor double-counts a row.

No watermark is set: incidents are often reported long after they occur,
and a watermark on the occurrence date would drop those late reports.
After every micro-batch the complete current counts are published as a new
version; readers (see :func:`blotter.sources.files.read_current`) always find a whole table.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from blotter.plans.curation import FEED_TABLES, THREE_CITY, Profile, enrich
from blotter.sources import files
from blotter.sources.feeds import FEEDS, FeedSpec, harmonize, union_feeds

GROUP = ["occurred_date", "city", "crime_category"]
#: Files that already wait are read in so many steps at most, as every step publishes a whole table.
STEPS = 8


def arrived_schema(spark: SparkSession, spec: FeedSpec, folder: str) -> T.StructType:
    """The columns of the Parquet files in a folder, or those of the feed as usually spelled if none has arrived."""
    try:
        return files.text_schema(spark.read.option("mergeSchema", True).parquet(folder).columns)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    return files.text_schema(spec.raw_columns)


def feed_stream(spark: SparkSession, spec: FeedSpec, folder: str, fmt: str = "parquet",
                schema: T.StructType | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly arrived files of one feed layout, as all-text rows.

    For CSV the schema must list every column in file order.  For Parquet it is
    taken from the files that lie there when the job starts, so columns may be
    spelled as in any feed, and a feed that lacks one is refused.
    """
    reader = spark.readStream.schema(schema or arrived_schema(spark, spec, folder)).format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").option("escape", '"')
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def arriving_incidents(streams: list[tuple[FeedSpec, DataFrame]], profile: Profile = THREE_CITY) -> DataFrame:
    """Labelled incidents of all feed streams."""
    return enrich(union_feeds([harmonize(df, spec) for spec, df in streams]), profile)


def daily_counts(streams: list[tuple[FeedSpec, DataFrame]], profile: Profile = THREE_CITY) -> DataFrame:
    """(occurred_date, city, crime_category, n) over the union of the feed streams."""
    return arriving_incidents(streams, profile).groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"))


def publish_table(table_path: str):
    """foreachBatch sink publishing the complete current counts as a new version."""
    def write(batch: DataFrame, batch_id: int) -> None:
        files.publish_version(batch, table_path, batch_id)
    return write


def start_live_counts(spark: SparkSession, landing: dict[str, str], checkpoint: str, table_path: str,
                      fmt: str = "parquet", schemas: dict[str, T.StructType] | None = None,
                      available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Starts (or resumes, from ``checkpoint``) the live daily-count job.

    ``landing`` maps each source tag to the folder (or glob) its files
    arrive in; the folder must exist when the job starts.
    ``available_now`` reads everything that has arrived and stops; otherwise
    the job runs on a ``processing_time`` trigger until stopped.
    """
    streams = [(FEEDS[src], feed_stream(spark, FEEDS[src], folder, fmt, (schemas or {}).get(src)))
               for src, folder in landing.items()]
    counts = daily_counts(streams)
    writer = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
              .foreachBatch(publish_table(table_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def table_streams(spark: SparkSession, folder: str) -> list[tuple[FeedSpec, DataFrame]]:
    """The feed tables of a folder where they lie, read file by file or, where there are many, in `STEPS` steps."""
    streams = []
    for source, names in FEED_TABLES.items():
        path = f"{folder.rstrip('/')}/{{{','.join(names)}}}.parquet"
        waiting = len(spark.read.parquet(path).inputFiles())
        streams.append((FEEDS[source], feed_stream(spark, FEEDS[source], path, max_files_per_trigger=math.ceil(waiting / STEPS))))
    return streams


def live_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Streams the feed tables of ``folder``; returns the counts."""
    run = files.run_folder(spark, "live_daily_counts")
    query = (daily_counts(table_streams(spark, folder)).writeStream.outputMode("complete").option("checkpointLocation", f"{run}/checkpoint")
             .foreachBatch(publish_table(f"{run}/daily_counts")).trigger(availableNow=True).start())
    query.awaitTermination()
    return files.read_current(spark, f"{run}/daily_counts")
