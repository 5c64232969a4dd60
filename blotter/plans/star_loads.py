"""Loading feed files into the star schema one after another.

A load writes only what is new, into a folder of its own, and counts once its
rows are in the log.  A table is made of the parts of all logged loads, so

* ids given by earlier loads never change,
* loading a batch again changes nothing,
* a load that was stopped leaves no trace in the tables and can be repeated.

One load runs at a time.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from blotter.operators import star
from blotter.operators.numbering import surrogate_key
from blotter.plans import jobs
from blotter.sources import files

LOG_SCHEMA = "batch int, name string, table string, rows_added bigint, rows_total bigint, path string"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per load and table: what it added, the rows since, and the folder of the new rows."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{root}/log")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def read_star_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A dimension or the fact table as all loads so far have left it."""
    return spark.read.parquet(*[row.path for row in read_log(spark, root).where(F.col("table") == table).collect()])


def new_tuples(curated: DataFrame, name: str, held: DataFrame | None, rows_held: int) -> DataFrame:
    """The tuples that a dimension doesn't hold yet (nulls equal), with new ids.

    Ids have the group of :func:`surrogate_key` and a position in it.  Positions
    start after the rows held, more than any earlier load gave out.
    """
    keys, id_col = star.DIMENSIONS[name]
    tuples = curated.select(*keys).dropDuplicates()
    if held is not None:
        known = held.select(*[F.col(key).alias(f"_held_{key}") for key in keys])
        same = reduce(lambda a, b: a & b, [F.col(key).eqNullSafe(F.col(f"_held_{key}")) for key in keys])
        tuples = tuples.join(known, same, "left_anti")
    return surrogate_key(tuples, keys, id_col).withColumn(id_col, F.col(id_col) + rows_held)


def load_batch(spark: SparkSession, root: str, master: DataFrame, name: str) -> None:
    """Adds the incidents of one batch, given in the master layout, to the star schema at `root`.

    `name` tells batches apart: one that is in the log is not loaded again.
    """
    log: list[Row] = read_log(spark, root).collect()  # six rows a load
    if name in {row.name for row in log}:
        return
    batch = max((row.batch for row in log), default=0) + 1
    totals = {table: sum(row.rows_added for row in log if row.table == table) for table in [*star.DIMENSIONS, "fact"]}
    parts = {table: [row.path for row in log if row.table == table] for table in totals}
    out = f"{root}/loads/{uuid.uuid4().hex}"

    curated = jobs.read_curated(spark, jobs.publish_curated(spark, files.write_parquet(master, f"{out}/master"), out))
    added = {}
    for table in star.DIMENSIONS:
        held = spark.read.parquet(*parts[table]) if parts[table] else None
        added[table] = partial(files.write_parquet, new_tuples(curated, table, held, totals[table]), f"{out}/{table}")
    paths = jobs.concurrently(added)
    dimensions = {table: spark.read.parquet(*parts[table], path) for table, path in paths.items()}
    numbered = curated.withColumn("case_num", F.col("case_num") + totals["fact"])
    paths["fact"] = files.write_parquet(star.fact_incidents(numbered, dimensions), f"{out}/fact")

    entries = [(batch, name, row.table, row.rows, totals[row.table] + row.rows, paths[row.table])
               for row in jobs.manifest(spark, paths).collect()]
    spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/log")
