"""Reading and writing tables, and the shared work folder.

Paths are any Hadoop-compatible URI.  Tables move between layers as Parquet,
so later stages get column pruning and predicate pushdown; CSV is offered for
exports that must be text.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

# CSV options that keep text exactly as written: doubled-quote escaping and
# no trimming of leading or trailing spaces.
CSV_READ_OPTIONS = {"header": "true", "escape": '"',
                    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
CSV_WRITE_OPTIONS = {"header": "true", "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# Null marker of the CSV files this library writes.  Empty text is written as
# "" and a null as \N, so a round trip keeps the two apart (with an empty
# field for null, both would read back as null).  Raw feed exports keep
# Spark's default: an empty field is null.
EXPORT_NULL = "\\N"


def _texts(df: DataFrame, pattern: str, replacement: str) -> DataFrame:
    """Replaces a pattern, of texts that start with a backslash, in all text columns."""
    def replaced(name: str) -> Column:
        text = F.col(f"`{name}`")
        # Hardly any text starts so, and the comparison costs far less than the pattern.
        return F.when(text.startswith("\\"), F.regexp_replace(text, pattern, replacement)).otherwise(text).alias(name)

    return df.select(*[replaced(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema.fields])


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their published layers and lineage cuts below it.  Only a
    local session without the setting gets a fresh temporary folder (and the
    checkpoint directory is pointed at it); on a cluster the setting is
    required, as a machine-local folder would not be visible to executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="blotter-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below :func:`work_root`."""
    return f"{work_root(spark)}/blotter/{job}/{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` files."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def parquet_scan(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Reads Parquet (self-describing schema)."""
    paths = [path] if isinstance(path, str) else path
    return spark.read.parquet(*paths)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Reads table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(folder, name))


def csv_scan(spark: SparkSession, paths: str | list[str], schema: T.StructType | None = None,
             null_value: str | None = None, multi_line: bool = False) -> DataFrame:
    """Reads headed CSV; without a schema every column is text (no inference pass).

    With ``multi_line`` values may span lines; Spark then reads each file in
    one task, so a large export should be many files.

    ``null_value`` is the text that stands for null (``EXPORT_NULL`` for files
    this library wrote); by default an empty field is null.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("multiLine", multi_line)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def csv_scan_inferred(spark: SparkSession, path: str, null_value: str | None = None) -> DataFrame:
    """Reads a headed CSV file or folder and infers column types (one extra pass)."""
    reader = spark.read.options(**CSV_READ_OPTIONS).options(inferSchema=True, multiLine=True)
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    return reader.csv(path)


def has_line_breaks(df: DataFrame) -> bool:
    """Whether any text or column name of a table holds a line break, so that its CSV rows can span lines."""
    if any(re.search(r"[\r\n]", name) for name in df.columns):
        return True
    broken = [F.col(f"`{f.name}`").rlike(r"[\r\n]") for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return bool(broken) and not df.where(reduce(lambda a, b: a | b, broken)).isEmpty()


def read_export(spark: SparkSession, path: str, schema: T.StructType | None = None, multi_line: bool = True) -> DataFrame:
    """Reads back a CSV written by :func:`csv_sink`, with its schema or inferred types.

    Without ``multi_line``, for exports of which no value spans lines (see
    :func:`has_line_breaks`), many tasks share a large file.
    """
    exported = (csv_scan_inferred(spark, path, EXPORT_NULL) if schema is None
                else csv_scan(spark, path, schema, EXPORT_NULL, multi_line))
    return _texts(exported, r"^\\(\\+N)\z", "$1")


def text_schema(columns: list[str]) -> T.StructType:
    """All-text schema over the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def read_feed(spark: SparkSession, path: str, **csv_options) -> DataFrame:
    """Reads a raw feed file with all its columns as text, CSV (see :func:`csv_scan`) or Parquet by extension."""
    if path.lower().endswith((".csv", ".csv.gz", ".txt")):
        return csv_scan(spark, path, **csv_options)
    df = spark.read.parquet(path)
    if all(isinstance(f.dataType, T.StringType) for f in df.schema.fields):
        return df
    return df.select(*[F.col(f"`{c}`").cast("string").alias(c) for c in df.columns])


def read_feed_table(spark: SparkSession, folder: str, name: str, **csv_options) -> DataFrame:
    """Reads the feed ``name`` of a folder, from ``<name>.parquet`` or else from ``<name>.csv``."""
    try:
        return read_feed(spark, table_path(folder, name))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    return read_feed(spark, f"{folder.rstrip('/')}/{name}.csv", **csv_options)


def with_row_id(written: DataFrame, name: str = "_row_id") -> DataFrame:
    """Adds a number that a row of written Parquet files has on every read, however the files are split."""
    return written.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(name))


def compact_output(df: DataFrame, files: int | None) -> DataFrame:
    """Sets the number of output files; ``None`` keeps the write fully parallel.

    One file means one task writes everything, so ask for it only when a
    consumer needs a single file.
    """
    if files is None:
        return df
    return df.repartition(files)


def read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Reads Parquet that ``df`` was written to, with ``df``'s schema (no footer job)."""
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  compression: str = "zstd") -> str:
    """Writes Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite").option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish_version(df: DataFrame, root: str, version: int) -> None:
    """Writes a whole table as one version below ``root`` and then makes it the current one.

    Readers of :func:`read_current` find the version before until the new one
    is complete.  Publishing the same version again replaces it.
    """
    write_parquet(df, f"{root}/rows/version={version}")
    write_parquet(df.sparkSession.range(1), f"{root}/complete/version={version}")


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The latest complete version that :func:`publish_version` wrote."""
    latest = spark.read.parquet(f"{root}/complete").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{root}/rows/version={latest}")


def csv_sink(df: DataFrame, path: str, files: int | None = None, compression: str = "none") -> str:
    """Writes headed CSV, replacing earlier output; text is written untrimmed.

    Nulls are written as ``EXPORT_NULL`` and empty text as ``""``.  A text that
    reads like the null marker gets one more backslash, which
    :func:`read_export` takes off again.
    """
    (compact_output(_texts(df, r"^(\\+N)\z", r"\\$1"), files).write.mode("overwrite").options(**CSV_WRITE_OPTIONS)
     .option("nullValue", EXPORT_NULL).csv(path, compression=compression))
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet", files: int | None = None) -> str:
    """Writes a table in ``fmt`` ("parquet" or "csv"), replacing earlier output."""
    if fmt == "parquet":
        return write_parquet(compact_output(df, files), path)
    if fmt == "csv":
        return csv_sink(df, path, files)
    raise ValueError(f"unsupported format {fmt!r}")


def read_written(spark: SparkSession, path: str, fmt: str = "parquet",
                 schema: T.StructType | None = None) -> DataFrame:
    """Reads back a table written by :func:`write_table`."""
    if fmt == "parquet":
        return spark.read.parquet(path)
    return read_export(spark, path, schema)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, compression: str = "snappy",
                   schema: T.StructType | None = None) -> DataFrame:
    """Converts a headed CSV export to typed Parquet, replacing earlier output; returns the written table.

    Without ``schema`` the types are inferred, which costs an extra pass and
    can read code-like text ('0942') as a number; pass the exporter's schema
    when it is known, so every type and value is kept.
    """
    write_parquet(read_export(spark, src, schema), dst, compression=compression)
    return spark.read.parquet(dst)


def publish_layers(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   fmt: str = "parquet") -> DataFrame:
    """Writes each table to ``root/<name>`` and returns a ``(table, rows)`` manifest.

    Row counts are taken from the written folders, so the manifest states
    what a reader of the published output will find.
    """
    parts = []
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_table(df, path, fmt)
        written = read_written(spark, path, fmt, df.schema if fmt == "csv" else None)
        parts.append(written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows"))
    manifest = parts[0]
    for p in parts[1:]:
        manifest = manifest.unionByName(p)
    return manifest


def catalog_register(spark: SparkSession, db: str, table: str, path: str, fmt: str = "parquet",
                     db_location: str | None = None, schema: T.StructType | None = None) -> str:
    """Registers a written folder as ``db.table`` so analysts can query it by name.

    Creates the database when absent and replaces an earlier registration of
    the same name.  A given ``schema`` spares the job that would infer it.  The table is external: dropping the registration leaves
    the files alone.
    """
    location = f" LOCATION '{db_location}'" if db_location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{location}")
    name = f"`{db}`.`{table}`"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    if schema is None:
        spark.catalog.createTable(f"{db}.{table}", path=path, source=fmt)
    else:
        spark.catalog.createTable(f"{db}.{table}", path=path, source=fmt, schema=schema)
    return f"{db}.{table}"


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str) -> DataFrame:
    """Runs caller-supplied SQL over ``df`` exposed as the temporary view ``view``."""
    df.createOrReplaceTempView(view)
    return spark.sql(query)
