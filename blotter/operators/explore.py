"""Profiling, frequency and cross-tabulation operators for analysis extracts.

Each operator is one or two aggregations with map-side partial aggregation,
so a hot value (one offence type holding a third of the rows) is reduced in
every task before the shuffle.  Ordering and position numbering only ever
run over aggregated rows -- one per distinct value -- never over incidents.

Null grouping values are left out unless an operator says otherwise, as
analysts expect from frequency tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _rows_of(values: list[Column]) -> Column:
    """One output row per struct: used to turn a one-row aggregate into a long table."""
    return F.inline(F.array(*values))


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose ``col`` equals ``value`` exactly; null never matches (pushed to the scan)."""
    return df.where(df[col] == F.lit(value))


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and so repeatable) when ``order_by`` is given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    """The distinct values (strata) of one column, null included."""
    return df.select(col).distinct()


def distinct_tuples(df: DataFrame, cols: list[str]) -> DataFrame:
    """Distinct attribute tuples; nulls compare equal."""
    return df.select(*cols).dropDuplicates()


def profile_columns(df: DataFrame) -> DataFrame:
    """(column_name, data_type, rows, non_null) for every column, in one pass."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count(df[c]).alias(f"_nn{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col("_rows").alias("rows"), F.col(f"_nn{i}").alias("non_null"))
        for i, f in enumerate(df.schema.fields)
    ]
    return one.select(_rows_of(rows))


_SKETCHABLE = (T.StringType, T.IntegerType, T.LongType, T.BinaryType)


def distinct_counts(df: DataFrame, approx: bool = False, lg_config_k: int = 14,
                    name: str = "n_distinct") -> DataFrame:
    """(column_name, n) distinct non-null values per column, in one pass.

    ``approx`` builds one HyperLogLog sketch per column (2^lg_config_k
    buckets, relative error about 1.04 / sqrt(2^lg_config_k), 0.8% at the
    default): a few kilobytes per column and task, deterministic, and no
    shuffle of values -- sketches from all tasks are merged.
    """
    if approx:
        def sketchable(f: T.StructField):
            return df[f.name] if isinstance(f.dataType, _SKETCHABLE) else df[f.name].cast("string")
        aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(f), lg_config_k)).alias(f"_d{i}")
                for i, f in enumerate(df.schema.fields)]
    else:
        aggs = [F.count_distinct(df[c]).alias(f"_d{i}") for i, c in enumerate(df.columns)]
    one = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"_d{i}").cast("long").alias(name))
            for i, c in enumerate(df.columns)]
    return one.select(_rows_of(rows))


def value_counts(df: DataFrame, col: str, name: str | None = None, dropna: bool = True) -> DataFrame:
    """(value, n): rows per value of ``col``."""
    out = df.groupBy(df[col].alias(name or col)).agg(F.count(F.lit(1)).alias("n"))
    return out.where(F.col(name or col).isNotNull()) if dropna else out


def value_shares(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """(value, n, pct): pct = 100 * n / rows with a non-null value, unrounded."""
    counts = value_counts(df, col, name)
    total = F.sum("n").over(Window.partitionBy())
    return counts.withColumn("pct", F.lit(100.0) * F.col("n") / total)


def yearly_counts(df: DataFrame, year: str | Column, name: str = "year") -> DataFrame:
    """(year, n) in year order; years without rows are absent."""
    y = F.year(year) if isinstance(year, Column) else F.col(year)
    return (df.select(y.alias(name)).where(F.col(name).isNotNull())
            .groupBy(name).agg(F.count(F.lit(1)).alias("n")).orderBy(name))


def crosstab_counts(df: DataFrame, row: str, col: str, values: list, names: list[str],
                    row_name: str | None = None) -> DataFrame:
    """Row value x listed column values -> counts, zero-filled.

    Rows with a null row or column value are left out.  The column values are
    given, so there is no discovery job and the schema is fixed.
    """
    kept = df.where(df[row].isNotNull() & df[col].isNotNull())
    aggs = [F.count_if(kept[col] == F.lit(v)).alias(n) for v, n in zip(values, names)]
    return kept.groupBy(kept[row].alias(row_name or row)).agg(*aggs)


def presence_rate(df: DataFrame, col: str, name: str = "pct") -> DataFrame:
    """Percentage of all rows in which ``col`` is present (not null), unrounded; null for no rows."""
    return df.agg(F.try_divide(F.lit(100.0) * F.count(df[col]), F.count(F.lit(1))).alias(name))


def presence_split(df: DataFrame, col: str, labels: tuple[str, str] = ("Weapon Involved", "No Weapon")
                   ) -> DataFrame:
    """Two rows (label, pct): present and absent percentages of all rows; they sum to 100."""
    rate = presence_rate(df, col, "_p")
    return rate.select(_rows_of([
        F.struct(F.lit(labels[0]).alias("label"), F.col("_p").alias("pct")),
        F.struct(F.lit(labels[1]).alias("label"), (F.lit(100.0) - F.col("_p")).alias("pct")),
    ]))


def presence_crosstab(df: DataFrame, col: str, by: str, name: str = "weapon",
                      labels: tuple[str, str] = ("Weapon Used", "No Weapon"),
                      by_names: tuple[str, str] = ("arrest_false", "arrest_true")) -> DataFrame:
    """Presence class of ``col`` x boolean ``by`` -> counts, zero-filled; null ``by`` left out."""
    kept = df.where(df[by].isNotNull())
    cls = F.when(kept[col].isNotNull(), F.lit(labels[0])).otherwise(F.lit(labels[1])).alias(name)
    return kept.groupBy(cls).agg(F.count_if(~kept[by]).alias(by_names[0]),
                                 F.count_if(kept[by]).alias(by_names[1]))


def pivot_counts_long(df: DataFrame, row: str, col: str, row_name: str | None = None,
                      col_name: str | None = None, parts: int = 64) -> DataFrame:
    """Row value x column value counts in long form, zero-filled over the full grid.

    The grid is every row value that has at least one non-null column value,
    times every distinct non-null column value.  The column values are dealt
    into ``parts`` by hash and every row value is joined with each part, so
    the grid may be of any size and no task holds all column values.
    """
    row_name, col_name = row_name or row, col_name or col
    both = df.where(df[row].isNotNull() & df[col].isNotNull()).select(
        df[row].alias(row_name), df[col].alias(col_name))
    counts = both.groupBy(row_name, col_name).agg(F.count(F.lit(1)).alias("n"))
    columns = counts.select(col_name).distinct().withColumn("_part", F.pmod(F.xxhash64(col_name), F.lit(parts)))
    rows = counts.select(row_name).distinct().withColumn(
        "_part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    return (rows.join(columns, "_part").join(counts, [row_name, col_name], "left")
            .select(row_name, col_name, F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def modal_value(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """(value, n) of the most frequent non-null value; ties go to the smallest value."""
    name = name or col
    return value_counts(df, col, name).orderBy(F.desc("n"), F.asc(name)).limit(1)


def top_category_trend(df: DataFrame, col: str, year: str, name: str | None = None,
                       year_name: str = "year") -> DataFrame:
    """(value, year, n): yearly counts of the most frequent value, in year order."""
    name = name or col
    top = modal_value(df, col, "_mode").select("_mode")
    rows = df.where(df[year].isNotNull()).join(F.broadcast(top), df[col] == top["_mode"], "left_semi")
    return (rows.groupBy(rows[col].alias(name), rows[year].alias(year_name))
            .agg(F.count(F.lit(1)).alias("n")).orderBy(year_name))


def top_k_values(df: DataFrame, col: str, k: int = 10, name: str | None = None) -> DataFrame:
    """(position, value, n) of the ``k`` most frequent non-null values.

    Ties are broken by value, so positions are repeatable.  The global top-k
    runs as a ``TakeOrderedAndProject`` (each task keeps only its own top k);
    positions are numbered over those k rows only.
    """
    name = name or col
    top = value_counts(df, col, name).orderBy(F.desc("n"), F.asc(name)).limit(k)
    pos = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(name)))
    return top.select(pos.alias("position"), name, "n")


def frequency_order(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """(position, value, n) of every non-null value, most frequent first (ties by value).

    Numbering runs over the aggregated values (one row per distinct value).
    """
    name = name or col
    counts = value_counts(df, col, name)
    pos = F.row_number().over(Window.orderBy(F.desc("n"), F.asc(name)))
    return counts.select(pos.alias("position"), name, "n")
