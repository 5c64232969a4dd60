"""Reports for planning patrols: allocation, bases, comparison with last year, lasting changes, and a test of the forecasts."""

from __future__ import annotations

import datetime as dt
import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import rules, scalars
from blotter.operators.reports import zero_filled

GROUP = ["city", "area_name", "crime_category"]


def patrol_allocation(enriched: DataFrame, patrols_per_week: int = 10_000) -> DataFrame:
    """(city, area_name, day_name, time_of_day, n, patrols): a city's patrols in proportion to its incidents.

    Quotas are rounded down, and what is left goes to the largest remainders,
    so each city's patrols add up exactly.
    """
    clock = F.col("occurred_time")
    counts = enriched.where(
        F.col("area_name").isNotNull() & F.col("occurred_date").isNotNull() & scalars.clock_hour(clock).isNotNull()).groupBy(
        "city", "area_name", scalars.day_name(F.col("occurred_date")).alias("day_name"),
        rules.time_of_day(clock).alias("time_of_day")).agg(F.count("*").alias("n"))
    city = Window.partitionBy("city")
    shared = counts.withColumn("_total", F.sum("n").over(city)).selectExpr(
        "*", f"{patrols_per_week}L * n DIV _total AS _whole", f"{patrols_per_week}L * n % _total AS _rest")
    by_rest = city.orderBy(F.desc("_rest"), "area_name", "day_name", "time_of_day")
    extra = F.row_number().over(by_rest) <= patrols_per_week - F.sum("_whole").over(city)
    return shared.select("city", "area_name", "day_name", "time_of_day", "n", (F.col("_whole") + extra.cast("long")).alias("patrols"))


def period_comparison(enriched: DataFrame, as_of: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """(city, area_name, crime_category, period, n_current, n_previous, change_pct) of distinct cases.

    Periods are the 7 days, the 28 days and the year up to `as_of`, each
    against the same period a year earlier.
    """
    day = F.col("occurred_date")
    spans = []
    for current in (True, False):
        end = F.lit(as_of) if current else F.add_months(F.lit(as_of), -12)
        for period, start in (("7 days", F.date_sub(end, 6)), ("28 days", F.date_sub(end, 27)), ("year to date", F.trunc(end, "year"))):
            spans.append(F.when(day.between(start, end), F.struct(F.lit(period).alias("period"), F.lit(current).alias("current"))))
    # The filter on dates reaches the rows before they are multiplied.
    year_before = F.add_months(F.lit(as_of), -12)
    cases = enriched.where(day.between(F.least(F.trunc(year_before, "year"), F.date_sub(year_before, 27)), F.lit(as_of))).select(
        *GROUP, "case_id", F.inline(F.filter(F.array(*spans), lambda span: span.isNotNull()))).distinct()
    counted = cases.groupBy(*GROUP, "period").agg(F.count_if("current").alias("n_current"), F.count_if(~F.col("current")).alias("n_previous"))
    change = F.try_divide(F.lit(100.0) * (F.col("n_current") - F.col("n_previous")), F.col("n_previous"))
    return counted.withColumn("change_pct", change)


def forecast_backtest(enriched: DataFrame, test_year: int = 2024) -> DataFrame:
    """(city, area_name, crime_category, month, actual, naive, forecast) for each month of a past year.

    The forecast is the group's monthly mean over the two years before,
    leaning towards the last one; naive is the same month a year earlier.
    Only incidents before `test_year` enter either.
    """
    day = F.col("occurred_date")
    monthly = enriched.where(F.col("area_name").isNotNull() & day.isNotNull() & (F.year(day) <= test_year)).groupBy(
        *GROUP, F.trunc(day, "month").alias("month")).agg(F.count("*").alias("n"))
    in_year = [F.coalesce(F.sum(F.when(F.year("month") == test_year - back, F.col("n"))), F.lit(0)) for back in (1, 2)]
    groups = monthly.where(F.year("month") < test_year).groupBy(*GROUP).agg(((2 * in_year[0] + in_year[1]) / 36).alias("forecast"))
    first = F.lit(dt.date(test_year, 1, 1))
    months = groups.withColumn("month", F.explode(F.sequence(first, F.add_months(first, 11), F.expr("INTERVAL 1 MONTH"))))
    actual = monthly.where(F.year("month") == test_year).withColumnRenamed("n", "actual")
    naive = monthly.where(F.year("month") == test_year - 1).select(*GROUP, F.add_months("month", 12).alias("month"), F.col("n").alias("naive"))
    keys = [*GROUP, "month"]
    return months.join(actual, keys, "left").join(naive, keys, "left").select(
        *keys, F.coalesce("actual", F.lit(0)).alias("actual"), F.coalesce("naive", F.lit(0)).alias("naive"), "forecast")


def cover_cells(sets: pd.DataFrame, bases: int, reach: int) -> list[tuple[int, int, int, int]]:
    """position, cell_lat, cell_lon and newly reached cases of the bases of one city.

    ``sets`` has the cells of the cases, and how many cases have just these.
    What a cell would add only shrinks as bases are placed, so a cell whose
    newly counted cases still beat all earlier counts is the best one.
    """
    around = [(y, x) for y in range(-reach, reach + 1) for x in range(-reach, reach + 1)]
    reached_from: dict[tuple[int, int], set[int]] = {}
    for i, cells in enumerate(sets.cells):
        for cell in cells:
            for y, x in around:
                reached_from.setdefault((cell["cell_lat"] + y, cell["cell_lon"] + x), set()).add(i)
    cases, open_ = sets.n.to_numpy(), np.ones(len(sets), dtype=bool)
    members = {cell: np.fromiter(found, dtype=np.int64) for cell, found in reached_from.items()}
    best = [(-int(cases[found].sum()), *cell) for cell, found in members.items()]
    heapq.heapify(best)
    placed: list[tuple[int, int, int, int]] = []
    while best and len(placed) < bases and open_.any():
        _, *cell = heapq.heappop(best)
        found = members[tuple(cell)]
        now = (-int(cases[found[open_[found]]].sum()), *cell)
        if best and now > best[0]:
            heapq.heappush(best, now)
            continue
        open_[found] = False
        placed.append((len(placed) + 1, *cell, -now[0]))
    return placed


def patrol_base_sites(enriched: DataFrame, bases: int = 20, reach: int = 2, cells_per_degree: int = 100) -> DataFrame:
    """(city, position, cell_lat, cell_lon, n_new, share_reached): bases placed one after another where they reach most new cases.

    A base reaches the cells up to ``reach`` away in both directions.  Cases
    with the same cells are counted in Spark first, so a city's task holds its
    map and not its cases.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = enriched.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    cell = F.struct(F.floor(lat * cells_per_degree).alias("cell_lat"), F.floor(lon * cells_per_degree).alias("cell_lon"))
    sets = rows.groupBy("city", "source", "case_id").agg(F.sort_array(F.collect_set(cell)).alias("cells")).groupBy(
        "city", "cells").agg(F.count("*").alias("n"))

    def place(city: pd.DataFrame) -> pd.DataFrame:
        placed = pd.DataFrame(cover_cells(city, bases, reach), columns=["position", "cell_lat", "cell_lon", "n_new"])
        return placed.assign(city=city.city.iloc[0], share_reached=placed.n_new.cumsum() / city.n.sum())

    return sets.groupBy("city").applyInPandas(
        place, "city string, position int, cell_lat long, cell_lon long, n_new long, share_reached double")


def level_runs(counts: np.ndarray, shortest: int = 6) -> list[int]:
    """Where the runs of a series start that it is best cut into.

    The sum of squared differences from the runs' means and a penalty for each
    run is smallest.  Every way to cut the series is covered by working back
    from its end.
    """
    n = len(counts)
    if n < 2 * shortest:
        return [0]
    # Whole numbers, so that equal cuts have equal sums.
    sums, squares = (np.append(0, np.cumsum(counts.astype(np.int64) ** power)) for power in (1, 2))
    penalty = 3 * (np.diff(counts.astype(np.float64)) ** 2).mean() / 2 * math.log(n)
    cost, runs, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64), np.zeros(n + 1, dtype=np.int64)
    cost[n] = 0
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        total = sums[ends] - sums[start]
        tried = squares[ends] - squares[start] - total * total / (ends - start) + penalty + cost[ends]
        if not np.isfinite(tried).any():
            continue
        equal = np.flatnonzero(tried <= tried.min() + 1e-9 * max(1.0, float(squares[n])))
        at = equal[np.lexsort((equal, runs[ends[equal]]))[0]]
        cost[start], runs[start], following[start] = tried[at], runs[ends[at]] + 1, ends[at]
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def area_level_shifts(enriched: DataFrame) -> DataFrame:
    """(city, area_name, first_month, last_month, mean, change): the runs of months in which an area's level of crime stayed the same.

    Every area's series covers all months of the data, months without incidents
    counting 0.  Spark counts the months; a task holds one number a month.
    """
    rows = enriched.where(F.col("area_name").isNotNull() & F.col("occurred_date").isNotNull())
    counts = rows.groupBy("city", "area_name", F.trunc("occurred_date", "month").alias("month")).agg(F.count("*").alias("n"))

    def cut(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("month", ignore_index=True)
        starts = level_runs(series.n.to_numpy())
        ends = [*starts[1:], len(series)]
        means = pd.Series([series.n[a:b].mean() for a, b in zip(starts, ends)])
        return pd.DataFrame({"city": series.city[0], "area_name": series.area_name[0], "first_month": series.month[starts].to_numpy(),
                             "last_month": series.month[[end - 1 for end in ends]].to_numpy(), "mean": means, "change": means.diff()})

    return zero_filled(counts, ["city", "area_name"], "month", "INTERVAL 1 MONTH").groupBy("city", "area_name").applyInPandas(
        cut, "city string, area_name string, first_month date, last_month date, mean double, change double").withColumn(
        "change", F.nanvl("change", F.lit(None).cast("double")))
