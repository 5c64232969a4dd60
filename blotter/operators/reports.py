"""Incident reports for dashboards, over the enriched (curated) incident rows.

Every report aggregates first -- with map-side partial aggregation, so a hot
city, area or cell is reduced inside each task -- and ranks, zero-fills or
rolls up only the aggregated rows, whose number is bounded by the
vocabularies (cities, areas, categories, hours, years), not by incidents.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions import scalars

def _count() -> Column:
    return F.count(F.lit(1))


def _top_per_group(counts: DataFrame, group: list[str], order: list[Column], k: int) -> DataFrame:
    """Rows ranked 1..k within each group (``position``).

    A ``row_number() <= k`` filter lets Spark cut each group to k rows inside
    every task before the shuffle (window group limit).
    """
    pos = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return counts.withColumn("position", pos).where(F.col("position") <= k)


def city_category_counts(enriched: DataFrame) -> DataFrame:
    """(city, crime_category, n): incidents per city and crime category."""
    return enriched.groupBy("city", "crime_category").agg(_count().alias("n"))


def top_crimes_by_city(enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k most common crime categories of each city with their share of the city's rows.

    The ranking runs on the counts alone, so Spark can cut each city to k rows
    inside every task; the city totals (one row per city) are joined back for
    the shares.
    """
    counts = city_category_counts(enriched)
    totals = counts.groupBy("city").agg(F.sum("n").alias("_city_n"))
    top = _top_per_group(counts, ["city"], [F.desc("n"), F.asc("crime_category")], k)
    return top.join(F.broadcast(totals), "city").select(
        "city", F.col("position").cast("int").alias("position"), "crime_category", "n",
        (F.col("n") / F.col("_city_n")).alias("share"))


def peak_hours(enriched: DataFrame) -> DataFrame:
    """Counts by city, weekday and hour, ranked within city and weekday (ties share a rank).

    Rows without a valid clock hour or occurrence date are left out.
    """
    hour = scalars.clock_hour(F.col("occurred_time"))
    rows = enriched.select("city", scalars.day_name(F.col("occurred_date")).alias("day_name"),
                           hour.alias("hour")).where(F.col("hour").isNotNull() & F.col("day_name").isNotNull())
    counts = rows.groupBy("city", "day_name", "hour").agg(_count().alias("n"))
    rank = F.rank().over(Window.partitionBy("city", "day_name").orderBy(F.desc("n")))
    return counts.withColumn("rank", rank.cast("int"))


def weapon_trends(enriched: DataFrame) -> DataFrame:
    """Count and share of each weapon category per crime category and year.

    Only incidents that record a weapon (empty text counts) and have an
    occurrence date are used; shares sum to 1 within a crime category and year.
    """
    rows = enriched.where(F.col("weapon_description").isNotNull() & F.col("occurred_date").isNotNull())
    counts = rows.groupBy("crime_category", F.year("occurred_date").alias("year"), "weapon_category"
                          ).agg(_count().alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("crime_category", "year"))
    return counts.withColumn("share", share)


def hotspots(enriched: DataFrame, cells_per_degree: int = 100, k: int = 10) -> DataFrame:
    """The k busiest grid cells of each city; null and (0, 0) coordinates are left out."""
    lat, lon = F.col("latitude"), F.col("longitude")
    rows = enriched.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    cells = rows.groupBy(
        "city",
        F.floor(lat * cells_per_degree).cast("long").alias("cell_lat"),
        F.floor(lon * cells_per_degree).cast("long").alias("cell_lon"),
    ).agg(_count().alias("n"))
    top = _top_per_group(cells, ["city"], [F.desc("n"), F.asc("cell_lat"), F.asc("cell_lon")], k)
    return top.select("city", F.col("position").cast("int").alias("position"), "cell_lat", "cell_lon", "n")


def zero_filled(counts: DataFrame, group: list[str], period: str, step: str | None = None) -> DataFrame:
    """Counts per group and period, zero-filled over the span of all periods present.

    The span comes from an unpartitioned window over the counts (one row per
    group and period, bounded by the vocabularies and the calendar, not by
    incidents); each group's counts are gathered into a map of at most one
    entry per period, and the span is exploded against it.  The input is read
    once, and the result stays partitioned by ``group`` for later windows.
    """
    everything = Window.partitionBy()
    spanned = counts.withColumns({"_lo": F.min(period).over(everything), "_hi": F.max(period).over(everything)})
    per_group = spanned.groupBy(*group).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(period), F.col("n")))).alias("_n_by"),
        F.first("_lo").alias("_lo"), F.first("_hi").alias("_hi"))
    periods = F.sequence("_lo", "_hi") if step is None else F.sequence("_lo", "_hi", F.expr(step))
    exploded = per_group.select(*group, "_n_by", F.explode(periods).alias(period))
    return exploded.select(*group, period, F.coalesce(F.col("_n_by")[F.col(period)], F.lit(0)).cast("long").alias("n"))


def area_trend_anomalies(enriched: DataFrame, z: float = 2.0) -> DataFrame:
    """Zero-filled yearly counts per city area, with year-on-year change and z-score flag.

    Years run from the earliest to the latest occurrence year of the kept
    rows; z is computed against the area's own mean and population standard
    deviation over those years (null when the deviation is 0).
    """
    rows = enriched.where(F.col("area_name").isNotNull() & F.col("occurred_date").isNotNull())
    counts = rows.groupBy("city", "area_name", F.year("occurred_date").alias("year")).agg(_count().alias("n"))
    filled = zero_filled(counts, ["city", "area_name"], "year")
    area = Window.partitionBy("city", "area_name")
    # Mean and population variance from exact integer moments (count, sum and
    # sum of squares as decimals), divided once: no cancellation error, and a
    # deviation of exactly 0 is recognised as such.
    exact = F.col("n").cast("decimal(38,0)")
    count, total, squares = F.count("n").over(area), F.sum(exact).over(area), F.sum(exact * exact).over(area)
    mean = total.cast("double") / count
    variance = (count * squares - total * total).cast("double") / (count * count).cast("double")
    zscore = F.when(variance != 0, (F.col("n") - mean) / F.sqrt(variance))
    return (filled
            .withColumn("change", F.col("n") - F.lag("n").over(area.orderBy("year")))
            .withColumn("z", zscore)
            .withColumn("flagged", F.col("z").isNotNull() & (F.abs(F.col("z")) >= z))
            .select("city", "area_name", F.col("year").cast("int").alias("year"), "n",
                    F.col("change").cast("long").alias("change"), "z", "flagged"))


def patrol_windows(enriched: DataFrame, hours: int = 4) -> DataFrame:
    """The busiest run of ``hours`` consecutive hours (wrapping midnight) per city area.

    Hourly counts are spread to every start hour whose window covers them and
    summed, so each area needs 24 sums, not a scan per start hour.
    """
    hour = scalars.clock_hour(F.col("occurred_time"))
    rows = enriched.select("city", "area_name", hour.alias("hour")).where(
        F.col("area_name").isNotNull() & F.col("hour").isNotNull())
    hourly = rows.groupBy("city", "area_name", "hour").agg(_count().alias("n"))
    starts = F.array(*[F.pmod(F.col("hour") - F.lit(k), F.lit(24)) for k in range(hours)])
    windows = (hourly.select("city", "area_name", F.explode(starts).alias("start_hour"), "n")
               .groupBy("city", "area_name", "start_hour").agg(F.sum("n").alias("n")))
    best = _top_per_group(windows, ["city", "area_name"], [F.desc("n"), F.asc("start_hour")], 1)
    return best.select("city", "area_name", F.col("start_hour").cast("int").alias("start_hour"),
                       F.col("n").cast("long").alias("n"))


def dashboard_cube(enriched: DataFrame,
                   dims: tuple[str, ...] = ("city", "year", "crime_category", "location_category")
                   ) -> DataFrame:
    """Counts for every combination of the dimensions rolled up or not (a CUBE).

    The rows are first reduced to one per full dimension combination; the
    cube's 2^d grouping sets then expand only those few rows.
    ``grouping_id`` has bit 2^(d-1-i) set when dimension i is rolled up.
    """
    with_year = enriched.withColumn("year", F.year("occurred_date"))
    base = with_year.groupBy(*dims).agg(_count().alias("_n"))
    cube = base.cube(*dims).agg(F.grouping_id().cast("int").alias("grouping_id"),
                                F.sum("_n").cast("long").alias("n"))
    return cube.select(*dims, "grouping_id", "n")


def victim_profile_counts(enriched: DataFrame) -> DataFrame:
    """(city, victim_age_group, victim_sex, victim_race_group, n): who the victims are, per city.

    Null age bands (feeds without a victim age) are a group of their own.
    """
    return enriched.groupBy("city", "victim_age_group", "victim_sex", "victim_race_group").agg(
        _count().alias("n"))


def arrest_rate_trends(enriched: DataFrame) -> DataFrame:
    """Yearly arrest share per city and crime category.

    An arrest is an ``arrest_made`` flag reading 'true' in any letter case.
    The flag means different things per feed (an arrest status in the west, a
    completed offence in the east, the arrest flag in the midwest), so rates
    compare years and categories within a city, not cities.  Rows without an
    occurrence date are left out.
    """
    rows = enriched.where(F.col("occurred_date").isNotNull())
    arrested = F.lower(F.col("arrest_made")) == "true"
    counts = rows.groupBy("city", F.year("occurred_date").alias("year"), "crime_category").agg(
        _count().alias("n"), F.count_if(arrested).alias("arrests"))
    return counts.withColumn("arrest_rate", F.col("arrests") / F.col("n"))


def report_delay_outliers(enriched: DataFrame, days: int = 365) -> DataFrame:
    """(source, crime_category, n, late, late_share): incidents reported more than ``days`` after occurring.

    Only rows with both dates count.  For the midwest feed the report date is
    the record's last update, so its "late" rows are late updates.
    """
    rows = enriched.where(F.col("report_date").isNotNull() & F.col("occurred_date").isNotNull())
    late = F.datediff("report_date", "occurred_date") > days
    counts = rows.groupBy("source", "crime_category").agg(_count().alias("n"), F.count_if(late).alias("late"))
    return counts.withColumn("late_share", F.col("late") / F.col("n"))


def repeat_location_incidents(enriched: DataFrame, days: int = 30) -> DataFrame:
    """(city, place, incidents, repeats, repeat_share) for places with a repeat incident.

    A place is the incident's block or cross street, else its location text.
    An incident is a repeat when another incident at the same place occurred
    on an earlier day within ``days`` days, or earlier the same day (all but
    one of a day's incidents).  Rows are first reduced to one per place and
    day, so a place holding a third of all incidents becomes at most one row
    per calendar day; a range window over day numbers then looks back
    ``days`` days without pairing incidents.  Rows without a place or an
    occurrence date are left out.
    """
    place = F.coalesce(F.col("address_block"), F.col("location_name"))
    rows = enriched.select("city", place.alias("place"), "occurred_date").where(
        F.col("place").isNotNull() & F.col("occurred_date").isNotNull())
    daily = rows.groupBy("city", "place", F.unix_date("occurred_date").alias("_day")).agg(_count().alias("n"))
    back = Window.partitionBy("city", "place").orderBy("_day").rangeBetween(-days, -1)
    earlier = F.coalesce(F.sum("n").over(back), F.lit(0))
    repeats = F.when(earlier > 0, F.col("n")).otherwise(F.col("n") - 1)
    per_place = daily.withColumn("_repeats", repeats).groupBy("city", "place").agg(
        F.sum("n").cast("long").alias("incidents"), F.sum("_repeats").cast("long").alias("repeats"))
    return per_place.where(F.col("repeats") > 0).withColumn("repeat_share", F.col("repeats") / F.col("incidents"))


def monthly_city_counts(enriched: DataFrame) -> DataFrame:
    """(city, month, crime_category, n) with month the first day of the occurrence month."""
    rows = enriched.where(F.col("occurred_date").isNotNull())
    return rows.groupBy("city", F.trunc("occurred_date", "month").alias("month"), "crime_category"
                        ).agg(_count().alias("n"))


def report_lag_quantiles(enriched: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                         accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of report date minus occurrence date, in days, per city.

    ``percentile_approx`` keeps a fixed-size sketch per city (rank error about
    1/accuracy of the rows), so no city's lags are ever gathered in one place.
    """
    rows = enriched.where(F.col("report_date").isNotNull() & F.col("occurred_date").isNotNull())
    lag = F.datediff("report_date", "occurred_date")
    agg = rows.groupBy("city").agg(_count().alias("n"),
                                   F.percentile_approx(lag, list(quantiles), accuracy).alias("_q"))
    names = [f"p{str(q * 100).rstrip('0').rstrip('.').replace('.', '_')}" for q in quantiles]
    return agg.select("city", "n", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def top_values_per_group(df: DataFrame, group: str, value: str, k: int = 20,
                         value_name: str | None = None, count_name: str = "n") -> DataFrame:
    """The k most frequent non-null values of ``value`` per ``group``, in one pass.

    Counting is a hash aggregation with partial aggregation in every task
    (memory per task is bounded and spills), and the top-k filter is applied
    inside each task before the ranking shuffle.  The counts are exact.
    """
    value_name = value_name or value
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(group, F.col(value).alias(value_name)).agg(_count().alias(count_name)))
    top = _top_per_group(counts, [group], [F.desc(count_name), F.asc(value_name)], k)
    return top.select(group, F.col("position").cast("int").alias("position"), value_name, count_name)


def cluster_points(enriched: DataFrame, cell_degrees: float = 0.001) -> DataFrame:
    """Incident locations pre-aggregated into small cells: (city, latitude, longitude, _x, _y, weight).

    Null and (0, 0) coordinates are left out.  Incidents are grouped into
    ``cell_degrees`` cells (about 100 m by default); each cell keeps the mean
    position of its incidents and their number as its weight, so clustering
    works on at most one row per cell -- bounded by a city's area, not by its
    incidents -- while every incident still counts.  ``_x``/``_y`` project the
    positions to a local plane (longitude scaled by the cosine of the
    latitude) so distances are comparable in both directions.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    valid = enriched.where(lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0)))
    cells = valid.groupBy("city", F.floor(lat / cell_degrees).alias("_cy"), F.floor(lon / cell_degrees).alias("_cx")
                          ).agg(F.avg(lat).alias("latitude"), F.avg(lon).alias("longitude"),
                                _count().cast("double").alias("weight"))
    return cells.select("city", "latitude", "longitude",
                        (F.col("longitude") * F.cos(F.radians("latitude"))).alias("_x"),
                        F.col("latitude").alias("_y"), "weight")


def _no_clusters(spark) -> DataFrame:
    return spark.createDataFrame([], "city string, cluster int, n bigint, center_lat double, center_lon double")


def hotspot_clusters(points: DataFrame, cities: list[str], k: int = 8, seed: int = 42,
                     max_iter: int = 20) -> DataFrame:
    """Cluster each city's incident locations with weighted k-means; centres mark patrol hotspots.

    ``points`` comes from :func:`cluster_points` (cells weighted by their
    incident counts); write it out first when it is derived from the feeds,
    since every fit passes over it several times.  Each city is fitted
    separately with MLlib's distributed k-means (``cities`` comes from the
    feed specs, not from the data); a city without located incidents has no
    clusters.  The output lists every cluster: city,
    cluster, centre (incident-weighted mean position) and incident count.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    assembler = VectorAssembler(inputCols=["_x", "_y"], outputCol="_features")

    def fit(city: str) -> DataFrame:
        city_points = assembler.transform(points.where(F.col("city") == city))
        if city_points.isEmpty():
            return _no_clusters(points.sparkSession)
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster",
                       weightCol="weight").fit(city_points)
        w = F.col("weight")
        return model.transform(city_points).groupBy("city", "cluster").agg(
            F.sum(w).cast("long").alias("n"),
            (F.sum(w * F.col("latitude")) / F.sum(w)).alias("center_lat"),
            (F.sum(w * F.col("longitude")) / F.sum(w)).alias("center_lon"))

    # The fits are independent; submitting them from separate threads lets
    # Spark schedule their (many, short) iteration jobs side by side.
    with ThreadPoolExecutor(max_workers=max(1, len(cities))) as pool:
        parts = list(pool.map(fit, cities))
    clusters = parts[0]
    for p in parts[1:]:
        clusters = clusters.unionByName(p)
    return clusters.select("city", F.col("cluster").cast("int").alias("cluster"), "center_lat",
                           "center_lon", "n")


def area_crime_forecast(enriched: DataFrame) -> DataFrame:
    """Next-month incident count per city area and crime category, from a linear trend.

    A group's history runs from its first month to the last month of its city,
    months without incidents counting 0.  The least-squares line through it is
    extended one month and clipped at 0.  A city's last month is its latest
    with at least a tenth of its usual monthly count, so a few wrong dates in
    the future move no other group's forecast; a group with later incidents
    ends with them.
    """
    group = ["city", "area_name", "crime_category"]
    rows = enriched.where(F.col("area_name").isNotNull() & F.col("occurred_date").isNotNull())
    monthly = rows.groupBy(*group, F.trunc("occurred_date", "month").alias("month")).agg(_count().alias("n"))
    by_city = monthly.groupBy("city", "month").agg(F.sum("n").alias("city_n"))
    usual = by_city.groupBy("city").agg(F.avg("city_n").alias("usual"))
    last = by_city.join(usual, "city").where("city_n >= usual / 10").groupBy("city").agg(F.max("month").alias("city_last"))
    # Months counted from a fixed one; the zero months add nothing to the sums.
    at = F.months_between("month", F.lit("1900-01-01").cast("date"))
    sums = monthly.withColumn("at", at).groupBy(*group).agg(
        F.min("at").alias("first"), F.max("month").alias("own_last"), F.sum("n").cast("double").alias("total"),
        F.sum(F.col("n") * F.col("at")).alias("weighted"), F.max_by("n", "month").alias("newest"))
    months = F.months_between("last", F.lit("1900-01-01").cast("date")) - F.col("first") + 1
    placed = sums.join(last, "city").withColumn("last", F.greatest("city_last", "own_last")).withColumn("months", months)
    middle = (F.col("months") - 1) / 2
    spread = F.col("months") * (F.col("months") * F.col("months") - 1) / 12
    slope = F.when(F.col("months") > 1, (
        F.col("weighted") - F.col("first") * F.col("total") - middle * F.col("total")) / spread).otherwise(0.0)
    mean = F.col("total") / F.col("months")
    return placed.withColumns({"slope": slope, "mean_n": mean}).select(
        *group, F.add_months("last", 1).alias("month"),
        F.greatest(F.lit(0.0), F.col("mean_n") + F.col("slope") * (F.col("months") - middle)).alias("forecast"), "slope", "mean_n",
        F.when(F.col("own_last") == F.col("last"), F.col("newest")).otherwise(0).cast("long").alias("last_n"))


def case_summaries(enriched: DataFrame) -> DataFrame:
    """(city, crime_category, year, cases): a sketch of the distinct cases reported in each year, of fixed size."""
    return enriched.where(F.col("report_date").isNotNull()).groupBy(
        "city", "crime_category", F.year("report_date").alias("year")).agg(F.hll_sketch_agg("case_id", F.lit(14)).alias("cases"))


def span_cases(summaries: DataFrame) -> DataFrame:
    """(city, crime_category, first_year, last_year, n_cases, n_new) for every span of years, from :func:`case_summaries` alone.

    Sketches of several years merge without counting a case twice.  New cases
    are those known up to the last year less those known before the first one.
    Either is within about 2 % of the distinct cases up to the last year.
    """
    group = ["city", "crime_category"]
    known = Window.partitionBy(*group).orderBy("year")
    per_year = summaries.groupBy(*group).agg(F.sort_array(F.collect_list("year")).alias("years"))
    first, last = F.explode("years").alias("first_year"), F.explode("years").alias("last_year")

    def merged(spans: DataFrame, name: str) -> DataFrame:
        return spans.join(summaries, group).where("year BETWEEN first_year AND last_year").groupBy(*group, "first_year", "last_year").agg(
            F.hll_sketch_estimate(F.hll_union_agg("cases")).alias(name))

    spans = per_year.select(*group, "years", first).select(*group, "first_year", last).where("first_year <= last_year")
    counted = merged(spans, "n_cases")
    up_to = merged(per_year.select(*group, F.col("years")[0].alias("first_year"), last), "known").select(
        *group, F.col("last_year").alias("year"), "known").withColumn("before", F.coalesce(F.lag("known").over(known), F.lit(0)))
    return counted.join(up_to.select(*group, F.col("year").alias("last_year"), "known"), [*group, "last_year"]).join(
        up_to.select(*group, F.col("year").alias("first_year"), "before"), [*group, "first_year"]).select(
        *group, "first_year", "last_year", "n_cases", F.greatest(F.lit(0), F.col("known") - F.col("before")).cast("long").alias("n_new"))


def uncertain_time_peaks(complaints: DataFrame) -> DataFrame:
    """(crime_category, day_name, hour, weight, n_started) when offences took place that are only known to lie between two times.

    ``complaints`` has crime_category, the dates ``first_day`` and ``last_day``
    and the clock texts ``first_time`` and ``last_time``.  Each row weighs 1,
    spread evenly over its time span; without a readable later end all of it
    falls on the start.  Rows without a readable start are left out.
    """
    def seconds(day: str, time: str) -> Column:
        part = [F.substring(time, at, 2).try_cast("long") for at in (1, 4, 7)]
        return F.when(F.col(time).rlike(scalars.CLOCK_PATTERN),
                      F.unix_date(day) * F.lit(86400).cast("long") + part[0] * 3600 + part[1] * 60 + part[2])

    week = 7 * 86400
    spans = complaints.select("crime_category", seconds("first_day", "first_time").alias("start"), seconds("last_day", "last_time").alias("end")).where(
        "start IS NOT NULL").withColumn("length", F.greatest(F.lit(0), F.coalesce(F.col("end") - F.col("start"), F.lit(0))))
    # Whole weeks fall on all hours alike; only the rest is followed hour by hour.
    rest = F.col("start") + F.col("length") % week
    followed = F.transform(F.sequence(F.floor(F.col("start") / 3600), F.floor(rest / 3600)), lambda at: F.struct(
        at.alias("at"), F.when(F.col("length") == 0, 1.0).otherwise(
            (F.least(rest, (at + 1) * 3600) - F.greatest("start", at * 3600)) / F.col("length")).alias("weight"),
        (at == F.floor(F.col("start") / 3600)).cast("long").alias("started")))
    weeks = F.floor(F.col("length") / week)
    whole = F.when(weeks > 0, F.transform(F.sequence(F.lit(0).cast("long"), F.lit(167).cast("long")), lambda at: F.struct(
        at.alias("at"), (weeks * 3600 / F.col("length")).alias("weight"), F.lit(0).cast("long").alias("started"))))
    slots = spans.select("crime_category", F.inline(F.concat(followed, F.coalesce(whole, F.slice(followed, 1, 0))))).groupBy(
        "crime_category", F.pmod("at", F.lit(168)).alias("at")).agg(F.sum("weight").alias("weight"), F.sum("started").alias("n_started"))
    return slots.where("weight > 0").select(
        "crime_category", scalars.day_name(F.date_from_unix_date(F.floor(F.col("at") / 24).cast("int"))).alias("day_name"),
        (F.col("at") % 24).cast("int").alias("hour"), "weight", "n_started")
