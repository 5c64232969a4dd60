"""Named queries: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``: the three raw city
feeds (four files), the cleaned portal export and the analysis extract.
Queries that publish tables write below :func:`blotter.sources.files.run_folder`
(inside ``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions import rules, scalars
from blotter.functions.reuse import built_once
from blotter.operators import casework, dedupe, double_filing, explore, hotspots, planning, quality, release, reports, spelling
from blotter.plans import star_loads
from blotter.plans.curation import (FEED_TABLES, THREE_CITY, TWO_CITY, curated_columns, enrich,
                                    master_from_folder, occurred_time, read_feeds)
from blotter.sources import files
from blotter.sources.feeds import CPD, FEEDS, LAPD, MASTER_SCHEMA, NYPD, harmonize, union_feeds

EDA = "eda_extract"
PORTAL = "portal_extract"
NY = "ny_complaints"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_table(spark, folder, name)


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return files.read_feed_table(spark, folder, name)


def _enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Three-city curated rows (without the global number) plus master fields."""
    return enrich(master_from_folder(spark, folder, THREE_CITY), THREE_CITY)


# ---------------------------------------------------------------- master layer

def la_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both west-coast files in the master layout."""
    return union_feeds([harmonize(_feed(spark, folder, t), LAPD) for t in FEED_TABLES["lapd"]])


def ny_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The east-coast complaint feed in the master layout."""
    return harmonize(_feed(spark, folder, NY), NYPD)


def chi_master_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The midwest incident feed in the master layout."""
    return harmonize(_feed(spark, folder, "chi_incidents"), CPD)


def occurrence_clock_times(spark: SparkSession, folder: str) -> DataFrame:
    """(source, raw_time, occurred_time, n): each feed's clock text normalised as curation does."""
    master = master_from_folder(spark, folder, THREE_CITY)
    raw = F.when(F.col("source") == CPD.source, F.col("occurrence_start_date")).otherwise(
        F.col("occurrence_start_time"))
    counts = master.groupBy("source", raw.alias("raw_time")).agg(F.count(F.lit(1)).alias("n"))
    labelled = counts.withColumns({"occurrence_start_time": F.col("raw_time"),
                                   "occurrence_start_date": F.col("raw_time")})
    return labelled.select("source", "raw_time", occurred_time(THREE_CITY).alias("occurred_time"), "n")


def incident_dates(spark: SparkSession, folder: str) -> DataFrame:
    """(source, field, raw_text, parsed_date, n) for report, start and end date texts."""
    master = master_from_folder(spark, folder, THREE_CITY)
    end_sources = [s for s, spec in FEEDS.items() if "occurrence_end_date" in spec.text]
    entries = F.array(
        F.struct(F.lit("report_date").alias("field"), F.col("report_date").alias("raw_text")),
        F.struct(F.lit("occurred_date").alias("field"), F.col("occurrence_start_date").alias("raw_text")),
        F.struct(F.lit("end_date").alias("field"), F.col("occurrence_end_date").alias("raw_text")),
    )
    texts = master.select("source", F.inline(entries)).where(
        (F.col("field") != "end_date") | F.col("source").isin(*end_sources))
    counts = texts.groupBy("source", "field", "raw_text").agg(F.count(F.lit(1)).alias("n"))
    parsed = F.when(F.col("field") == "end_date", scalars.parse_us_date(F.col("raw_text"))).otherwise(
        scalars.report_date(F.col("raw_text")))
    return counts.select("source", "field", "raw_text", parsed.alias("parsed_date"), "n")


# ---------------------------------------------------------------- curated layer


def sql_view_query(spark: SparkSession, folder: str) -> DataFrame:
    """SQL over the master table exposed as the view ``incident_master``."""
    master = master_from_folder(spark, folder, THREE_CITY)
    query = """
        SELECT source,
               count(*) AS rows,
               count(DISTINCT case_id) AS case_ids,
               count_if(arrest_made = 'true') AS arrests
        FROM incident_master
        GROUP BY source
    """
    return files.sql_over_view(spark, master, "incident_master", query)


# ---------------------------------------------------------------- labels

def _labelled_counts(df: DataFrame, group: list[tuple[str, F.Column]]) -> DataFrame:
    return df.groupBy(*[c.alias(n) for n, c in group]).agg(F.count(F.lit(1)).alias("n"))


def crime_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(source, crime_description, crime_category, n)."""
    m = master_from_folder(spark, folder, THREE_CITY)
    counts = _labelled_counts(m, [("source", F.col("source")), ("crime_description", F.col("crime_description"))])
    label = built_once(("label", "crime"), lambda: rules.crime_category(F.col("crime_description")))
    return counts.select("source", "crime_description", label.alias("crime_category"), "n")


def weapon_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(weapon_description, weapon_category, two_city_category, n) over the west-coast files."""
    m = la_master_rows(spark, folder)
    counts = _labelled_counts(m, [("weapon_description", F.col("weapon_description"))])
    three, two = built_once(("label", "weapon"), lambda: (
        rules.weapon_category(F.col("weapon_description"), "three_city"),
        rules.weapon_category(F.col("weapon_description"), "two_city")))
    return counts.select("weapon_description", three.alias("weapon_category"), two.alias("two_city_category"), "n")


def location_category_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(source, location_description, location_category, n)."""
    m = master_from_folder(spark, folder, THREE_CITY)
    counts = _labelled_counts(m, [("source", F.col("source")),
                                  ("location_description", F.col("location_description"))])
    label = built_once(("label", "location"), lambda: rules.location_category(F.col("location_description")))
    return counts.select("source", "location_description", label.alias("location_category"), "n")


def victim_race_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(source, victim_race, victim_race_group, n) over the west- and east-coast feeds."""
    m = master_from_folder(spark, folder, TWO_CITY)
    counts = _labelled_counts(m, [("source", F.col("source")), ("victim_race", F.col("victim_race"))])
    label = built_once(("label", "victim_race"), lambda: rules.victim_race_group(F.col("victim_race")))
    return counts.select("source", "victim_race", label.alias("victim_race_group"), "n")


def suspect_race_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(suspect_race, suspect_race_group, n) over the east-coast feed."""
    m = ny_master_rows(spark, folder)
    counts = _labelled_counts(m, [("suspect_race", F.col("suspect_race"))])
    label = built_once(("label", "suspect_race"), lambda: rules.suspect_race_group(F.col("suspect_race")))
    return counts.select("suspect_race", label.alias("suspect_race_group"), "n")


def _age_and_band(raw: F.Column) -> tuple[F.Column, F.Column]:
    age = scalars.absolute_age(scalars.to_int_truncating(raw))
    return age, rules.victim_age_group(age)


def victim_age_bands(spark: SparkSession, folder: str) -> DataFrame:
    """(raw_age, victim_age, victim_age_group, n) over the west-coast files."""
    raw = union_feeds([_feed(spark, folder, t).select("Vict_Age") for t in FEED_TABLES["lapd"]])
    counts = _labelled_counts(raw, [("raw_age", F.col("Vict_Age"))])
    age, band = built_once(("label", "age"), lambda: _age_and_band(F.col("raw_age")))
    return counts.select("raw_age", age.alias("victim_age"), band.alias("victim_age_group"), "n")


def victim_sex_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(source, raw_sex, victim_sex, n) over the west- and east-coast feeds."""
    m = master_from_folder(spark, folder, TWO_CITY)
    counts = _labelled_counts(m, [("source", F.col("source")), ("raw_sex", F.col("victim_sex"))])
    label = built_once(("label", "victim_sex"), lambda: rules.victim_sex(F.col("raw_sex")))
    return counts.select("source", "raw_sex", label.alias("victim_sex"), "n")


def suspect_sex_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(raw_sex, suspect_sex, n) over the east-coast feed."""
    m = ny_master_rows(spark, folder)
    counts = _labelled_counts(m, [("raw_sex", F.col("suspect_sex"))])
    label = built_once(("label", "suspect_sex"), lambda: rules.suspect_sex(F.col("raw_sex")))
    return counts.select("raw_sex", label.alias("suspect_sex"), "n")


def time_of_day_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(occurred_time, time_of_day, n) over the west- and east-coast feeds."""
    m = master_from_folder(spark, folder, TWO_CITY)
    clock, band = built_once(("label", "time_of_day"), lambda: (
        occurred_time(TWO_CITY), rules.time_of_day(F.col("occurred_time"))))
    counts = _labelled_counts(m, [("occurred_time", clock)])
    return counts.select("occurred_time", band.alias("time_of_day"), "n")


# ---------------------------------------------------------------- analysis extract

def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """(column_name, data_type, rows, non_null) for every column of the analysis extract."""
    return explore.profile_columns(_table(spark, folder, EDA))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(column_name, n_distinct): exact distinct non-null values per column of the analysis extract."""
    return explore.distinct_counts(_table(spark, folder, EDA))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct values per column of the east-coast feed, in one pass."""
    return explore.distinct_counts(_feed(spark, folder, NY), approx=True, name="n_distinct_est")


def top_primary_types(spark: SparkSession, folder: str) -> DataFrame:
    """(position, primary_type, n): the ten most frequent offence types (ties by name)."""
    return explore.top_k_values(_table(spark, folder, EDA), "Primary_Type", 10, "primary_type")


def yearly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(year, n): incidents per year of the analysis extract, in year order; null years left out."""
    return explore.yearly_counts(_table(spark, folder, EDA), "Year")


def arrest_shares(spark: SparkSession, folder: str) -> DataFrame:
    """(arrest, n, pct): arrest and non-arrest shares among rows with a known arrest flag."""
    return explore.value_shares(_table(spark, folder, EDA), "Arrest", "arrest")


def domestic_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(domestic, n): domestic and non-domestic incidents; null flags left out."""
    return explore.value_counts(_table(spark, folder, EDA), "Domestic", "domestic")


def hour_weekday_extract(spark: SparkSession, folder: str) -> DataFrame:
    """(ID, hour, day_name) parsed from each analysis row's occurrence text."""
    eda = _table(spark, folder, EDA)
    date, hour = scalars.parse_timestamp_parts(F.col("Date_OCC"))
    return eda.select("ID", hour.alias("hour"), scalars.day_name(date).alias("day_name"))


def category_domestic_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """(crime_category, domestic_false, domestic_true): zero-filled cross-tabulation."""
    return explore.crosstab_counts(_table(spark, folder, EDA), "Crime_Category", "Domestic", [False, True],
                                   ["domestic_false", "domestic_true"], "crime_category")


def weapon_presence_rate(spark: SparkSession, folder: str) -> DataFrame:
    """(pct_with_weapon): percentage of all analysis rows that record a weapon."""
    return explore.presence_rate(_table(spark, folder, EDA), "weapon_description", "pct_with_weapon")


def weapon_presence_split(spark: SparkSession, folder: str) -> DataFrame:
    """('Weapon Involved' | 'No Weapon', pct): the two shares of all rows."""
    return explore.presence_split(_table(spark, folder, EDA), "weapon_description")


def weapon_arrest_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """(weapon, arrest_false, arrest_true): weapon presence against arrest, zero-filled."""
    return explore.presence_crosstab(_table(spark, folder, EDA), "weapon_description", "Arrest")


def crime_weapon_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """(primary_type, weapon_description, n): the full offence x weapon matrix in long form."""
    return explore.pivot_counts_long(_table(spark, folder, EDA), "Primary_Type", "weapon_description",
                                     "primary_type", "weapon_description")


def modal_crime_type(spark: SparkSession, folder: str) -> DataFrame:
    """(primary_type, n): the most frequent offence type (ties go to the smallest name)."""
    return explore.modal_value(_table(spark, folder, EDA), "Primary_Type", "primary_type")


def top_type_yearly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """(primary_type, year, n): yearly counts of the most frequent offence type."""
    return explore.top_category_trend(_table(spark, folder, EDA), "Primary_Type", "Year", "primary_type")


def category_frequency_order(spark: SparkSession, folder: str) -> DataFrame:
    """(position, crime_category, n): every crime category, most frequent first."""
    return explore.frequency_order(_table(spark, folder, EDA), "Crime_Category", "crime_category")


def ordered_preview(spark: SparkSession, folder: str) -> DataFrame:
    """The five analysis rows with the smallest ID: a repeatable preview."""
    return explore.preview(_table(spark, folder, EDA), 5, ["ID"])


def category_filter(spark: SparkSession, folder: str, value: str = "THEFT") -> DataFrame:
    """Analysis rows of one offence type (exact match), filtered at the Parquet scan."""
    return explore.filter_equals(_table(spark, folder, EDA), "Primary_Type", value)


def primary_type_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct primary_type of the portal export (null included) with its rows."""
    return explore.value_counts(_table(spark, folder, PORTAL), "primary_type", dropna=False)


# ---------------------------------------------------------------- export, convert, sample


# ---------------------------------------------------------------- dedupe and merge

def dedupe_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Latest report per (source, case_id), published and read back."""
    out = files.run_folder(spark, "dedupe_incidents")
    master = master_from_folder(spark, folder, THREE_CITY)
    latest = dedupe.deduplicate_incidents(master)
    return files.read_back(spark, latest, files.write_parquet(latest, f"{out}/master_latest"))


def latest_incident_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Each feed file merged in turn, as its own batch, into a latest-report case table."""
    root = files.run_folder(spark, "latest_incident_merge")
    result = None
    for source in THREE_CITY.sources:
        for table in FEED_TABLES[source]:
            batch = harmonize(_feed(spark, folder, table), FEEDS[source])
            result = dedupe.merge_latest(spark, root, batch, batch_id=table, parts=[source])
    return result


# ---------------------------------------------------------------- reports

def city_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(city, crime_category, n): incidents per city and crime category."""
    return reports.city_category_counts(_enriched(spark, folder))


def top_crimes_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """(city, position, crime_category, n, share): each city's five most common categories."""
    return reports.top_crimes_by_city(_enriched(spark, folder))


def peak_hours(spark: SparkSession, folder: str) -> DataFrame:
    """(city, day_name, hour, n, rank): counts by weekday and hour, ranked within city and weekday."""
    return reports.peak_hours(_enriched(spark, folder))


def weapon_trends(spark: SparkSession, folder: str) -> DataFrame:
    """(crime_category, year, weapon_category, n, share): weapon mix per crime category and year."""
    return reports.weapon_trends(_enriched(spark, folder))


def hotspot_cells(spark: SparkSession, folder: str) -> DataFrame:
    """(city, position, cell_lat, cell_lon, n): each city's ten busiest 0.01-degree cells."""
    return reports.hotspots(_enriched(spark, folder))


def area_trend_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """(city, area_name, year, n, change, z, flagged): zero-filled yearly area counts with z-scores."""
    return reports.area_trend_anomalies(_enriched(spark, folder))


def patrol_windows(spark: SparkSession, folder: str) -> DataFrame:
    """(city, area_name, start_hour, n): each area's busiest four-hour window, wrapping midnight."""
    return reports.patrol_windows(_enriched(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """(city, year, crime_category, location_category, grouping_id, n): every roll-up of the four."""
    return reports.dashboard_cube(_enriched(spark, folder))


def victim_profile_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(city, victim_age_group, victim_sex, victim_race_group, n): victim profiles per city."""
    return reports.victim_profile_counts(_enriched(spark, folder))


def arrest_rate_trends(spark: SparkSession, folder: str) -> DataFrame:
    """(city, year, crime_category, n, arrests, arrest_rate): yearly arrest shares."""
    return reports.arrest_rate_trends(_enriched(spark, folder))


def report_delay_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """(source, crime_category, n, late, late_share): incidents reported over a year after occurring."""
    return reports.report_delay_outliers(_enriched(spark, folder))


def repeat_location_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """(city, place, incidents, repeats, repeat_share): places with incidents repeating within 30 days."""
    return reports.repeat_location_incidents(_enriched(spark, folder))


def monthly_city_counts(spark: SparkSession, folder: str) -> DataFrame:
    """(city, month, crime_category, n): monthly counts for trend dashboards."""
    return reports.monthly_city_counts(_enriched(spark, folder))


def report_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """(city, n, p50, p90, p99): approximate report-delay quantiles in days."""
    return reports.report_lag_quantiles(_enriched(spark, folder))


def approx_top_premises(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty most frequent premise descriptions per source."""
    master = master_from_folder(spark, folder, THREE_CITY)
    return reports.top_values_per_group(master, "source", "location_description", 20, "premise", "n_est")


def hotspot_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """k-means hotspots per city; the incident points are written once and fitted per city."""
    out = files.run_folder(spark, "hotspot_clusters")
    points = reports.cluster_points(_enriched(spark, folder))
    written = files.read_back(spark, points, files.write_parquet(points, f"{out}/points"))
    cities = [FEEDS[s].city for s in THREE_CITY.sources]
    return reports.hotspot_clusters(written, cities)


def area_crime_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-month forecast per city area and crime category from a linear trend."""
    return reports.area_crime_forecast(_enriched(spark, folder))


# ---------------------------------------------------------------- star schema


def star_incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Feed files loaded one after another into a star schema: (batch, table, rows_added, rows_total)."""
    root = files.run_folder(spark, "star_incremental_load")
    for source in THREE_CITY.sources:
        for table in FEED_TABLES[source]:
            star_loads.load_batch(spark, root, harmonize(_feed(spark, folder, table), FEEDS[source]), name=table)
    return star_loads.read_log(spark, root).select("batch", "table", "rows_added", "rows_total")


# ---------------------------------------------------------------- casework and planning

def case_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of each case's status over its reports, published and read back."""
    out = files.run_folder(spark, "case_status_history")
    history = casework.case_status_history(master_from_folder(spark, folder, THREE_CITY))
    return files.read_back(spark, history, files.write_parquet(history, f"{out}/status_history"))


def modus_operandi_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Behaviour codes of the west-coast feed that occur together in cases, with their lift."""
    return casework.modus_operandi_pairs(union_feeds(
        [_feed(spark, folder, table).select("DR_NO", "Mocodes") for table in FEED_TABLES["lapd"]]))


def missing_coordinates_filled(spark: SparkSession, folder: str) -> DataFrame:
    """The master table with a position for every incident whose district or area has one."""
    out = files.run_folder(spark, "missing_coordinates_filled")
    filled = casework.fill_coordinates(master_from_folder(spark, folder, THREE_CITY))
    return files.read_back(spark, filled, files.write_parquet(filled, f"{out}/master_filled")).select(
        "source", "case_id", "reporting_district", "area_name", "latitude", "longitude", "method")


def patrol_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly patrols per city area, weekday and time of day, in proportion to past incidents."""
    return planning.patrol_allocation(_enriched(spark, folder))


def period_comparison_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cases per city area and category in the latest week, four weeks and year, against a year earlier."""
    return planning.period_comparison(_enriched(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly forecasts of a past year next to what happened and to the year before."""
    return planning.forecast_backtest(_enriched(spark, folder))


def near_repeat_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series of cases of one offence that follow each other closely in place and time."""
    return casework.near_repeat_series(_enriched(spark, folder))


def case_status_on_dates(spark: SparkSession, folder: str, dates: list[dt.date] | None = None) -> DataFrame:
    """Status of every case on chosen dates, by default at the end of each year from 2010 to 2024."""
    history = casework.case_status_history(master_from_folder(spark, folder, THREE_CITY))
    return casework.case_status_on_dates(history, [dt.date(year, 12, 31) for year in range(2010, 2025)] if dates is None else dates)


def emerging_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Where each offence category of a city has lately been most unusually frequent, with the probability of chance."""
    return hotspots.emerging_clusters(_enriched(spark, folder))


def near_repeat_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Incidents expected on the next day in each map cell, from its steady level and the echo of recent ones."""
    return hotspots.near_repeat_risk(_enriched(spark, folder))


def density_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Hotspots of any shape where cases lie densely; the dense cases are written with their hotspot for maps."""
    return hotspots.density_hotspots(_enriched(spark, folder), files.run_folder(spark, "density_hotspots"))


def area_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of months in which a city area's level of crime stayed the same, and how much it changed between them."""
    return planning.area_level_shifts(_enriched(spark, folder))


def patrol_base_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty sites for patrol bases in each city, each where it reaches most cases that no earlier one does."""
    return planning.patrol_base_sites(_enriched(spark, folder))


def misspelt_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Rare offence, weapon and premise texts within two edits of a text that is ten times as common."""
    fields = ["crime_description", "weapon_description", "location_description"]
    texts = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in fields])
    labels = master_from_folder(spark, folder, THREE_CITY).select("source", F.inline(texts)).groupBy("source", "field", "text").agg(
        F.count("*").alias("n"))
    out = files.run_folder(spark, "misspelt_labels")
    return spelling.misspelt_labels(files.read_back(spark, labels, files.write_parquet(labels, f"{out}/labels")))


def dashboard_span_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct and new cases for every span of years, from one stored summary per city, category and year."""
    out = files.run_folder(spark, "dashboard_span_cases")
    summaries = reports.case_summaries(_enriched(spark, folder))
    return reports.span_cases(files.read_back(spark, summaries, files.write_parquet(summaries, f"{out}/summaries")))


def public_incident_release(spark: SparkSession, folder: str) -> DataFrame:
    """Incident figures for the public in groups of at least ten cases, as finely as that allows."""
    return release.public_release(_enriched(spark, folder), files.run_folder(spark, "public_incident_release"))


def uncertain_time_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Hours of the week in which east-coast offences took place, those between two times spread over the span."""
    return reports.uncertain_time_peaks(_feed(spark, folder, NY).select(
        rules.crime_category(F.col("OFNS_DESC")).alias("crime_category"),
        scalars.report_date(F.col("CMPLNT_FR_DT")).alias("first_day"), F.col("CMPLNT_FR_TM").alias("first_time"),
        scalars.parse_us_date(F.col("CMPLNT_TO_DT")).alias("last_day"), F.col("CMPLNT_TO_TM").alias("last_time")))


def same_event_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of cases of one source that more likely than not are one event filed twice."""
    return double_filing.same_event_cases(_enriched(spark, folder), files.run_folder(spark, "same_event_cases"))
