"""Master -> enriched -> curated: cleaning, classifying and numbering incidents.

Two profiles share one plan.  The three-city profile keeps the domestic flag;
the two-city (west and east coast) profile drops it, renames the body-force
weapon label and adds a time-of-day band.

``enrich`` is stateless (projections only), so it also runs on a stream.
``curate`` adds the global ``case_num`` and the published column order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import rules, scalars
from blotter.functions.reuse import built_once
from blotter.operators.numbering import sequence_number
from blotter.sources import files
from blotter.sources.feeds import FEEDS, FeedSpec, build_master


@dataclass(frozen=True)
class Profile:
    """Which feeds a pipeline reads and how its curated table looks."""

    name: str
    sources: tuple[str, ...]
    keep_domestic: bool
    time_of_day: bool


THREE_CITY = Profile("three_city", ("lapd", "nypd", "cpd"), keep_domestic=True, time_of_day=False)
TWO_CITY = Profile("two_city", ("lapd", "nypd"), keep_domestic=False, time_of_day=True)

# Raw feed files of each source, as named in a folder of tables.
FEED_TABLES: dict[str, tuple[str, ...]] = {
    "lapd": ("la_reports_early", "la_reports_recent"),
    "nypd": ("ny_complaints",),
    "cpd": ("chi_incidents",),
}

# Master columns whose curated namesakes hold a derived value; enrich keeps the
# master value under the second name.
_MASTER_RENAMES = {
    "report_date": "report_date_text",
    "victim_age": "victim_age_raw",
    "victim_sex": "victim_sex_raw",
    "suspect_sex": "suspect_sex_raw",
}

THREE_CITY_CURATED = [
    "report_date", "occurred_date", "occurred_time", "crime_code", "latitude", "longitude",
    "jurisdiction", "arrest_made", "domestic_incident", "victim_age", "victim_sex", "suspect_sex",
    "source", "crime_category", "weapon_category", "city", "location_category",
    "victim_race_group", "case_num", "suspect_race_group", "victim_age_group",
]
TWO_CITY_CURATED = [c for c in THREE_CITY_CURATED if c != "domestic_incident"] + ["time_of_day"]


def curated_columns(profile: Profile) -> list[str]:
    """The curated table's columns, in published order, for a profile."""
    return THREE_CITY_CURATED if profile.keep_domestic else TWO_CITY_CURATED


_CURATED_TYPES = {"report_date": T.DateType(), "occurred_date": T.DateType(), "latitude": T.DoubleType(),
                  "longitude": T.DoubleType(), "victim_age": T.IntegerType(), "case_num": T.LongType()}


def curated_schema(profile: Profile) -> T.StructType:
    """Schema of the curated table of a profile (text unless typed above)."""
    return T.StructType([T.StructField(c, _CURATED_TYPES.get(c, T.StringType()), True)
                         for c in curated_columns(profile)])


def read_feeds(spark: SparkSession, folder: str, profile: Profile = THREE_CITY,
               **csv_options) -> list[tuple[FeedSpec, DataFrame]]:
    """The raw feed files of a profile's sources, Parquet or CSV, as all-text tables."""
    out = []
    for source in profile.sources:
        for table in FEED_TABLES[source]:
            spec = FEEDS[source]
            out.append((spec, files.read_feed_table(spark, folder, table, **csv_options)))
    return out


def master_from_folder(spark: SparkSession, folder: str, profile: Profile = THREE_CITY) -> DataFrame:
    """The master table of all feeds of a profile, computed lazily."""
    return build_master(read_feeds(spark, folder, profile))


def occurred_time(profile: Profile = THREE_CITY) -> Column:
    """Occurrence clock text per source: HHmm digits, the time token of a datetime, or as is."""
    start_time, start_date = F.col("occurrence_start_time"), F.col("occurrence_start_date")
    expr = None
    for source in profile.sources:
        spec = FEEDS[source]
        if spec.clock == "hhmm":
            value = scalars.hhmm_to_clock(start_time)
        elif spec.clock == "datetime":
            value = scalars.second_token(start_date)
        else:
            value = start_time
        cond = F.col("source") == spec.source
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return expr.otherwise(start_time)


def enrich(master: DataFrame, profile: Profile = THREE_CITY) -> DataFrame:
    """Master plus parsed dates, clock, labels and city; one row per master row.

    Keeps every master column (renaming the four whose curated namesakes
    differ), so analyses can use fields the curated table leaves out, such as
    ``area_name`` and ``weapon_description``.  Column pruning drops whatever a
    consumer does not read.
    """
    renamed = master.withColumnsRenamed(_MASTER_RENAMES)
    return renamed.withColumns(_derived_columns(profile))


def _derived_columns(profile: Profile) -> dict[str, Column]:
    return built_once(("enrich", profile), lambda: _build_derived_columns(profile))


def _build_derived_columns(profile: Profile) -> dict[str, Column]:
    age = scalars.absolute_age(F.col("victim_age_raw"))
    clock = occurred_time(profile)
    derived = {
        "report_date": scalars.report_date(F.col("report_date_text")),
        "occurred_date": scalars.report_date(F.col("occurrence_start_date")),
        "occurred_time": clock,
        "victim_age": age,
        "victim_sex": rules.victim_sex(F.col("victim_sex_raw")),
        "suspect_sex": rules.suspect_sex(F.col("suspect_sex_raw")),
        "crime_category": rules.crime_category(F.col("crime_description")),
        "weapon_category": rules.weapon_category(F.col("weapon_description"), profile.name),
        "city": rules.city_from_source(F.col("source"), profile.sources),
        "location_category": rules.location_category(F.col("location_description")),
        "victim_race_group": rules.victim_race_group(F.col("victim_race")),
        "suspect_race_group": rules.suspect_race_group(F.col("suspect_race")),
        "victim_age_group": rules.victim_age_group(age),
        "end_date": scalars.parse_us_date(F.col("occurrence_end_date")),
    }
    if profile.time_of_day:
        derived["time_of_day"] = rules.time_of_day(clock)
    return derived


def curate(master: DataFrame, profile: Profile = THREE_CITY, row_id: str | None = None,
           rows_per_task: int = 2_000_000) -> DataFrame:
    """Enriched rows numbered 1..N by report date (nulls first), in the curated layout.

    ``row_id`` names a column that identifies a row of written files; see :func:`blotter.operators.numbering.sequence_number`.
    """
    enriched = enrich(master, profile)
    numbered = sequence_number(enriched, "report_date", "case_num", rows_per_task=rows_per_task,
                               row_id=row_id)
    return numbered.select(*curated_columns(profile))
