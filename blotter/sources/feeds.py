"""City feed layouts and the shared master table.

Each city publishes its incidents in its own layout.  A :class:`FeedSpec`
declares, as data, how one layout maps onto the 36-column master table; the
mapping compiles to a single ``select`` of native expressions, so adding a
city means adding a spec, not code.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions import scalars
from blotter.functions.reuse import built_once

# The master layout: column name and type, in published order.
MASTER_COLUMNS: list[tuple[str, T.DataType]] = [
    ("case_id", T.StringType()),
    ("report_date", T.StringType()),
    ("occurrence_start_date", T.StringType()),
    ("occurrence_start_time", T.StringType()),
    ("occurrence_end_date", T.StringType()),
    ("occurrence_end_time", T.StringType()),
    ("crime_code", T.StringType()),
    ("crime_description", T.StringType()),
    ("crime_completed", T.StringType()),
    ("offense_severity", T.StringType()),
    ("weapon_description", T.StringType()),
    ("mocodes", T.StringType()),
    ("location_description", T.StringType()),
    ("address_block", T.StringType()),
    ("location_name", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("x_coord", T.DoubleType()),
    ("y_coord", T.DoubleType()),
    ("reporting_district", T.StringType()),
    ("area_name", T.StringType()),
    ("jurisdiction", T.StringType()),
    ("station_name", T.StringType()),
    ("fbi_code", T.StringType()),
    ("arrest_made", T.StringType()),
    ("domestic_incident", T.StringType()),
    ("victim_age", T.IntegerType()),
    ("victim_sex", T.StringType()),
    ("victim_race", T.StringType()),
    ("suspect_age", T.StringType()),
    ("suspect_sex", T.StringType()),
    ("suspect_race", T.StringType()),
    ("housing_project_name", T.StringType()),
    ("park_name", T.StringType()),
    ("transit_district", T.StringType()),
    ("source", T.StringType()),
]

MASTER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in MASTER_COLUMNS])
MASTER_NAMES = [n for n, _ in MASTER_COLUMNS]


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed layout maps onto the master table.

    ``text``    master column -> raw column copied verbatim
    ``numbers`` master double column -> raw decimal text (unparseable -> null)
    ``ints``    master int column -> raw text, a decimal cut to its integer
    ``flags``   master column -> (raw column, value meaning 'true')
    ``clock``   how curation reads the occurrence clock: ``"hhmm"`` (digits
                without a colon in the start-time column), ``"datetime"``
                (second token of the start-date text) or ``"clock"`` (the
                start-time column is already ``HH:mm:ss``)
    Any master column not named is a typed null.
    """

    source: str
    city: str
    text: dict[str, str]
    numbers: dict[str, str] = field(default_factory=dict)
    ints: dict[str, str] = field(default_factory=dict)
    flags: dict[str, tuple[str, str]] = field(default_factory=dict)
    clock: str = "clock"

    @property
    def raw_columns(self) -> list[str]:
        cols = list(self.text.values()) + list(self.numbers.values()) + list(self.ints.values())
        cols += [raw for raw, _ in self.flags.values()]
        return list(dict.fromkeys(cols))


# West-coast feed: two files of one layout.
LAPD = FeedSpec(
    source="lapd",
    city="Los Angeles",
    text={
        "case_id": "DR_NO",
        "report_date": "Date_Rptd",
        "occurrence_start_date": "DATE_OCC",
        "occurrence_start_time": "TIME_OCC",
        "crime_code": "Crm_Cd",
        "crime_description": "Crm_Cd_Desc",
        "crime_completed": "Status_Desc",
        "offense_severity": "Part_1_2",
        "weapon_description": "Weapon_Desc",
        "mocodes": "Mocodes",
        "location_description": "Premis_Desc",
        "address_block": "Cross_Street",
        "location_name": "LOCATION",
        "reporting_district": "Rpt_Dist_No",
        "area_name": "AREA_NAME",
        "victim_sex": "Vict_Sex",
        "victim_race": "Vict_Descent",
    },
    numbers={"latitude": "LAT", "longitude": "LON"},
    ints={"victim_age": "Vict_Age"},
    flags={"arrest_made": ("Status", "AR")},
    clock="hhmm",
)

# East-coast complaint feed.
NYPD = FeedSpec(
    source="nypd",
    city="New York",
    text={
        "case_id": "CMPLNT_NUM",
        "report_date": "RPT_DT",
        "occurrence_start_date": "CMPLNT_FR_DT",
        "occurrence_start_time": "CMPLNT_FR_TM",
        "occurrence_end_date": "CMPLNT_TO_DT",
        "occurrence_end_time": "CMPLNT_TO_TM",
        "crime_code": "KY_CD",
        "crime_description": "OFNS_DESC",
        "crime_completed": "CRM_ATPT_CPTD_CD",
        "offense_severity": "LAW_CAT_CD",
        "location_description": "PREM_TYP_DESC",
        "location_name": "Lat_Lon",
        "reporting_district": "ADDR_PCT_CD",
        "area_name": "BORO_NM",
        "jurisdiction": "JURIS_DESC",
        "station_name": "STATION_NAME",
        "victim_sex": "VIC_SEX",
        "victim_race": "VIC_RACE",
        "suspect_age": "SUSP_AGE_GROUP",
        "suspect_sex": "SUSP_SEX",
        "suspect_race": "SUSP_RACE",
        "housing_project_name": "HADEVELOPT",
        "park_name": "PARKS_NM",
        "transit_district": "TRANSIT_DISTRICT",
    },
    numbers={
        "latitude": "Latitude",
        "longitude": "Longitude",
        "x_coord": "X_COORD_CD",
        "y_coord": "Y_COORD_CD",
    },
    flags={"arrest_made": ("CRM_ATPT_CPTD_CD", "COMPLETED")},
    clock="clock",
)

# Midwest incident feed.  Its report date is the record's last update time
# and its completion flag is the arrest flag, as the feed offers nothing
# closer; arrest rates are therefore not comparable between cities.
CPD = FeedSpec(
    source="cpd",
    city="Chicago",
    text={
        "case_id": "Case_Number",
        "report_date": "Updated_On",
        "occurrence_start_date": "Date",
        "crime_code": "IUCR",
        "crime_description": "Primary_Type",
        "location_description": "Location_Description",
        "address_block": "Block",
        "location_name": "Location",
        "reporting_district": "District",
        "area_name": "Community_Area",
        "fbi_code": "FBI_Code",
        "arrest_made": "Arrest",
        "domestic_incident": "Domestic",
    },
    numbers={
        "latitude": "Latitude",
        "longitude": "Longitude",
        "x_coord": "X_Coordinate",
        "y_coord": "Y_Coordinate",
    },
    flags={"crime_completed": ("Arrest", "true")},
    clock="datetime",
)

FEEDS: dict[str, FeedSpec] = {spec.source: spec for spec in (LAPD, NYPD, CPD)}


def normalize_header(df: DataFrame) -> DataFrame:
    """Rename raw columns to the spec spelling: spaces and dashes become '_'.

    Exports of the same feeds spell headers either way (``Date Rptd`` or
    ``Date_Rptd``, ``Part 1-2`` or ``Part_1_2``).
    """
    renamed = {c: c.strip().replace(" ", "_").replace("-", "_") for c in df.columns}
    if all(k == v for k, v in renamed.items()):
        return df
    return df.withColumnsRenamed(renamed)


def tag_source(df: DataFrame, name: str) -> DataFrame:
    """Add the constant ``source`` column naming the feed a row came from."""
    return df.withColumn("source", F.lit(name))


def _master_expression(spec: FeedSpec, name: str, dtype: T.DataType) -> Column:
    if name == "source":
        return F.lit(spec.source).alias(name)
    if name in spec.text:
        return F.col(spec.text[name]).cast(T.StringType()).alias(name)
    if name in spec.numbers:
        return scalars.to_double(F.col(spec.numbers[name])).alias(name)
    if name in spec.ints:
        return scalars.to_int_truncating(F.col(spec.ints[name])).alias(name)
    if name in spec.flags:
        raw, true_value = spec.flags[name]
        return scalars.derive_flag(F.col(raw), true_value).alias(name)
    return F.lit(None).cast(dtype).alias(name)


def harmonize(df: DataFrame, spec: FeedSpec, keep_raw: dict[str, str] | None = None) -> DataFrame:
    """Map one raw feed onto the master layout: one row out per row in.

    Columns the feed lacks become typed nulls, never untyped ones, so every
    writer accepts the result.  ``keep_raw`` (output name -> raw column) adds
    raw columns after the master ones, for checks that compare the two.
    """
    df = normalize_header(df)
    missing = [c for c in spec.raw_columns if c not in df.columns]
    if missing:
        raise ValueError(f"feed {spec.source!r} lacks raw columns {missing}")
    extra = [F.col(raw).alias(name) for name, raw in (keep_raw or {}).items()]
    return df.select(*_master_expressions(spec), *extra)


def _master_expressions(spec: FeedSpec) -> list[Column]:
    """The master select list of a feed, built once per Spark application."""
    return built_once(("master", repr(spec)),
                      lambda: [_master_expression(spec, n, t) for n, t in MASTER_COLUMNS])


def pad_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as a typed null, in schema order."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def union_feeds(dfs: list[DataFrame]) -> DataFrame:
    """N-way UNION ALL by column name; repeated rows stay."""
    if not dfs:
        raise ValueError("union_feeds needs at least one DataFrame")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def build_master(feeds: list[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Raw feeds -> one master table: harmonize each feed, then union them."""
    return union_feeds([harmonize(df, spec) for spec, df in feeds])
