"""Feeds in each form that portals offer, odd values in them, and numbering of files that are split anew."""

from __future__ import annotations

from dataclasses import replace

import pytest

from blotter.functions import scalars
from blotter.plans.curation import master_from_folder
from blotter.sources import files
from blotter.sources.feeds import FEEDS, LAPD, harmonize

TABLES = ["la_reports_early", "la_reports_recent", "ny_complaints", "chi_incidents"]


def test_all_forms_of_a_feed_give_the_same_master_table(spark, odd, tmp_path):
    expected = master_from_folder(spark, odd)
    for form in ("spaced.parquet", "csv"):
        for table in TABLES:
            raw = spark.read.parquet(f"{odd}/{table}.parquet").na.replace("", None)
            spaced = raw.toDF(*[c.replace("_", " ") if table != "ny_complaints" and c != "DR_NO" else c for c in raw.columns])
            if form == "csv":
                spaced.write.options(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(
                    f"{tmp_path}/{form}/{table}.csv")
            else:
                spaced.write.parquet(f"{tmp_path}/{form}/{table}.parquet")
        got = master_from_folder(spark, f"{tmp_path}/{form}")
        wanted = expected.na.replace("", None)
        assert got.exceptAll(wanted).count() == wanted.exceptAll(got).count() == 0


def test_missing_columns_and_files_raise(spark, odd, tmp_path):
    raw = spark.read.parquet(f"{odd}/la_reports_early.parquet")
    with pytest.raises(ValueError, match="DATE_OCC"):
        harmonize(raw.drop("DATE_OCC"), LAPD)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        files.read_feed_table(spark, str(tmp_path), "absent")


def test_short_lived_specs_keep_their_own_mapping(spark):
    for k in range(50):
        spec = replace(FEEDS["lapd"], text={**LAPD.text, "area_name": "AREA_NAME" if k % 2 else "LOCATION"})
        raw = spark.createDataFrame([tuple(LAPD.raw_columns)], files.text_schema(LAPD.raw_columns))
        assert harmonize(raw, spec).select("area_name").first()[0] == ("AREA_NAME" if k % 2 else "LOCATION")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_values_that_only_look_right(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        numbers = spark.createDataFrame([("12d",), ("0x1p3",), ("Infinity",), ("NaN",), ("1e999",), (" 1.5 ",), ("-.5",), (None,)], "t string")
        assert [r[0] for r in numbers.select(scalars.to_double(numbers.t)).collect()] == [None] * 5 + [1.5, -0.5, None]
        clocks = spark.createDataFrame([("10:00:00",), ("10:00:00\n",), ("24:00:00",)], "t string")
        assert [r[0] for r in clocks.select(scalars.clock_hour(clocks.t)).collect()] == [10, None, None]
        ages = spark.createDataFrame([(-(2**31),), (-3,), (None,)], "a int")
        assert [r[0] for r in ages.select(scalars.absolute_age(ages.a)).collect()] == [None, 3, None]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
