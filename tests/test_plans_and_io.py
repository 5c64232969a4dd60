"""Plan shape (pushdown, pruning, no Python on executors) and sink round trips."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from blotter.plans import curation
from blotter.plans import queries as q
from blotter.sources import files


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_is_pushed_to_the_scan(spark, small):
    plan = _plan(q.category_filter(spark, small))
    assert "PushedFilters: [IsNotNull(Primary_Type), EqualTo(Primary_Type,THEFT)]" in plan


def test_reports_prune_unused_columns(spark, small):
    plan = _plan(q.city_category_counts(spark, small))
    assert "ReadSchema: struct<Crm_Cd_Desc:string>" in plan
    assert "Vict_Age" not in plan and "Mocodes" not in plan


def test_csv_export_round_trip_keeps_text(spark, tmp_path):
    # Made-up rows for the test: quotes, commas, spaces, line breaks, accents, empty text and nulls.
    rows = [(1, "", None), (2, " padded ", 'say "hi"'), (3, None, "line1\nline2"), (4, "é ü", ","),
            (5, "\\", "  ")]
    df = spark.createDataFrame(rows, "id int, a string, b string")
    path = files.csv_sink(df, str(tmp_path / "out"), files=1)
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1
    back = files.read_export(spark, path, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_text_like_the_null_marker_survives_an_export(spark, tmp_path):
    texts = [None, "", "\\N", "\\\\N", "N", "\\N ", "\\N\n", "a\\N"]
    df = spark.createDataFrame([*enumerate(texts)], "id int, `te.xt` string")
    path = files.csv_sink(df, str(tmp_path / "out"))
    assert [r[1] for r in files.read_export(spark, path, df.schema).orderBy("id").collect()] == texts
    inferred = files.csv_to_parquet(spark, path, str(tmp_path / "typed"))
    assert [r[1] for r in inferred.orderBy("id").collect()] == texts and inferred.dtypes == df.dtypes


def test_quality_quarantine_holds_only_failing_rows(spark, odd):
    from blotter.operators import quality
    flagged = quality.flag_rows(curation.read_feeds(spark, odd))
    quarantine = quality.quarantine_rows(flagged)
    valid = quality.valid_rows(flagged)
    assert quarantine.count() + valid.count() == flagged.count()
    assert quarantine.where("size(failed_checks) = 0").count() == 0


def test_rows_with_nulls_in_other_places_are_no_duplicates(spark):
    from blotter.operators import quality
    from blotter.sources.feeds import LAPD
    rows = [{"DR_NO": "1", name: "same"} for name in ("AREA_NAME", "Mocodes", "Mocodes")]
    raw = spark.createDataFrame([tuple(row.get(c) for c in LAPD.raw_columns) for row in rows], files.text_schema(LAPD.raw_columns))
    report = {r.check: r.rows_failed for r in quality.quality_report(quality.flag_rows([(LAPD, raw)]), ["lapd"]).collect()}
    assert report["duplicate_rows"] == 1


def test_publish_layers_manifest_in_both_formats(spark, tmp_path):
    from pyspark.sql import functions as F
    tables = {"a": spark.range(0, 37).withColumn("t", F.lit("x")), "b": spark.range(0, 5)}
    for fmt in ("parquet", "csv"):
        manifest = files.publish_layers(spark, tables, str(tmp_path / fmt), fmt)
        assert {r.table: r.rows for r in manifest.collect()} == {"a": 37, "b": 5}


def test_pad_missing_columns_gives_typed_nulls(spark):
    from blotter.sources.feeds import MASTER_SCHEMA, pad_missing_columns
    df = spark.createDataFrame([("1", "lapd")], "case_id string, source string")
    padded = pad_missing_columns(df, MASTER_SCHEMA)
    assert padded.schema == MASTER_SCHEMA
    assert padded.first().latitude is None and padded.first().source == "lapd"


def test_distinct_values_and_tuples_keep_null(spark):
    from blotter.operators import explore
    df = spark.createDataFrame([("a", None), ("a", None), (None, "b"), ("a", "b")], "p string, q string")
    assert sorted(explore.distinct_values(df, "p").collect(), key=str) == sorted(
        [(None,), ("a",)], key=str)
    assert explore.distinct_tuples(df, ["p", "q"]).count() == 3


def test_raw_csv_feed_with_spaced_headers(spark, tmp_path):
    from blotter.sources.feeds import CPD, MASTER_NAMES, harmonize
    # Made-up midwest rows in a headed CSV export, with the header names spelled with spaces.
    header = ["Case Number", "Updated On", "Date", "IUCR", "Primary Type", "Arrest", "Location Description",
              "Block", "Location", "Latitude", "Longitude", "X Coordinate", "Y Coordinate", "District",
              "Community Area", "FBI Code", "Domestic"]
    rows = [
        ["JX1", "01/15/2010 08:00:00 AM", "01/12/2010 08:00:00 PM", "0460", "BATTERY", "true", "STREET",
         "001XX N OAK ST", '"(41.8, -87.6)"', "41.8", "-87.6", "1170000", "1900000", "001", "32", "08B", "false"],
        ["JX2", "", "01/12/2010 08:00:00 PM", "0820", "THEFT", "TRUE", "", "002XX N OAK ST", "", "", "", "", "",
         "002", "", "06", "true"],
    ]
    path = tmp_path / "chi.csv"
    path.write_text("\n".join([",".join(header)] + [",".join(r) for r in rows]) + "\n")
    raw = files.read_feed(spark, str(path))
    master = harmonize(raw, CPD)
    assert master.columns == MASTER_NAMES
    got = {r.case_id: r for r in master.collect()}
    assert got["JX1"].location_name == "(41.8, -87.6)" and got["JX1"].latitude == 41.8
    assert got["JX1"].crime_completed == "true" and got["JX2"].crime_completed == "false"
    assert got["JX2"].report_date is None and got["JX2"].latitude is None


def test_quality_checks_on_built_rows(spark):
    from blotter.operators import quality
    from blotter.sources.feeds import LAPD
    cols = LAPD.raw_columns
    base = {c: "x" for c in cols}
    base.update({"Date_Rptd": "01/02/2020 12:00:00 AM", "DATE_OCC": "01/01/2020 12:00:00 AM", "TIME_OCC": "930",
                 "LAT": "34.05", "LON": "-118.25", "Vict_Age": "30", "DR_NO": "1"})
    # Made-up rows, each failing one check on purpose; the last repeats the first.
    variants = [
        {},
        {"DR_NO": "2", "Date_Rptd": "13/45/2019"},
        {"DR_NO": "3", "DATE_OCC": "02/30/2015 12:00:00 AM"},
        {"DR_NO": "4", "LAT": None},
        {"DR_NO": "5", "LAT": "0", "LON": "0"},
        {"DR_NO": "6", "Vict_Age": "N/A"},
        {"DR_NO": "7", "TIME_OCC": None},
        {},
    ]
    rows = [tuple({**base, **v}[c] for c in cols) for v in variants]
    raw = spark.createDataFrame(rows, files.text_schema(cols))
    report = {r.check: (r.rows_checked, r.rows_failed)
              for r in quality.quality_report(quality.flag_rows([(LAPD, raw)]), ["lapd"]).collect()}
    assert report == {
        "report_date_invalid": (8, 1), "occurred_date_invalid": (8, 1), "coordinates_missing": (8, 1),
        "coordinates_zero": (8, 1), "victim_age_invalid": (8, 1), "time_invalid": (8, 1),
        "duplicate_rows": (8, 1), "repeated_case_ids": (8, 1)}


def test_pivot_grid_has_no_width_limit(spark):
    from blotter.operators import explore
    df = spark.range(12_000).selectExpr("concat('t', id % 3) t", "concat('w', id) w")
    grid = explore.pivot_counts_long(df, "t", "w")
    assert grid.count() == 36_000 and grid.agg({"n": "sum"}).first()[0] == 12_000
