"""Case histories, behaviour codes, map positions and patrol planning on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import math

from blotter.operators import casework, planning, reports
from blotter.operators.graph import components


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def test_status_history_opens_a_version_per_change(spark):
    rows = [("s", "1", "01/02/2020", "IC"), ("s", "1", "01/02/2020", "IC"), ("s", "1", "01/05/2020 10:00:00 PM", "IC"),
            ("s", "1", "02/01/2020", "AA"), ("s", "1", "02/01/2020", None), ("s", "1", "13/45/2020", "XX"), ("s", "1", None, "AO"),
            ("s", "1", "03/01/2020", None), ("s", "2", None, None)]
    got = casework.case_status_history(spark.createDataFrame(
        rows, "source string, case_id string, report_date string, crime_completed string")).collect()
    assert {tuple(r) for r in got} == {
        ("s", "1", None, day("2020-01-02"), "XX", False), ("s", "1", day("2020-01-02"), day("2020-02-01"), "IC", False),
        ("s", "1", day("2020-02-01"), day("2020-03-01"), "AA", False), ("s", "1", day("2020-03-01"), None, None, True),
        ("s", "2", None, None, None, True)}


def test_behaviour_codes_count_once_per_case(spark):
    rows = [("1", "0344 0400 0344"), ("1", " 0400  1501"), ("2", "0344 0400"), ("3", "1501"), ("4", None), ("5", "")]
    got = casework.modus_operandi_pairs(spark.createDataFrame(rows, "DR_NO string, Mocodes string")).collect()
    assert {tuple(r) for r in got} == {("0344", "0400", 2, 2, 2, 1.5), ("0344", "1501", 2, 2, 1, 0.75), ("0400", "1501", 2, 2, 1, 0.75)}


def test_positions_come_from_the_district_then_the_area(spark):
    rows = [("s", "d1", "a", 10.0, 20.0), ("s", "d1", "a", 12.0, 22.0), ("s", "d1", "a", 0.0, 0.0), ("s", "d2", "a", None, 5.0),
            ("s", None, "b", None, None), ("t", "d1", "a", None, None), ("s", "d3", "b", 0.0, 7.0)]
    got = casework.fill_coordinates(spark.createDataFrame(
        rows, "source string, reporting_district string, area_name string, latitude double, longitude double")).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted([
        ("s", "d1", "a", 10.0, 20.0, "reported"), ("s", "d1", "a", 12.0, 22.0, "reported"), ("s", "d1", "a", 11.0, 21.0, "district"),
        ("s", "d2", "a", 11.0, 21.0, "area"), ("s", None, "b", 0.0, 7.0, "area"), ("t", "d1", "a", None, None, "none"),
        ("s", "d3", "b", 0.0, 7.0, "reported")], key=str)


def test_patrols_go_to_the_largest_remainders(spark):
    monday = day("2024-01-01")
    rows = [("C", "a", monday, "06:00:00")] * 5 + [("C", "b", monday, "12:30:00")] * 3 + [("C", "c", monday, "23:00:00")] * 2 + [
        ("C", None, monday, "06:00:00"), ("C", "a", monday, "24:00:00"), ("C", "a", None, "06:00:00")]
    got = planning.patrol_allocation(spark.createDataFrame(
        rows, "city string, area_name string, occurred_date date, occurred_time string"), 11).collect()
    assert {tuple(r) for r in got} == {("C", "a", "Monday", "Morning", 5, 6), ("C", "b", "Monday", "Afternoon", 3, 3),
                                       ("C", "c", "Monday", "Night", 2, 2)}


def test_periods_compare_distinct_cases_with_last_year(spark):
    rows = [("1", "2024-12-31"), ("1", "2024-12-25"), ("2", "2024-12-24"), ("3", "2024-01-01"), ("4", "2023-12-25"), ("5", "2023-12-31"),
            ("6", "2023-01-01"), ("7", "2022-12-31")]
    got = planning.period_comparison(spark.createDataFrame(
        [("C", None, "k", case, day(date)) for case, date in rows],
        "city string, area_name string, crime_category string, case_id string, occurred_date date")).collect()
    assert {tuple(r)[3:] for r in got} == {("7 days", 1, 2, -50.0), ("28 days", 2, 2, 0.0), ("year to date", 3, 3, 0.0)}


def test_periods_reach_back_over_the_turn_of_the_year(spark):
    """One case a day: every period must be complete, whichever day of January it ends on."""
    rows = spark.sql("SELECT 'C' AS city, 'a' AS area_name, 'k' AS crime_category, string(d) AS case_id, d AS occurred_date FROM "
                     "(SELECT explode(sequence(date'2022-11-01', date'2024-02-01')) AS d)")
    for last in (1, 10, 27, 31):
        got = {r.period: (r.n_current, r.n_previous) for r in planning.period_comparison(rows, dt.date(2024, 1, last)).collect()}
        assert got == {"7 days": (7, 7), "28 days": (28, 28), "year to date": (last, last)}


def test_backtest_never_looks_into_the_tested_year(spark):
    schema = "city string, area_name string, crime_category string, occurred_date date"
    past = [("C", "a", "k", dt.date(year, month, 9)) for year in (2022, 2023) for month in range(1, 13) for _ in range(month % 3 + 1)]
    tested = [("C", "a", "k", dt.date(2024, 5, 1))] * 4 + [("C", "new", "k", dt.date(2024, 5, 1))]
    runs = [planning.forecast_backtest(spark.createDataFrame(past + rows, schema)).collect() for rows in ([], tested)]
    assert [len(r) for r in runs] == [12, 12]
    assert {(r.month, r.forecast, r.naive) for r in runs[0]} == {(r.month, r.forecast, r.naive) for r in runs[1]}
    may = next(r for r in runs[1] if r.month == dt.date(2024, 5, 1))
    assert (may.actual, may.naive, may.forecast) == (4, 3, 2.0)


def test_peak_hours_and_patrol_windows_by_hand(spark):
    monday = day("2024-01-01")
    rows = [("C", "a", monday, f"{hour:02}:15:00") for hour in (22, 23, 0, 1, 12, 12)]
    enriched = spark.createDataFrame(rows, "city string, area_name string, occurred_date date, occurred_time string")
    assert {tuple(r)[:4] for r in reports.peak_hours(enriched).collect()} == {
        ("C", "Monday", 12, 2), ("C", "Monday", 22, 1), ("C", "Monday", 23, 1), ("C", "Monday", 0, 1), ("C", "Monday", 1, 1)}
    assert [tuple(r) for r in reports.patrol_windows(enriched).collect()] == [("C", "a", 22, 4)]


def test_series_match_brute_force(spark):
    import random
    pick = random.Random(3)
    rows = [("s", pick.choice("ab"), f"c{pick.randrange(90)}", 40 + pick.randrange(12) / 500, -70 - pick.randrange(12) / 500,
             day("2024-01-01") + dt.timedelta(pick.randrange(200))) for _ in range(160)]
    rows += [("s", "a", "c1", 0.0, 0.0, day("2024-01-01")), ("s", "a", "c2", None, 1.0, day("2024-01-01")), ("s", None, "c3", 40.0, -70.0, None)]
    got = casework.near_repeat_series(spark.createDataFrame(
        rows + rows[:9], "source string, crime_code string, case_id string, latitude double, longitude double, occurred_date date")).collect()
    usable = [(code, case, math.floor(lat * 500), math.floor(lon * 500), date) for _, code, case, lat, lon, date in rows[:160]]
    root = {r[:2]: r[:2] for r in usable}
    for a in usable:
        for b in usable:
            if a[0] == b[0] and abs(a[2] - b[2]) <= 1 and abs(a[3] - b[3]) <= 1 and abs((a[4] - b[4]).days) <= 7:
                old, new = max(root[a[:2]], root[b[:2]]), min(root[a[:2]], root[b[:2]])
                root = {k: new if r == old else r for k, r in root.items()}
    series = {}
    for r in usable:
        series.setdefault(root[r[:2]], []).append(r)
    expected = {("s", *first, len({r[1] for r in own}), min(r[4] for r in own), max(r[4] for r in own))
                for first, own in series.items() if len({r[1] for r in own}) > 1}
    assert {tuple(r) for r in got} == expected and len(expected) > 3


def test_components_join_long_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(99, i) for i in range(60, 80)] + [(63, 85), (85, 50)]
    got = {r.id: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(1, 41), 0), **dict.fromkeys([*range(60, 80), 85, 99], 50)}


def test_cases_of_one_spree_need_no_links(spark, monkeypatch):
    """However many cases follow each other in one cell, they are one run; only another cell's run is linked to it."""
    rows = [("C", "theft", f"c{i:03}", 40.0005, -70.0005 + (i % 10 == 9) * 0.002, dt.date(2024, 1, 1) + dt.timedelta(days=i)) for i in range(60)]
    linked = []
    monkeypatch.setattr(casework, "components", lambda links: linked.append(links.count()) or components(links))
    got = casework.near_repeat_series(spark.createDataFrame(
        rows, "source string, crime_code string, case_id string, latitude double, longitude double, occurred_date date"))
    assert list(map(tuple, got.collect())) == [("C", "theft", "c000", 60, dt.date(2024, 1, 1), dt.date(2024, 2, 29))]
    assert linked[0] <= 6
