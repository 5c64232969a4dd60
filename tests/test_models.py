"""Hotspot clusters and the area forecast, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np

from blotter.operators import reports


def test_clusters_assign_points_to_the_nearest_centre(spark):
    # Three tight groups of made-up points per city, far apart.
    rng = np.random.default_rng(1)
    rows = []
    for city, (lat0, lon0) in {"A": (34.0, -118.3), "B": (40.7, -73.9)}.items():
        for c in range(3):
            for _ in range(200):
                rows.append((city, lat0 + c * 0.2 + rng.normal(0, 0.005), lon0 + c * 0.2 + rng.normal(0, 0.005)))
    enriched = spark.createDataFrame(rows, "city string, latitude double, longitude double")
    points = reports.cluster_points(enriched)
    out = reports.hotspot_clusters(points, ["A", "B"], k=3, seed=3).collect()
    for city in ("A", "B"):
        clusters = [r for r in out if r.city == city]
        assert sum(r.n for r in clusters) == 600
        assert sorted(r.n for r in clusters) == [200, 200, 200]
        centres = np.array([[r.center_lat, r.center_lon] for r in clusters])
        mine = np.array([[lat, lon] for c, lat, lon in rows if c == city])
        nearest = np.argmin(((mine[:, None, :] - centres[None, :, :]) ** 2).sum(-1), axis=1)
        assert sorted(np.bincount(nearest).tolist()) == [200, 200, 200]


def test_clusters_leave_out_missing_and_zero_coordinates(spark):
    rows = [("A", 34.0, -118.0), ("A", None, -118.0), ("A", 0.0, 0.0), ("A", 34.1, -118.1)]
    enriched = spark.createDataFrame(rows, "city string, latitude double, longitude double")
    assert reports.cluster_points(enriched).count() == 2


def _least_squares(values):
    t = np.arange(len(values), dtype=float)
    slope, intercept = np.polyfit(t, np.asarray(values, dtype=float), 1)
    return slope, intercept


def test_forecast_matches_least_squares(spark):
    months = [dt.date(2023, m, 1) for m in range(1, 13)] + [dt.date(2024, m, 1) for m in range(1, 13)]
    counts = {"up": [m + 1 for m in range(24)], "flat": [3] * 24, "gappy": [0 if m % 3 else 5 for m in range(24)]}
    rows = []
    for area, series in counts.items():
        for month, n in zip(months, series):
            rows += [("X", area, "Robbery", month)] * n
    enriched = spark.createDataFrame(rows, "city string, area_name string, crime_category string, occurred_date date")
    got = {r.area_name: r for r in reports.area_crime_forecast(enriched).collect()}
    for area, series in counts.items():
        slope, intercept = _least_squares(series)
        assert math.isclose(got[area].slope, slope, abs_tol=1e-9)
        assert math.isclose(got[area].forecast, max(0.0, intercept + slope * 24), abs_tol=1e-9)
        assert got[area].month == dt.date(2025, 1, 1)


def test_forecast_beats_the_overall_mean_on_a_trend(spark):
    # Held-out check: fit on 23 months of a rising series, forecast the 24th.
    months = [dt.date(2022 + (m // 12), m % 12 + 1, 1) for m in range(24)]
    series = [10 + 2 * m for m in range(24)]
    rows = [("X", "north", "Theft & Burglary", mo) for mo, n in zip(months[:23], series[:23]) for _ in range(n)]
    enriched = spark.createDataFrame(rows, "city string, area_name string, crime_category string, occurred_date date")
    got = reports.area_crime_forecast(enriched).first()
    actual = series[23]
    mean_error = abs(np.mean(series[:23]) - actual)
    assert abs(got.forecast - actual) < mean_error
    assert got.month == months[23]


def test_clusters_count_every_located_incident(spark, odd):
    from blotter.plans import queries as q
    from blotter.plans import reference_sql as sql
    from tests.conftest import duck_over
    got = {}
    for r in q.hotspot_clusters(spark, odd).collect():
        got[r.city] = got.get(r.city, 0) + r.n
    expected = dict(duck_over(odd).sql(f"""
        SELECT city, count(*) FROM ({sql.ENRICHED_THREE_CITY})
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
        GROUP BY city""").fetchall())
    assert got == expected


def test_clusters_with_fewer_points_than_clusters(spark):
    rows = [("A", 34.0, -118.0), ("A", 34.0, -118.0), ("A", 34.5, -118.5)]
    enriched = spark.createDataFrame(rows, "city string, latitude double, longitude double")
    out = reports.hotspot_clusters(reports.cluster_points(enriched), ["A", "B"], k=8).collect()
    assert sum(r.n for r in out) == 3 and all(r.city == "A" for r in out)
    assert sorted(r.n for r in out) == [1, 2]


def test_repeat_incidents_window_boundary(spark):
    day0 = dt.date(2020, 1, 1)
    days = [0, 0, 30, 61]  # two on day 0, one exactly 30 days later, one 31 days after that
    rows = [("X", "P", None, day0 + dt.timedelta(days=d)) for d in days] + [("X", None, "Q", day0)]
    enriched = spark.createDataFrame(rows, "city string, address_block string, location_name string, "
                                           "occurred_date date")
    got = [tuple(r) for r in reports.repeat_location_incidents(enriched).collect()]
    assert got == [("X", "P", 4, 2, 0.5)]


def test_one_date_in_the_far_future_moves_no_other_forecast(spark):
    schema = "city string, area_name string, crime_category string, occurred_date date"
    rows = [("X", a, "c", dt.date(2020 + m // 12, m % 12 + 1, 5)) for a in "ab" for m in range(30) for _ in range(20)]
    rows.append(("X", "old", "c", dt.date(2019, 1, 1)))
    before = {tuple(r) for r in reports.area_crime_forecast(spark.createDataFrame(rows, schema)).collect()}
    after = {tuple(r) for r in reports.area_crime_forecast(
        spark.createDataFrame([*rows, ("X", "typo", "c", dt.date(2099, 1, 1))], schema)).collect()}
    assert len(before) == 3 and before < after and len(after) == 4
