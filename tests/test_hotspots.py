"""Emerging clusters, repeat risk and density hotspots on made-up incidents, against brute force."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import product

import numpy as np
import pytest

from blotter.operators import hotspots

AS_OF = dt.date(2024, 12, 31)
SCHEMA = "city string, crime_category string, case_id string, occurred_date date, latitude double, longitude double"


def made_up(seed: int, cases: int, days: int, width: int = 8) -> list[tuple]:
    """Incidents all over a small map, some reported twice."""
    pick = random.Random(seed)
    rows = [("C", "k", f"c{i}", AS_OF - dt.timedelta(pick.randrange(days)), 40 + pick.randrange(width) / 100 + 0.005,
             -70 + pick.randrange(width) / 100 + 0.005) for i in range(cases)]
    return rows + rows[:3]


def best_score(incidents: list[tuple[int, int, int]]) -> float:
    """The highest score of any window, from days ago and cell of each incident."""
    total, best = len(incidents), 0.0
    for width, y, x in product(range(1, 6), range(-5, 9), range(-5, 9)):
        inside = [d for d, a, b in incidents if y <= a < y + width and x <= b < x + width]
        for days in range(1, 29):
            n, recent = sum(d < days for d in inside), sum(d < days for d, _, _ in incidents)
            expected = len(inside) * recent / total
            if n >= 3 and n > expected:
                rest = (total - n) * math.log((total - n) / (total - expected)) if n < total else 0
                best = max(best, n * math.log(n / expected) + rest)
    return best


@pytest.mark.parametrize("seed", range(3))
def test_best_window_matches_brute_force(spark, seed):
    rows = made_up(seed, 70, 90)
    incidents = [((AS_OF - r[3]).days, math.floor(r[4] * 100) - 4000, math.floor(r[5] * 100) + 7000) for r in {*rows}]
    [got] = hotspots.emerging_clusters(spark.createDataFrame(rows, SCHEMA)).collect()
    assert math.isclose(got.score, best_score(incidents))
    inside = [d for d, y, x in incidents if 0 <= y + 4000 - got.cell_lat < got.width and 0 <= x - 7000 - got.cell_lon < got.width]
    assert got.n == sum(d < got.days for d in inside)
    # The same test by plain shuffling of the dates.
    pick, days = random.Random(seed), [d for d, _, _ in incidents]
    as_good = 0
    for _ in range(60):
        pick.shuffle(days)
        as_good += best_score([(d, y, x) for d, (_, y, x) in zip(days, incidents)]) >= got.score - 1e-9
    assert abs(as_good / 60 - got.p_value) < 0.25


def test_a_planted_cluster_stands_out_and_chance_seldom_does(spark):
    quiet = [(f"C{seed}", *row[1:]) for seed in range(20) for row in made_up(seed, 400, 700)]
    planted = [("P", *row[1:]) for row in made_up(50, 400, 700)] + [
        ("P", "k", f"new{i}", AS_OF - dt.timedelta(i % 5), 40.035, -69.965) for i in range(12)]
    found = {r.city: r for r in hotspots.emerging_clusters(spark.createDataFrame(quiet + planted, SCHEMA)).collect()}
    assert found["P"].p_value < 0.01 and found["P"].n >= 12 and found["P"].days <= 6
    assert sum(r.p_value < 0.05 for city, r in found.items() if city != "P") <= 4


def test_repeats_are_told_from_the_steady_level(spark):
    """Simulated incidents: 3 a day over 36 cells, each followed by 0.4 repeats that fade by 0.25 a day."""
    pick, background, echo, decay, days = np.random.default_rng(4), 3.0, 0.4, 0.25, 1500
    events = [(int(day), int(cell)) for day in range(days) for cell in pick.integers(0, 36, pick.poisson(background))]
    for day, cell in events:  # grows while repeats bring repeats
        events += [(int(day + lag), cell) for lag in pick.geometric(decay, pick.poisson(echo)) if day + lag < days]
    rows = [("C", "k", str(i), AS_OF - dt.timedelta(days - 1 - day), 40 + cell // 6 / 100 + 0.005, -70 + cell % 6 / 100 + 0.005)
            for i, (day, cell) in enumerate(events)]
    got = hotspots.near_repeat_risk(spark.createDataFrame(rows + rows[:50], SCHEMA)).collect()
    assert len(got) == 36 and sum(r.n for r in got) == len(rows)
    assert abs(got[0].background - background) < 0.4 and abs(got[0].echo - echo) < 0.06 and abs(got[0].decay - decay) < 0.06
    for r in got:
        cell = [day for day, c in events if (c // 6 + 4000, c % 6 - 7000) == (r.cell_lat, r.cell_lon)]
        expected = r.background * r.n / len(rows) + r.echo * sum(r.decay * (1 - r.decay) ** (days - day - 1) for day in cell)
        assert math.isclose(r.expected, expected, rel_tol=1e-9)


def test_no_other_values_make_the_incidents_more_likely():
    pick = np.random.default_rng(2)
    cell, day = np.unique(np.stack([pick.integers(0, 5, 60), pick.integers(0, 80, 60)]), axis=1)
    n = pick.integers(1, 4, len(cell)).astype(float)

    def likelihood(background: float, echo: float, decay: float) -> float:
        m = [background * n[cell == c].sum() / n.sum() + echo * sum(
            k * decay * (1 - decay) ** (d - s - 1) for s, k in zip(day[cell == c], n[cell == c]) if s < d) for c, d in zip(cell, day)]
        return (n * np.log(m)).sum() - background * (90 - day.min()) - echo * (n * (1 - (1 - decay) ** (89 - day))).sum()

    best = likelihood(*hotspots.fit_repeats(cell, day, n, 90))
    tried = [likelihood(*values) for values in product(np.linspace(0.05, 3, 25), np.linspace(0, 1.5, 16), [0.001, 0.01, 0.05, 0.1, 0.2, 0.4, 0.7, 1])]
    assert best >= max(tried) - 0.1


def metres(a: tuple, b: tuple) -> float:
    (p, q), (r, s) = ([math.radians(v) for v in place] for place in (a, b))
    return 2 * 6371000 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


@pytest.mark.parametrize("seed", range(2))
def test_hotspots_match_brute_force(spark, tmp_path, seed):
    """Lumps of cases with scattered ones between them; some cases have rows at several places."""
    pick, rows = random.Random(seed), []
    for i in range(260):
        center = pick.choice([(40, -70), (40.02, -70.01), (40.028, -70.01), (-89.999, 10), None])
        at = (40 + pick.random() / 5, -70 + pick.random() / 5) if center is None else (
            max(-90.0, center[0] + pick.gauss(0, 0.003)), center[1] + pick.gauss(0, 0.003))
        rows.append((pick.choice("CCD"), "k", f"c{pick.randrange(220):03}", AS_OF, *at))
    rows += rows[:20] + [("C", "k", "nowhere", AS_OF, 0.0, 0.0), ("E", "k", "alone", AS_OF, 1.0, 1.0)]
    expected, dense_of = [], {}
    for city in "CDE":
        places: dict[str, set] = {}
        for r in rows:
            if r[0] == city and r[2] != "nowhere":
                places.setdefault(r[2], set()).add(r[4:])
        near = {a: {b for b in places if any(metres(p, q) <= 500 for p in places[a] for q in places[b])} for a in places}
        dense = {a for a in places if len(near[a]) >= 5}
        left, covered = set(dense), set()
        while left:
            group, queue = set(), [min(left)]
            while queue:
                if (a := queue.pop()) not in group:
                    group.add(a)
                    queue += near[a] & dense
            left -= group
            reached = set().union(*(near[a] for a in group))
            covered |= reached
            expected.append((city, min(group), len(group), len(reached)))
            dense_of |= {(city, a): min(group) for a in group}
        expected.append((city, None, 0, len(places) - len(covered)))
    got = hotspots.density_hotspots(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)
    assert {(r.city, r.case_id): r.first_case_id for r in spark.read.parquet(f"{tmp_path}/dense_cases").collect()} == dense_of


@pytest.mark.parametrize("center", [(40, -70, 0.004), (-89.997, 10, 90)])
def test_crowded_places_are_counted_without_meeting_all(center, monkeypatch):
    """Enough cases nearby is told as by brute force, but from few measured pairs."""
    pick = np.random.default_rng(1)
    lat, lon = np.maximum(-90, center[0] + pick.normal(0, 0.004, 8000)), center[1] + pick.normal(0, center[2], 8000)
    places, weight, asked, others = hotspots.Places(lat, lon, 500.0), pick.integers(1, 4, 8000), np.arange(0, 8000, 3), np.arange(1000, 8000)
    near = sum((axis[asked, None] - axis[others]) ** 2 for axis in places.at) <= places.reach ** 2
    counts, measured, measure = near @ weight[others], [], places.near
    monkeypatch.setattr(places, "near", lambda at, members: measured.append(len(members)) or measure(at, members))
    for need in (1, int(np.median(counts)), int(counts.max())):
        assert (places.enough(asked, others, weight, need) == (counts >= need)).all()
    assert sum(measured) < near.sum() / 4


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], SCHEMA)
    for found in (hotspots.emerging_clusters(empty), hotspots.near_repeat_risk(empty), hotspots.density_hotspots(empty, str(tmp_path))):
        assert found.count() == 0
