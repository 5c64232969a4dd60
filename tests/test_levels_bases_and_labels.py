"""Level shifts, patrol bases, misspelt labels, status on dates and span counts, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.operators import casework, planning, reports, spelling


@settings(deadline=None)
@given(st.lists(st.integers(0, 6), min_size=1, max_size=26))
def test_series_are_cut_as_trying_every_cut_would(counts):
    n, series = len(counts), np.array(counts)
    penalty = 3 * np.mean(np.diff(series) ** 2) / 2 * math.log(n) if n > 1 else 0
    ways = []
    for others in range(0, n // 6):
        for cuts in combinations(range(6, n - 5), others):
            starts = [0, *cuts]
            parts = [series[a:b] for a, b in zip(starts, [*cuts, n])]
            if all(len(part) >= 6 for part in parts):
                ways.append((round(sum(((part - part.mean()) ** 2).sum() for part in parts) + penalty * len(parts), 7), len(parts), starts))
    assert planning.level_runs(series) == min(ways, default=(0, 1, [0]))[2]


def test_level_shifts_cover_all_months(spark):
    rows = [("C", "a", dt.date(2020 + m // 12, m % 12 + 1, 5)) for m in range(24) for _ in range(10 if m < 12 else 30 + m % 2)]
    rows += [("C", "A", dt.date(2020, 3, 1)), ("C", None, dt.date(2010, 1, 1)), ("D", "a", None)]
    got = planning.area_level_shifts(spark.createDataFrame(rows, "city string, area_name string, occurred_date date")).collect()
    day = dt.date
    assert sorted(map(tuple, got), key=str) == [
        ("C", "A", day(2020, 1, 1), day(2021, 12, 1), 1 / 24, None), ("C", "a", day(2020, 1, 1), day(2020, 12, 1), 10.0, None),
        ("C", "a", day(2021, 1, 1), day(2021, 12, 1), 30.5, 20.5)]


@pytest.mark.parametrize("seed", range(3))
def test_each_base_is_the_best_one_left(spark, seed):
    pick = random.Random(seed)
    rows = [(pick.choice("CD"), "s", f"c{pick.randrange(120)}", pick.randrange(12) / 100 + 0.005, pick.randrange(12) / 100 - 0.005) for _ in range(200)]
    got = planning.patrol_base_sites(spark.createDataFrame(rows * 2, "city string, source string, case_id string, latitude double, longitude double"), bases=6)
    expected = []
    for city in "CD":
        cells: dict[str, set] = {}
        for r in rows:
            if r[0] == city:
                cells.setdefault(r[2], set()).add((math.floor(r[3] * 100), math.floor(r[4] * 100)))
        left, done = dict(cells), 0
        for position in range(1, 7):
            if not left:
                break
            found = {(y, x): {c for c, own in left.items() if any(abs(a - y) <= 2 and abs(b - x) <= 2 for a, b in own)}
                     for y in range(-3, 16) for x in range(-4, 16)}
            cell = min(found, key=lambda at: (-len(found[at]), at))
            done += len(found[cell])
            expected.append((city, position, *cell, len(found[cell]), done / len(cells)))
            left = {c: own for c, own in left.items() if c not in found[cell]}
    assert sorted(map(tuple, got.collect())) == expected


def edits(a: str, b: str) -> int:
    before = [*range(len(b) + 1)]
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(before[j] + (x != y), before[j + 1] + 1, row[j] + 1))
        before = row
    return before[-1]


@pytest.mark.parametrize("seed", range(2))
def test_every_pair_within_two_edits_is_found(spark, seed):
    pick = random.Random(seed)
    texts = {"", "a", "B", "ab", "É", "STREET", "street", "x" * 300, "x" * 299 + "y"}
    while len(texts) < 130:
        text = [*pick.choice(sorted(texts))]
        for _ in range(pick.randrange(1, 4)):
            at = pick.randrange(len(text) + 1)
            text[at:at + pick.randrange(2)] = pick.choice(["", "a", "B", "é", " "])
        texts.add("".join(text))
    counts = {text: pick.choice([1, 2, 9, 10, 20, 95]) for text in sorted(texts)}
    rows = [("s", field, text, n) for field in ("f", "g") for text, n in counts.items()] + [("s", "f", None, 1000), ("t", "f", "stret", 1)]
    got = spelling.misspelt_labels(spark.createDataFrame(rows, "source string, field string, text string, n long")).collect()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    expected = {(a, b): edits(a.translate(fold), b.translate(fold)) for a in counts for b in counts if a != b and counts[b] >= 10 * counts[a]
                and abs(len(a) - len(b)) <= 2}
    expected = {pair: n for pair, n in expected.items() if n <= 2}
    assert len(got) == 2 * len(expected) > 20
    assert {(r.text, r.likely_text): r.edits for r in got} == expected


def test_status_on_dates_follows_the_versions(spark):
    day = dt.date
    reports_ = [("s", "1", "01/05/2020", "IC"), ("s", "1", "03/01/2021", None), ("s", "2", "bad", "AA"), ("s", "2", "06/01/2021", "IC")]
    history = casework.case_status_history(spark.createDataFrame(reports_, "source string, case_id string, report_date string, crime_completed string"))
    got = casework.case_status_on_dates(history, [day(2021, 3, 1), day(2020, 1, 4), day(2020, 12, 31), day(2021, 3, 1)]).collect()
    assert {tuple(r) for r in got} == {
        (day(2020, 12, 31), "s", "1", "IC", 361), (day(2021, 3, 1), "s", "1", None, 0), (day(2020, 1, 4), "s", "2", "AA", None),
        (day(2020, 12, 31), "s", "2", "AA", None), (day(2021, 3, 1), "s", "2", "AA", None)}
    assert len(got) == 5 and casework.case_status_on_dates(history, []).count() == 0


def test_span_counts_stay_within_their_error(spark):
    pick = random.Random(1)
    rows = [("C", "k", f"c{pick.randrange(40_000)}", dt.date(year, 5, 1)) for year in (2010, 2011, 2013, 2020) for _ in range(12_000)]
    rows += [("C", "few", "a", dt.date(2011, 1, 1)), ("C", "few", "a", dt.date(2012, 1, 1)), ("C", "few", "b", dt.date(2012, 1, 1)), ("C", "k", "x", None)]
    got = reports.span_cases(reports.case_summaries(spark.createDataFrame(
        rows, "city string, crime_category string, case_id string, report_date date"))).collect()
    assert len(got) == 10 + 3
    for r in got:
        seen = {year: {c for _, k, c, d in rows if k == r.crime_category and d and d.year == year} for year in range(2010, 2021)}
        inside = set().union(*(seen[year] for year in range(r.first_year, r.last_year + 1)))
        before = set().union(*(seen[year] for year in range(2010, r.first_year)))
        assert abs(r.n_cases - len(inside)) <= 0.03 * len(inside)
        assert abs(r.n_new - len(inside - before)) <= 0.03 * len(inside | before)
