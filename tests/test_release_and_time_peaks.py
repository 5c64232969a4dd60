"""The public release and the spread of uncertain times, against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict

from blotter.operators import release, reports


def test_release_hides_small_groups_and_counts_every_row_once(spark, tmp_path):
    pick = random.Random(7)
    rows = [(pick.choice("CD"), dt.date(2020 + pick.randrange(2), 1, 1), pick.choice(["k", "l"]), pick.choice(["a", None]), pick.choice(["x", "x", "y"]),
             pick.choice("fm"), pick.choice("rrrs"), "s", f"c{pick.randrange(90)}") for _ in range(420)]
    schema = ("city string, occurred_date date, crime_category string, area_name string, victim_age_group string, victim_sex string, "
              "victim_race_group string, source string, case_id string")
    left, expected = [(r[0], r[1].year, *r[2:7], r[8]) for r in rows], []
    for level, shown in enumerate((7, 6, 4, 3, 0), 1):
        groups = defaultdict(list)
        for r in left:
            groups[r[:shown]].append(r)
        left = []
        for key, own in groups.items():
            cases = len({r[7] for r in own})
            if cases >= 10 or not shown:
                expected.append((level, *key, *[None] * (7 - shown), len(own), cases))
            else:
                left += own
    got = [tuple(r) for r in release.public_release(spark.createDataFrame(rows, schema), str(tmp_path)).collect()]
    assert Counter(got) == Counter(expected) and {r[0] for r in got} >= {1, 2, 3} and sum(r[8] for r in got) == len(rows)


def test_uncertain_times_spread_over_their_span(spark):
    """Spans of minutes to weeks, also over midnight, and ends that are missing, unreadable or too early."""
    pick, start, rows, weights, started = random.Random(5), dt.datetime(2023, 3, 1), [], Counter(), Counter()
    for i in range(60):
        first = start + dt.timedelta(seconds=pick.randrange(10**7))
        length = pick.choice([0, 1, 1800, 3600, 40_000, 604_800, 700_000, 2_000_003, -500])
        last = first + dt.timedelta(seconds=length)
        ends = (None, "12:00:00") if i % 7 == 0 else (last.date(), "24:00:00" if i % 11 == 0 else last.strftime("%H:%M:%S"))
        rows.append(("k", first.date(), first.strftime("%H:%M:%S"), *ends))
        at, readable = first, ends[0] is not None and ends[1] != "24:00:00" and length > 0
        started[first.strftime("%A"), first.hour] += 1
        if not readable:
            weights[first.strftime("%A"), first.hour] += 1
        while readable and at < last:
            following = min(last, at.replace(minute=0, second=0) + dt.timedelta(hours=1))
            weights[at.strftime("%A"), at.hour] += (following - at).total_seconds() / length
            at = following
    rows += [("k", None, "10:00:00", start.date(), "10:00:00"), ("k", start.date(), "9:00:00", None, None), ("k", start.date(), None, None, None)]
    got = {(r.day_name, r.hour): r for r in reports.uncertain_time_peaks(spark.createDataFrame(
        rows, "crime_category string, first_day date, first_time string, last_day date, last_time string")).collect()}
    assert set(got) == set(weights) and {key: r.n_started for key, r in got.items() if r.n_started} == started
    assert all(math.isclose(got[key].weight, weight, rel_tol=1e-9) for key, weight in weights.items())
