"""Cases filed twice, on made-up incidents in a town so busy that many cases coincide by chance."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.operators.double_filing import blocks_to_search, candidate_pairs, case_traits, match_probabilities, same_event_cases
from blotter.plans.curation import THREE_CITY, enrich
from blotter.sources.feeds import MASTER_SCHEMA, pad_missing_columns

FIELDS = ("source string, case_id string, report_date string, start timestamp, latitude double, longitude double, crime_description string, "
          "location_description string, victim_age int, victim_sex string, suspect_sex string, area_name string")
OFFENCES, PREMISES = ["THEFT", "ASSAULT", "FRAUD"], ["STREET", "SHOP", "HOME", None]


def incident(pick: random.Random, name: str) -> list:
    start = dt.datetime(2020, 1, 1) + dt.timedelta(minutes=pick.randrange(60 * 24 * 60))
    return ["nypd", name, (start + dt.timedelta(days=pick.randrange(9))).strftime("%m/%d/%Y"), start, 40 + pick.random() / 100, -74 + pick.random() / 100,
            pick.choice(OFFENCES), pick.choice(PREMISES), pick.randrange(18, 80), pick.choice("FM"), pick.choice(["F", "M", None]), "A"]


def filed_again(pick: random.Random, row: list) -> list:
    """The same event as another officer might file it."""
    out = [*row]
    out[1] = f"again-{row[1]}"
    out[3] += dt.timedelta(minutes=pick.randrange(61))
    if row[4] is not None:
        out[4], out[5] = row[4] + pick.uniform(-0.001, 0.001), row[5] + pick.uniform(-0.001, 0.001)
    field = pick.choice([6, 7])
    out[field] = pick.choice([OFFENCES, PREMISES][field - 6])
    return out


def enriched(spark, rows):
    df = spark.createDataFrame(rows, FIELDS).withColumns({
        "occurrence_start_date": F.date_format("start", "MM/dd/yyyy"), "occurrence_start_time": F.date_format("start", "HH:mm:ss")})
    return enrich(pad_missing_columns(df, MASTER_SCHEMA), THREE_CITY)


def test_planted_copies_are_told_from_chance(spark, tmp_path):
    pick = random.Random(5)
    rows = [incident(pick, f"c{k}") for k in range(6000)]
    for row in rows[:200]:
        row[4] = row[5] = None
    copies = [filed_again(pick, row) for row in rows[100:6000:60]]
    repeated = rows[:500] + copies[:20]
    found = same_event_cases(enriched(spark, rows + copies + repeated), str(tmp_path)).collect()
    pairs = {(r.case_id_a, r.case_id_b) for r in found}
    right = {pair for pair in pairs if pair[0] == f"again-{pair[1]}"}
    by_chance = spark.read.parquet(f"{tmp_path}/pairs").where("weeks = 0").count() - len(copies)
    assert by_chance > 2 * len(copies)
    assert len(found) == len(pairs) and all(0.5 < r.probability <= 1 for r in found)
    assert len(right) >= 0.9 * len(copies) and len(right) >= 0.9 * len(pairs)


def test_candidates_equal_those_of_all_pairs(spark):
    pick = random.Random(2)
    cases = case_traits(enriched(spark, [incident(pick, f"c{k}") for k in range(1500)])).persist()
    got = sorted((r.case_id_a, r.case_id_b, r.weeks) for r in candidate_pairs(cases).collect())
    rows, expected = cases.collect(), []
    for a in rows:
        for b in rows:
            if a.case_id < b.case_id and (a.traits[0] == b.traits[0] or a.traits[1] == b.traits[1]) and max(
                    abs(a.lat - b.lat), abs(a.lon - b.lon)) <= 0.001:
                expected += [(a.case_id, b.case_id, w) for w in (0, 1, 2) if abs(a.start - b.start + w * 7 * 86400) <= 3600]
    cases.unpersist()
    assert got == sorted(expected) and {w for *_, w in got} == {0, 1, 2}


def test_no_more_pairs_than_by_chance_are_no_events():
    patterns = np.array([[1, 1, 0], [1, 0, 0], [0, 1, np.nan]], dtype=float)
    counts = np.array([10.0, 500.0, 480.0])
    assert (match_probabilities(patterns, counts, counts) < 0.5).all()


@pytest.mark.parametrize("rows", [[], [["nypd", None, None, None, None, None, None, None, None, None, None, None]],
                                  [["nypd", "a", None, dt.datetime(2020, 1, 1), None, None, None, None, None, None, None, None]] * 3])
def test_too_little_to_compare(spark, tmp_path, rows):
    assert same_event_cases(enriched(spark, rows), str(tmp_path)).collect() == []


def test_cases_are_searched_for_in_few_blocks(spark):
    pick = random.Random(3)
    cases = case_traits(enriched(spark, [incident(pick, f"c{k}") for k in range(1000)]))
    assert 3 * 1000 <= blocks_to_search(cases).count() < 6 * 1000
