"""Numbering and latest-per-case on generated rows, against brute-force Python."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blotter.operators.dedupe import latest_per_key

SETTINGS = settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
KEYS = st.one_of(st.none(), st.integers(0, 5))


DATES = st.one_of(st.none(), st.sampled_from(["01/02/2020", "01/03/2020 10:00:00 PM", "13/45/2019", "02/30/2020"]))
ROWS = st.lists(st.tuples(st.sampled_from(["lapd", "nypd"]), st.sampled_from(["1", "2", "3"]), DATES,
                          st.one_of(st.none(), st.sampled_from(["a", "b", "é"]))), min_size=1, max_size=40)


def _recency(text):
    if text is None:
        return None
    head = text.split(" ")[0]
    try:
        return dt.datetime.strptime(head, "%m/%d/%Y").date() if len(head) == 10 else None
    except ValueError:
        return None


def _rank(row):
    """Latest readable date first, then the row's values, each with null below any value."""
    when = _recency(row[2])
    return (when is not None, when or dt.date.min, tuple((v is not None, v or "") for v in row))


@SETTINGS
@given(rows=ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "source string, case_id string, report_date string, crime_code string")
    got = {(r.source, r.case_id): tuple(r) for r in latest_per_key(df).collect()}
    expected = {}
    for row in rows:
        key = (row[0], row[1])
        if key not in expected or _rank(row) > _rank(expected[key]):
            expected[key] = row
    assert got == expected
