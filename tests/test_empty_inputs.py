"""Every query runs on input tables that have their columns but no rows."""

from __future__ import annotations

import inspect

import pytest

from blotter.plans import queries as q

TABLES = ["la_reports_early", "la_reports_recent", "ny_complaints", "chi_incidents", "portal_extract",
          "eda_extract"]
QUERIES = [f for name, f in inspect.getmembers(q, inspect.isfunction)
           if not name.startswith("_") and f.__module__ == q.__name__
           and list(inspect.signature(f).parameters)[:2] == ["spark", "folder"]]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, small):
    folder = tmp_path_factory.mktemp("empty")
    for t in TABLES:
        schema = spark.read.parquet(f"{small}/{t}.parquet").schema
        spark.createDataFrame([], schema).write.parquet(str(folder / f"{t}.parquet"))
    return str(folder)


@pytest.mark.parametrize("query", QUERIES, ids=[f.__name__ for f in QUERIES])
def test_query_runs_on_empty_tables(spark, empty, query):
    rows = query(spark, empty).collect()
    if query in (q.weapon_presence_rate, q.weapon_presence_split):
        assert all(r[-1] is None for r in rows)
    if query is q.city_category_counts:
        assert rows == []
