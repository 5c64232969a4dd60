"""Sampling bounds and repeatability; approximate answers against exact ones."""

from __future__ import annotations

import math

import duckdb
from pyspark.sql import functions as F

from blotter.operators.sampling import stratified_sample
from blotter.plans import queries as q
from blotter.plans import reference_sql as sql
from tests.conftest import duck_over


def test_sample_is_repeatable_and_within_bounds(spark):
    rows = spark.range(0, 200_000).select(
        F.col("id"),
        F.when(F.col("id") % 10 == 0, None).when(F.col("id") % 3 == 0, "THEFT").otherwise("theft").alias("t"))
    s1 = stratified_sample(rows, "t", 0.01, 42, "id")
    s2 = stratified_sample(rows.repartition(7), "t", 0.01, 42, "id")
    assert sorted(r.id for r in s1.collect()) == sorted(r.id for r in s2.collect())
    sizes = {r.t: r.n for r in rows.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    kept = {r.t: r.n for r in s1.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    for stratum, n in sizes.items():
        k = kept.get(stratum, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, stratum


def test_sample_fraction_per_stratum(spark):
    rows = spark.range(0, 50_000).select("id", (F.col("id") % 2).cast("string").alias("t"))
    kept = stratified_sample(rows, "t", {"0": 0.5, "1": 0.0}, 7, "id")
    counts = {r.t: r.n for r in kept.groupBy("t").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert "1" not in counts and abs(counts["0"] - 12_500) < 4 * math.sqrt(12_500 * 0.5)


def test_approx_distinct_within_tolerance(spark, odd):
    est = {r.column_name: r.n_distinct_est for r in q.approx_distinct_counts(spark, odd).collect()}
    con = duck_over(odd)
    cols = [r[0] for r in con.sql("DESCRIBE ny_complaints").fetchall()]
    for c in cols:
        exact = con.sql(f'SELECT count(DISTINCT "{c}") FROM ny_complaints').fetchall()[0][0]
        assert abs(est[c] - exact) <= 0.1 * exact + 1, c


def test_lag_quantiles_rank_error(spark, odd):
    got = {r.city: r for r in q.report_lag_quantiles(spark, odd).collect()}
    con = duck_over(odd)
    lags = con.sql(f"""
        SELECT city, CAST(report_dt - occurred_date AS INTEGER) AS lag FROM ({sql.ENRICHED_THREE_CITY})
        WHERE report_dt IS NOT NULL AND occurred_date IS NOT NULL""").fetchall()
    by_city: dict[str, list[int]] = {}
    for city, lag in lags:
        by_city.setdefault(city, []).append(lag)
    for city, values in by_city.items():
        n = len(values)
        assert got[city].n == n
        for qv, v in ((0.5, got[city].p50), (0.9, got[city].p90), (0.99, got[city].p99)):
            assert sum(x <= v for x in values) >= (qv - 0.01) * n
            assert sum(x >= v for x in values) >= (1 - qv - 0.01) * n


def test_top_premises_bounds(spark, odd):
    got = q.approx_top_premises(spark, odd).collect()
    con = duck_over(odd)
    exact = con.sql(f"""SELECT source, location_description, count(*) FROM ({sql.THREE_CITY_MASTER})
                        WHERE location_description IS NOT NULL GROUP BY ALL""").fetchall()
    counts: dict[str, dict[str, int]] = {}
    for source, premise, n in exact:
        counts.setdefault(source, {})[premise] = n
    for source, c in counts.items():
        total = sum(c.values())
        listed = {r.premise: r.n_est for r in got if r.source == source}
        assert len(listed) == min(20, len(c))
        for premise, n_est in listed.items():
            assert abs(n_est - c[premise]) <= 0.001 * total
        twentieth = sorted(c.values(), reverse=True)[min(20, len(c)) - 1]
        for premise, n in c.items():
            if n > twentieth + 0.002 * total:
                assert premise in listed


def test_duckdb_available():
    assert duckdb.sql("SELECT 1").fetchall()[0][0] == 1
