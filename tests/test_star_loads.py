"""Loading feeds one after another gives the star schema of all feeds at once."""

from __future__ import annotations

import pytest
from blotter.plans import queries as q
from blotter.plans import star_loads


def test_an_empty_batch_adds_nothing(spark, odd, tmp_path):
    root, master = str(tmp_path), q.la_master_rows(spark, odd)
    star_loads.load_batch(spark, root, master.limit(0), "empty")
    assert {r.rows_total for r in star_loads.read_log(spark, root).collect()} == {0}
    star_loads.load_batch(spark, root, master, "full")
    assert star_loads.read_star_table(spark, root, "fact").count() == master.count()


def test_new_tuples_are_found_in_one_pass_and_get_new_ids(spark):
    def agencies(n):
        return spark.range(n).selectExpr("string(id) AS jurisdiction")

    first = star_loads.new_tuples(agencies(500), "dim_jurisdiction", None, 0)
    assert first._jdf.queryExecution().executedPlan().toString().count("Range (") == 1
    second = star_loads.new_tuples(agencies(20000), "dim_jurisdiction", first, 500)
    both = first.unionByName(second)
    assert both.count() == both.select("jurisdiction_id").distinct().count() == both.select("jurisdiction").distinct().count() == 20000
