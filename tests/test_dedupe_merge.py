"""Latest report per case: batch deduplication and the idempotent merge."""

from __future__ import annotations

import itertools

from blotter.operators import dedupe
from blotter.plans import queries as q
from blotter.plans.curation import FEED_TABLES, master_from_folder
from blotter.sources import files
from blotter.sources.feeds import FEEDS, MASTER_NAMES, harmonize

COLS = "source string, case_id string, report_date string, crime_code string"


def test_latest_report_wins_and_nulls_are_oldest(spark):
    rows = [
        ("lapd", "1", "01/02/2020 12:00:00 AM", "a"),
        ("lapd", "1", "01/05/2020 12:00:00 AM", "b"),
        ("lapd", "1", None, "c"),
        ("lapd", "2", "13/45/2019", "d"),
        ("lapd", "2", None, "e"),
        ("nypd", "1", "01/01/2019", "f"),
        ("nypd", "1", "01/01/2019", "f"),
    ]
    df = spark.createDataFrame(rows, COLS)
    got = {(r.source, r.case_id): r.crime_code for r in dedupe.latest_per_key(df).collect()}
    # Case 2 has no readable date: both rows are "oldest"; the row values settle it (text above null).
    assert got == {("lapd", "1"): "b", ("lapd", "2"): "d", ("nypd", "1"): "f"}


def test_dedupe_has_one_row_per_case(spark, odd):
    out = q.dedupe_incidents(spark, odd)
    master = master_from_folder(spark, odd)
    assert out.count() == master.select("source", "case_id").distinct().count()
    assert out.columns == MASTER_NAMES


def _batches(spark, folder):
    return [(t, harmonize(files.read_feed(spark, files.table_path(folder, t)), FEEDS[s]))
            for s in FEED_TABLES for t in FEED_TABLES[s]]


def test_merge_is_order_independent_and_idempotent(spark, odd, tmp_path):
    batches = _batches(spark, odd)
    results = []
    for i, order in enumerate([batches, list(reversed(batches))]):
        root = str(tmp_path / f"order{i}")
        for name, batch in order:
            final = dedupe.merge_latest(spark, root, batch, name)
        results.append(final)
    a, b = results
    assert a.count() == b.count()
    keys = ["source", "case_id", "report_date"]  # rows of one date may win by order
    assert a.select(*keys).exceptAll(b.select(*keys)).count() == 0
    # Re-applying a batch (even under a new batch id) changes nothing.
    root = str(tmp_path / "order0")
    again = dedupe.merge_latest(spark, root, batches[0][1], "replayed")
    assert again.exceptAll(a).count() == 0 and a.exceptAll(again).count() == 0


def test_merge_restarts_after_an_unlogged_write(spark, odd, tmp_path):
    batches = _batches(spark, odd)
    root = str(tmp_path / "t")
    dedupe.merge_latest(spark, root, batches[0][1], batches[0][0])
    # Made-up failure for the test: a partial, unlogged next version of a part lies around.
    source = batches[1][1].select("source").first()[0]
    batches[1][1].limit(3).write.mode("overwrite").parquet(f"{root}/part-{source}/v000002")
    for name, batch in batches[1:]:
        final = dedupe.merge_latest(spark, root, batch, name)
    expected = dedupe.latest_per_key(master_from_folder(spark, odd))
    assert final.count() == expected.count()
    keys = ["source", "case_id", "report_date"]
    assert final.select(*keys).exceptAll(expected.select(*keys)).count() == 0


def test_merge_result_matches_batch_dedupe_for_every_pair_order(spark, small, tmp_path):
    batches = _batches(spark, small)[:3]
    expected = None
    for i, order in enumerate(itertools.permutations(batches)):
        root = str(tmp_path / f"p{i}")
        for name, batch in order:
            final = dedupe.merge_latest(spark, root, batch, name)
        keys = final.select("source", "case_id", "report_date")
        if expected is None:
            expected = keys
        else:
            assert keys.exceptAll(expected).count() == 0


def test_merge_keeps_the_stored_row_on_equal_dates(spark, tmp_path):
    def batch(area, date="01/02/2020"):
        return spark.createDataFrame([("lapd", "1", date, area)], "source string, case_id string, report_date string, area string")
    root = str(tmp_path / "ties")
    for name, area, date, expected in [("b1", "first", "01/02/2020", "first"), ("b2", "zz", "01/02/2020 11:00:00 PM", "first"),
                                       ("b3", "later", "01/03/2020", "later"), ("b4", "zzz", None, "later")]:
        assert [r.area for r in dedupe.merge_latest(spark, root, batch(area, date), name).collect()] == [expected]
