"""Quality rules, decontamination and licence scan on small corpora."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from blotter.llm import decontamination
from blotter.llm.decontamination import contamination, decontaminate, word_hits
from blotter.llm.license_scan import find_licenses, known_licenses
from blotter.llm.license_texts import LICENSES, long_licenses
from blotter.llm.quality_rules import COUNTS, judged, keep_good_documents, learn_rules, text_statistics
from tests.llm.texts import DOCUMENTS, odd_rows, prose


def test_statistics_of_hand_counted_texts(spark):
    texts = [(1, "a b c x a b c"), (2, "# one\none\n\n# one\nTWO!!"), (3, "z z z z"), (4, None), (5, "a b"), (6, "\n\n \n")]
    got = {r[0]: tuple(r)[1:] for r in text_statistics(spark.createDataFrame(texts, "doc_id long, text string")).select(
        "row.doc_id", *COUNTS).collect()}
    assert got == {1: (7, 7, 0, 0, 6, 0, 0), 2: (6, 16, 2, 1, 0, 3, 2), 3: (4, 4, 0, 0, 4, 0, 0), 4: (0,) * 7,
                   5: (2, 2, 0, 0, 0, 0, 0), 6: (0,) * 7}


def test_rules_separate_held_out_rows(spark):
    """Bad rows have many symbols, or many capitals together with exclamation marks."""
    rows = spark.range(6000).select(
        F.lit(200).alias("n_words"), F.lit(1000).alias("word_chars"), *[
            (F.pmod(F.xxhash64("id", F.lit(c)), F.lit(100))).alias(c) for c in ("n_symbols", "n_dup_lines", "n_repeat_words")],
        F.pmod(F.xxhash64("id", F.lit("u")), F.lit(1000)).alias("n_upper"),
        F.pmod(F.xxhash64("id", F.lit("e")), F.lit(200)).alias("n_exclaims")).withColumn(
        "bad", F.expr("n_symbols >= 80 OR n_upper >= 700 AND n_exclaims >= 100"))
    rules = learn_rules(rows.where("n_repeat_words < 60"))
    found = judged(rows.where("n_repeat_words >= 60"), rules).withColumn("dropped", F.col("rule").isNotNull())
    assert 1 <= len(rules) <= 8
    assert found.where("dropped = bad").count() > 0.97 * found.count()


def test_no_labels_leave_the_base_rules(spark):
    docs = spark.createDataFrame([*odd_rows(), (50, prose(1, 200), 1, "x")], DOCUMENTS)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = keep_good_documents(spark, docs, labels)
    assert kept.columns == docs.columns
    assert 50 in {r.doc_id for r in kept.collect()} and not {1, 2, 3, 4, 8} & {r.doc_id for r in kept.collect()}


def test_texts_without_words_pass_by_learned_rules(spark):
    """Texts full of symbols are labelled bad, so rules on ratios are learned and meet texts without words."""
    good = [(i, prose(i, 80 + i % 40)) for i in range(300)]
    bad = [(i, prose(i, 80 + i % 40).replace("w", "#$%")) for i in range(300, 600)]
    docs = spark.createDataFrame([*good, *bad, (600, None), (601, ""), (602, " \n ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(603)], "doc_id long, quality int")
    kept = {r.doc_id for r in keep_good_documents(spark, docs, labels).collect()}
    assert len(kept - {*range(300)}) <= 3 and len(kept) >= 290 and not kept & {600, 601, 602}


@pytest.fixture(params=["broadcast", "shuffled"])
def any_benchmark_size(request, monkeypatch):
    """Runs a test with the join for small benchmarks and again with that for large ones."""
    if request.param == "shuffled":
        monkeypatch.setattr(decontamination, "BROADCAST_CHARS", -1)


def test_hits_equal_those_of_comparing_all_windows(spark, any_benchmark_size):
    pick = random.Random(4)
    items = [(k, " ".join(pick.choices("ab", k=pick.choice([3, 12, 13, 14, 30])))) for k in range(12)]
    docs = [(k, " ".join(pick.choices("abc" if k % 2 else "ab", k=pick.randrange(1, 300)))) for k in range(60)] + [(60, items[0][1])] * 2
    expected = set()
    for key, text in docs:
        own, hit, found = text.split(), set(), set()
        for name, item in items:
            other = item.split()
            n = min(13, len(other))
            windows = {tuple(other[i:i + n]) for i in range(len(other) - n + 1)}
            starts = [i for i in range(len(own) - n + 1) if tuple(own[i:i + n]) in windows]
            hit |= {i + j for i in starts for j in range(n)}
            found |= {str(name)} if starts else set()
        if hit:
            expected.add((key, tuple(sorted(hit)), tuple(sorted(found))))
    got = word_hits(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(expected) and {(r.doc_id, tuple(r.hit), tuple(r["items"])) for r in got} == expected


def test_decontamination(spark, any_benchmark_size):
    item, short = prose(1, 40), "Only four Words here!"
    benchmark = spark.createDataFrame([(10, item), (2, item), (3, "only FOUR words, here"), (4, None), (5, "!?"), (None, prose(2, 20))],
                                      "item_id long, text string")
    docs = spark.createDataFrame([
        (1, "x. " + item.upper().replace(" ", ", ") + " y"), (2, prose(3, 500) + " " + " ".join(item.split()[:13])),
        (3, " ".join(item.split()[:12])), (4, f"so {short}"), (5, prose(3, 100)), (6, prose(2, 20)), (7, "Only fouré words here")],
        "doc_id long, text string")
    got = {r.doc_id: (r.n_words, len(r.hit or []), r["items"], r.contaminated) for r in contamination(docs, benchmark).collect()}
    assert got == {1: (42, 40, ["10", "2"], True), 2: (513, 13, ["10", "2"], False), 3: (12, 0, None, False), 4: (5, 4, ["3"], True),
                   5: (100, 0, None, False), 6: (20, 20, [], True), 7: (4, 0, None, False)}
    assert {r.doc_id for r in decontaminate(docs, benchmark).collect()} == {2, 3, 5, 7}
    cut = decontaminate(docs, benchmark, remove="spans")
    assert {r.doc_id: r.text for r in cut.collect()}[4] == "so "
    assert cut.count() == 7 and word_hits(cut, benchmark).count() == 0


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows, any_benchmark_size):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    for items in ([], [(1, "one word")]):
        benchmark = spark.createDataFrame(items, "item_id long, text string")
        assert contamination(docs, benchmark).count() == len(rows)
        clean = decontaminate(docs, benchmark)
        assert clean.columns == docs.columns and clean.count() == len(rows) - 2 * bool(rows and items)
    assert find_licenses(docs, known_licenses(spark)).count() == 0


def test_licenses_are_found_in_any_typography(spark):
    mit = next(text for name, text in LICENSES if name == "MIT")
    docs = spark.createDataFrame([
        (1, "Copyright (c) 2020 A Made-up Name\n\n" + mit.upper().replace("\n", "  \n * ")), (2, "text\n Licenced under the MIT licence!\nmore"),
        (3, mit + " And more."), (4, "released under the MIT license"),
        (5, "The MIT License (MIT)\n\nCopyright © 2021 Nobody\nAll rights reserved.\n\n" + mit)], "doc_id long, text string")
    assert {(r.doc_id, r.line, r.license) for r in find_licenses(docs, known_licenses(spark)).collect()} == {
        (1, None, "MIT"), (2, 2, "MIT"), (4, None, "MIT"), (5, None, "MIT")}


def test_long_licenses_are_found_whole_but_not_in_part(spark):
    texts = long_licenses()
    assert {name for name, _ in texts} == {
        "Apache-2.0", "CC0-1.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0"}
    rows = [(k, "\n".join(f" * {line.upper()}  " for line in text.splitlines())) for k, (_, text) in enumerate(texts)] + [
        (1000 + k, text[:len(text) // 2]) for k, (_, text) in enumerate(texts)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), known_licenses(spark)).where("line IS NULL")
    assert sorted((r.doc_id, r.license) for r in found.collect()) == [(k, name) for k, (name, _) in enumerate(texts)]
