"""Deduplication by passages, byte strings, lines and similarity, against brute force on small corpora."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

import corpus_pipeline
from blotter.llm import repeats
from blotter.llm.line_dedup import chunk_lines, drop_repeated_chunks
from blotter.llm.near_duplicates import keep_one_per_group, near_duplicate_groups
from blotter.llm.substring_dedup import PASSAGES, without_passages
from blotter.llm.suffix_automaton import SuffixAutomaton
from blotter.llm.suffix_dedup import without_repeated_strings
from tests.llm.texts import DOCUMENTS, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def corpus() -> dict[int, str]:
    """Copies, near copies, shared passages and repetitive texts among unrelated ones."""
    base, shared = prose(1, 300), prose(2, 60)
    texts = [base, base, base.replace("w7 ", "x "), prose(3, 200) + "\n" + shared, shared + "\n" + prose(4, 90), "tick tock " * 80,
             "tock tick " * 40, prose(5, 34), prose(5, 35), prose(5, 36), "a", "A", "", "é" * 150, "é" * 90 + "ü" * 90]
    return dict(enumerate(texts + [prose(seed, 150) for seed in range(10, 30)]))


@pytest.fixture(params=[700, 8_000_000])
def batches(request, monkeypatch):
    """Many small batches, and one for all."""
    monkeypatch.setattr(repeats, "BATCH_BYTES", request.param)


@pytest.mark.parametrize("shard", [0, 3, PASSAGES.shard])
def test_passages_match_brute_force(spark, corpus, batches, shard):
    docs = spark.createDataFrame(list(corpus.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in without_passages(docs, replace(PASSAGES, shard=shard)).collect()}
    words = {d: WORD.findall(t) for d, t in corpus.items()}
    times = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for doc_id, own in words.items():
        gone = {k for i in range(len(own) - 34) if times[tuple(own[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(own), len(gone))
        assert got[doc_id].text == " ".join(w for i, w in enumerate(own) if i not in gone)


def test_byte_strings_match_brute_force(spark, corpus, batches):
    got = {r.doc_id: r for r in without_repeated_strings(
        spark.createDataFrame(list(corpus.items()), "doc_id long, text string")).collect()}
    seen = set()
    for doc_id, text in corpus.items():
        data, gone = text.encode(), set()
        for i in range(len(data) - 99):
            if data[i:i + 100] in seen:
                gone.update(range(i, i + 100))
            seen.add(data[i:i + 100])
        row = got[doc_id]
        assert (row.n_bytes, row.n_removed) == (len(data), len(gone))
        assert row.n_spans == sum(i - 1 not in gone for i in gone)
        assert bytes(row.kept) == bytes(b for i, b in enumerate(data) if i not in gone)


def test_batches_hold_equal_amounts_of_text(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BATCH_BYTES", 4000)
    rows = [(i, "x" * (1000 if 300 <= i < 340 else 10)) for i in range(600)] + [(None, f"{i:0500}") for i in range(80)]
    placed, count = repeats.in_batches(spark.createDataFrame(rows, "doc_id long, text string"))
    held, batch_of = Counter(), {}
    for r in placed.collect():
        held[r.batch] += len(r.text)
        batch_of[r.doc_id] = r.batch
    with_id = [batch_of[i] for i in range(600)]
    assert with_id == sorted(with_id) and max(held[b] for b in with_id) <= 4000
    assert len([b for b in held if b > with_id[-1]]) > 5 and max(held.values()) < 12_000 and max(held) < count


@pytest.mark.parametrize("threshold", [60, 80, 85])
def test_near_duplicates_match_brute_force(spark, corpus, threshold):
    def shingles(text: str) -> set:
        own = WORD.findall(text.lower())
        return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()

    sets = {d: shingles(t) for d, t in corpus.items()}
    root = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {d: new if r == old else r for d, r in root.items()}
    rows = near_duplicate_groups(spark.createDataFrame(list(corpus.items()), "doc_id long, text string"), threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        d: (len(s), root[d], root[d] == d) for d, s in sets.items()}


def test_corpus_pipeline_drops_near_copies_from_80_percent_on(spark):
    words = prose(6, 300, 10**6).split()
    # A changed word changes five of the 296 shingles, so 271 of 321 are shared with the near copy (84 %), and 226 of 366 with the other (62 %).
    near, far = ([f"new{i}" if i % step == 10 and i < 200 else word for i, word in enumerate(words)] for step in (40, 14))
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))], "doc_id long, text string")
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {1, 3}


def test_repeated_line_chunks_stay_only_where_they_come_first(spark, corpus):
    got = {r.doc_id: r.text for r in drop_repeated_chunks(
        spark.createDataFrame(list(corpus.items()), "doc_id long, text string")).collect()}
    seen = set()
    for doc_id, text in corpus.items():
        lines, gone = text.split("\n"), set()
        for first, last in chunk_lines(lines):
            chunk = tuple(lines[first:last])
            if last - first > 1 and chunk in seen and "".join(chunk).strip():
                gone.update(range(first, last))
            seen.add(chunk)
        assert got[doc_id] == "\n".join(line for i, line in enumerate(lines) if i not in gone)


def test_later_copies_of_several_lines_become_empty(spark):
    texts = [prose(seed, 10 * lines) for seed, lines in enumerate([2, 3, 4, 5, 7, 12, 30] * 6)]
    extended = [text + "\nlast line of " + str(i) for i, text in enumerate(texts)]
    got = {r.doc_id: r.text for r in drop_repeated_chunks(
        spark.createDataFrame([*enumerate(texts + texts + extended + extended)], "doc_id long, text string")).collect()}
    count = len(texts)
    assert [got[i] for i in range(count)] == texts
    assert {got[i] for i in range(count, 2 * count)} == {""}
    assert all(got[i].endswith(extended[i - 2 * count].rpartition("\n")[2]) for i in range(2 * count, 3 * count))
    assert {got[i] for i in range(3 * count, 4 * count)} == {""}


def test_a_different_last_line_does_not_keep_the_chunk_before_it(spark):
    lines = prose(8, 2000).split("\n")
    whole = [*chunk_lines(lines)][0][1]
    copy = "\n".join(lines[:whole])
    rows = drop_repeated_chunks(spark.createDataFrame([(1, copy + "\none"), (2, copy + "\ntwo")], "doc_id long, text string"))
    assert {r.doc_id: r.text for r in rows.collect()} == {1: copy + "\none", 2: "two"}


@given(st.lists(st.text("abc", max_size=12), max_size=5))
def test_matching_statistics_match_brute_force(texts):
    automaton = SuffixAutomaton(texts)
    places = Counter(text[a:b] for text in texts for b in range(len(text) + 1) for a in range(b))
    for text in texts:
        assert list(automaton.matches(text)) == [
            max((end - a for a in range(end) if places[text[a:end]] > 1), default=0) for end in range(1, len(text) + 1)]


@given(st.lists(st.sets(st.integers(0, 40)), max_size=12))
def test_levels_know_every_earlier_string(batches):
    levels, seen = repeats.Levels(), set()
    for batch in batches:
        strings = np.array(sorted(batch), dtype=np.uint64)
        assert strings[levels.add(strings)].tolist() == sorted(batch & seen)
        seen |= batch
        sizes = [len(level) for level in levels.levels]
        assert sum(sizes) == len(seen) and sizes == sorted(set(sizes), reverse=True)


def test_an_inserted_line_moves_only_nearby_boundaries():
    lines = prose(8, 2000).split("\n")
    chunks = {tuple(lines[a:b]) for a, b in chunk_lines(lines)}
    shifted = ["new", *lines]
    assert len(chunks - {tuple(shifted[a:b]) for a, b in chunk_lines(shifted)}) <= 2


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows, batches):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert without_passages(docs).count() == without_repeated_strings(docs).count() == len(rows)
    assert near_duplicate_groups(docs).count() == len(rows)
    for kept in (drop_repeated_chunks(docs), keep_one_per_group(docs)):
        assert kept.columns == docs.columns
    assert drop_repeated_chunks(docs).count() == len(rows)
    assert keep_one_per_group(docs).where("doc_id = 7").count() == 0
