"""Ranked search, periodic runs and the exact similarity join, against brute force on small made-up corpora."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blotter.llm import lexical_search
from blotter.llm.hashing import word_hashes
from blotter.llm.impact_treap import Treap, search
from blotter.llm.lexical_search import ranked_documents
from blotter.llm.periodic_runs import collapse_runs, periodic_runs
from blotter.llm.similarity_join import similar_documents
from tests.llm.texts import DOCUMENTS, odd_rows, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def lower(text: str | None) -> str:
    """A-Z in lower case, all other letters as they are."""
    return re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            smaller = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if len(stretch) >= max(24, 3 * period) and not smaller:
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


@settings(deadline=None)
@given(st.lists(st.tuples(st.text("ab", min_size=1, max_size=30), st.integers(1, 6)), max_size=4))
def test_runs_match_their_definition(parts):
    words = [*"".join(text * times for text, times in parts)]
    hashes = word_hashes(np.frombuffer(" ".join(words).encode(), dtype=np.uint8))[2]
    assert [*map(tuple, periodic_runs(hashes).tolist())] == runs_by_definition(words)


def test_runs_keep_their_first_period(spark):
    rows = [(1, "start " + "tick tock " * 20 + "end"), (2, "a b c"), (3, ("x " * 30) + ("y z " * 15)), *[(4, "same  " * 300)] * 2]
    got = [*map(tuple, collapse_runs(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "text", "strongest").collect())]
    assert got == [(1, "start tick tock end", (1, 40, 2)), (2, "a b c", None), (3, "x y z", (0, 30, 1)), *[(4, "same", (0, 300, 1))] * 2]


def shingles(text: str | None) -> set:
    own = WORD.findall(lower(text))
    return {tuple(own[i:i + 5]) for i in range(max(1, len(own) - 4))} if own else set()


def groups_by_definition(texts: dict[int, str], threshold: int) -> dict[int, tuple[int, int]]:
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    root = {doc_id: doc_id for doc_id in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {doc_id: low if r == high else r for doc_id, r in root.items()}
    return {doc_id: (len(own), root[doc_id]) for doc_id, own in sets.items()}


@pytest.mark.parametrize("threshold", [50, 80, 95])
@pytest.mark.parametrize("seed", range(2))
def test_similarity_join_loses_no_link(spark, threshold, seed):
    """Families of texts with 0 to 12 changed words lie on both sides of the threshold."""
    pick, texts = random.Random(seed), []
    for family in range(6):
        words = prose(100 * seed + family, pick.choice([8, 60, 150])).split()
        for _ in range(25):
            copy = [*words]
            for _ in range(pick.randrange(13)):
                copy[pick.randrange(len(copy))] = f"new{pick.randrange(50)}"
            texts.append(" ".join(copy[pick.choice([0, 0, 3]):]))
    texts += ["", "A b", "a B", "one"]
    pick.shuffle(texts)
    rows = similar_documents(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), threshold).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_by_definition(dict(enumerate(texts)), threshold)


def ranking_by_definition(docs: dict[int, str], items: dict[int, str], count: int) -> list[tuple[int, int, int, int]]:
    terms = {doc_id: Counter(TERM.findall(lower(text))) for doc_id, text in docs.items()}
    terms = {doc_id: own for doc_id, own in terms.items() if own}
    total, holding = sum(own.total() for own in terms.values()), Counter(term for own in terms.values() for term in own)
    ranked = []
    for item_id, text in items.items():
        scores = {}
        for doc_id, own in terms.items():
            m = 10 + 90 * own.total() * len(terms) // total
            scores[doc_id] = sum(math.floor(1000 * math.log((2 * len(terms) + 2) / (2 * holding[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                                 for t in {*TERM.findall(lower(text))} if t in own)
        best = sorted((-score, doc_id) for doc_id, score in scores.items() if score > 0)[:count]
        ranked += [(item_id, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(best)]
    return ranked


@pytest.mark.parametrize("part", [7, 4096])
@pytest.mark.parametrize("block", [300, 1 << 20])
def test_ranked_search_matches_scoring_everything(spark, monkeypatch, part, block):
    monkeypatch.setattr(lexical_search, "PART_DOCUMENTS", part)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    docs = {i: prose(i % 40, 5 + 3 * (i % 40), 60) for i in range(90)} | {90: "", 91: "...", 92: "Ünïcode-W3 w3"}
    items = {i: prose(200 + i, 12, 90) for i in range(12)} | {12: "", 13: "W3, ünïcode", 14: "unknown"}
    got = ranked_documents(spark.createDataFrame([*docs.items()], "doc_id long, text string"),
                           spark.createDataFrame([*items.items()], "item_id long, text string"), 4)
    assert sorted(map(tuple, got.collect())) == ranking_by_definition(docs, items, 4)


@settings(deadline=None)
@given(st.dictionaries(st.tuples(st.integers(0, 9), st.integers(0, 20)), st.integers(1, 5), min_size=1), st.integers(1, 4))
def test_descent_finds_the_best_columns(cells, count):
    places = np.array([*cells])
    impacts = np.array([*cells.values()])
    weights = np.array([[3, 1, 0], [0, 0, 0], [1, 1, 1]])
    terms = np.array([[1, 2, 0], [1, 2, 3], [4, 5, 6]])
    item, column, score = search(Treap.build(places[:, 0], places[:, 1], impacts), terms, weights, np.zeros(3, dtype=np.int64), count)
    expected = []
    for i in range(3):
        sums = {c: sum(w * cells.get((t, c), 0) for t, w in zip(terms[i].tolist(), weights[i].tolist())) for c in range(21)}
        expected += [(i, c, s) for s, c in sorted(((s, c) for c, s in sums.items() if s), key=lambda pair: (-pair[0], pair[1]))[:count]]
    assert [*zip(item.tolist(), column.tolist(), score.tolist())] == expected


@pytest.mark.parametrize("rows", [odd_rows(), []], ids=["odd", "empty"])
def test_odd_and_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows, DOCUMENTS)
    assert collapse_runs(docs).count() == similar_documents(docs).count() == len(rows)
    if rows:
        found = {r.doc_id: r for r in similar_documents(docs).collect()}
        assert found[7].component_id == 6 and found[1].n_shingles == found[2].n_shingles == found[3].n_shingles == 0
        assert found[None].component_id is None
    items = docs.withColumnRenamed("doc_id", "item_id")
    ranked = ranked_documents(docs, items).collect()
    # Both rows of document 4 are found for item 4, and documents without an id are not.
    assert [r.doc_id for r in ranked if r.item_id == 4] == ([4, 4] if rows else [])
    assert all(r.doc_id is not None for r in ranked)
