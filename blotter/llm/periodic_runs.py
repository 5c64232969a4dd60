"""Passages that repeat periodically within a document, found along diagonals.

A run is a stretch of consecutive words that equals itself shifted by some lag,
its period: the smallest such lag.  It counts if it has at least MIN_WORDS
words and MIN_REPEATS periods, and no neighbouring word extends it.

Shifted by its period, a run overlaps itself in at least 16 words and in at
least two periods.  So for each class of lags (up to 16, to 32, to 64 and so
on) the word k-grams of the overlap that is guaranteed there are indexed, k
being the largest lag of the class.  A gram inside a run comes again exactly
one period later and not before, so each gram is only paired with its next
occurrence in the document.  Pairs of one lag that follow each other word by
word lie on one diagonal; the first of them opens a run, and all that it already
covers are skipped.  Time grows with n log² n for a document of n words,
however repetitive it is.

Null texts and texts without words have no runs.  Repeated rows get equal
results.  Every document is handled on its own, so tasks need memory for their
longest document only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from blotter.llm.hashing import windows_hash, word_hashes

#: A run has at least so many words and periods.
MIN_WORDS = 24
MIN_REPEATS = 3
#: The fewest words in which a run and its copy one period later overlap.
SHORTEST_GRAM = 16
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def next_occurrences(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each place whose gram comes again, and the distance to the next place where it does."""
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    return order[again], order[again + 1] - order[again]


def periodic_runs(words: np.ndarray) -> np.ndarray:
    """start, length and period of every run in a sequence of word hashes, by start and period."""
    found, width, above = [], SHORTEST_GRAM, 0
    while len(words) >= max(MIN_WORDS, MIN_REPEATS * (above + 1)):
        places, lags = next_occurrences(windows_hash(words, width))
        in_class = (lags > above) & (lags <= width)
        places, lags = places[in_class], lags[in_class]
        order = np.lexsort((places, lags))
        places, lags = places[order], lags[order]
        # A pair that follows the one before it on the same diagonal is covered already.
        opens = np.ones(len(places), dtype=bool)
        opens[1:] = (lags[1:] != lags[:-1]) | (places[1:] != places[:-1] + 1)
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(places)) - 1 if len(first) else first
        period = lags[first]
        length = places[last] - places[first] + width + period
        long_enough = length >= np.maximum(MIN_WORDS, MIN_REPEATS * period)
        found.append(np.stack([places[first], length, period], axis=1)[long_enough])
        above, width = width, 2 * width
    runs = np.concatenate(found) if found else np.zeros((0, 3), dtype=np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def strongest(runs: np.ndarray) -> int:
    """The run with most periods, the first one of equals."""
    best = 0
    for at in range(1, len(runs)):
        if int(runs[at, 1]) * int(runs[best, 2]) > int(runs[best, 1]) * int(runs[at, 2]):
            best = at
    return best


def collapse_runs(docs: DataFrame) -> DataFrame:
    """doc_id, the text without repetitions, its runs, and the one with most periods (null without runs).

    Of each run the first period stays.  The words left are joined by one space.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("text", pa.string()), ("runs", pa.list_(RUN)), ("strongest", RUN)])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, runs_of, best = [], [], []
            for text in batch["text"]:
                data = (text.as_py() or "").encode("utf-8", "replace")
                starts, ends, hashes = word_hashes(np.frombuffer(data, dtype=np.uint8))
                runs = periodic_runs(hashes)
                # Counts up where the repeated part of a run starts and down where it ends.
                depth = np.zeros(len(starts) + 1, dtype=np.int64)
                np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
                np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0)
                texts.append(b" ".join([data[a:b] for a, b in zip(starts[kept].tolist(), ends[kept].tolist())]).decode())
                rows = [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()]
                runs_of.append(rows)
                best.append(rows[strongest(runs)] if rows else None)
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(texts, pa.string()), pa.array(runs_of, pa.list_(RUN)),
                                   pa.array(best, RUN)], schema=schema)

    run = "struct<start: long, length: long, period: long>"
    return docs.select("doc_id", "text").mapInArrow(collapse, f"doc_id long, text string, runs array<{run}>, strongest {run}")
