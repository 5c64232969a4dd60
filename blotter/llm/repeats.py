"""Finding every window of words or bytes that repeats anywhere in a corpus.

Comparing all windows of all texts would shuffle many times the corpus.  Two
properties of repeats keep the exchange small:

* Equal windows have the same smallest gram (a shorter run, by hash) at the
  same place.  Neighbouring windows around one such gram form a segment; a
  segment whose gram occurs nowhere else has no repeated window.
* If a whole segment is repeated, all its windows are.  Only segments that
  share their gram with a different segment are compared in detail.

Where all occurrences go, the segments around one gram are a reference shard:
a suffix automaton of the shard gives the matching statistics of each of them.
A gram with more segments than a shard may hold, such as the last one of a
passage that fills the corpus, has its windows compared instead.  Where the
first occurrence stays, the strings to compare are kept in a logarithmic family
of sorted arrays, which the batches enter in order.

Documents are dealt into batches in the order of their ids.  A batch sends its
distinct hashes, packed into arrays, to the tasks that own them, and gets back
those that repeat.  A passage that fills the corpus thus costs one entry per
batch, and no task ever gathers the documents that share it.  Hashes have 64
bits and are the only approximation.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.hashing import BLOCK, BYTE_VALUES, mix, sliding, spans_hash, windows_hash, word_hashes
from blotter.llm.suffix_automaton import SuffixAutomaton

#: Text of a batch in bytes; a longer document is a batch of its own.
BATCH_BYTES = 8_000_000
#: Answers to a batch about its segments: all their windows repeat; their windows must be compared;
#: later copies in the batch go; they belong to a shard with a suffix automaton.
REPEATED, COMPARE, COPIES, MATCH = 1, 2, 4, 8
#: Kinds of packed messages.
SEGMENTS, WINDOWS, PASSAGES = 0, 1, 2
MESSAGE = "owner int, batch int, kind int, keys binary, more binary"
RESULT = "doc_id long, n_units long, n_removed long, n_spans long, kept binary"


@dataclass(frozen=True)
class Repeats:
    """What counts as a repeat.

    width: units in a window.  gram: units in a gram, long enough to be rare by
    chance.  words: units are words (else bytes).  keep_first: the first
    occurrence stays (else all go).  shard: the most segments that share a
    suffix automaton (0: none are built).
    """

    width: int
    gram: int
    words: bool
    keep_first: bool
    shard: int = 0


@dataclass(frozen=True)
class Answered:
    """What a batch was told about one block of its units; all places count from the start of the batch.

    repeated: starts of windows known to repeat.  starts, hashes: windows to
    compare.  grams, passages: gram and units of each segment that belongs to a
    shard.  open: which of the windows do not.
    """

    repeated: np.ndarray
    starts: np.ndarray
    hashes: np.ndarray
    open: np.ndarray
    grams: np.ndarray
    passages: list[np.ndarray]


class Batch:
    """The texts of one batch in the order of their ids, as one array of units."""

    def __init__(self, table: pa.Table, rule: Repeats) -> None:
        self.rule = rule
        table = table.select(["doc_id", "text"]).sort_by("doc_id")
        self.ids = table["doc_id"].to_pylist()
        texts = [(text.as_py() or "").encode("utf-8", "replace") for text in table["text"]]
        # A line feed after each text ends its last word.
        self.data = np.frombuffer(b"\n".join([*texts, b""]) if rule.words else b"".join(texts), dtype=np.uint8)
        self.ends = np.cumsum([len(text) + rule.words for text in texts], dtype=np.int64)
        if rule.words:
            self.word_starts, self.word_ends, self.units = word_hashes(self.data)
            self.unit_ends = np.searchsorted(self.word_starts, self.ends)
        else:
            self.units, self.unit_ends = self.data, self.ends

    def blocks(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Per block of units: its place and values, and of its segments the start, the number of windows, gram and hash."""
        width, gram = self.rule.width, self.rule.gram
        for low in range(0, max(0, len(self.units) - width + 1), BLOCK):
            values = self.units[low:low + BLOCK + width - 1]
            values = values if self.rule.words else BYTE_VALUES[values]
            grams = windows_hash(values, gram)
            least = sliding(grams, width - gram + 1, np.minimum)
            # Windows that would reach into the next text do not count.
            crossing = np.zeros(len(least) + 1, dtype=np.int32)
            ends = self.unit_ends[np.searchsorted(self.unit_ends, low):np.searchsorted(self.unit_ends, low + len(values))] - low
            np.add.at(crossing, np.clip(ends - width + 1, 0, len(least)), 1)
            np.add.at(crossing, np.clip(ends, 0, len(least)), -1)
            inside = np.cumsum(crossing[:-1]) == 0
            new = np.ones(len(least), dtype=bool)
            # A segment also ends with the window that starts with its gram: what follows has another one, even if equal.
            new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1]) | (grams[:len(least) - 1] == least[:-1])
            starts = np.flatnonzero(new)
            counts = np.diff(np.append(starts, len(least)))
            starts, counts = starts[inside[starts]], counts[inside[starts]]
            yield low, values, starts, counts, mix(least[starts]), spans_hash(values, starts, starts + counts + width - 1)

    def answered(self, keys: np.ndarray, flags: np.ndarray) -> Iterator[Answered]:
        """The answers about segments, applied to each block."""
        width, seen = self.rule.width, np.zeros(len(keys), dtype=bool)
        for low, values, starts, counts, grams, hashes in self.blocks():
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            flag = np.where(keys[at] == hashes, flags[at], 0) if len(keys) else np.zeros(len(starts), dtype=np.uint8)
            # Of equal segments of this batch only the first is compared.
            first = np.zeros(len(starts), dtype=bool)
            first[np.unique(hashes, return_index=True)[1]] = True
            if len(keys):
                first &= ~seen[at]
                seen[at[flag > 0]] = True
            repeated = (flag & REPEATED > 0) | (flag > 0) & ~first & self.rule.keep_first
            compare, match = (flag & (COMPARE | MATCH) > 0) & first, (flag & MATCH > 0) & first
            windows = spread(starts[compare], counts[compare])
            yield Answered(
                spread(starts[repeated], counts[repeated]) + low, windows + low, spans_hash(values, windows, windows + width),
                np.repeat(~match[compare], counts[compare]), grams[match],
                [values[start:end] for start, end in zip(starts[match], (starts + counts + width - 1)[match])])


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start and count."""
    return np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def at_most_two(*keys: np.ndarray) -> list[np.ndarray]:
    """The keys in order, the first one leading, each combination twice at most."""
    order = np.lexsort(keys[::-1])
    keys = [key[order] for key in keys]
    extra = np.zeros(len(order), dtype=bool)
    extra[2:] = np.logical_and.reduce([key[2:] == key[:-2] for key in keys])
    return [key[~extra] for key in keys]


def messages(batch: int, kind: int, owners: int, keys: np.ndarray, more: np.ndarray | None = None) -> pa.Table:
    """Packed hashes of a batch in ascending order of their keys, a row for each task that owns some."""
    owner = ((keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(owner)) + 1).tolist(), len(keys)] if len(keys) else [0]
    parts = list(zip(cuts[:-1], cuts[1:]))
    return pa.table({
        "owner": pa.array([int(owner[low]) for low, _ in parts], pa.int32()), "batch": pa.array([batch] * len(parts), pa.int32()),
        "kind": pa.array([kind] * len(parts), pa.int32()), "keys": pa.array([keys[low:high].tobytes() for low, high in parts], pa.binary()),
        "more": pa.array([None if more is None else more[low:high].tobytes() for low, high in parts], pa.binary())})


def passage_messages(batch: int, owners: int, grams: np.ndarray, passages: list[np.ndarray]) -> pa.Table:
    """The segments of a batch for the shards of their grams: `keys` alternates gram and length, `more` has the units."""
    order = np.argsort(grams)
    owner = ((grams[order] >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
    parts = [part for part in np.split(order, np.flatnonzero(np.diff(owner)) + 1) if len(part)]
    sizes = np.array([len(passage) for passage in passages], dtype=np.uint64)
    return pa.table({
        "owner": pa.array(np.unique(owner), pa.int32()), "batch": pa.array([batch] * len(parts), pa.int32()),
        "kind": pa.array([PASSAGES] * len(parts), pa.int32()),
        "keys": pa.array([np.stack([grams[part], sizes[part]], axis=1).tobytes() for part in parts], pa.binary()),
        "more": pa.array([b"".join(passages[k].tobytes() for k in part) for part in parts], pa.binary())})


def unpacked(table: pa.Table, column: str, kind: type = np.uint64) -> np.ndarray:
    """The arrays packed in a column, one after another."""
    return np.frombuffer(b"".join(table[column].to_pylist()), dtype=kind)


def matched_windows(table: pa.Table, width: int) -> pa.Table:
    """Tells the batches which windows of their segments occur in others, by a suffix automaton for each gram."""
    owner, units = table["owner"][0].as_py(), unpacked(table, "more")
    grams, sizes = unpacked(table, "keys").reshape(-1, 2).T
    batch = np.repeat(table["batch"].to_numpy(), [len(k) // 16 for k in table["keys"].to_pylist()])
    ends = np.cumsum(sizes.astype(np.int64))
    order = np.argsort(grams, kind="stable")
    found: dict[int, list[int]] = {}
    for shard in np.split(order, np.flatnonzero(np.diff(grams[order])) + 1):
        places = [(int(ends[k] - int(sizes[k])), int(ends[k]), int(batch[k])) for k in shard]
        passages = [units[start:end].tolist() for start, end, _ in places]
        automaton = SuffixAutomaton(passages)
        for (start, _, of), passage in zip(places, passages):
            found.setdefault(of, []).extend(
                at for at, length in enumerate(automaton.matches(passage), start - width + 1) if length >= width)
    keys = []
    for starts in found.values():
        at = np.array(starts, dtype=np.int64)
        keys.append(spans_hash(units, at, at + width).tobytes())
    return pa.table({
        "owner": pa.array([owner] * len(found), pa.int32()), "batch": pa.array(list(found), pa.int32()),
        "kind": pa.array([WINDOWS] * len(found), pa.int32()), "keys": pa.array(keys, pa.binary()),
        "more": pa.array([None] * len(found), pa.binary())})


class Levels:
    """A logarithmic family of sorted arrays that holds every string of the batches so far once.

    Only equality over the full width counts, so strings are sorted by their
    hashes.  Each array is longer than the next, so a string is merged a
    logarithmic number of times however many batches come.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Take in the sorted strings of the next batch; tells which of them earlier batches have."""
        seen = np.zeros(len(strings), dtype=bool)
        for level in self.levels:
            seen |= level[np.minimum(np.searchsorted(level, strings), len(level) - 1)] == strings
        new = strings[~seen]
        while len(new) and self.levels and len(self.levels[-1]) <= len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        return seen


def earlier_strings(table: pa.Table) -> pa.Table:
    """Tells the batches which of their strings an earlier batch has."""
    table, levels = table.sort_by("batch"), Levels()
    strings = [np.frombuffer(keys, dtype=np.uint64) for keys in table["keys"].to_pylist()]
    seen = pa.array([own[levels.add(own)].tobytes() for own in strings], pa.binary())
    return table.set_column(table.schema.get_field_index("keys"), "keys", seen)


def answers(table: pa.Table, rule: Repeats) -> pa.Table:
    """What a task tells the batches about the hashes that it owns."""
    kind, owner = table["kind"][0].as_py(), table["owner"][0].as_py()
    if kind == PASSAGES:
        return matched_windows(table, rule.width)
    if kind == WINDOWS and rule.keep_first:
        return earlier_strings(table)
    key = unpacked(table, "keys")
    batch = np.repeat(table["batch"].to_numpy(), [len(k) // 8 for k in table["keys"].to_pylist()])
    segment = unpacked(table, "more") if kind == SEGMENTS else key
    order = np.lexsort((batch, segment, key))
    key, segment, batch = key[order], segment[order], batch[order]
    new_key, new_segment = np.ones(len(key), dtype=bool), np.ones(len(key), dtype=bool)
    new_key[1:] = key[1:] != key[:-1]
    new_segment[1:] = new_key[1:] | (segment[1:] != segment[:-1])
    group = np.cumsum(new_segment) - 1
    times = np.bincount(group)[group]
    first = batch == batch[new_segment][group]  # in the earliest batch that has it
    repeats = ~first if rule.keep_first else times > 1
    flag = np.where(repeats, REPEATED, 0).astype(np.uint8)
    if kind == SEGMENTS:
        of_key = np.cumsum(new_key) - 1
        varied = np.bincount(of_key, weights=new_segment)[of_key]
        flag |= np.where((varied > 1) & first, np.where(varied > rule.shard, COMPARE, MATCH), 0).astype(np.uint8)
        if rule.keep_first:
            flag |= np.where(first & (times > 1), COPIES, 0).astype(np.uint8)
    told = flag > 0
    told[1:] &= new_segment[1:] | (batch[1:] != batch[:-1])
    batch, segment, flag = batch[told], segment[told], flag[told]
    order = np.argsort(batch, kind="stable")
    parts = [part for part in np.split(order, np.flatnonzero(np.diff(batch[order])) + 1) if len(part)]
    return pa.table({
        "owner": pa.array([owner] * len(parts), pa.int32()), "batch": pa.array([int(batch[part[0]]) for part in parts], pa.int32()),
        "kind": pa.array([kind] * len(parts), pa.int32()), "keys": pa.array([segment[part].tobytes() for part in parts], pa.binary()),
        "more": pa.array([flag[part].tobytes() for part in parts], pa.binary())})


def segment_answers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of segments in ascending order, and the answers about them."""
    table = table.filter(pc.equal(table["kind"], SEGMENTS))
    keys, flags = unpacked(table, "keys"), unpacked(table, "more", np.uint8)
    order = np.argsort(keys)
    return keys[order], flags[order]


def cleaned(batch: Batch, told: pa.Table) -> pa.Table:
    """The texts of a batch without their repeated windows."""
    rule, size = batch.rule, len(batch.units)
    repeated = np.sort(unpacked(told.filter(pc.equal(told["kind"], WINDOWS)), "keys"))
    edges = np.zeros(size + 1, dtype=np.int32)
    compared = []
    for block in batch.answered(*segment_answers(told)):
        np.add.at(edges, block.repeated, 1)
        np.add.at(edges, block.repeated + rule.width, -1)
        compared.append((block.starts, block.hashes))
    if compared:
        starts, hashes = (np.concatenate(part) for part in zip(*compared))
        hit = np.zeros(len(hashes), dtype=bool)
        if len(repeated):
            hit = repeated[np.minimum(np.searchsorted(repeated, hashes), len(repeated) - 1)] == hashes
        if rule.keep_first:
            again = np.ones(len(hashes), dtype=bool)
            again[np.unique(hashes, return_index=True)[1]] = False
            hit |= again
        np.add.at(edges, starts[hit], 1)
        np.add.at(edges, starts[hit] + rule.width, -1)
    removed = np.cumsum(edges[:-1]) > 0
    bounds = np.concatenate([[0], batch.unit_ends])
    counts = np.concatenate([[0], np.cumsum(removed)])[bounds]
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    inner = bounds[:-1][bounds[:-1] < size]
    begins[inner] = removed[inner]
    spans = np.concatenate([[0], np.cumsum(begins)])[bounds]
    data = batch.data
    if rule.words:  # each word that stays brings one space
        data = data.copy()
        data[batch.word_ends] = 0x20
        edges = np.zeros(len(data) + 1, dtype=np.int8)
        edges[batch.word_starts[~removed]] += 1
        np.add.at(edges, batch.word_ends[~removed] + 1, -1)
        stays = np.cumsum(edges[:-1], dtype=np.int8) > 0
    else:
        stays = ~removed
    kept, at = data[stays].tobytes(), np.concatenate([[0], np.cumsum(stays)])[np.concatenate([[0], batch.ends])]
    return pa.table({
        "doc_id": pa.array(batch.ids, pa.int64()), "n_units": np.diff(bounds), "n_removed": np.diff(counts), "n_spans": np.diff(spans),
        "kept": pa.array([kept[low:high - (rule.words and high > low)] for low, high in zip(at[:-1], at[1:])], pa.binary())})


def id_ranges(docs: DataFrame) -> list[tuple[int, int]]:
    """First id and bytes of text of ranges of doc_id in ascending order, a quarter of a batch each or one longer id."""
    limit = BATCH_BYTES // 4

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = last = None
        held, found = 0, []
        for batch in batches:
            for doc_id, size in zip(batch["doc_id"].to_pylist(), batch["size"].to_pylist()):
                if first is None or doc_id != last and held + size > limit:
                    if first is not None:
                        found.append((first, held))
                    first, held = doc_id, 0
                last, held = doc_id, held + size
        if first is not None:
            found.append((first, held))
            yield pa.record_batch([*map(list, zip(*found))], names=["first", "held"])

    sizes = docs.where("doc_id IS NOT NULL").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("size"))
    return sorted(map(tuple, sizes.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        cut, "first long, held long").collect()))


def in_batches(docs: DataFrame) -> tuple[DataFrame, int]:
    """doc_id, text and `batch`, a number that rises with doc_id, and how many batches there are."""
    docs = docs.select("doc_id", "text")
    size, without_id = (total or 0 for total in docs.agg(
        F.sum(F.octet_length("text")), F.sum(F.when(F.col("doc_id").isNull(), F.octet_length("text")))).first())
    if size <= BATCH_BYTES:
        return docs.withColumn("batch", F.lit(0)), 1
    cuts, held = set(), 0
    for first, more in id_ranges(docs):
        if held and held + more > BATCH_BYTES:
            cuts.add(float(first))
            held = 0
        held += more
    bucketizer = Bucketizer(splits=[-float("inf"), *sorted(cuts), float("inf")], inputCol="place", outputCol="batch", handleInvalid="keep")
    placed = docs.withColumn("place", F.col("doc_id").cast("double"))
    placed = bucketizer.transform(placed) if cuts else placed.withColumn("batch", F.when(F.col("doc_id").isNotNull(), 0))
    # Rows without an id come last, in as many batches as their texts fill.
    last = -(-without_id // BATCH_BYTES) or 1
    batch = F.when(F.col("doc_id").isNull(), len(cuts) + 1 + F.pmod(F.xxhash64("text"), F.lit(last))).otherwise(F.col("batch"))
    return placed.select("doc_id", "text", batch.cast("int").alias("batch")), len(cuts) + 1 + last


def without_repeats(docs: DataFrame, rule: Repeats) -> DataFrame:
    """Per document: doc_id, n_units, n_removed, n_spans (runs of removed units) and `kept`, the text that is left.

    Words that are left are joined by single spaces.  `kept` is binary, as cuts
    between bytes may split a character.
    """
    texts, owners = in_batches(docs)

    def ask_segments(key: tuple, table: pa.Table) -> pa.Table:
        found = [(grams, hashes) for *_, grams, hashes in Batch(table, rule).blocks()]
        grams, hashes = at_most_two(*(np.concatenate(part) for part in zip(*found))) if found else (np.zeros(0, np.uint64),) * 2
        return messages(key[0].as_py(), SEGMENTS, owners, grams, hashes)

    def ask_windows(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        blocks = list(Batch(table, rule).answered(*segment_answers(told)))
        if not blocks:
            return messages(key[0].as_py(), WINDOWS, owners, np.zeros(0, np.uint64))
        hashes = np.concatenate([block.hashes[block.open] for block in blocks])
        hashes = np.unique(hashes) if rule.keep_first else at_most_two(hashes)[0]
        return pa.concat_tables([
            messages(key[0].as_py(), WINDOWS, owners, hashes),
            passage_messages(key[0].as_py(), owners, np.concatenate([block.grams for block in blocks]),
                             [passage for block in blocks for passage in block.passages])])

    def answer(table: pa.Table) -> pa.Table:
        return answers(table, rule)

    def clean(key: tuple, table: pa.Table, told: pa.Table) -> pa.Table:
        return cleaned(Batch(table, rule), told)

    by_batch = texts.groupBy("batch")
    about_segments = by_batch.applyInArrow(ask_segments, MESSAGE).groupBy("owner").applyInArrow(answer, MESSAGE)
    about_windows = by_batch.cogroup(about_segments.groupBy("batch")).applyInArrow(
        ask_windows, MESSAGE).groupBy("owner", "kind").applyInArrow(answer, MESSAGE)
    return by_batch.cogroup(about_segments.union(about_windows).groupBy("batch")).applyInArrow(clean, RESULT)
