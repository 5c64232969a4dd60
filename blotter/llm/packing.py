"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full windows and one remainder each.  How the
remainders share windows is a minimum-bin-slack plan: for the largest length
left, a subset-sum over bitsets finds the multiset of remaining lengths that
fills the window best, and this pattern is repeated as often as the counts
allow.  The plan needs only the number of pieces per length, so its cost does
not grow with the corpus; Spark then numbers the pieces of each length and
looks their places up in the plan.

Null and empty texts consist of the end token alone.  Repeated rows are packed
as separate documents.  Extra columns of the input are ignored.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.sources.files import read_table, run_folder

CAPACITY = 1024
END_TOKEN = 0
#: The tokenizer, and the ranks of the same vocabulary with their split pattern and special token.
TOKENIZER = "byte_bpe_50k.json"
VOCABULARY = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}
#: Pieces of one length are numbered in groups of about so many.
GROUP_ROWS = 1_000_000

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.binary())])


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts and cut them into pieces of at most `capacity` tokens.

    Returns doc_id, start, length, doc_tokens (with the end token) and ids
    (little-endian unsigned 32-bit numbers).
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary, definition = Path(folder, VOCABULARY).read_bytes(), Path(folder, TOKENIZER).read_text()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL)

        def tokens(text: str) -> np.ndarray:
            try:
                return encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:  # its pattern matcher gives up on runs of millions of spaces
                from tokenizers import Tokenizer

                return np.array(Tokenizer.from_str(definition).encode(text, add_special_tokens=False).ids, dtype="<u4")

        for batch in batches:
            rows: list[tuple] = []
            size = 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(tokens(text.as_py() or ""), END_TOKEN).astype("<u4")
                rows += [(doc_id.as_py(), at, min(capacity, len(ids) - at), len(ids), ids[at:at + capacity].tobytes())
                         for at in range(0, len(ids), capacity)]
                size += len(ids)
                if size > 1_000_000:
                    yield pa.record_batch([*map(list, zip(*rows))], schema=PIECES)
                    rows, size = [], 0
            if rows:
                yield pa.record_batch([*map(list, zip(*rows))], schema=PIECES)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, ids binary")


def fullest_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """The multiset of lengths with the largest left one in it whose sum comes closest to `capacity`.

    Bit s of `reach` says that some choice sums to s.  Each length enters in
    powers of two of its count, so every number of copies up to it is possible.
    """
    largest = max(counts)
    target = capacity - largest
    reach, steps = 1, []
    for length in sorted(counts, reverse=True):
        copies = min(counts[length] - (length == largest), target // length)
        part = 1
        while copies > 0 and not reach >> target & 1:
            part = min(part, copies)
            steps.append((length, part, reach))
            reach |= (reach << length * part) & ((2 << target) - 1)
            copies -= part
            part *= 2
    left = reach.bit_length() - 1
    chosen = {largest: 1}
    for length, part, before in reversed(steps):
        if not before >> left & 1:
            left -= length * part
            chosen[length] = chosen.get(length, 0) + part
    return chosen


def slack_plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Patterns of lengths, each with how many sequences repeat it, that use up all pieces."""
    counts, plan = dict(counts), []
    while counts:
        pattern = fullest_window(counts, capacity)
        times = min(counts[length] // copies for length, copies in pattern.items())
        plan.append((pattern, times))
        for length, copies in pattern.items():
            counts[length] -= copies * times
            if not counts[length]:
                del counts[length]
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Adds sequence_id and offset to pieces with doc_id, start and length.

    `pieces` is read more than once, so it should be a written table.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    places, used, sequence = [], dict.fromkeys(counts, 0), 0
    for pattern, times in slack_plan(counts, capacity):
        offset = 0
        for length, copies in pattern.items():
            places.append((length, used[length], used[length] + copies * times, copies, sequence, offset))
            used[length] += copies * times
            offset += length * copies
        sequence += times
    plan = spark.createDataFrame(
        places, "length long, first long, last long, copies long, sequence long, base long")
    # A common length is numbered in many groups, which then follow each other.
    groups = max(1, -(-sum(counts.values()) // GROUP_ROWS)) * 8
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    before = grouped.groupBy("length", "group").count().select(
        "length", "group", (F.sum("count").over(Window.partitionBy("length").orderBy("group")) - F.col("count")).alias("before"))
    ranked = grouped.withColumn("rank", F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "start")) - 1).join(before, ["length", "group"]).withColumn(
        "rank", F.col("rank") + F.col("before")).drop("group", "before")
    # The plan has a few rows per possible length, whatever the corpus.
    placed = ranked.join(F.broadcast(plan), "length").where("rank >= first AND rank < last")
    return placed.select(*pieces.columns, F.expr("sequence + (rank - first) DIV copies").alias("sequence_id"),
                         F.expr("base + (rank - first) % copies * length").alias("offset"))


def build_sequences(packed: DataFrame) -> DataFrame:
    """Sequences (sequence_id, ids) from packed pieces that carry their ids."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"])).alias("ids"))


def packed_pieces(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    folder = run_folder(spark, "packing")
    token_pieces(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids").write.parquet(folder)
    return pack(spark.read.parquet(folder)).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packed_pieces(spark, read_table(spark, sf_dir, "documents"))
