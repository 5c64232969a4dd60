"""Removing passages of several lines that repeat across documents.

Each text is cut into chunks of two or more whole lines where a rolling hash
over the last two lines has a fixed remainder, so an inserted or deleted line
moves only the boundaries next to it.  A single line left at the end counts
together with the chunk before it, which also counts alone.  A chunk that
occurs more than once stays where it comes first (smallest doc_id, then
earliest line) and is removed elsewhere.  Chunks are grouped by hash and then
compared byte by byte: were two different texts to share a hash, neither would
be removed.  Texts of one line are never changed.

Null texts stay null; a text of nothing but repeated chunks becomes empty, and
its row stays.  Rows that share an id and a text count as one occurrence and
are changed alike.  Chunks without any word never count as repeated.  Other
columns are kept as they are, except for n_chars, which follows the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_table

#: One boundary in so many lines, on average, from the second line of a chunk on.
MEAN_LINES = 3
CHUNKS = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("first", pa.int32()), ("last", pa.int32()),
                    ("hash", pa.int64()), ("chunk", pa.string())])


def chunk_lines(lines: list[str], mean_lines: int = MEAN_LINES) -> Iterator[tuple[int, int]]:
    """First line and end of each chunk; the last two overlap if a single line is left at the end."""
    start, first, before = 0, 0, 0
    for at, line in enumerate(lines):
        here = xxhash.xxh3_64_intdigest(line.encode("utf-8", "surrogatepass"))
        if at > first and (3 * before + here >> 16) % mean_lines == 0:
            yield first, at + 1
            start, first = first, at + 1
        before = here
    if first < len(lines):
        yield start if first == len(lines) - 1 else first, len(lines)


def line_chunks(docs: DataFrame) -> DataFrame:
    """The chunks of texts with two or more lines: doc_id, text_hash, first, last, hash and chunk."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for doc_id, text_hash, text in zip(*(batch.slice(at, 1000)[c].to_pylist() for c in ("doc_id", "text_hash", "text"))):
                    lines = text.split("\n")
                    for first, last in chunk_lines(lines):
                        if last - first > 1 and (chunk := "\n".join(lines[first:last])).strip():
                            key = xxhash.xxh3_64_intdigest(chunk.encode("utf-8", "surrogatepass")) - (1 << 63)
                            rows.append((doc_id, text_hash, first, last, key, chunk))
                if rows:
                    yield pa.record_batch([*map(list, zip(*rows))], schema=CHUNKS)

    return docs.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        cut, "doc_id long, text_hash long, first int, last int, hash long, chunk string")


def repeated_chunks(docs: DataFrame) -> DataFrame:
    """Per document with chunks to remove: doc_id, text_hash and `spans` (first line and end)."""
    chunks = line_chunks(docs)
    place = F.struct("doc_id", "text_hash", "first")
    repeated = chunks.groupBy("hash").agg(
        F.min(place).alias("owner"), F.max(place).alias("other"), F.min("chunk").alias("low"), F.max("chunk").alias("high")).where(
        "owner != other AND low = high").select("hash", "owner")
    return chunks.drop("chunk").join(repeated, "hash").where(place != F.col("owner")).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "last")).alias("spans"))


def drop_repeated_chunks(docs: DataFrame) -> DataFrame:
    """`docs` with every chunk removed that occurs earlier in the corpus."""
    found = repeated_chunks(docs).select(F.col("doc_id").alias("in_id"), F.col("text_hash").alias("in_hash"), "spans")
    kept = F.array_join(F.filter(F.split("row.text", "\n"), lambda _, i: ~F.exists(
        "spans", lambda span: (span["first"] <= i) & (i < span["last"]))), "\n")
    joined = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash")).join(
        found, F.col("doc_id").eqNullSafe(F.col("in_id")) & (F.col("text_hash") == F.col("in_hash")), "left")
    changed = F.col("row").withField("text", kept)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length(kept).cast(docs.schema["n_chars"].dataType))
    return joined.select(F.when(F.col("spans").isNull(), F.col("row")).otherwise(changed).alias("row")).select("row.*")


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without chunks of lines that occur earlier."""
    return drop_repeated_chunks(read_table(spark, sf_dir, "documents"))
