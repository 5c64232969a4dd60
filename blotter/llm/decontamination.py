"""Removing benchmark passages from training text.

The windows of 13 words of all benchmark texts form a hash set that is
broadcast to the scan of the documents.  Each window of a document is looked
up by its hash and then compared word by word, so a hit is never a collision.
Shorter benchmark texts are one window of their own length.

The windows of a benchmark too large to broadcast are joined by a shuffle that
carries only hashes and places.  The few hits then return to their documents,
where a second hash, taken from the words there, confirms them.

Words are runs of letters and digits, with A-Z in lower case; texts without
words, null ones included, neither hit nor are hit.  Rows that share an id
are told apart by their text; equal rows get equal results.  Null item ids
count for hits but are not listed.  Extra columns of either table are ignored
or, where documents are returned, kept.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.sources.files import read_table

BREAK = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 13
#: Windows that start in one block of a text are looked up together.
BLOCK = 64
#: A benchmark of up to so many characters is broadcast; beyond it, its windows are joined by a shuffle.
BROADCAST_CHARS = 2_000_000


def folded(text: Column) -> Column:
    """The text with A-Z in lower case and all other letters as they are."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def words(text: Column) -> Column:
    """The words of a text; none if it is null."""
    return F.array_remove(F.split(F.coalesce(folded(text), F.lit("")), BREAK, -1), "")


def window_hash(words: str, start: Column, length: int) -> Column:
    """Hash of `length` items of an array column from the place `start`."""
    return F.xxhash64(F.lit(length), *[F.get(words, start + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Each distinct window with its length, hash and the ids of its items."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words(F.col("text")).alias("words")).where(
        F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW))
    placed = items.select("item", "words", length.alias("length"), F.explode(
        F.sequence(F.lit(0), F.size("words") - length)).alias("i"))
    return placed.select("item", "length", F.slice("words", F.col("i") + 1, F.col("length")).alias("window")).groupBy(
        "length", "window").agg(F.collect_set("item").alias("items"))


def word_hits(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per hit document: doc_id, text_hash, `hit` (places of hit words, ascending) and `items` (sorted strings)."""
    windows = benchmark_windows(benchmark)
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [WINDOW]
    windows = windows.select("window", "items", F.coalesce(*[
        F.when(F.col("length") == n, window_hash("window", F.lit(0), n)) for n in lengths], F.lit(0)).alias("hash"))
    # Each row holds only the words of its block, however long the text is.
    last = F.size("words") - lengths[0]
    blocks = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words(F.col("text")).alias("words")).select(
        "*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(BLOCK)))).alias("first")).select(
        "doc_id", "text_hash", "first", F.slice("words", F.col("first") + 1, F.lit(BLOCK + WINDOW - 1)).alias("block"))
    placed = blocks.select("*", F.explode(F.sequence(
        F.lit(0), F.least(F.lit(BLOCK - 1), F.size("block") - lengths[0]))).alias("i"))
    hashes = [F.struct(F.lit(n).alias("length"), window_hash("block", F.col("i"), n).alias("hash")) for n in lengths]
    keyed = placed.select("*", F.inline(F.array(*hashes))) if len(lengths) > 1 else placed.select(
        "*", hashes[0]["length"].alias("length"), hashes[0]["hash"].alias("hash"))
    if size > BROADCAST_CHARS:
        return hit_places(confirmed_hits(docs, keyed, windows))
    # Comparing inside the aggregate keeps the join on the hash alone.
    same = F.slice("block", F.col("i") + 1, F.col("length")) == F.col("window")
    hits = keyed.join(F.broadcast(windows), "hash").groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.when(same, F.struct((F.col("first") + F.col("i")).alias("i"), "length"))).alias("found"),
        F.collect_set(F.when(same, F.col("items"))).alias("items"))
    return hit_places(hits)


def confirmed_hits(docs: DataFrame, keyed: DataFrame, windows: DataFrame) -> DataFrame:
    """Per document: doc_id, text_hash, `found` (structs of place and length) and `items` (arrays) of equal windows."""
    def check(window: Column) -> Column:
        return F.xxhash64(F.lit("check"), window)

    places = keyed.select("doc_id", "text_hash", (F.col("first") + F.col("i")).alias("i"), "length", "hash")
    near = places.join(windows.select("hash", "items", check(F.col("window")).alias("check")), "hash").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("i", "length", "check", "items")).alias("near"))
    texts = docs.select(F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"), "text")
    # Equal rows have equal hits, so one of them is enough.
    found = near.join(texts, F.col("doc_id").eqNullSafe(F.col("own_id")) & (F.col("text_hash") == F.col("own_hash"))).dropDuplicates(
        ["doc_id", "text_hash"]).select("doc_id", "text_hash", "near", words(F.col("text")).alias("words"))
    same = F.filter("near", lambda w: check(F.slice("words", w["i"] + 1, w["length"])) == w["check"])
    return found.select("doc_id", "text_hash", same.alias("same")).select(
        "doc_id", "text_hash", F.transform("same", lambda w: F.struct(w["i"], w["length"])).alias("found"), F.col("same.items").alias("items"))


def hit_places(hits: DataFrame) -> DataFrame:
    """The places and items of hits in order; documents without any go."""
    places = F.flatten(F.transform("found", lambda w: F.sequence(w["i"], w["i"] + w["length"] - 1)))
    return hits.where(F.size("found") > 0).select("doc_id", "text_hash", F.sort_array(F.array_distinct(places)).alias("hit"),
                                                   F.sort_array(F.array_distinct(F.flatten("items"))).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, text_hash, n_words, hit, items and contaminated (a twentieth of the words is hit)."""
    hits = word_hits(docs, benchmark).select(
        F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hit", "items")
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(
        F.array_remove(F.split(F.coalesce("text", F.lit("")), BREAK, -1), "")).cast("long").alias("n_words"))
    joined = counted.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash")), "left")
    n_hit = F.coalesce(F.size("hit"), F.lit(0))
    return joined.select("doc_id", "text_hash", "n_words", "hit", "items",
                         ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"))


def decontaminate(docs: DataFrame, benchmark: DataFrame, remove: str = "documents") -> DataFrame:
    """`docs` without contaminated documents, or (remove="spans") with every hit word cut out of the texts."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    rows = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_hash"))
    if remove == "documents":
        found = contamination(docs, benchmark).where("contaminated")
    else:
        found = word_hits(docs, benchmark)
    found = found.select(F.col("doc_id").alias("hit_id"), F.col("text_hash").alias("hit_hash"), "hit").dropDuplicates(
        ["hit_id", "hit_hash"])
    same = F.col("doc_id").eqNullSafe(F.col("hit_id")) & (F.col("text_hash") == F.col("hit_hash"))
    if remove == "documents":
        return rows.join(found, same, "left_anti").select("row.*")
    lead = F.regexp_extract("row.text", f"^({BREAK})", 1)
    pieces = F.regexp_extract_all("row.text", F.lit(r"([0-9A-Za-z\x{80}-\x{10FFFF}]+[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*)"), F.lit(1))
    text = F.concat(lead, F.array_join(F.filter(pieces, lambda _, i: ~F.array_contains("hit", i)), ""))
    return rows.join(found, same, "left").withColumn(
        "row", F.col("row").withField("text", F.when(F.col("hit").isNull(), F.col("row.text")).otherwise(text))).select("row.*")


def document_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document comes from the benchmark table, and from which of its items."""
    found = contamination(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", F.coalesce(F.size("hit"), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"), "contaminated")
