"""Exact similarity join on word shingles that skips by the relations between sets.

A document is the set of its 5-word shingles, with A-Z in lower case; two
documents link if they share enough of them.  The join is exact:

* **Index.**  Every set lists its rarest shingles, just as many that two linked
  sets must have one in common.  All sets use one order of rarity, from a table
  of counters of fixed size that covers every shingle of every document.
* **Leaders.**  In each index list, every set is compared with the list's first
  one.  Sets found similar follow it, and only their differences are kept.
* **Skipping by position.**  In an index list, the entries of a leader and its
  followers are one block.  How far down its sets a shingle stands limits the
  sizes it can link with, so whole pairs of blocks are skipped.
* **Deriving answers.**  Leaders are compared with each other.  What a follower
  shares with another set follows from what its leader shares with it and from
  the few shingles in which follower and leader differ.

Sets that are linked already, directly or through others, are not compared
again, so a large group of near copies costs about one comparison for each.

Documents with equal sets are one class from the start.  Null texts and texts
without words have no shingles and link with nothing.  Texts of fewer than five
words are one shingle.  Rows that share an id are one document: it links if any
of its texts does.  Rows without an id link with nothing, but rows with equal
sets share their class.  Extra columns of the input do not matter.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.hashing import mix
from blotter.llm.near_duplicates import FILTER_BITS, id_filter, shingle_set
from blotter.operators.graph import components
from blotter.sources.files import read_table, run_folder

#: Link if 100 * intersection >= THRESHOLD * union.
THRESHOLD = 80
#: The counters of shingles: 2**COUNTER_BITS, whatever the corpus, in parts of PART counters.
COUNTER_BITS = 20
PART = 1 << 14
DESCRIBED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                       ("rarest", pa.list_(pa.int64()))])


def counter_of(shingles: np.ndarray) -> np.ndarray:
    """The counter that each shingle belongs to."""
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many documents hold the shingles of each counter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, dtype=np.uint32)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, counter_of(shingle_set(text.as_py())), 1)
        parts = counts.reshape(-1, PART)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.record_batch([pa.array(used), pa.array([parts[i].tobytes() for i in used], pa.binary())], names=["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(PART, dtype=np.uint64))
        for batch in batches:
            for part, counts in zip(batch["part"].to_pylist(), batch["counts"]):
                sums[part] += np.frombuffer(counts.as_py(), dtype=np.uint32)
        yield pa.record_batch([pa.array([*sums], pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
                              names=["part", "counts"])

    schema = "part long, counts binary"
    total = np.zeros(1 << COUNTER_BITS, dtype=np.uint64).reshape(-1, PART)
    for part, counts in docs.select("text").mapInArrow(count, schema).repartition("part").mapInArrow(add, schema).collect():
        total[part] = np.frombuffer(counts, dtype=np.uint64)
    return total.ravel()


def described_sets(docs: DataFrame, counts: np.ndarray, threshold: int) -> DataFrame:
    """Per document: size and 128-bit digest of its set, and the shingles it is listed under, rarest first."""
    shared = docs.sparkSession.sparkContext.broadcast(counts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingle_set(text.as_py())
                listed = len(found) + threshold * len(found) // -100 + 1 if len(found) else 0
                # Equally rare shingles stay in the order of their hashes.
                order = np.argsort(shared.value[counter_of(found)], kind="stable")[:listed]
                sums = [int(values.sum().astype(np.int64)) for values in (found, mix(found))]
                rows.append((doc_id, len(found), *sums, found[order].astype(np.int64)))
            if rows:
                yield pa.record_batch([*map(list, zip(*rows))], schema=DESCRIBED)

    return docs.select("doc_id", "text").mapInArrow(
        describe, "doc_id long, n_shingles long, set_a long, set_b long, rarest array<long>")


def index_lists(classes: DataFrame, threshold: int) -> DataFrame:
    """The entries of the index that may have a partner in their list: token, id, n, reach, and the list's first set.

    An entry links with sets of at most `reach` shingles, as only what follows
    in its own order can be shared.
    """
    entries = classes.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.posexplode("rarest").alias("place", "token"))
    reach = F.floor((F.col("n") - F.col("place")) * (100 + threshold) / threshold).cast("long") - F.col("n")
    own = Window.partitionBy("token")
    by_size = own.orderBy("n", "id")
    entries = entries.select("token", "id", "n", reach.alias("reach")).withColumns({
        "smaller": F.lag("n").over(by_size), "larger": F.lead("n").over(by_size),
        "first": F.min(F.struct("id", "n", "reach")).over(own)})
    return entries.where((F.col("larger") <= F.col("reach")) | (100 * F.col("smaller") >= threshold * F.col("n"))).drop("smaller", "larger")


def full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """id and shingles of the documents whose id is in `ids`, and of a few others."""
    bitmap = docs.sparkSession.sparkContext.broadcast(id_filter(ids.select(F.col("id").alias("doc_id"))))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch.filter(pa.array(bitmap.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))
            found = [shingle_set(text.as_py()).astype(np.int64) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.list_(pa.int64()))], names=["id", "shingles"])

    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    placed = (F.bitmap_bucket_number(place) * 32768 + F.bitmap_bit_position(place)).alias("place")
    return docs.select("doc_id", "text", placed).where("doc_id IS NOT NULL").mapInArrow(
        build, "id long, shingles array<long>")


def members(pairs: DataFrame) -> DataFrame:
    """The ids in a or b of some pair."""
    return pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()


def linked(common: Column, size: Column, other: Column, threshold: int) -> Column:
    """Whether two sets of these sizes that share so many shingles are linked."""
    return 100 * common >= threshold * (size + other - common)


def shared(a: str, b: str) -> Column:
    """How many values two arrays share."""
    return F.size(F.array_intersect(a, b)).cast("long")


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs a and b with their sets x and y and the number of shingles in common."""
    return pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").withColumn("common", shared("x", "y"))


def leader_pairs(lists: DataFrame, leaders: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs of leaders, not linked yet, that have entries in one list which may link.

    `leaders` gives the leader of each follower, `groups` the smallest id that
    each id is linked with so far.
    """
    block = lists.join(leaders, "id", "left").groupBy("token", F.coalesce("leader", "id").alias("id")).agg(
        F.min("n").alias("n"), F.max("reach").alias("reach"))
    # Lists with a single group of linked sets hold no new links.
    placed = block.join(groups, "id", "left").withColumn("root", F.coalesce("root", "id"))
    own = Window.partitionBy("token")
    open_lists = placed.withColumns({"low": F.min("root").over(own), "high": F.max("root").over(own)}).where("low < high")
    a, b = (open_lists.select("token", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "n", "reach", "root")]) for side in "ab")
    return a.join(b, "token").where("id_a < id_b AND root_a != root_b AND n_a <= reach_b AND n_b <= reach_a").select(
        F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()


def derived_links(tested: DataFrame, followers: DataFrame, sets: DataFrame, folder: str, threshold: int) -> DataFrame:
    """Links of followers with other leaders and their followers, from what the leaders share.

    `tested` has the pairs of leaders a and b, their sizes and what they have
    in common; `followers` the leader of each id, and the shingles that only
    the follower (more) or only the leader (fewer) has.
    """
    spark = tested.sparkSession
    most = followers.groupBy(F.col("leader").alias("b")).agg(F.max(F.size("more")).alias("spare"))
    both = tested.select("a", "b", "common", "n_b").union(tested.select("b", "a", "common", "n_a")).join(
        most.select(F.col("b").alias("a")), "a", "left_semi")
    # A follower shares with b at most what its leader does and all that only the follower has; the same goes for b's followers.
    most_shared = F.col("common") + F.size("more")
    near = both.join(most, "b", "left").join(sets.toDF("b", "y"), "b").join(followers.withColumnRenamed("leader", "a"), "a").where(
        linked(most_shared, F.col("n"), F.col("n_b"), threshold) | (100 * (most_shared + F.col("spare")) >= threshold * F.col("n")))
    answers = near.withColumn("common", F.col("common") - shared("fewer", "y") + shared("more", "y")).select(
        "id", "n", "a", "b", "n_b", "common", "spare")
    answers.write.parquet(f"{folder}/answers")
    answers = spark.read.parquet(f"{folder}/answers")
    direct = answers.where(linked(F.col("common"), F.col("n"), F.col("n_b"), threshold)).select("id", F.col("b").alias("other"))
    # One step further: the followers of b, from what b shares with the first follower.
    others = followers.select(F.col("leader").alias("b"), F.col("id").alias("other"), F.col("n").alias("n_other"),
                              F.col("more").alias("more_other"), F.col("fewer").alias("fewer_other"))
    ends = answers.where("spare IS NOT NULL AND a < b").join(sets.toDF("id", "x"), "id").join(others, "b").where(
        linked(F.col("common") + F.size("more_other"), F.col("n"), F.col("n_other"), threshold)).where(linked(
            F.col("common") - shared("fewer_other", "x") + shared("more_other", "x"), F.col("n"), F.col("n_other"), threshold))
    return direct.union(ends.select("id", "other"))


def similar_documents(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest id that links lead to) for each document."""
    spark = docs.sparkSession
    folder = run_folder(spark, "similarity-join")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = kept(described_sets(docs, shingle_counts(docs), threshold), "described")
    digest = ["n_shingles", "set_a", "set_b"]
    classes = described.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*digest)
    lists = kept(index_lists(classes.agg(F.min_by(F.struct("doc_id", "rarest"), "doc_id").alias("one")).select(
        "n_shingles", "one.*"), threshold), "lists")

    candidates = kept(lists.where("first.id != id AND n <= first.reach AND first.n <= reach").select(
        F.col("first.id").alias("a"), F.col("id").alias("b")).distinct(), "candidates")
    sets = kept(full_sets(docs, members(candidates)), "sets")
    sizes = [F.size("x").cast("long"), F.size("y").cast("long")]
    stars = kept(compared(candidates, sets).where(linked(F.col("common"), *sizes, threshold)).select(
        "a", "b", sizes[1].alias("n"), F.array_except("y", "x").alias("more"), F.array_except("x", "y").alias("fewer")), "stars")
    groups = components(stars.select("a", "b"))
    # A leader follows nobody itself.
    followers = kept(stars.join(stars.select(F.col("b").alias("a")).distinct(), "a", "left_anti").groupBy(F.col("b").alias("id")).agg(
        F.min_by(F.struct(F.col("a").alias("leader"), "n", "more", "fewer"), F.struct(F.size("more") + F.size("fewer"), "a")).alias("one")).select(
        "id", "one.*"), "followers")

    leading = kept(leader_pairs(lists, followers.select("id", "leader"), groups), "leading")
    # Some sets come twice, which only repeats a comparison.
    sets = sets.union(kept(full_sets(docs, members(leading).join(members(candidates), "id", "left_anti")), "more-sets"))
    tested = kept(compared(leading, sets).select(
        "a", "b", sizes[0].alias("n_a"), sizes[1].alias("n_b"), "common"), "tested")
    links = linked(F.col("common"), F.col("n_a"), F.col("n_b"), threshold)
    derived = derived_links(tested.where(~links), followers, sets, folder, threshold)
    found = kept(stars.select("a", "b").union(tested.where(links).select("a", "b")).union(derived), "links")
    named = classes.agg(F.min("doc_id").alias("doc_id")).join(components(found).toDF("doc_id", "root"), "doc_id", "left").select(
        *digest, F.coalesce("root", "doc_id").alias("component_id"))
    return described.select("doc_id", *digest).join(named, digest, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of similar documents that each document belongs to."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
