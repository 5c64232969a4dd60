"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its 5-word shingles, with A-Z in lower case.  Each of
several independent trees sends it down a path of minwise tokens: documents
whose sets agree on the chosen token stay together.  Once the documents of a
node are few enough, their full sets are compared exhaustively; larger nodes
branch again by the next token.  Nodes that stay large to the end are
compared in pairs of blocks, so no link inside them is lost either.  Two
documents at a threshold of 85 % are separated in one tree with probability
0.15, and in all eight with 3e-7.  Lower thresholds get more trees, so that
this probability is never higher.

Documents with equal sets are one class from the start and are never compared.
Null texts and texts without words are linked with nothing.  Texts of fewer
than five words are one shingle.  Rows that repeat an id and a text get the
same result.  Extra columns of the input do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.hashing import mix, windows_hash, word_hashes
from blotter.operators.graph import components
from blotter.sources.files import read_table, run_folder

SHINGLE = 5
#: Link if 100 * intersection >= threshold * union, unless the caller gives another threshold.
THRESHOLD = 85
LEVELS = 4
#: Highest probability that a pair at the threshold is separated by the first tokens of all trees.
SEPARATED = 3e-7
#: Highest probability that the sketches of a pair at the threshold agree in too few places.
OVERLOOKED = 1e-6
#: A node is compared once it has at most so many documents and shingles.
NODE_DOCUMENTS = 4096
NODE_SHINGLES = 2_000_000
#: Size of the filter that spares most documents without a candidate the second reading: 4 MB, whatever the corpus.
FILTER_BITS = 1 << 25
SKETCHES = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                      ("sketch", pa.list_(pa.int64()))])


def trees_for(threshold: int) -> int:
    """Number of trees that separate a pair at the threshold with a probability of SEPARATED at most."""
    return 1 if threshold >= 100 else math.ceil(math.log(SEPARATED) / math.log(1 - threshold / 100))


def least_agreement(threshold: int, tokens: int) -> int:
    """Places of a sketch that a pair at the threshold agrees in, or more, but for a probability of OVERLOOKED."""
    share, below = threshold / 100, 0.0
    for places in range(tokens):
        below += math.comb(tokens, places) * share ** places * (1 - share) ** (tokens - places)
        if below > OVERLOOKED:
            return places
    return tokens


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the word shingles of a text."""
    data = np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)
    words = word_hashes(data)[2]
    return np.unique(windows_hash(words, min(SHINGLE, len(words)))) if len(words) else words


def sketches(docs: DataFrame, trees: int) -> DataFrame:
    """Per document: size and 128-bit digest of its set, and its minwise token for each level of each tree."""
    # One odd multiplier per tree and level orders the shingles anew.
    orders = mix(np.arange(1, trees * LEVELS + 1, dtype=np.uint64)) | np.uint64(1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found = shingle_set(text.as_py())
                least = np.zeros(len(orders), dtype=np.uint64)
                for at in range(0, len(found), 4096):
                    part = (found[at:at + 4096] * orders[:, None]).min(axis=1)
                    least = np.minimum(least, part) if at else part
                sums = [int(mix(found ^ np.uint64(salt)).sum().astype(np.int64)) for salt in (0, 0x5BD1E995)]
                rows.append((doc_id, len(found), *sums, least.astype(np.int64)))
            if rows:
                yield pa.record_batch([*map(list, zip(*rows))], schema=SKETCHES)

    return docs.select("doc_id", "text").mapInArrow(
        build, "doc_id long, n_shingles long, set_a long, set_b long, sketch array<long>")


def linked_groups(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """The first member that each of `count` members is linked with, directly or through others.

    similar(i, others) says which of the others are linked with i.  Members
    that are already in a group are not compared with each other again.
    """
    root = np.full(count, -1)
    free = np.arange(count)
    while len(free):
        first, queue = free[0], [free[0]]
        root[first] = first
        free = free[1:]
        while queue and len(free):
            near = similar(queue.pop(), free)
            root[free[near]] = first
            queue += free[near].tolist()
            free = free[~near]
    return root


def similar_sketches(batches: Iterator[pa.RecordBatch], tokens_each: int, least: int) -> Iterator[pa.RecordBatch]:
    """Split the documents of each node into groups whose sketches agree in `least` places or more."""
    for batch in batches:
        nodes = batch["members"]
        ids = nodes.flatten().field("doc_id").to_numpy()
        tokens = nodes.flatten().field("sketch").flatten().to_numpy().reshape(-1, tokens_each)
        groups = []
        for low, high in zip(nodes.offsets[:-1].to_pylist(), nodes.offsets[1:].to_pylist()):
            low, high = low - nodes.offsets[0].as_py(), high - nodes.offsets[0].as_py()
            own, sketch = ids[low:high], tokens[low:high]
            root = linked_groups(high - low, lambda i, others: (sketch[others] == sketch[i]).sum(axis=1) >= least)
            order = np.argsort(root, kind="stable")
            cuts = np.flatnonzero(np.diff(root[order])) + 1
            groups += [np.sort(own[part]) for part in np.split(order, cuts) if len(part) > 1]
        yield pa.record_batch([pa.array(groups, pa.list_(pa.int64()))], names=["members"])


def confirmed_links(batches: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Compare the full sets of each group; link every document with the first one that it reaches."""
    for batch in batches:
        links: list[tuple[int, int]] = []
        for members in batch["members"]:
            ids = np.array([m["doc_id"].as_py() for m in members])
            sets = [np.frombuffer(m["shingles"].as_py(), dtype=np.uint64) for m in members]
            order = np.argsort(ids)
            ids, sets = ids[order], [sets[i] for i in order]
            sizes = np.array([*map(len, sets)])
            # All shingles in order of value, with the document that each comes from.
            values = np.concatenate(sets)
            by_value = np.argsort(values, kind="stable")
            values, owners = values[by_value], np.repeat(np.arange(len(sets)), sizes)[by_value]

            def similar(i: int, others: np.ndarray) -> np.ndarray:
                low = np.searchsorted(values, sets[i], "left")
                count = np.searchsorted(values, sets[i], "right") - low
                places = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
                common = np.bincount(owners[places], minlength=len(sets))[others]
                return 100 * common >= threshold * (sizes[i] + sizes[others] - common)

            root = linked_groups(len(sets), similar)
            links += [(int(ids[i]), int(ids[r])) for i, r in enumerate(root) if r != i]
        if links:
            yield pa.record_batch([*map(list, zip(*links))], names=["doc_id", "linked"])


def nodes_to_compare(classes: DataFrame, trees: int) -> DataFrame:
    """Nodes of all trees that are ready for comparison: node and doc_id."""
    first = F.array(*[F.col("sketch")[tree * LEVELS] for tree in range(trees)])
    rows = classes.select("doc_id", "n_shingles", F.posexplode(first).alias("tree", "token")).select(
        "doc_id", "n_shingles", "tree", F.xxhash64("tree", "token").alias("node"))
    ready = None
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("node").agg(F.count("*").alias("documents"), F.sum("n_shingles").alias("shingles")).where(
            "documents > 1")
        sized = rows.join(sizes, "node")
        small = (F.col("documents") <= NODE_DOCUMENTS) & (F.col("shingles") <= NODE_SHINGLES)
        done = sized.where(small).select("node", "doc_id")
        ready = done if ready is None else ready.union(done)
        rows = sized.where(~small)
        if level < LEVELS:
            rows = rows.join(classes.select("doc_id", "sketch"), "doc_id").select("doc_id", "n_shingles", "tree", F.xxhash64(
                "node", F.get("sketch", F.col("tree") * LEVELS + level)).alias("node"))
    # What is still large is dealt into blocks, and each pair of blocks is compared.
    blocks = F.ceil(F.greatest(2 * F.col("documents") / NODE_DOCUMENTS, 2 * F.col("shingles") / NODE_SHINGLES)).cast("int") + 1
    own = F.pmod(F.xxhash64("doc_id"), "blocks")
    pairs = rows.withColumn("blocks", blocks).select("node", "doc_id", own.alias("own"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return ready.union(pairs.select(F.xxhash64(
        "node", F.least("own", "other"), F.greatest("own", "other")).alias("node"), "doc_id"))


def largest_groups(groups: DataFrame) -> DataFrame:
    """group and doc_id of the groups (columns group and members) that lie in no other one.

    A group whose members all have the same largest group is part of that one.
    """
    rows = groups.select("group", F.size("members").alias("size"), F.explode("members").alias("doc_id"))
    largest = rows.groupBy("doc_id").agg(F.max(F.struct("size", "group")).alias("largest"))
    alone = rows.join(largest, "doc_id").groupBy("group").agg(
        F.min("largest.group").alias("low"), F.max("largest.group").alias("high")).where("low != high OR low = group")
    return rows.join(alone.select("group"), "group", "left_semi").select("group", "doc_id")


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of FILTER_BITS bits with those set that the hashes of the ids in `doc_id` point at."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    parts = ids.select(F.bitmap_bucket_number(place).alias("part"), F.bitmap_bit_position(place).alias("bit")).groupBy(
        "part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect()
    bitmap = np.zeros(FILTER_BITS // 8 + 8192, dtype=np.uint8)
    for part, bits in parts:
        bitmap[part * len(bits):(part + 1) * len(bits)] = np.frombuffer(bits, dtype=np.uint8)
    return bitmap


def near_duplicate_groups(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """doc_id, n_shingles, component_id (smallest linked id) and kept for each document.

    Documents are linked if they share `threshold` per cent of their shingles or more.
    """
    spark = docs.sparkSession
    trees = trees_for(threshold)
    tokens, least = trees * LEVELS, least_agreement(threshold, trees * LEVELS)
    folder = run_folder(spark, "near-duplicates")
    sketches(docs, trees).write.parquet(f"{folder}/sketches")
    described = spark.read.parquet(f"{folder}/sketches")
    sets = ["n_shingles", "set_a", "set_b"]
    described.where("n_shingles > 0").groupBy(*sets).agg(
        F.min_by(F.struct("doc_id", "sketch"), "doc_id").alias("first")).select(*sets, "first.*").write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    members = F.collect_list(F.struct("doc_id", "sketch")).alias("members")
    nodes_to_compare(classes, trees).join(classes.select("doc_id", "sketch"), "doc_id").groupBy("node").agg(members).select(
        "members").mapInArrow(lambda nodes: similar_sketches(nodes, tokens, least), "members array<long>").distinct().write.parquet(f"{folder}/groups")
    largest_groups(spark.read.parquet(f"{folder}/groups").select(
        F.xxhash64("members").alias("group"), "members")).write.parquet(f"{folder}/members")
    wanted = spark.read.parquet(f"{folder}/members")
    bitmap = spark.sparkContext.broadcast(id_filter(wanted))

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch["place"].to_numpy()
            batch = batch.filter(pa.array(bitmap.value[place >> 3] >> (place & 7).astype(np.uint8) & 1 > 0))
            found = [shingle_set(text.as_py()).tobytes() for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.binary())], names=["doc_id", "shingles"])

    # The bitmap numbers its parts from 1 and its bits from 0.
    place = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    placed = (F.bitmap_bucket_number(place) * 32768 + F.bitmap_bit_position(place)).alias("place")
    compared = docs.select("doc_id", "text", placed).where("doc_id IS NOT NULL").mapInArrow(
        full_sets, "doc_id long, shingles binary").join(wanted, "doc_id")
    compared.groupBy("group").agg(F.collect_list(F.struct("doc_id", "shingles")).alias("members")).select(
        "members").mapInArrow(lambda found: confirmed_links(found, threshold), "doc_id long, linked long").write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    roots = components(links).withColumnRenamed("id", "first")
    named = classes.select(*sets, F.col("doc_id").alias("first")).join(roots, "first", "left").select(
        *sets, F.coalesce("root", "first").alias("component_id"))
    return described.join(named, sets, "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_per_group(docs: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose document is the first of its group."""
    dropped = near_duplicate_groups(docs, threshold).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, sf_dir, "documents"))
