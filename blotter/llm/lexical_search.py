"""Ranked search for texts: the documents that share most with each item, rare terms counting most.

The terms of an item are looked up in all documents.  A first pass keeps how
often each document has them, and gives the corpus's counts.  A second pass
builds a quadtree over terms and documents (see impact_treap) for every few
thousand documents and descends it for all items; the best documents of all
parts are ranked at the end.  Items are searched in blocks, so what tasks are
sent has a bounded size however many there are.

The score is BM25 in whole numbers: the weight of a term times its impact,
which grows with its occurrences and shrinks with the document's length.

Null texts and texts without terms match nothing and do not count as
documents.  Rows of items that share an id are one item.  Documents without an
id count in the statistics but are not found.  Repeated rows are found each.
Equal scores are ranked by ascending id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.llm.hashing import word_hashes
from blotter.llm.impact_treap import ITEMS, Treap, best_per_item, search
from blotter.sources.files import read_table, run_folder

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
#: Items of so many bytes are searched together.
BLOCK_BYTES = 1 << 20
#: A quadtree covers about so many documents and postings.
PART_DOCUMENTS = 4096
PART_POSTINGS = 2_000_000
POSTINGS = pa.schema([("doc_id", pa.int64()), ("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def term_hashes(text: str | None) -> np.ndarray:
    """Hash of each term of a text, with A-Z in lower case."""
    return word_hashes(np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8), SEPARATORS)[2]


def postings(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: its id, its number of terms, and how often it has each term of the sorted vocabulary."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in batch["text"]:
                hashes = term_hashes(text.as_py())
                place = np.searchsorted(known.value, hashes)
                place = place[known.value[np.minimum(place, len(known.value) - 1)] == hashes]
                own, often = np.unique(place, return_counts=True)
                sizes.append(len(hashes))
                terms.append(own.astype(np.int32))
                times.append(often.astype(np.int32))
            yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                   pa.array(times, pa.list_(pa.int32()))], schema=POSTINGS)

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_terms long, terms array<int>, times array<int>")


def best_documents(written: DataFrame, terms: np.ndarray, weights: np.ndarray, row_of: np.ndarray, documents: int, all_terms: int,
                   count: int) -> DataFrame:
    """item (its row in `terms`), doc_id and score of the best documents of each task.

    `row_of` gives the row of each term in the quadtree.
    """
    given = written.sparkSession.sparkContext.broadcast((row_of[terms], weights, row_of))

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            # Batches may hold more than a part, so they are cut first.
            for at in range(0, batch.num_rows, PART_DOCUMENTS // 4):
                held.append(batch.slice(at, PART_DOCUMENTS // 4))
                if sum(b.num_rows for b in held) >= PART_DOCUMENTS or sum(len(b["terms"].flatten()) for b in held) >= PART_POSTINGS:
                    yield pa.Table.from_batches(held)
                    held = []
        if held:
            yield pa.Table.from_batches(held)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, row_of = given.value
        best = [np.zeros(0, dtype=np.int64)] * 3
        least = np.zeros(len(terms), dtype=np.int64)
        for part in parts(batches):
            part = part.sort_by("doc_id").combine_chunks()
            ids = part["doc_id"].to_numpy()
            rows = row_of[part["terms"].combine_chunks().flatten().to_numpy()]
            if not len(rows):
                continue
            often = part["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
            columns = np.repeat(np.arange(len(ids)), np.array([len(own) for own in part["terms"]]))
            length = 10 + 90 * part["n_terms"].to_numpy() * documents // all_terms
            treap = Treap.build(rows, columns, 1_000_000_000 * often // (1000 * often + 8 * length[columns]))
            for low in range(0, len(terms), ITEMS):
                item, column, score = search(treap, terms[low:low + ITEMS], weights[low:low + ITEMS], least[low:low + ITEMS], count)
                best = [np.concatenate(pair) for pair in zip(best, (item + low, ids[column], score))]
            order = best_per_item(best[0], best[2], best[1], count)
            best = [values[order] for values in best]
            full = np.flatnonzero(np.bincount(best[0], minlength=len(terms)) == count)
            least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.record_batch([pa.array(values) for values in best], names=["item", "doc_id", "score"])

    return written.where("doc_id IS NOT NULL").mapInArrow(find, "item long, doc_id long, score long")


def search_block(docs: DataFrame, items: DataFrame, count: int) -> DataFrame:
    """item_id, doc_id and score of the best documents for a bounded set of items; more than `count` may come."""
    spark = docs.sparkSession
    wanted: dict[int | None, set[int]] = {}
    for item_id, text in items.select("item_id", "text").collect():
        wanted.setdefault(item_id, set()).update(term_hashes(text).tolist())
    wanted = {item_id: terms for item_id, terms in wanted.items() if terms}
    if not wanted:
        return spark.createDataFrame([], "item_id long, doc_id long, score long")
    vocabulary = np.array(sorted(set().union(*wanted.values())), dtype=np.uint64)
    folder = run_folder(spark, "lexical-search")
    postings(docs, vocabulary).write.parquet(folder)
    written = spark.read.parquet(folder)
    documents, all_terms = written.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(1))).first()
    holding = np.zeros(len(vocabulary), dtype=np.int64)
    for term, n in written.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*")).collect():
        holding[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()])
    terms = np.zeros((len(wanted), max(map(len, wanted.values()))), dtype=np.int64)
    weights = np.zeros_like(terms)
    for row, own in enumerate(wanted.values()):
        terms[row, :len(own)] = np.searchsorted(vocabulary, np.array([*own], dtype=np.uint64))
        weights[row, :len(own)] = weight[terms[row, :len(own)]]
    # Terms that are about equally frequent share cells, which keeps the greatest impact near the others.
    row_of = np.argsort(np.argsort(-holding, kind="stable"))
    names = spark.createDataFrame([*enumerate(wanted)], "item long, item_id long")
    return best_documents(written, terms, weights, row_of, documents, all_terms, count).join(F.broadcast(names), "item").select(
        "item_id", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, count: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the `count` best documents for each item."""
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // BLOCK_BYTES
    of_block = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = reduce(DataFrame.union, (search_block(docs, items.where(of_block == block), count) for block in range(blocks)))
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return ranked_documents(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
