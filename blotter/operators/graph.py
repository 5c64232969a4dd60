"""Connected components of links that are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.sources.files import run_folder


def components(links: DataFrame) -> DataFrame:
    """(id, root) for everything linked: root is the smallest id that its links lead to.

    ``links`` has two columns of one orderable type, in either direction; the
    root itself gets no row.  Each round links the neighbours of an id with the
    smallest of them and is written to the shared work folder; the number of
    rounds grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    edges, before = links.toDF("a", "b").where("a != b"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        # An id and all around it move to the smallest one among them.
        moved = both.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), "root")
        folder = run_folder(spark, "components")
        moved.where("a != root").distinct().write.parquet(folder)
        edges = spark.read.parquet(folder).toDF("a", "b")
        state = tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.countDistinct("a")).first())
        if state == before and state[0] == state[2]:
            return edges.toDF("id", "root")
        before = state
