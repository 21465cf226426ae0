"""Connected components of a table of links, without gathering links or components in one place."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.session import ship_package, write_and_read


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each batch by links from every node to the smallest node it reaches (union-find)."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(node: int) -> int:
            top = node
            while parent.setdefault(top, top) != top:
                top = parent[top]
            while parent[node] != top:
                parent[node], node = top, parent[node]
            return top

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        pairs = [(n, root(n)) for n in list(parent)]
        pairs = [p for p in pairs if p[0] != p[1]]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has a link; ``component`` is the smallest node it reaches.

    ``links`` has two integer columns; direction, repeated links and links of a
    node to itself do not matter, rows with a null are ignored. Each batch of
    links first shrinks to a forest by union-find. Then alternating star steps
    tie every node to the smallest node of its neighbourhood until nothing
    changes, which takes a number of rounds logarithmic in the size of the
    largest component. Every round is written to the shared folder.
    """
    ship_package(links.sparkSession)
    pairs = links.toDF("a", "b").select(F.col("a").cast("long"), F.col("b").cast("long"))
    edges = pairs.filter("a != b").mapInArrow(_forests, "a long, b long").distinct()
    edges, before = write_and_read(edges, "links"), None
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = (both.filter(F.col("b") > F.col("a")).join(lowest, "a")
                 .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a").filter(F.col("b") != F.col("low"))
                 .select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .union(lowest).distinct())
        edges = write_and_read(small, "links")
        state = edges.agg(F.count("a"), F.sum(F.col("a").cast("decimal(38,0)")),
                          F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
