"""Near-duplicate vectors by random-hyperplane hashing in several tables and exact cosine verification."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.llm.blocks import group_starts, smallest_reached, whole_groups
from molsieve.llm.components import connected_components
from molsieve.session import ship_package, write_and_read

# At a cosine of 0.93 two vectors agree in one sign with probability 0.88, in a table of 10 signs with 0.28, and they
# miss each other in all 32 tables with probability 0.00003.
TABLES = 32
BITS = 10
BLOCK_ROWS = 512


def _as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _codes(batches: Iterator[pa.RecordBatch], tables: int, bits: int, seed: int) -> Iterator[pa.RecordBatch]:
    """The sign code of each vector in each table, as 16-bit values in one binary; vectors may differ in length."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        sizes = np.diff(np.append(batch.column(1).offsets.to_numpy()[:len(batch)], batch.column(1).offsets[-1].as_py()))
        for size in np.unique(sizes).tolist():
            if size not in planes:
                planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
            part = batch.filter(pa.array(sizes == size))
            signs = (_as_matrix(part.column(1), size) @ planes[size]) > 0
            codes = (signs.reshape(len(part), tables, bits) @ (1 << np.arange(bits))).astype("<u2")
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([c.tobytes() for c in codes], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, codes.size + 1, tables), pa.int32()),
                                          pa.array(codes.reshape(-1).astype(np.int32)))], ["id", "codes", "code_list"])


def _verified(batches: Iterator[pa.RecordBatch], cosine: float) -> Iterator[pa.RecordBatch]:
    """Compare the rows of two blocks of a bucket: per row its number of links and one node that it is tied to.

    A pair that shares a bucket in several tables counts in the first of them
    only. A block pair thus yields no more rows than it got.
    """
    for table in whole_groups(batches, 4):
        bounds = np.append(group_starts(table, 4), len(table)).tolist()
        side, number, first_block, second_block = (table.column(c).to_numpy() for c in ("block", "table", "low", "high"))
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        codes = table.column("codes").combine_chunks()
        vectors = table.column("vector").combine_chunks()
        out = []
        for a, b in zip(bounds, bounds[1:]):
            if b - a < 2:
                continue
            points = vectors.slice(a, b - a).flatten().to_numpy().reshape(b - a, -1)
            signs = np.frombuffer(b"".join(codes.slice(a, b - a).to_pylist()), dtype="<u2").reshape(b - a, -1)
            linked = points @ points.T >= cosine
            np.fill_diagonal(linked, False)
            if first_block[a] != second_block[a]:
                linked &= side[a:b, None] != side[None, a:b]
            if not linked.any():
                continue
            x, y = np.nonzero(linked)
            fresh = ~(signs[x, :number[a]] == signs[y, :number[a]]).any(axis=1)
            x, y = x[fresh], y[fresh]
            if not len(x):
                continue
            links = np.bincount(x, weights=copies[a:b][y], minlength=b - a).astype(np.int64)
            tie = smallest_reached(ids[a:b], x, y)
            rows = np.flatnonzero(links)
            out.append((ids[a:b][rows], links[rows], tie[rows]))
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([o[i] for o in out])) for i in range(3)],
                                             ["id", "links", "tie"])


def vector_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                      cosine: float = 0.93, tables: int = TABLES, bits: int = BITS, seed: int = 11) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``, and group what is linked.

    Returns one row per vector: the id, ``n_links`` (other vectors linked to it
    directly), ``component_id`` (smallest id it reaches, itself included) and
    ``kept`` (whether it is that smallest one). Ids are integers; repeated rows
    count once and stay repeated. A vector without an id or a label, or one that is null, empty, all zero or has a null or
    non-finite component, is linked with nothing. Vectors of different lengths
    are never linked.

    Equal vectors form one class that counts with its size. Vectors of a class
    table that share label and sign code in a hash table form a bucket. Large
    buckets are dealt into blocks of about 512 rows and every pair of blocks is
    a task of its own, which returns link counts and a spanning set of ties, not
    the pairs.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    own = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"),
                         F.col(vector_col).cast("array<double>").alias("vector"))
    valid = (F.col("id").isNotNull() & F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
             & F.exists("vector", lambda x: x != 0))
    # Scaling by the largest component first keeps the squares of very large or small vectors in range.
    scaled = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    usable = own.filter(valid).withColumn("key", F.sha2(F.concat_ws(",", F.col("vector").cast("array<string>")), 256))
    members = write_and_read(usable.select("id", "label", "key").dropDuplicates(["id"]), "vector-keys")
    classes = members.groupBy("label", "key").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    classes = write_and_read(classes, "vector-classes")
    points = write_and_read(
        own.join(classes.select("id", "copies"), "id").dropDuplicates(["id"]).withColumn("scaled", scaled)
        .select("id", "label", "copies", F.transform("scaled", lambda x: x / norm).alias("vector")), "unit-vectors")
    coded = write_and_read(points.select("id", "vector").mapInArrow(
        partial(_codes, tables=tables, bits=bits, seed=seed), "id long, codes binary, code_list array<int>"), "sign-codes")
    placed = coded.join(points.select("id", "label", F.size("vector").alias("length")), "id").select(
        "id", "label", "length", F.posexplode("code_list").alias("table", "code"))
    bucket = ["label", "length", "table", "code"]
    sizes = placed.groupBy(*bucket).agg(F.count("*").alias("n")).filter("n > 1")
    blocks = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    tasks = (placed.join(sizes, bucket).withColumn("blocks", blocks)
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("id", F.xxhash64(*bucket).alias("bucket"), "table", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high"), "block"))
    keys = ["bucket", "table", "low", "high"]
    rows = (tasks.join(points.select("id", "copies", "vector"), "id").join(coded.select("id", "codes"), "id")
            .select(*keys, "block", "id", "copies", "codes", "vector"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = write_and_read(
        rows.repartition(width, *keys).sortWithinPartitions(*keys)
        .mapInArrow(partial(_verified, cosine=cosine), "id long, links long, tie long"), "vector-links")
    groups = connected_components(found.select("id", "tie"))
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    by_class = (classes.join(counts, "id", "left").join(groups, F.col("id") == F.col("node"), "left")
                .select("label", "key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "id").alias("component")))
    result = members.join(by_class, ["label", "key"]).select("id", "n_links", "component")
    return own.select("id").join(result, "id", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.coalesce("component", "id") == F.col("id"), F.lit(True)).alias("kept"))
