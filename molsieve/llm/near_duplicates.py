"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and grouping."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.llm.blocks import group_starts, smallest_reached, whole_groups
from molsieve.llm.components import connected_components
from molsieve.llm.word_hashes import mix, release_memory, row_blocks, shingle_sets, text_bytes
from molsieve.session import ship_package, write_and_read

# A pair at the similarity limit of 0.8 shares no band with probability (1 - 0.8 ** 5) ** 28, about 1 in 70,000.
BANDS = 28
ROWS_PER_BAND = 5
# Documents compared in one step: two blocks of at most about this many documents and shingles (8 MB).
BLOCK_ROWS = 1024
BLOCK_SHINGLES = 1 << 20
MATRIX_CELLS = 1 << 22

_PLACE_SEED = 0xA24BAED4963EE407
_VALUE_SEED = 0x9FB21C651E98DF25


def _seed(base: int, j: int) -> np.uint64:
    return np.uint64(base * (j + 1) % 2 ** 64)


def super_minhash(sets: list[np.ndarray], size: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``size`` values per set of distinct 64-bit hashes.

    Every element has a random permutation of the signature's places. In round
    j it offers the place at rank j a value between j and j + 1, and a place
    keeps its smallest offer. Because an element's ranks are distinct, the
    values of a signature are negatively correlated and estimate similarity
    with less variance than independent hashes. Once all places of a document
    hold a value below j, later rounds cannot lower any, so the document stops.
    Empty sets keep the largest value everywhere.
    """
    counts = np.array([len(s) for s in sets], dtype=np.int64)
    signature = np.full((len(sets), size), np.iinfo(np.uint64).max, dtype=np.uint64)
    flat = signature.reshape(-1)
    if not counts.sum():
        return signature
    elements = np.concatenate(sets)
    document = np.repeat(np.arange(len(sets)), counts)
    ranks = None
    for j in range(size):
        if j:
            going = signature.max(axis=1) >= np.uint64(j << 48)
            keep = going[document]
            if not keep.any():
                break
            if ranks is None:
                elements, document, place = elements[keep], document[keep], place[keep]
                ranks = np.tile(np.arange(size, dtype=np.uint16), (len(elements), 1))
                rows = np.arange(len(elements))
                ranks[rows, place] = 0
                ranks[:, 0] = place
            elif keep.mean() < 0.7:
                elements, document, ranks = elements[keep], document[keep], ranks[keep]
                rows = np.arange(len(elements))
        draw = mix(elements ^ _seed(_PLACE_SEED, j)) >> np.uint64(32)
        place = (j + ((draw * np.uint64(size - j)) >> np.uint64(32)).astype(np.int64))
        if j:  # one step of the Fisher-Yates shuffle
            chosen = ranks[rows, place]
            ranks[rows, place] = ranks[:, j]
            ranks[:, j] = chosen
            place = chosen.astype(np.int64)
        value = (mix(elements ^ _seed(_VALUE_SEED, j)) >> np.uint64(16)) + np.uint64(j << 48)
        np.minimum.at(flat, document * size + place, value)
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per document and band; equal keys mean equal values in the whole band."""
    parts = signature.reshape(len(signature), bands, -1)
    keys = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(signature), 1))
    for r in range(parts.shape[2]):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + parts[:, :, r])
    return keys.view(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], shingle_words: int, bands: int, rows: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, j in row_blocks(offsets):
            sets = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], shingle_words)
            keys = band_keys(super_minhash(sets, bands * rows), bands)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(i, j - i),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, bands), pa.int32()),
                                         pa.array(keys.reshape(-1), pa.int64())),
            ], ["id", "n_shingles", "set_key", "bands"])
    release_memory()


def _sets(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, j in row_blocks(offsets):
            sets = shingle_sets(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], shingle_words)
            bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(i, j - i),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                         pa.array(np.concatenate(sets).view(np.int64), pa.int64())),
            ], ["id", "shingles"])
    release_memory()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs ``u, v`` whose full shingle sets are similar enough; the sizes alone rule out many."""
    one = sets.select(F.col("id").alias("u"), F.col("shingles").alias("of_u"))
    other = sets.select(F.col("id").alias("v"), F.col("shingles").alias("of_v"))
    shared = F.size(F.array_intersect("of_u", "of_v"))
    fits = (100 * F.least("size_u", "size_v") >= percent * F.greatest("size_u", "size_v"))
    return (pairs.filter(fits).join(one, "u").join(other, "v")
            .filter(100 * shared >= percent * (F.col("size_u") + F.col("size_v") - shared)).select("u", "v"))


def _split_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Members of the buckets that hold several components, with their ``component`` and the bucket's largest, ``main``."""
    placed = (members.join(groups, F.col("first") == F.col("node"), "left")
              .select(*members.columns, F.coalesce("component", "first").alias("component")))
    main = (placed.groupBy("bucket", "component").agg(F.count("*").alias("size")).groupBy("bucket")
            .agg(F.count("*").alias("components"), F.max_by("component", F.struct("size", "component")).alias("main"))
            .filter("components > 1").select("bucket", "main"))
    return write_and_read(placed.join(main, "bucket"), "split-buckets")


def _shared_counts(values: np.ndarray, sizes: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Number of common elements of each set in ``left`` with every set; ``values`` holds all sets in a row.

    Elements are columns of a 0/1 matrix, built and multiplied a few columns at
    a time. Those that only one set holds are left out.
    """
    order = np.argsort(values, kind="stable")
    row, values = np.repeat(np.arange(len(sizes)), sizes)[order], values[order]
    column = np.cumsum(np.append(False, values[1:] != values[:-1]))
    common = np.bincount(column) > 1
    keep = common[column]
    row, column = row[keep], (np.cumsum(common) - 1)[column[keep]]
    columns = int(common.sum())
    width = max(1, min(columns, MATRIX_CELLS // len(sizes)))
    shared = np.zeros((len(left), len(sizes)))
    for start in range(0, columns, width):
        a, b = np.searchsorted(column, [start, start + width])
        cells = np.zeros((len(sizes), width), dtype=np.float32)
        cells[row[a:b], column[a:b] - start] = 1
        shared += cells[left] @ cells.T
    return shared


def _block_ties(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Compare the sets of two blocks exactly; tie each linked one to the smallest id it reaches inside the blocks."""
    for table in whole_groups(batches, 3):
        bounds = np.append(group_starts(table, 3), len(table)).tolist()
        ids, outside = table.column("id").to_numpy(), table.column("outside").to_numpy()
        shingles = table.column("shingles").combine_chunks()
        for a, b in zip(bounds, bounds[1:]):
            own = shingles.slice(a, b - a)
            sizes = own.value_lengths().to_numpy()
            left = np.flatnonzero(outside[a:b])
            shared = _shared_counts(own.flatten().to_numpy(), sizes, left)
            x, y = np.nonzero(100 * shared >= percent * (sizes[left, None] + sizes[None, :] - shared))
            x = left[x]
            x, y = x[x != y], y[x != y]
            if len(x):
                tie = smallest_reached(ids[a:b], np.append(x, y), np.append(y, x))
                rows = np.union1d(x, y)
                yield pa.RecordBatch.from_arrays([pa.array(ids[a:b][rows]), pa.array(tie[rows])], ["u", "v"])


def _remaining_links(split: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components that still share buckets, as ties ``u, v`` rather than pairs.

    The buckets with the same largest component form one neighbourhood, so a
    document comes once for all of them. Documents outside that component are
    compared with each other and with those inside it, in pairs of blocks of
    bounded size; those inside need no comparison with each other.
    """
    near = (split.groupBy("main", "first").agg(F.any_value("size").alias("size"), F.any_value("component").alias("component"))
            .select("main", F.col("first").alias("id"), "size", (F.col("component") != F.col("main")).alias("outside")))

    def blocks(side: Column) -> Column:
        rows, shingles = F.count_if(side), F.sum(F.when(side, F.col("size")))
        return F.ceil(F.greatest(rows / BLOCK_ROWS, shingles / BLOCK_SHINGLES)).cast("int")

    counts = near.groupBy("main").agg(blocks(F.col("outside")).alias("outer"), blocks(~F.col("outside")).alias("inner"))
    number = F.xxhash64("id", "main")
    dealt = (near.join(counts, "main")
             .withColumn("block", F.when(F.col("outside"), F.pmod(number, F.col("outer")))
                         .otherwise(F.col("outer") + F.pmod(number, F.col("inner"))))
             .withColumn("last", F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer")) - 1))
    keys = ["main", "low", "high"]
    rows = (dealt.join(sets, "id").withColumn("other", F.explode(F.sequence(F.lit(0), "last")))
            .select("main", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                    "id", "outside", "shingles"))
    width = int(split.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (rows.repartition(width, *keys).sortWithinPartitions(*keys)
            .mapInArrow(partial(_block_ties, percent=percent), "u long, v long"))


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80, bands: int = BANDS, rows_per_band: int = ROWS_PER_BAND) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of at least ``percent`` percent.

    Returns one row per document: the id, ``n_shingles`` (size of its set),
    ``component_id`` (smallest id it reaches over links, itself included) and
    ``kept`` (whether it is that smallest one). Ids are integers; repeated rows
    stay repeated, and a row without an id is linked with nothing and kept.

    Words are lower-cased (A-Z) runs without ASCII white space. A text with
    fewer words than a shingle has its whole word sequence as its one shingle;
    a null text or one without words is linked with nothing and keeps itself.
    Texts with the same set form a class from the start, so a large group of
    copies counts once. Candidates share a band. In each bucket of a band, the
    member with most neighbours is compared with all others, which ties large
    groups together with a few links per document. Where a bucket still holds
    several components, the members outside its largest one are compared with
    three members of that one, and those still outside with all members of
    other components, block by block inside tasks. Every link is confirmed on
    the full sets.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    described = write_and_read(texts.mapInArrow(
        partial(_describe, shingle_words=shingle_words, bands=bands, rows=rows_per_band),
        "id long, n_shingles long, set_key binary, bands array<long>"), "signatures")
    classes = write_and_read(
        described.filter("n_shingles > 0 and id is not null").groupBy("set_key")
        .agg(F.min("id").alias("first"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")),
        "classes")
    banded = classes.select("first", "size", F.posexplode("bands").alias("band", "bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = write_and_read(banded.join(shared, "bucket"), "buckets")
    wanted = write_and_read(members.select(F.col("first").alias("id")).distinct(), "candidates")
    sets = write_and_read(
        texts.join(wanted, "id", "left_semi")
        .mapInArrow(partial(_sets, shingle_words=shingle_words), "id long, shingles array<long>"), "shingle-sets")
    sizes = classes.select(F.col("first").alias("v"), F.col("size").alias("size_v"))

    # A document with many neighbours stands for its buckets; in a group of copies it is mostly the same one everywhere.
    known = members.groupBy("first").agg(F.sum("n").alias("neighbours"))
    hubs = (members.select("bucket", "first").join(known, "first").groupBy("bucket")
            .agg(F.max_by("first", F.struct("neighbours", -F.col("first"))).alias("v")))
    pairs = (members.select("bucket", F.col("first").alias("u"), F.col("size").alias("size_u")).join(hubs, "bucket")
             .filter("u != v").select("u", "size_u", "v").distinct().join(sizes, "v"))
    links = write_and_read(_confirmed(pairs, sets, percent), "confirmed-links")
    groups = connected_components(links)

    split = _split_buckets(members, groups)
    if not split.isEmpty():
        inside = split.filter("component = main").groupBy("bucket").agg(
            F.min("first").alias("low"), F.max("first").alias("high"),
            F.min_by("first", F.xxhash64("first", "bucket")).alias("middle"))
        pairs = (split.filter("component != main").join(inside, "bucket")
                 .select(F.col("first").alias("u"), F.col("size").alias("size_u"),
                         F.explode(F.array_distinct(F.array("low", "high", "middle"))).alias("v"))
                 .distinct().join(sizes, "v"))
        links = links.union(write_and_read(_confirmed(pairs, sets, percent), "confirmed-links"))
        groups = connected_components(links)
        split = _split_buckets(split.select(members.columns), groups)
    if not split.isEmpty():
        links = links.union(write_and_read(_remaining_links(split, sets, percent), "confirmed-links"))
        groups = connected_components(links)

    first = classes.select("set_key", "first").join(groups, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    return (described.select("id", "n_shingles", "set_key").join(first, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
