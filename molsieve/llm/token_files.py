"""Token-id files: length-limited canonical Huffman codes in independent blocks, written and read by Spark."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from molsieve.llm.byte_bpe import BLOCK_BYTES, SliceEncoder
from molsieve.llm.word_hashes import release_memory, row_blocks, text_bytes
from molsieve.session import ship_package, shared_path

# Codes have at most this many bits, or as many as the number of used ids needs.
LONGEST_CODE = 18
# Ids between two checkpoints of a block; all stretches between checkpoints are decoded side by side.
STRIDE = 256
END_ID = 0


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Code length of each id by package-merge: the shortest total length with no code above ``longest`` bits.

    Ids with count 0 get no code (length 0). A single id gets one bit. More
    used ids than ``longest`` bits can tell apart raise the limit.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if len(used) <= 1:
        lengths[used] = 1
        return lengths
    longest = max(longest, (len(used) - 1).bit_length())
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    # Level by level, pair the cheapest items into packages and merge these with the leaves. Going back, the cheapest
    # 2 n - 2 items of the last level say how many items of each earlier level are taken; leaves among them gain a bit.
    level, marks = leaves, []
    for _ in range(longest - 1):
        pairs = len(level) // 2
        packages = level[0:2 * pairs:2] + level[1:2 * pairs:2]
        merged = np.concatenate([leaves, packages])
        rank = np.argsort(merged, kind="stable")
        marks.append(rank < len(leaves))
        level = merged[rank]
    take = 2 * len(leaves) - 2
    bits = np.zeros(len(leaves) + 1, dtype=np.int64)
    for is_leaf in reversed(marks):
        taken = int(is_leaf[:take].sum())
        bits[0] += 1
        bits[taken] -= 1
        take = 2 * (take - taken)
    bits[0] += 1
    bits[min(take, len(leaves))] -= 1
    lengths[order] = np.cumsum(bits)[:-1]
    return lengths


class HuffmanCode:
    """The canonical code of given lengths: codes of one length are consecutive in the order of the ids."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = int(lengths.max(initial=1))
        used = np.flatnonzero(lengths)
        order = used[np.lexsort((used, lengths[used]))]
        spans = np.int64(1) << (self.longest - self.lengths[order])
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), dtype=np.uint64)
        self.codes[order] = (starts >> (self.longest - self.lengths[order])).astype(np.uint64)
        # Every value of the next `longest` bits points to the id whose code it starts with.
        self._ids = np.zeros(1 << self.longest, dtype=np.uint32)
        self._ids[:int(spans.sum())] = np.repeat(order, spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of all ids, most significant first, and the bit offset of every 256th id."""
        sizes = self.lengths[ids]
        ends = np.cumsum(sizes)
        at = ends - sizes
        words = np.zeros(int(ends[-1]) // 32 + 3 if len(ids) else 0, dtype=np.uint64)
        if len(ids):
            shifted = self.codes[ids] << (64 - sizes - (at & 31)).astype(np.uint64)
            word = at >> 5
            first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            words[word[first]] += np.add.reduceat(shifted >> np.uint64(32), first)
            words[word[first] + 1] += np.add.reduceat(shifted & np.uint64(0xFFFFFFFF), first)
        return words.astype(">u4").tobytes(), at[::STRIDE]

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block; step k reads the k-th id behind every checkpoint at once."""
        words = np.frombuffer(bits, dtype=">u4").astype(np.uint64)
        at = checkpoints.astype(np.int64)
        out = np.zeros((len(at), STRIDE), dtype=np.uint32)
        last = max(len(words) - 2, 0)
        for k in range(STRIDE):
            word = np.minimum(at >> 5, last)
            window = (words[word] << np.uint64(32)) | words[word + 1]
            peek = (window >> (64 - self.longest - (at & 31)).astype(np.uint64)) & np.uint64((1 << self.longest) - 1)
            out[:, k] = self._ids[peek]
            at = at + self.lengths[out[:, k]]
        return out.reshape(-1)[:count]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> SliceEncoder:
    """Encodes new slices with the tokenizers library, many per call."""
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    # A token is written with one character per byte, so the ids' lengths tell where each slice ends.
    sizes = np.zeros(tokenizer.get_vocab_size(), dtype=np.int64)
    for token, number in tokenizer.get_vocab().items():
        sizes[number] = len(token)

    def encode_new(slices: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([[s.decode("utf-8") for s in slices]], is_pretokenized=True,
                                            add_special_tokens=False)[0]
        ids = np.array(found.ids, dtype="<u4")
        packed = ids.tobytes()
        ends = (4 * np.searchsorted(np.cumsum(sizes[ids]), np.cumsum([len(s) for s in slices])) + 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    return SliceEncoder(encode_new)


@lru_cache(maxsize=2)
def _code(lengths: bytes) -> HuffmanCode:
    return HuffmanCode(np.frombuffer(lengths, dtype=np.uint8))


def _encoded(batches: Iterator[pa.RecordBatch], definition) -> Iterator[pa.RecordBatch]:
    encoder, part, block = _encoder(definition.value), TaskContext.get().partitionId(), 0
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, j in row_blocks(offsets, BLOCK_BYTES):
            ids, bounds = encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            yield pa.RecordBatch.from_arrays([
                pa.array([part], pa.int32()), pa.array([block], pa.int32()),
                pa.array([batch.column(0).slice(i, j - i).to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(bounds) + 1], pa.list_(pa.int64())),
                pa.array([np.insert(ids, bounds[1:], END_ID).astype("<u4").tobytes()], pa.binary())],
                ["part", "block", "doc_ids", "n_ids", "ids"])
            block += 1
    encoder.forget()
    release_memory()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(1, dtype=np.int64)
    for batch in batches:
        for ids in batch.column(0):
            found = np.bincount(np.frombuffer(ids.as_buffer(), dtype="<u4"))
            if len(found) > len(totals):
                totals, found = found, totals
            totals[:len(found)] += found
    used = np.flatnonzero(totals)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(totals[used])], ["id", "n"])


def _coded(batches: Iterator[pa.RecordBatch], lengths) -> Iterator[pa.RecordBatch]:
    code = _code(lengths.value)
    for batch in batches:
        for row in range(len(batch)):
            one = batch.slice(row, 1)
            bits, checkpoints = code.encode(np.frombuffer(one.column(4)[0].as_buffer(), dtype="<u4"))
            yield pa.RecordBatch.from_arrays(
                [*one.columns[:4], pa.array([checkpoints], pa.list_(pa.int64())), pa.array([bits], pa.binary())],
                ["part", "block", "doc_ids", "n_ids", "checkpoints", "bits"])


def write_token_files(documents: DataFrame, tokenizer_file: str, path: str, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Encode every whole text, append the end id 0, and write all ids in ascending order of the documents' ids.

    Below ``path``, ``lengths`` holds the code length of every token id, from
    counts over all documents, and ``blocks`` the coded ids. A row of ``blocks``
    is a block that can be decoded by itself: its documents and their numbers
    of ids, the bits, and the bit offset of every 256th id. ``part`` and
    ``block`` give the order. A null text is an empty one; repeated rows are
    written as often as they occur. Texts are encoded once: the plain ids wait
    in the shared folder until the code is known.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    own = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = "part int, block int, doc_ids array<long>, n_ids array<long>"
    plain = shared_path(spark, "plain-token-ids")
    (own.repartitionByRange(width, "id").sortWithinPartitions("id")
     .mapInArrow(partial(_encoded, definition=definition), f"{place}, ids binary")
     .write.option("compression", "zstd").parquet(plain))
    blocks = spark.read.parquet(plain)
    counts = (blocks.select("ids").mapInArrow(_counted, "id long, n long")
              .groupBy("id").agg(F.sum("n").alias("n")).toPandas())  # one row per entry of the vocabulary at most
    totals = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, dtype=np.int64)
    totals[counts["id"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    lengths = code_lengths(totals)
    spark.createDataFrame([(lengths.tobytes(),)], "lengths binary").coalesce(1).write.parquet(f"{path}/lengths")
    (blocks.mapInArrow(partial(_coded, lengths=spark.sparkContext.broadcast(lengths.tobytes())),
                       f"{place}, checkpoints array<long>, bits binary")
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))


def _read(batches: Iterator[pa.RecordBatch], lengths, digests: bool) -> Iterator[pa.RecordBatch]:
    code = _code(lengths.value)
    for batch in batches:
        for row in range(len(batch)):
            part, block, doc_ids, n_ids, checkpoints, bits = (c[row] for c in batch.columns)
            sizes = n_ids.values.to_numpy()
            ends = np.cumsum(sizes)
            ids = code.decode(bits.as_buffer(), checkpoints.values.to_numpy(), int(ends[-1]))
            if digests:
                packed, cuts = memoryview(ids.astype("<u4").tobytes()), (4 * np.append(0, ends)).tolist()
                last = pa.array([zlib.crc32(packed[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())
            else:
                last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int32)))
            same = np.ones(len(sizes), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [doc_ids.values, pa.array(same * part.as_py()), pa.array(same * block.as_py()), pa.array(ends - sizes),
                 pa.array(sizes), last], ["id", "part", "block", "within", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """Read files of :func:`write_token_files`: ``doc_id, start, n_tokens, ids``, one row per document.

    ``start`` counts the ids of all documents before it. With ``digests``, the
    column ``ids_crc32`` takes the place of ``ids``: the unsigned CRC-32 of the
    document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    lengths = spark.read.parquet(f"{path}/lengths").first()[0]
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.select("part", "block", F.aggregate("n_ids", F.lit(0).cast("long"), lambda s, n: s + n).alias("n"))
    # Sums of parts first, so that the only window over everything has one row per file.
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n")).select(
        "part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("base"))
    starts = sizes.join(parts, "part").select("part", "block", (
        F.col("base") + F.sum("n").over(W.partitionBy("part").orderBy("block")) - F.col("n")).alias("first"))
    kind = "long" if digests else "array<int>"
    rows = blocks.select("part", "block", "doc_ids", "n_ids", "checkpoints", "bits").mapInArrow(
        partial(_read, lengths=spark.sparkContext.broadcast(bytes(lengths)), digests=digests),
        f"id long, part int, block int, within long, n_tokens long, ids {kind}")
    return rows.join(starts, ["part", "block"]).select(
        F.col("id").alias("doc_id"), (F.col("first") + F.col("within")).alias("start"), "n_tokens",
        F.col("ids").alias("ids_crc32" if digests else "ids"))
