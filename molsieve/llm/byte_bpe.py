"""Byte-level BPE by vectorised pre-tokenisation, cached merging of distinct slices, and decoding."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.llm.pretokens import slices_of
from molsieve.llm.word_hashes import release_memory, row_blocks, text_bytes
from molsieve.session import ship_package

BLOCK_BYTES = 2 << 20
# Memory for remembered slices: twice this many bytes at most, and nothing once a task ends.
CACHE_BYTES = 48 << 20
# What Python needs for one remembered slice beside its own bytes and those of its ids.
ENTRY_BYTES = 170
# Merging pairs takes many times the room of the texts, so rank files get half of both.
MERGED_BLOCK_BYTES, MERGED_CACHE_BYTES = BLOCK_BYTES // 2, CACHE_BYTES // 2
_NO_PAIR = np.iinfo(np.int64).max
_FREE = np.iinfo(np.uint64).max


def _as_bytes(values: pa.LargeBinaryArray) -> list[bytes]:
    offsets = np.frombuffer(values.buffers()[1], dtype=np.int64)[:len(values) + 1].tolist()
    joined = (values.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
    return [joined[a:b] for a, b in zip(offsets, offsets[1:])]


class SliceEncoder:
    """Encodes blocks of texts by encoding each distinct slice once and remembering it for a while.

    ``encode_new`` takes slices that are not remembered and returns the ids of
    each as packed unsigned 32-bit integers. Slices live in two generations of
    at most ``cache_bytes`` (``CACHE_BYTES`` by default) each: when the recent one is full it replaces the
    older one, and a slice found there becomes recent again. So frequent slices
    stay, and memory does not depend on the input. ``cut`` says where slices
    start; nothing may be merged across these places.
    """

    def __init__(self, encode_new: Callable[[list[bytes]], list[bytes]], cut: Callable = slices_of,
                 cache_bytes: int | None = None):
        self._encode_new, self._cut, self._cache_bytes = encode_new, cut, cache_bytes or CACHE_BYTES
        self.forget()

    def forget(self) -> None:
        """Drop all remembered slices; workers are reused, so every task ends with this."""
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}
        self._recent_bytes = 0

    def remembered_bytes(self) -> int:
        """Memory that remembered slices take, as estimated from their lengths."""
        return sum(len(s) + len(ids) + ENTRY_BYTES for part in (self._recent, self._older) for s, ids in part.items())

    def _remember(self, slices: list[bytes], ids: list[bytes]) -> None:
        size = sum(map(len, slices)) + sum(map(len, ids)) + ENTRY_BYTES * len(slices)
        if self._recent_bytes + size > self._cache_bytes:
            self._older, self._recent, self._recent_bytes = self._recent, {}, 0
        if size <= self._cache_bytes:
            self._recent.update(zip(slices, ids))
            self._recent_bytes += size

    def distinct(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For UTF-8 texts: the number of slices before each text, each slice's number among the distinct ones, the
        joined ids of the distinct slices and the number of ids before each of them."""
        slices, before = self._cut(data, offsets)
        coded = slices.dictionary_encode()
        keys = _as_bytes(coded.dictionary)
        found = list(map(self._recent.get, keys))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if missing:
            sought = [keys[i] for i in missing]
            ids = list(map(self._older.get, sought))
            new = [k for k, one in enumerate(ids) if one is None]
            for k, one in zip(new, self._encode_new([sought[k] for k in new]) if new else ()):
                ids[k] = one
            self._remember(sought, ids)
            for i, one in zip(missing, ids):
                found[i] = one
        sizes = np.fromiter(map(len, found), np.int64, len(found)) // 4
        return (before, coded.indices.to_numpy(), np.frombuffer(b"".join(found), dtype=np.uint32),
                np.concatenate([[0], np.cumsum(sizes)]))

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of UTF-8 texts, and the number of ids before each text."""
        before, number, ids, starts = self.distinct(data, offsets)
        sizes = np.diff(starts)[number]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(starts[:-1][number] - ends[:-1], sizes)
        at += np.arange(len(at))
        return ids[at], ends[before]


class PairMerger:
    """Merges the adjacent pair of lowest rank until none is left, for many slices at once.

    A pair of ids maps to the id of its joined bytes through a hash table, so
    every round looks up all pairs of all slices together and merges the best
    pair of each slice (its leftmost one).
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        keys = np.array(list(pairs), dtype=np.uint64)
        merged = np.array(list(pairs.values()), dtype=np.int64)
        # Open addressing with linear probing; the longest probe bounds every lookup.
        self._bits = max(4, int(len(keys) * 4).bit_length())
        size = 1 << self._bits
        self._keys = np.full(size, _FREE, dtype=np.uint64)
        self._merged = np.zeros(size, dtype=np.int64)
        waiting, self._probes = np.arange(len(keys)), 0
        while len(waiting):
            slot = self._slot(keys[waiting], self._probes)
            free = self._keys[slot] == _FREE
            self._keys[slot[free]] = keys[waiting[free]]
            placed = self._keys[slot] == keys[waiting]
            self._merged[slot[placed]] = merged[waiting[placed]]
            waiting, self._probes = waiting[~placed], self._probes + 1

    def _slot(self, keys: np.ndarray, probe: int) -> np.ndarray:
        mixed = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self._bits)
        return (mixed.astype(np.int64) + probe) & ((1 << self._bits) - 1)

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each joined pair, or ``_NO_PAIR``."""
        keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
        slot = self._slot(keys, 0)
        there = self._keys[slot]
        out = np.where(there == keys, self._merged[slot], _NO_PAIR)
        open_ = np.flatnonzero((there != keys) & (there != _FREE))
        for probe in range(1, self._probes):
            if not len(open_):
                break
            slot = self._slot(keys[open_], probe)
            there = self._keys[slot]
            hit = there == keys[open_]
            out[open_[hit]] = self._merged[slot[hit]]
            open_ = open_[~hit & (there != _FREE)]
        return out

    def __call__(self, slices: list[bytes]) -> list[bytes]:
        sizes = np.fromiter(map(len, slices), np.int64, len(slices))
        ids = self._byte_ids[np.frombuffer(b"".join(slices), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(slices), dtype=np.int32), sizes)
        pair = np.full(len(ids), _NO_PAIR)
        changed = np.arange(len(ids) - 1)
        done_owner, done_ids = [], []
        while len(ids):
            changed = changed[owner[changed + 1] == owner[changed]]
            pair[changed] = self._ranks_of(ids[changed], ids[changed + 1])
            first = np.ones(len(ids), dtype=bool)
            np.not_equal(owner[1:], owner[:-1], out=first[1:])
            firsts = np.flatnonzero(first)
            best = np.repeat(np.minimum.reduceat(pair, firsts), np.diff(np.append(firsts, len(ids))))
            ended = best == _NO_PAIR
            done_owner.append(owner[ended])
            done_ids.append(ids[ended])
            at = np.flatnonzero((pair == best) & ~ended)
            # Equal pairs of a slice merge in one round, from the left and without overlap ("aaa" merges once).
            touching = np.flatnonzero(at[1:] == at[:-1] + 1) + 1
            if len(touching):
                run = np.arange(len(at))
                run[touching] = 0
                at = at[(np.arange(len(at)) - np.maximum.accumulate(run)) % 2 == 0]
            ids[at] = pair[at]
            pair[at] = _NO_PAIR
            keep = ~ended
            keep[at + 1] = False
            place = np.cumsum(keep) - 1
            ids, owner, pair = ids[keep], owner[keep], pair[keep]
            changed = place[at]
            left = changed[changed > 0] - 1
            pair[left[owner[left] != owner[left + 1]]] = _NO_PAIR
            changed = np.concatenate([left, changed[changed < len(ids) - 1]])
        owner, ids = np.concatenate(done_owner), np.concatenate(done_ids)
        order = np.argsort(owner, kind="stable")
        packed = ids[order].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(slices)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]


def read_ranks(lines: str) -> dict[bytes, int]:
    """Token bytes and ranks from the lines of a rank file (base64 text, blank, rank)."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines.splitlines() if line)}


class Vocabulary:
    """The encoder and the decoder of one rank file."""

    def __init__(self, lines: str):
        ranks = read_ranks(lines)
        self.encoder = SliceEncoder(PairMerger(ranks), cache_bytes=MERGED_CACHE_BYTES)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self._tokens = pa.array(tokens, pa.large_binary())

    def decode(self, ids: np.ndarray) -> tuple[memoryview, np.ndarray]:
        """The joined bytes of all ids, and the byte offset of each id and of the end."""
        taken = self._tokens.take(pa.array(ids))
        offsets = np.frombuffer(taken.buffers()[1], dtype=np.int64)[:len(ids) + 1]
        return memoryview(taken.buffers()[2] or b""), offsets


@lru_cache(maxsize=2)
def _vocabulary(lines: str) -> Vocabulary:
    return Vocabulary(lines)


def _rank_lines(spark: SparkSession, path: str) -> str:
    with open(path, encoding="ascii") as file:
        return file.read()


def encode_texts(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text by a rank file and decode the ids again.

    Returns one row per document: the id, ``ids`` (array of integers), ``ends``
    (for each id, the byte offset in the text where it ends), and ``decoded``
    (the bytes that the ids stand for). A null text is an empty one and has no
    ids. ``rank_file`` is read where the job is built and sent with it.
    """
    return _encoded(documents, rank_file, id_col, text_col, _whole_rows, "ids array<int>, ends array<long>, decoded binary")


def token_digests(documents: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Like :func:`encode_texts`, but with ``n_tokens`` and digests in place of the ids and the decoded bytes.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded bytes; both are lower-case hexadecimal text.
    """
    return _encoded(documents, rank_file, id_col, text_col, _digest_rows,
                    "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _whole_rows(ids: np.ndarray, bounds: np.ndarray, decoded: memoryview, offsets: np.ndarray) -> list[pa.Array]:
    firsts = offsets[bounds]
    ends = offsets[1:] - np.repeat(firsts[:-1], np.diff(bounds))
    return [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32))),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ends)),
            pa.array([decoded[a:b].tobytes() for a, b in zip(firsts[:-1], firsts[1:])], pa.binary())]


def _digest_rows(ids: np.ndarray, bounds: np.ndarray, decoded: memoryview, offsets: np.ndarray) -> list[pa.Array]:
    packed = memoryview(ids.astype("<u4").tobytes())
    cuts, firsts = (4 * bounds).tolist(), offsets[bounds].tolist()
    return [pa.array(np.diff(bounds)),
            pa.array([hashlib.sha256(packed[a:b]).hexdigest() for a, b in zip(cuts, cuts[1:])]),
            pa.array([hashlib.sha256(decoded[a:b]).hexdigest() for a, b in zip(firsts, firsts[1:])])]


def encoded_batches(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, rows: Callable,
                    names: list[str]) -> Iterator[pa.RecordBatch]:
    """Encode batches of ids and texts in blocks; no batch stays in memory while the next one arrives."""
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, j in row_blocks(offsets, MERGED_BLOCK_BYTES):
            ids, bounds = vocabulary.encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            columns = rows(ids, bounds, *vocabulary.decode(ids))
            # Taken, as a slice would keep all of the batch.
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(range(i, j))), *columns], names)
            del ids, columns
        del batch, data


def _encoded(documents: DataFrame, rank_file: str, id_col: str, text_col: str, rows: Callable, schema: str) -> DataFrame:
    spark = documents.sparkSession
    ship_package(spark)
    sent = spark.sparkContext.broadcast(_rank_lines(spark, rank_file))
    names = ["id", *(c.strip().split(" ")[0] for c in schema.split(","))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(sent.value)
        yield from encoded_batches(batches, vocabulary, rows, names)
        vocabulary.encoder.forget()
        release_memory()

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, f"id long, {schema}").withColumnRenamed("id", id_col)
