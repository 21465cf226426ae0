"""Packing documents into training sequences of one length, by harmonic classes and without communication."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.llm.byte_bpe import BLOCK_BYTES, SliceEncoder
from molsieve.llm.word_hashes import release_memory, row_blocks, text_bytes
from molsieve.session import ship_package

CAPACITY = 2048
END_ID = 1
PIECES = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Sequences that one task can number before its numbers would meet those of the next.
SEQUENCES_PER_TASK = 1 << 40

_SPACE, _WORD, _MARK, _OPEN = range(4)


def _kinds() -> np.ndarray:
    """White space, ASCII letters and digits, and ASCII marks; apostrophes and other bytes never end a slice."""
    kinds = np.full(256, _OPEN, dtype=np.uint8)
    kinds[0x21:0x7F] = _MARK
    for first, last in ("09", "AZ", "az"):
        kinds[ord(first):ord(last) + 1] = _WORD
    kinds[ord("'")] = _OPEN
    kinds[[0x20, *range(0x09, 0x0E)]] = _SPACE
    return kinds


_KINDS = _kinds()
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[0x41:0x5B] += 0x20
_FOLDED[0x09:0x0E] = 0x20


def word_slices(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Texts in slices that a word vocabulary never merges across, and the number of slices before each text.

    A slice starts behind white space, and where ASCII letters or digits meet
    ASCII marks. White space is read as blanks and A-Z as a-z, as such a
    vocabulary does itself, so that more slices are equal.
    """
    kinds = _KINDS[data]
    before, after = kinds[:-1], kinds[1:]
    starts = np.zeros(len(data) + 1, dtype=bool)
    starts[1:-1] = ((before == _SPACE) & (after != _SPACE)) | (before + after == _WORD + _MARK) & (before != after) & (before > 0) & (after > 0)
    starts[offsets] = True
    cuts = np.flatnonzero(starts[:-1])
    bounds = np.append(cuts, len(data)).astype(np.int64)
    slices = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(bounds), pa.py_buffer(_FOLDED[data])])
    return slices, np.searchsorted(cuts, offsets)


@lru_cache(maxsize=2)
def _encoder(definition: str) -> SliceEncoder:
    import os

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True

    def encode_new(slices: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch([[s.decode("utf-8") for s in slices]], is_pretokenized=True, add_special_tokens=False)[0]
        packed = np.array(found.ids, dtype="<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(slices)))).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    return SliceEncoder(encode_new, word_slices)


class HarmonicBins:
    """Open bins of one task, one per class.

    Class k takes pieces of exactly ``capacity / k`` ids, and its bins close
    with k pieces. With k a power of two, every document is a sum of such
    pieces, at most one of each class above the first. So a closed bin is
    always full, and only the pieces of open bins are held.
    """

    def __init__(self, capacity: int, first_sequence: int):
        if capacity < 1 or capacity & (capacity - 1):
            raise ValueError(f"a sequence length must be a power of two, not {capacity}")
        self._capacity, self._next = capacity, first_sequence
        self._open: dict[int, pa.Table] = {}

    def add(self, doc_ids: pa.Array, ids: np.ndarray, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Cut documents, whose ids lie between ``bounds``, into pieces; return those of the bins that they fill."""
        sizes, length = np.diff(bounds), self._capacity
        while length:
            if length == self._capacity:
                document = np.repeat(np.arange(len(sizes)), sizes // length)
                start = (np.arange(len(document)) - np.searchsorted(document, document)) * length
            else:
                document = np.flatnonzero(sizes & length)
                start = sizes[document] // (2 * length) * (2 * length)
            if len(document):
                own = ids[(bounds[document] + start)[:, None] + np.arange(length)].astype("<u4")
                packed = pa.BinaryArray.from_buffers(pa.binary(), len(own), [
                    None, pa.py_buffer(np.arange(len(own) + 1, dtype=np.int32) * (4 * length)), pa.py_buffer(own)])
                pieces = pa.table([doc_ids.take(pa.array(document)), pa.array(start), pa.array(sizes[document]), packed],
                                  ["id", "start", "doc_tokens", "ids"])
                yield from self._fill(length, pieces)
            length //= 2

    def _fill(self, length: int, pieces: pa.Table) -> Iterator[pa.RecordBatch]:
        if length in self._open:
            pieces = pa.concat_tables([self._open.pop(length), pieces])
        count = self._capacity // length
        full = len(pieces) // count * count
        yield from self._numbered(length, pieces.slice(0, full), count)
        if full < len(pieces):
            # A copy, so that the block of documents behind these pieces can be freed.
            self._open[length] = pieces.slice(full).take(pa.array(np.arange(len(pieces) - full)))

    def _numbered(self, length: int, pieces: pa.Table, count: int) -> Iterator[pa.RecordBatch]:
        place = np.arange(len(pieces))
        columns = {"id": pieces["id"], "start": pieces["start"], "length": pa.array(np.full(len(pieces), length)),
                   "doc_tokens": pieces["doc_tokens"], "sequence_id": pa.array(self._next + place // count),
                   "offset": pa.array(place % count * length), "ids": pieces["ids"]}
        self._next += len(pieces) // count
        yield from pa.table(columns).combine_chunks().to_batches()

    def close(self) -> Iterator[pa.RecordBatch]:
        """Part the pieces of every open bin into shorter sequences whose lengths are powers of two."""
        for length, pieces in self._open.items():
            at, count = 0, self._capacity // length
            while count := count // 2:
                if len(pieces) & count:
                    yield from self._numbered(length, pieces.slice(at, count), count)
                    at += count
        self._open = {}


def _packed(batches: Iterator[pa.RecordBatch], definition, capacity: int, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(definition.value)
    bins = HarmonicBins(capacity, TaskContext.get().partitionId() * SEQUENCES_PER_TASK)
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, j in row_blocks(offsets, BLOCK_BYTES):
            ids, bounds = encoder.encode(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            ids = np.insert(ids, bounds[1:], end_id)
            yield from bins.add(batch.column(0).slice(i, j - i), ids, bounds + np.arange(len(bounds)))
    yield from bins.close()
    encoder.forget()
    release_memory()


def pack_documents(documents: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack all ids into sequences of ``capacity`` ids.

    Returns one row per piece of a document: the id, ``start`` (its document's
    ids before it), ``length``, ``doc_tokens`` (all ids of the document, with
    the end), ``sequence_id``, ``offset`` (its place in that sequence, without
    gaps from 0), and ``ids`` (little-endian unsigned 32-bit integers).

    A document is cut into pieces of ``capacity`` / k ids, for k = 1, 2, 4 and
    so on, and each class of pieces fills bins of its own with k pieces. Every
    task packs what it reads. Its last bins, at most one a class, become
    shorter sequences whose lengths are powers of two, so no sequence has any
    padding unless a reader wants all of one length. A null or empty text has
    the end id alone; repeated rows are packed as often as they occur; a
    missing id stays missing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    own = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return own.mapInArrow(partial(_packed, definition=definition, capacity=capacity, end_id=end_id),
                          f"id long, {PIECES}").withColumnRenamed("id", id_col)


def whole_sequences(pieces: DataFrame) -> DataFrame:
    """The sequences themselves: ``sequence_id, n_tokens, ids``, joined from the pieces of :func:`pack_documents`."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), ids.alias("ids"))
