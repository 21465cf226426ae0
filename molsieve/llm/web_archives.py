"""Writing pages as WARC files and reading WARC files back in parallel, record by record."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from molsieve.session import ship_package, write_and_read

MAGIC = "WARC/1.0\r\n"
GAP = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
SMALLEST_REVISIT = 100
ARCHIVE_DATE = "2026-01-01T00:00:00Z"
_BLANK_LINE = re.compile(rb"\r\n\r\n")
_LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*([0-9]+)[ \t]*\r\n", re.IGNORECASE)


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   smallest_revisit: int = SMALLEST_REVISIT) -> None:
    """Write one WARC record per page below ``path``, the payload being the page's text in UTF-8 (null: empty).

    Of pages with equal payloads of at least ``smallest_revisit`` bytes, the one
    with the smallest id is stored as a response and the others as revisits that
    refer to it and hold no payload. Ids are integers; repeated rows are written
    as often as they occur.
    """
    own = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).cast("string").alias("url"),
                       F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    digest, size = F.sha2(F.col("html"), 256), F.octet_length("html")
    digests = write_and_read(own.select("id", digest.alias("digest"), size.alias("size")), "payload-digests")
    large = digests.filter(F.col("size") >= smallest_revisit)
    firsts = (large.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last"))
              .filter("first < last").select("digest", "first"))
    revisits = write_and_read(large.join(firsts, "digest").filter("id != first").select("id", "first").distinct(), "revisits")
    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    size.cast("string"), F.lit(GAP))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\x00-\x20]", "")
    head = F.concat(
        F.lit(MAGIC), F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: <urn:page:"), F.coalesce(F.col("id").cast("string"), F.lit("")),
        F.lit(f">\r\nWARC-Date: {ARCHIVE_DATE}\r\nWARC-Target-URI: "), url,
        F.lit("\r\nWARC-Payload-Digest: sha256:"), digest,
        F.when(revisit, F.concat(F.lit("\r\nWARC-Refers-To: <urn:page:"), F.col("first").cast("string"),
                                 F.lit(f">\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(GAP))
    own.join(revisits, "id", "left").select(F.concat(head, block)).write.option("lineSep", GAP).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The stretches between magic strings in reading order, with the file and the split that each comes from."""
    return (spark.read.option("lineSep", MAGIC).text(path)
            .select("value", F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("split")))


def _placed(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    """Add to each piece its offset from the first one of its split; without text, add what its header says instead.

    ``reach`` is the length that the record starting at the piece has by its
    header, up to the next magic string; null if there is no valid header.
    """
    split, at = None, 0
    for batch in batches:
        texts = batch.column(0).cast(pa.binary())
        sizes = pc.binary_length(texts).to_numpy() + len(MAGIC)
        keys = list(zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()))
        offsets = np.empty(len(sizes), dtype=np.int64)
        for i, key in enumerate(keys):
            if key != split:
                split, at = key, 0
            offsets[i] = at
            at += int(sizes[i])
        if with_text:
            last, name = batch.column(0), "value"
        else:
            reach = []
            for text in texts:
                record = memoryview(text.as_buffer())
                blank = _BLANK_LINE.search(record)
                length = _LENGTH.search(record, 0, blank.start() + 2) if blank else None
                reach.append(blank.end() + 4 + int(length[1]) if length else None)
            last, name = pa.array(reach, pa.int64()), "reach"
        yield pa.RecordBatch.from_arrays(
            [batch.column(1), batch.column(2), pa.array(offsets), pa.array(sizes, pa.int64()), last],
            ["file", "split", "offset", "size", name])


def _placed_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _placed(batches, True)


def _placed_heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _placed(batches, False)


def _joined_records(heads: DataFrame) -> DataFrame:
    """Pieces that are not a whole record by themselves: ``file, split, offset, record, part``.

    Each candidate points to the place where its record ends by its header.
    Usually that is the next candidate; runs of such candidates act as one node,
    so only jumps that skip a candidate are followed. Pointer jumping from the
    start of each file doubles the followed distance per round and marks the
    places it reaches. A candidate is a true record when it lies at or behind
    a reached place of its run; the others are text of the record before them.
    """
    before = heads.groupBy("file", "split").agg(F.sum("size").alias("size")).select(
        "file", "split", (F.sum("size").over(W.partitionBy("file").orderBy("split")) - F.col("size")).alias("base"))
    in_file = W.partitionBy("file").orderBy("at")
    placed = (heads.join(before, ["file", "split"]).withColumn("at", F.col("base") + F.col("offset"))
              .withColumn("next", F.col("at") + F.col("reach") + len(MAGIC))
              .filter("at > 0")
              .withColumn("whole", F.coalesce(F.col("reach") + len(MAGIC) == F.col("size"), F.lit(False)))
              .withColumn("run", F.coalesce(F.sum((~F.col("whole")).cast("long")).over(
                  in_file.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))))
    placed = write_and_read(placed, "archive-candidates")
    if placed.filter(~F.col("whole")).isEmpty():
        return placed.select("file", "split", "offset", F.col("at").alias("record"), F.lit(0).alias("part")).limit(0)
    exits = placed.filter(~F.col("whole")).select("file", "run", F.col("next").alias("to"))
    places = placed.select("file", F.col("at").alias("to"), F.col("run").alias("to_run"))
    jumps = write_and_read(exits.join(places, ["file", "to"]).select("file", "run", "to", "to_run"), "archive-jumps")
    reached = placed.groupBy("file").agg(F.min_by("run", "at").alias("run"), F.min("at").alias("at"))
    reached, count = write_and_read(reached, "archive-reached"), -1
    while reached.count() != count:
        count = reached.count()
        more = reached.select("file", "run").join(jumps, ["file", "run"]).select(
            "file", F.col("to_run").alias("run"), F.col("to").alias("at"))
        reached = write_and_read(reached.union(more).distinct(), "archive-reached")
        onward = jumps.select("file", F.col("run").alias("to_run"), F.col("to").alias("far"), F.col("to_run").alias("far_run"))
        jumps = write_and_read(jumps.join(onward, ["file", "to_run"]).select(
            "file", "run", F.col("far").alias("to"), F.col("far_run").alias("to_run")).union(
                jumps.select("file", "run", "to", "to_run")).distinct(), "archive-jumps")
    starts = reached.groupBy("file", "run").agg(F.min("at").alias("start"))
    owned = (placed.join(starts, ["file", "run"], "left")
             .withColumn("true", F.coalesce(F.col("at") >= F.col("start"), F.lit(False)))
             .withColumn("record", F.last(F.when(F.col("true"), F.col("at")), ignorenulls=True).over(in_file)))
    parts = W.partitionBy("file", "record")
    return (owned.withColumn("part", F.row_number().over(parts.orderBy("at"))).withColumn("parts", F.count("*").over(parts))
            .filter("parts > 1").select("file", "split", "offset", "record", "part"))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files below ``path``: ``record_id, record_type, url, refers_to, payload_digest, payload_bytes, payload``.

    Files are read in splits that start and end at magic strings. A magic string
    inside a payload would cut its record in two, so the chain of record lengths
    is verified from the start of each file, and records that were cut are put
    together again. ``payload`` is null for revisits; digest and size are those
    of the full payload for both types. Ids are those of :func:`write_archives`.
    """
    ship_package(spark)
    pieces = _pieces(spark, path)
    place = "file string, split long, offset long, size long"
    heads = write_and_read(pieces.mapInArrow(_placed_heads, f"{place}, reach long"), "archive-heads")
    cut = write_and_read(_joined_records(heads), "cut-records")
    # Each file starts with a magic string, so its first piece is empty and belongs to no record.
    texts = pieces.mapInArrow(_placed_text, f"{place}, value string").filter("split > 0 or offset > 0")
    if cut.isEmpty():
        records = texts.select("value")
    else:
        texts = texts.join(cut, ["file", "split", "offset"], "left")
        again = (texts.filter("record is not null").groupBy("file", "record")
                 .agg(F.sort_array(F.collect_list(F.struct("part", "value"))).alias("parts"))
                 .select(F.array_join(F.col("parts.value"), MAGIC).alias("value")))
        records = texts.filter("record is null").select("value").union(again)
    return _parsed(records)


def _parsed(records: DataFrame) -> DataFrame:
    def field(head: str, name: str) -> Column:
        return F.nullif(F.regexp_extract(head, rf"(?im)^{name}:[ \t]*([^\r\n]*)", 1), F.lit(""))

    def number(value: Column) -> Column:
        return F.nullif(F.regexp_extract(value, r"(-?[0-9]+)>$", 1), F.lit("")).cast("long")

    head = F.substring_index("value", GAP, 1)
    found = records.select(head.alias("head"), F.substring("value", F.length(head) + len(GAP) + 1, F.length("value")).alias("block"))
    http = F.substring_index("block", GAP, 1)
    body = F.substring("block", F.length(http) + len(GAP) + 1, F.length("block"))
    found = found.select("head", http.alias("http"), F.substring(body, F.lit(1), F.length(body) - len(GAP)).alias("body"),
                         field("head", "WARC-Type").alias("record_type"))
    response = F.col("record_type") == "response"
    return found.select(
        number(field("head", "WARC-Record-ID")).alias("record_id"), "record_type",
        field("head", "WARC-Target-URI").alias("url"), number(field("head", "WARC-Refers-To")).alias("refers_to"),
        F.when(response, F.sha2("body", 256)).otherwise(
            F.regexp_extract(field("head", "WARC-Payload-Digest"), "sha256:(.*)", 1)).alias("payload_digest"),
        F.when(response, F.octet_length("body").cast("long")).otherwise(field("http", "Content-Length").cast("long"))
        .alias("payload_bytes"),
        F.when(response, F.col("body")).alias("payload"))
