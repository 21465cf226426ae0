"""Recognising known licence texts by the digest of their canonical form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.llm.license_texts import known_licenses
from molsieve.session import write_and_read

# Spellings that licence texts use for the same thing; the right-hand one stays.
EQUIVALENT_SPELLINGS = [("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"),
                        ("non commercial", "noncommercial"), ("non infringement", "noninfringement"),
                        ("copyright owner", "copyright holder"), ("organisation", "organization"),
                        ("merchantibility", "merchantability"), ("favour", "favor"), ("and or", "or"),
                        ("https", "http"), ("v 2 0", "version 2 0"), ("v2 0", "version 2 0")]
COPYRIGHT_LINE = r"(?im)^[^\p{L}\p{N}\n]*(?:copyright|\(c\)|©)[^\n]*(?:[0-9]{4}|\(c\)|©|all rights reserved)[^\n]*$"


def canonical_text(text: Column) -> Column:
    """``text`` in lower case, without copyright lines and punctuation, with single blanks and one spelling per term."""
    plain = F.when(text.rlike(COPYRIGHT_LINE), F.regexp_replace(text, COPYRIGHT_LINE, "")).otherwise(text)
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(plain), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in EQUIVALENT_SPELLINGS:
        plain = F.replace(plain, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(plain)


def known_digests(spark: SparkSession, known: DataFrame | None = None) -> DataFrame:
    """``digest, license`` for known licence texts; ``known`` has ``license, text`` and defaults to the built-in list."""
    if known is None:
        known = spark.createDataFrame(known_licenses(), "license string, text string")
    return known.select(F.sha2(canonical_text(F.col("text")), 256).alias("digest"), "license").dropDuplicates(["digest"])


def scan_licenses(documents: DataFrame, known: DataFrame | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Find documents that are a known licence text, or that hold one as a line of its own.

    Returns one row per document: the id, ``digest`` (SHA-256 of its canonical
    text), ``license`` (the known text that the whole document equals, or
    null), and ``line_licenses`` (sorted names of the known texts that its
    lines equal). Null and empty texts match nothing. Ids are distinct.
    """
    known = write_and_read(known_digests(documents.sparkSession, known), "known-licenses")
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    whole = texts.select("id", F.sha2(canonical_text(F.col("text")), 256).alias("digest"))
    lines = (texts.select("id", F.explode(F.split("text", "\n")).alias("line"))
             .select("id", F.sha2(canonical_text(F.col("line")), 256).alias("digest"))
             .join(known, "digest").groupBy("id").agg(F.sort_array(F.collect_set("license")).alias("line_licenses")))
    return (whole.join(known, "digest", "left").join(lines, "id", "left")
            .select(F.col("id").alias(id_col), "digest", "license",
                    F.coalesce("line_licenses", F.array().cast("array<string>")).alias("line_licenses")))
