"""Compound files: raw lines to molecule texts.

A compound table has one row per file line, ``(file, line_no, line)``. ``.smi``
lines are tab-separated with the SMILES first; ``.csv`` files are
comma-separated and start with a header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

WHITESPACE_EDGES = r"^\s+|\s+$"


def trim_whitespace(c: Column) -> Column:
    """Strip spaces, tabs, carriage returns and other ASCII white space at both ends."""
    return F.regexp_replace(c, WHITESPACE_EDGES, "")


def is_csv_header(file: Column, line_no: Column) -> Column:
    return file.endswith(".csv") & (line_no == 0)


def molecule_lines(lines: DataFrame) -> DataFrame:
    """One row per molecule line: ``(file, line_no, smiles)``.

    The molecule is the text before the first tab or comma, trimmed. The header
    line of ``.csv`` files and lines with no molecule text are dropped.
    """
    smiles = trim_whitespace(F.regexp_extract("line", r"^[^\t,]*", 0))
    return (lines
            .where(~is_csv_header(F.col("file"), F.col("line_no")))
            .select("file", "line_no", smiles.alias("smiles"))
            .where(F.length("smiles") > 0))


def scan_smiles_lines(lines: DataFrame) -> DataFrame:
    """First tab field of every line of ``.smi`` files, nothing trimmed.

    Empty and blank lines keep their row with an empty or blank ``smiles``.
    """
    return (lines.where(F.col("file").endswith(".smi"))
            .select("file", "line_no", F.substring_index("line", "\t", 1).alias("smiles")))


def scan_smiles_csv(lines: DataFrame) -> DataFrame:
    """First comma field of ``.csv`` lines read as headerless CSV.

    The header is an ordinary row; empty and all-white-space lines give no row;
    surrounding white space is kept. Values are not quoted in these files.
    """
    return (lines.where(F.col("file").endswith(".csv"))
            .where(F.length(trim_whitespace(F.col("line"))) > 0)
            .select("file", "line_no", F.substring_index("line", ",", 1).alias("smiles")))


def scan_delimited(lines: DataFrame, num: int = 100, num_fields: int = 2,
                   suffix: str = ".smi") -> DataFrame:
    """The first ``num`` lines of each tab-separated file, right-trimmed, first ``num_fields`` fields."""
    rtrimmed = F.regexp_replace("line", r"\s+$", "")
    return (lines.where(F.col("file").endswith(suffix) & (F.col("line_no") < num))
            .select("file", "line_no",
                    F.slice(F.split(rtrimmed, "\t", -1), 1, num_fields).alias("fields")))


def read_compound_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text compound files into ``(file, line_no, line)``.

    Each file is read whole and split into numbered lines, so this suits
    shard-sized files; line numbers are exact because a file is never split.
    """
    raw = (spark.read.text(path, wholetext=True)
           .select(F.col("_metadata.file_name").alias("file"), "value"))
    exploded = raw.select("file", F.posexplode(F.split("value", "\n", -1)).alias("line_no", "line"))
    # A trailing newline ends the last line; it does not open an empty one.
    last = F.max("line_no").over(Window.partitionBy("file"))
    return (exploded.withColumn("_last", last)
            .where(~((F.col("line_no") == F.col("_last")) & (F.col("line") == "")))
            .select("file", F.col("line_no").cast("long"), "line"))
