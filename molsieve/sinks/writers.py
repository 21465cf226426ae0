"""Distributed writers. None of them collects rows to the driver.

Every writer fails when its output path already exists unless ``mode`` says
otherwise, so a job never silently mixes new output with old.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.operators.slices import COLUMNS, tsv_line


def write_lines(df: DataFrame, path: str, column: str = "line", mode: str = "errorifexists",
                partition_by: list[str] | None = None, single_file: bool = False) -> None:
    """Write one text line per row, in many part files by default."""
    out = df.select(*(partition_by or []), column)
    if single_file:
        out = out.repartition(1)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def write_slices_tsv(slices: DataFrame, path: str, mode: str = "errorifexists",
                     columns=COLUMNS) -> None:
    """Headerless tab-separated slice lines; nulls become empty fields, nothing is escaped."""
    write_lines(slices.select(tsv_line(columns).alias("line")), path, mode=mode)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_report_csv(df: DataFrame, path: str, order_by=None, sep: str = ",",
                     mode: str = "errorifexists") -> None:
    """A report table as CSV with a header, optionally globally ordered.

    Reports are aggregates, so they are small; ordering uses a range
    partitioning and still writes in parallel.
    """
    out = df.orderBy(*order_by) if order_by else df
    (out.write.mode(mode).option("header", "true").option("sep", sep)
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("emptyValue", "").option("nullValue", "").csv(path))

