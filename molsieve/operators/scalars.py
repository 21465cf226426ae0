"""Training-log scalars: restart resolution and alignment of series.

A scalar record is ``(experiment, run, tag, step, wall_time, value,
event_file, record_no)``. A restarted run writes a second event file that
logs some steps again; records of one series are read in ``event_file``
order, then ``record_no``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SERIES = ["experiment", "run", "tag"]
TAGS = ("average_score", "valid_fraction", "nll_loss", "unique_fraction", "learning_rate")


def dedupe_restarted_scalars(scalars: DataFrame) -> DataFrame:
    """One record per (experiment, run, tag, step): the one written last.

    "Last" is the greatest ``event_file`` then ``record_no``; a single
    aggregate of a struct picks it, with no sort of the series.
    """
    latest = F.max(F.struct("event_file", "record_no", "wall_time", "value"))
    return (scalars.groupBy(*SERIES, "step")
            .agg(latest.alias("_w"), F.count(F.lit(1)).alias("n_records"))
            .select(*SERIES, "step", F.col("_w.wall_time").alias("wall_time"),
                    F.col("_w.value").alias("value"), "n_records"))


def align_by_step(scalars: DataFrame, tags=TAGS) -> DataFrame:
    """Tags side by side per (experiment, run, step) after restart resolution.

    The pivot values are given, so Spark needs no extra pass to find them and
    the output schema is fixed.
    """
    latest = dedupe_restarted_scalars(scalars)
    return (latest.groupBy("experiment", "run", "step").pivot("tag", list(tags))
            .agg(F.first("value")))


def kept_after_restarts(scalars: DataFrame, tags=None) -> DataFrame:
    """Apply the restart rule to each series and number the kept records.

    A record whose step is lower than the step of the record before it marks a
    restart and discards earlier kept records of its series at or above its
    step. Equivalently, a record survives when no later restart record has a
    step at or below its own; a suffix minimum over the series (a running
    window over the reversed order) finds that in one pass.
    """
    df = scalars if tags is None else scalars.where(F.col("tag").isin(*tags))
    order = [F.col("event_file").asc(), F.col("record_no").asc()]
    fwd = Window.partitionBy(*SERIES).orderBy(*order)
    df = df.withColumn("_prev", F.lag("step").over(fwd))
    df = df.withColumn("_restart", F.when(F.col("step") < F.col("_prev"), F.col("step")))
    rev = (Window.partitionBy(*SERIES)
           .orderBy(F.col("event_file").desc(), F.col("record_no").desc())
           .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_later_restart", F.min("_restart").over(rev))
    kept = df.where(F.col("_later_restart").isNull() | (F.col("_later_restart") > F.col("step")))
    kept = kept.withColumn("position", (F.row_number().over(fwd) - 1).cast("long"))
    return kept.drop("_prev", "_restart", "_later_restart")


def series_positions(scalars: DataFrame, tags=("average_score", "nll_loss")) -> DataFrame:
    """Long table of kept records: ``series = experiment_tag_run`` and 0-based ``position``."""
    kept = kept_after_restarts(scalars, tags)
    series = F.concat_ws("_", "experiment", "tag", "run")
    return kept.select(series.alias("series"), "experiment", "run", "tag", "position", "step", "value")


def wide_by_position(long: DataFrame, series_names: list[str]) -> DataFrame:
    """One column per series, one row per position; short series leave nulls.

    ``series_names`` fixes the columns (it comes from a small distinct query),
    so the pivot needs no discovery pass.
    """
    return (long.groupBy("position").pivot("series", series_names).agg(F.first("value"))
            .orderBy("position"))


def with_series_position(scalars: DataFrame) -> DataFrame:
    """Add ``position``: 0-based order of each record in its series (event file, then record number)."""
    w = Window.partitionBy(*SERIES).orderBy("event_file", "record_no")
    return scalars.withColumn("position", (F.row_number().over(w) - 1).cast("long"))
