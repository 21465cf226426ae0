"""Running per-run score summary over memory rows that arrive as files.

The summary is a streaming aggregate: Spark keeps per-run state in the state
store under the checkpoint location, and the offsets log records which files
were consumed. A stopped query restarted with the same checkpoint location
resumes where it stopped and never counts a file twice. Each micro-batch
replaces the summary table with the complete current state, so a retried
batch rewrites the same result.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from molsieve.session import checkpoint_dir, table_path

SUMMARY_COLUMNS = ["run_path", "n_rows", "n_scored", "mean_total_score", "last_step"]


def run_score_summary(memories: DataFrame) -> DataFrame:
    """Per-run row count, scored-row count, mean score and last step (batch or streaming)."""
    return memories.groupBy("run_path").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("total_score").alias("n_scored"),
        F.avg("total_score").alias("mean_total_score"),
        F.max("step").alias("last_step"))


def start_summary_stream(spark: SparkSession, source: str, summary_path: str, checkpoint_location: str,
                         file_glob: str = "*.parquet", max_files_per_trigger: int = 1_000,
                         available_now: bool = True) -> StreamingQuery:
    """Start the streaming summary of the memory files in folder ``source`` matching ``file_glob``.

    The schema comes from the files already present; ``available_now``
    processes what exists in micro-batches of ``max_files_per_trigger`` files,
    then stops. A batch costs about a second besides its rows and keeps only
    one row per run in memory, so few large batches are best.
    """
    schema = spark.read.option("pathGlobFilter", file_glob).parquet(source).schema
    stream = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("pathGlobFilter", file_glob).parquet(source))
    summary = run_score_summary(stream.select("run_path", "step", "total_score"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.select(*SUMMARY_COLUMNS).write.mode("overwrite").parquet(summary_path)

    writer = (summary.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint_location))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_mean_score_per_run(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Run the summary stream over the ``run_memories`` table to completion and return its final state.

    ``work_dir`` holds the checkpoint and the summary table; by default a new
    folder under the session's shared checkpoint folder.
    """
    base = work_dir or os.path.join(checkpoint_dir(spark), f"run-scores-{uuid.uuid4().hex}")
    summary_path = os.path.join(base, "summary")
    # Written as a pattern, the path may be a single file as well as a folder of part files.
    source = table_path(root, "run_memorie[s]")
    query = start_summary_stream(spark, source, summary_path, os.path.join(base, "checkpoint"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(summary_path)


STREAM_MEAN_SCORE_PER_RUN_SQL = """SELECT run_path, count(*) AS n_rows, count(total_score) AS n_scored,
  avg(total_score) AS mean_total_score, max(step) AS last_step FROM run_memories GROUP BY run_path"""
