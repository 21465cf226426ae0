"""Jobs over generative-model run memories (``run_memories``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.operators import runs as R
from molsieve.session import read_table
from molsieve.sinks import writers

MEMORY_COLUMNS = ["run_path", "step", "scaffold", "smiles", "total_score"]


def _memories(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_memories")


def mean_score_per_run(spark: SparkSession, root: str, output_path: str | None = None,
                       n_highest: int = -1) -> DataFrame:
    """Mean total score and row count of each run; ``n_highest > 0`` first keeps each run's best rows.

    With ``output_path`` the means are written as a CSV report with a header.
    """
    memories = _memories(spark, root)
    if n_highest > 0:
        memories = R.top_n_per_run(memories, n_highest)
    means = R.mean_score_per_run(memories)
    if output_path:
        writers.write_report_csv(means, output_path, order_by=["run_path"])
    return means


MEAN_SCORE_PER_RUN_SQL = """SELECT run_path, avg(total_score) AS mean_total_score, count(*) AS n_rows
FROM run_memories GROUP BY run_path"""


def top_n_per_run(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` best-scored rows of each run, ranked."""
    ranked = R.top_n_per_run(_memories(spark, root), n)
    return ranked.select("run_path", F.col("rank").cast("int"), "step", "scaffold", "smiles", "total_score")


TOP_N_PER_RUN_SQL = """SELECT * FROM (SELECT run_path, CAST(row_number() OVER (PARTITION BY run_path
  ORDER BY total_score DESC NULLS LAST, step, smiles, scaffold) AS INTEGER) AS rank,
  step, scaffold, smiles, total_score FROM run_memories) WHERE rank <= 5"""


def union_run_memories(spark: SparkSession, root: str) -> DataFrame:
    """All runs' rows in one table with a run number, repeats kept."""
    memories = R.with_run_ids(_memories(spark, root))
    return memories.select("run_id", *MEMORY_COLUMNS)


UNION_RUN_MEMORIES_SQL = """SELECT CAST(r.run_id AS INTEGER) AS run_id, m.run_path, step, scaffold, smiles, total_score
FROM run_memories m JOIN (SELECT run_path, row_number() OVER (ORDER BY run_path) - 1 AS run_id
  FROM (SELECT DISTINCT run_path FROM run_memories)) r USING (run_path)"""


def score_quantiles_per_run(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each run's total score."""
    return R.score_quantiles_per_run(_memories(spark, root))


def approx_distinct_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Distinct molecule texts per run."""
    return R.distinct_molecules_per_run(_memories(spark, root))


APPROX_DISTINCT_MOLECULES_SQL = """SELECT run_path, count(DISTINCT smiles) AS approx_distinct
FROM run_memories GROUP BY run_path"""


def scan_run_memories(spark: SparkSession, root: str, runs: list[str] | None = None,
                      ignore_missing: bool = False) -> DataFrame:
    """Memory rows with the packed scaffold field unpacked and unusable rows tagged.

    ``runs`` restricts the scan to those run paths; a requested run without
    rows raises unless ``ignore_missing`` is set.
    """
    memories = _memories(spark, root)
    if runs is not None:
        memories = memories.where(F.col("run_path").isin(*runs))
        if not ignore_missing:
            present = {r[0] for r in memories.select("run_path").distinct().collect()}
            missing = sorted(set(runs) - present)
            if missing:
                raise FileNotFoundError(f"no memory rows for runs: {missing}")
    out = R.unpack_scaffold_field(memories)
    return out.select("run_path", "step", "core", "decorations", "num_points", "smiles", "total_score",
                      "reject_reason")


SCAN_RUN_MEMORIES_SQL = """SELECT run_path, step, p[1] AS core, p[2:] AS decorations,
  CAST(length(p[1]) - length(replace(p[1], '*', '')) AS INTEGER) AS num_points, smiles, total_score,
  CASE WHEN total_score IS NULL THEN 'no_score'
       WHEN length(p[1]) - length(replace(p[1], '*', '')) <> len(p) - 1 THEN 'point_mismatch' END AS reject_reason
FROM (SELECT *, string_split(scaffold, '|') AS p FROM run_memories)"""
