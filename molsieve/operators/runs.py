"""Analysis of generative-model run memories.

A run memory row is ``(run_path, step, scaffold, smiles, total_score, ...)``
where ``scaffold`` packs the scaffold and its decorations, ``|``-separated.
One run may hold a large share of all rows, so per-run work relies on
partial aggregation (means, sketches) and partial top-k (``WindowGroupLimit``)
rather than gathering a run in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from molsieve.functions import tokens as T


def unpack_scaffold_field(memories: DataFrame, column: str = "scaffold") -> DataFrame:
    """Split the packed field into ``core`` and ``decorations`` and check them.

    ``num_points`` counts ``*`` in the core. ``reject_reason`` is ``no_score``
    for a null score, else ``point_mismatch`` when points and decorations
    differ, else null.
    """
    pieces = F.split(F.col(column), r"\|", -1)
    core = F.get(pieces, 0)
    decs = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    out = memories.withColumns({"core": core, "decorations": decs,
                                "num_points": T.count_char(core, "*")})
    reason = (F.when(F.col("total_score").isNull(), F.lit("no_score"))
              .when(F.col("num_points") != F.size("decorations"), F.lit("point_mismatch")))
    return out.withColumn("reject_reason", reason)


def run_ids(memories: DataFrame) -> DataFrame:
    """``(run_path, run_id)``: 0-based rank of each run path in binary text order.

    The distinct run paths are few; they are ranked in one small task.
    """
    paths = memories.select("run_path").distinct()
    return paths.select("run_path", (F.row_number().over(Window.orderBy("run_path")) - 1)
                        .cast("int").alias("run_id"))


def with_run_ids(memories: DataFrame) -> DataFrame:
    """Add ``run_id``, the rank of the run's path."""
    return memories.join(run_ids(memories), "run_path")


def union_runs(frames: list[DataFrame]) -> DataFrame:
    """Stack per-run memory tables by column name, keeping repeats and extra columns."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def top_n_per_run(memories: DataFrame, n: int = 5, ascending: bool = False) -> DataFrame:
    """The ``n`` best-scored rows of each run with ``rank`` 1..n; ``n <= 0`` keeps all.

    Order: score descending (``ascending=True`` keeps the lowest instead), nulls
    last, then step, smiles and scaffold ascending. The rank filter lets Spark
    cut each run to ``n`` rows before the shuffle.
    """
    score = F.col("total_score").asc_nulls_last() if ascending else F.col("total_score").desc_nulls_last()
    w = Window.partitionBy("run_path").orderBy(score, F.col("step").asc(), F.col("smiles").asc(),
                                               F.col("scaffold").asc())
    ranked = memories.withColumn("rank", F.row_number().over(w))
    if n > 0:
        ranked = ranked.where(F.col("rank") <= n)
    return ranked


def mean_score_per_run(memories: DataFrame) -> DataFrame:
    """Mean non-null ``total_score`` and row count per run."""
    return memories.groupBy("run_path").agg(F.avg("total_score").alias("mean_total_score"),
                                            F.count(F.lit(1)).alias("n_rows"))


def score_quantiles_per_run(memories: DataFrame, quantiles=(0.5, 0.9, 0.99),
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate score quantiles per run from mergeable sketches (rank error 1/accuracy)."""
    q = F.percentile_approx("total_score", list(quantiles), accuracy)
    names = [f"q{int(round(x * 100))}" for x in quantiles]
    return (memories.groupBy("run_path").agg(q.alias("_q"))
            .select("run_path", *[F.get("_q", i).alias(nm) for i, nm in enumerate(names)]))


def distinct_molecules_per_run(memories: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct ``smiles`` texts per run as ``approx_distinct``.

    By default the count is exact yet scalable: a first aggregate on
    ``(run_path, smiles)`` spreads a large run over many tasks, and the second
    counts the small partial result. ``exact=False`` uses a HyperLogLog++
    sketch with relative error ``rsd`` instead.
    """
    if not exact:
        return memories.groupBy("run_path").agg(
            F.approx_count_distinct("smiles", rsd).cast("long").alias("approx_distinct"))
    pairs = memories.where(F.col("smiles").isNotNull()).select("run_path", "smiles").distinct()
    counted = pairs.groupBy("run_path").agg(F.count(F.lit(1)).alias("approx_distinct"))
    runs = memories.select("run_path").distinct()
    return runs.join(counted, "run_path", "left").select(
        "run_path", F.coalesce("approx_distinct", F.lit(0)).cast("long").alias("approx_distinct"))
