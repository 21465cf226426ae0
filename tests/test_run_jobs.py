import math
import os

import duckdb
import pytest
from molsieve.plans import runs as R
from molsieve.streaming import run_scores


def _exact_quantile(values, q):
    values = sorted(values)
    k = max(1, math.ceil(q * len(values)))
    return values[k - 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_score_quantiles_within_tolerance(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = {r["run_path"]: r for r in R.score_quantiles_per_run(spark, root).collect()}
    rows = duckdb.sql(f"SELECT run_path, list(total_score) FILTER (WHERE total_score IS NOT NULL) "
                      f"FROM '{root}/run_memories.parquet' GROUP BY run_path").fetchall()
    assert len(got) == len(rows)
    for run, scores in rows:
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = got[run][name]
            if not scores:
                assert v is None
                continue
            lo = _exact_quantile(scores, max(0.0, q - 0.01))
            hi = _exact_quantile(scores, min(1.0, q + 0.01))
            assert lo <= v <= hi


def _restart_rule(records):
    kept = []
    for step, value in records:
        if kept and step < kept[-1][0]:
            kept = [k for k in kept if k[0] < step]
        kept.append((step, value))
    return kept


def test_waiting_files_are_summed_up_in_one_batch(spark, tmp_path):
    rows = [(f"run{k % 2}", k, 0.5) for k in range(12)]
    table = spark.createDataFrame(rows, "run_path string, step long, total_score double")
    table.repartition(6).write.parquet(str(tmp_path / "run_memories.parquet"))
    out = run_scores.stream_mean_score_per_run(spark, str(tmp_path), str(tmp_path / "work"))
    assert sorted((r.run_path, r.n_rows) for r in out.collect()) == [("run0", 6), ("run1", 6)]
    assert [n for n in os.listdir(tmp_path / "work" / "checkpoint" / "commits") if n.isdigit()] == ["0"]
