"""Hand-worked values of descriptors, and written files read back."""

import os

import pytest
from pyspark.sql import functions as F

from molsieve.operators import molecules as M
from molsieve.plans import augment, shards
from molsieve.operators.smiles_codec import canonical, parse
from molsieve.streaming.run_scores import stream_mean_score_per_run


@pytest.fixture(scope="module")
def parsed(spark):
    texts = ["[2H]C", "FC(F)F", "CC(=O)C", "[B-](F)(F)(F)F", "[13CH4]", "B(F)(F)(F)F"]
    return M.parse_texts(spark.createDataFrame([(t,) for t in texts], "smiles string"), "smiles", 1)


def test_isotopes_acceptors_and_boron(parsed):
    found = {r.smiles: r for r in parsed.select("smiles", M.mol_wt().alias("mass"), M.hbond_acceptors().alias("acceptors"),
                                                M.reject_reason().alias("reason")).collect()}
    assert found["[2H]C"].mass == pytest.approx(12 + 3 * 1.00782503207 + 2.0141017778)
    assert found["[13CH4]"].mass == pytest.approx(13.0033548378 + 4 * 1.00782503207)
    assert (found["FC(F)F"].acceptors, found["CC(=O)C"].acceptors) == (0, 1)
    assert found["[B-](F)(F)(F)F"].reason is None and found["B(F)(F)(F)F"].reason == "valence"


def test_copies_keep_every_slice(spark, sf0001):
    slices = spark.read.parquet(os.path.join(sf0001, "slices.parquet"))
    copies = augment.expand_epochs(spark, sf0001, number_of_files=2)
    assert copies.count() == 2 * slices.count()
    assert copies.where(F.col("decorations").isNull()).count() == 2 * slices.where(F.col("decorations").isNull()).count()


def test_permutation_list_and_line_order(spark, sf0001, tmp_path):
    shards.file_shuffling(spark, sf0001, str(tmp_path / "out"), n_permutations=1)
    lines = [r.value for r in spark.read.text(str(tmp_path / "out" / "permutation_list")).collect()]
    assert lines and all(line.endswith("\t") and '"' not in line for line in lines)
    source = shards.file_shuffling(spark, sf0001, n_permutations=1)
    one = source.select("directory", "shard").orderBy("directory", "shard").first()
    want = [r.value for r in source.where((F.col("directory") == one.directory) & (F.col("shard") == one.shard))
            .orderBy("line_no").collect()]
    written = spark.read.text(str(tmp_path / "out" / "permutations")).where(
        (F.col("directory") == one.directory) & (F.col("shard").cast("string") == one.shard))
    assert [r.value for r in written.collect()] == want


def test_an_unmarked_bond_between_aromatic_rings_is_single():
    keys = {canonical(*parse(s)[1:]) for s in ("c1ccccc1c1ccccc1", "c1ccccc1-c1ccccc1")}
    assert len(keys) == 1


def test_a_stream_reads_a_folder_of_part_files(spark, sf0001, tmp_path):
    memories = spark.read.parquet(f"{sf0001}/run_memories.parquet")
    memories.repartition(3).write.parquet(f"{tmp_path}/run_memories.parquet")
    work = str(tmp_path / "work")
    for _ in range(2):  # the second run resumes from the first one's progress and counts no row twice
        rows = stream_mean_score_per_run(spark, str(tmp_path), work).collect()
        assert sum(r.n_rows for r in rows) == memories.count()
