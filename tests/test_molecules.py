import os

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molsieve.operators import chemistry as Ch
from molsieve.operators import smiles_codec
from molsieve.operators.smiles_codec import assemble, canonical, parse, randomised
from molsieve.plans import augment, compounds, molecules


def key(smiles: str) -> str:
    e, a, b = parse(smiles)
    assert e is None, e
    return canonical(a, b)


def test_unreadable_texts_carry_reasons():
    assert parse("CC?X")[0].startswith("parse")
    assert parse("C1CC")[0] == "parse: unclosed ring"
    assert parse("C(")[0] == "parse: unclosed branch"
    assert parse("")[0] == "empty"
    assert parse(None)[0] == "null"


def test_spellings_share_a_key_and_isomers_do_not():
    assert key("CCO") == key("OCC")
    assert key("CCO") != key("COC")
    assert key("C%10CC%10") == key("C1CC1")
    assert key("c1ccccc1C") == key("Cc1ccccc1")
    assert key("C1CCC2CCCCC2C1") != key("C1CCC(C1)C1CCCC1")


def test_two_digit_token_is_two_ring_labels():
    e, atoms, bonds = parse("C10CC1C0")
    assert e is None and len(atoms) == 4 and len(bonds) == 5


def test_random_spellings_parse_back_to_the_same_molecule():
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = duckdb.sql(f"SELECT DISTINCT original FROM '{root}/slices.parquet' "
                      f"WHERE original IS NOT NULL ORDER BY original LIMIT 300").fetchall()
    changed = 0
    for (m,) in rows:
        e, a, b = parse(m)
        if e:
            continue
        for k in range(3):
            r = randomised(a, b, f"{k}:{m}")
            changed += r != m
            assert key(r) == canonical(a, b)
    assert changed > 0


def test_reassembly_rebuilds_the_worked_example():
    e, a, b = assemble("[*]C#CC=CCN(Cc1cccc2c(Br)csc12)[*]", ["*C(C)(C)C", "*C"])
    assert e is None
    assert canonical(a, b) == key("CN(CC=CC#CC(C)(C)C)Cc1cccc2c(Br)csc12")


def test_swapped_decorations_do_not_rebuild():
    e, a, b = assemble("[*]C#CC=CCN(Cc1cccc2c(Br)csc12)[*]", ["*C", "*C(C)(C)C"])
    assert e is None
    assert canonical(a, b) != key("CN(CC=CC#CC(C)(C)C)Cc1cccc2c(Br)csc12")


def test_point_count_mismatch_is_an_error():
    assert assemble("c1ccc([*])cc1[*]", ["*C"])[0] is not None


@pytest.fixture(scope="module")
def descriptor_rows(spark):
    texts = ["CCO", "CC(=O)O", "CC(=O)N", "c1ccncc1", "c1ccccc1", "CCCCCCC", "c1ccc2ccccc2c1",
             "CC(C)(C)(C)C", "[*]c1ccccc1", "CC#CCC"]
    df = spark.createDataFrame([(t,) for t in texts], "smiles string").repartition(2)
    out = Ch.with_graph_descriptors(df, "smiles")
    return {r["smiles"]: r for r in out.collect()}


def test_masses_match_hand_worked_values(descriptor_rows):
    assert descriptor_rows["CCO"]["mol_wts"] == pytest.approx(46.0419, abs=1e-4)
    assert descriptor_rows["c1ccccc1"]["mol_wts"] == pytest.approx(78.0470, abs=1e-4)
    assert descriptor_rows["[*]c1ccccc1"]["mol_wts"] == pytest.approx(77.0391, abs=1e-4)


def test_donors_acceptors_and_rings(descriptor_rows):
    d = descriptor_rows
    assert (d["CCO"]["hbond_donors"], d["CCO"]["hbond_acceptors"]) == (1, 1)
    assert (d["CC(=O)O"]["hbond_donors"], d["CC(=O)O"]["hbond_acceptors"]) == (1, 1)
    assert (d["CC(=O)N"]["hbond_donors"], d["CC(=O)N"]["hbond_acceptors"]) == (1, 1)
    assert (d["c1ccncc1"]["hbond_donors"], d["c1ccncc1"]["hbond_acceptors"]) == (0, 1)
    assert d["c1ccc2ccccc2c1"]["num_rings"] == 2 and d["c1ccc2ccccc2c1"]["num_aromatic_rings"] == 2
    assert d["CCCCCCC"]["rotatable_bonds"] == 4
    assert d["CC#CCC"]["rotatable_bonds"] == 0


def test_validity_rejects_with_reasons(spark):
    df = spark.createDataFrame([("CCO",), ("",), ("CC(C)(C)(C)C",), ("C1CC",)], "smiles string").repartition(2)
    got = {r["smiles"]: r["reject_reason"] for r in Ch.with_validity(df, "smiles").collect()}
    assert got["CCO"] is None
    assert got[""] == "empty"
    assert got["CC(C)(C)(C)C"] == "valence"
    assert got["C1CC"].startswith("parse")


def test_neutralise_keeps_paired_and_quaternary_charges(spark):
    # Made-up charged molecules for the test.
    df = spark.createDataFrame([("C[NH3+]",), ("CC(=O)[O-]",), ("C[N+](=O)[O-]",), ("C[N+](C)(C)C",)],
                               "smiles string").repartition(2)
    got = {r["smiles"]: r["neutralised"] for r in Ch.neutralise_charges(df, "smiles").collect()}
    assert got["C[NH3+]"] == key("CN")
    assert got["CC(=O)[O-]"] == key("CC(=O)O")
    assert got["C[N+](=O)[O-]"] == key("C[N+](=O)[O-]")
    assert got["C[N+](C)(C)C"] == key("C[N+](C)(C)C")


def test_check_reassembly_on_slices(spark, sf001):
    rows = molecules.check_reassembly(spark, sf001).collect()
    slices = spark.read.parquet(f"{sf001}/slices.parquet").count()
    assert len(rows) == slices
    good = [r for r in rows if r["identity"]]
    assert len(good) > 0.8 * len(rows)
    swapped = (spark.read.parquet(f"{sf001}/slices.parquet")
               .where(F.size(F.split("decorations", r"\|")) == 2)
               .withColumn("decorations", F.concat_ws("|", F.reverse(F.split("decorations", r"\|")))))
    flags = [r["identity"] for r in Ch.check_reassembly(swapped).collect()]
    assert sum(flags) < 0.5 * len(flags)


def test_randomised_slices_rebuild_and_do_not_depend_on_partitioning(spark, sf001):
    base = spark.read.parquet(f"{sf001}/slices.parquet").where(F.col("decorations").isNotNull()).limit(400)
    base = spark.createDataFrame(base.collect(), base.schema)
    a = Ch.randomise_slices(base.repartition(1), seed=7, epoch=0)
    b = Ch.randomise_slices(base.repartition(7), seed=7, epoch=0)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    before = {r["original"]: r for r in Ch.check_reassembly(base).collect()}
    after = Ch.check_reassembly(a).collect()
    for r in after:
        if before[r["original"]]["identity"]:
            assert r["identity"], r


def test_standardise_defaults(spark):
    # Made-up salts and charged molecules for the test.
    df = spark.createDataFrame([("[Na+].[O-]C(=O)c1ccccc1",), ("CCCCCCCCC",), ("C[Se]C",), ("CC?X",)],
                               "smiles string").repartition(2)
    got = {r["smiles"]: (r["standardised"], r["standardised_rejected_by"])
           for r in Ch.standardise(df, "smiles").collect()}
    assert got["[Na+].[O-]C(=O)c1ccccc1"] == (key("OC(=O)c1ccccc1"), None)
    assert got["CCCCCCCCC"] == (None, "long_chains")
    assert got["C[Se]C"] == (None, "elements")
    assert got["CC?X"] == (None, "validity")


def test_native_jobs_have_no_python_step(spark, sf001):
    for job in (compounds.token_distribution, compounds.filter_property_bounds, compounds.strip_salts):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_epoch_shards_are_numbered(spark, sf001, tmp_path):
    out = str(tmp_path / "shards")
    lines = augment.sink_epoch_shards(spark, sf001, output_path=out, number_of_files=2)
    assert {r["shard"] for r in lines.select("shard").distinct().collect()} == {"000.smi", "001.smi"}
    assert {"shard=000.smi", "shard=001.smi"} <= set(os.listdir(out))


def test_text_after_white_space_is_a_title():
    assert key("CCO\tCPD-1") == key("CCO")
    assert key("CCO\r") == key("CCO")
    assert parse(" CCO")[0] == "empty"


def test_batches_are_worked_off_in_short_runs():
    seen = []

    def count(texts):
        seen.append(len(texts))
        return texts

    batch = pa.array(["C"] * 10_000)
    assert smiles_codec._arrow_udf(T.StringType())(count).func(batch) == batch
    assert sum(seen) == 10_000 and max(seen) <= smiles_codec.ROWS_AT_ONCE


def test_graphs_leave_the_worker_in_short_batches():
    batch = pa.RecordBatch.from_pydict({"smiles": ["CCO", "C1CC", None, "c1ccccc1"] * 2_500})
    found = list(smiles_codec.parse_graphs(iter([batch])))
    assert max(map(len, found)) <= smiles_codec.ROWS_AT_ONCE
    table = pa.Table.from_batches(found)
    assert table["smiles"].to_pylist() == batch["smiles"].to_pylist()
    assert table["error"].to_pylist()[:4] == [None, "parse: unclosed ring", "null", None]
    assert table["aromatic_rings"].to_pylist()[-4:] == [0, None, None, 1]


def test_frequent_pieces_are_read_once_for_all_their_respellings():
    smiles_codec._piece.cache_clear()
    seeds = pa.array([str(i) for i in range(100)])
    cores = smiles_codec.numbered_random.func(pa.array(["c1cc([*])ccc1[*]"] * 100), seeds).to_pylist()
    pieces = smiles_codec.rooted_random.func(pa.array([["*CCO", "*Cl"]] * 100), seeds).to_pylist()
    assert smiles_codec._piece.cache_info().misses == 3
    assert len(set(cores)) > 1 and all("[*:0]" in c and "[*:1]" in c for c in cores)
    assert all(a == "*CCO" and b == "*Cl" for a, b in pieces)


def test_the_check_of_respelled_slices_does_not_respell_them_again(spark):
    rows = [("c1ccc([*])cc1", "*CCO", "c1ccc(CCO)cc1"), ("c1ccc([*])cc1", "*Cl", "c1ccc(Br)cc1")]
    copies = augment.expand_epochs_of(spark.createDataFrame(rows, "scaffolds string, decorations string, original string"), 2)
    checked = augment.flag_rebuilds(copies)
    assert sorted((r.epoch, r.original, r.rebuilds) for r in checked.collect()) == [
        (0, rows[1][2], False), (0, rows[0][2], True), (1, rows[1][2], False), (1, rows[0][2], True)]
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 2  # the rebuilt molecule and the key of the original


def test_scaffolds_put_together_from_pieces_equal_those_written_anew():
    for text in ("CC(=O)Nc1ccccc1.[Na+].Cl", "C1CC1CC12CC1CC2c1ccc(Cc2ccccc2)cc1", "CC(C)(C)OCCN"):
        _, atoms, bonds = smiles_codec.parse(text)
        acyclic = [k for k, b in enumerate(bonds) if not b["ring"]]
        writer = smiles_codec.ScaffoldWriter(atoms, bonds, set(acyclic))
        cuts = smiles_codec.cut_candidates(atoms, bonds, acyclic)
        pairs = [[c, d] for c in cuts for d in cuts if c["bond"] < d["bond"] and c["part"] == d["part"]
                 and c["inside"] and d["inside"] and (c["hi"] < d["lo"] or d["hi"] < c["lo"])]
        for chosen in [[c] for c in cuts] + pairs:
            assert writer.write(chosen) == writer._write_anew(chosen)


def test_texts_written_from_compact_graphs_equal_those_from_records():
    for text in ("CC(=O)[O-].[NH4+]", "c1ccccc1-c1ccc2c(c1)CC2", "C%12CC%12[13CH3]", "[*:1]C(C#N)=C[*:0]", "C[C@H](N)/C=C/O"):
        e, graph = smiles_codec.read_graph(text)
        _, atoms, bonds = parse(text)
        assert e is None and smiles_codec.canonical_text(graph) == canonical(atoms, bonds)
        assert smiles_codec.random_text_of(graph, "7") == randomised(atoms, bonds, "7")
    assert smiles_codec.read_graph("C1CC") == ("parse: unclosed ring", None)


def test_decorations_that_many_molecules_share_are_written_once():
    smiles_codec._rooted_canonical.cache_clear()
    texts = [f"{core}OCC" for core in ("c1ccccc1", "C1CC1", "C1CCC1", "C1CCCC1")]
    found = smiles_codec.candidates_udf.func(pa.array(texts), pa.array([[len(parse(t)[2]) - 3] for t in texts])).to_pylist()
    assert {c["decoration"] for cuts in found for c in cuts if c["inside"]} == {"*OCC"}
    assert smiles_codec._rooted_canonical.cache_info().misses == 1 + len(texts)


def test_decorations_with_one_spelling_are_written_once():
    for text, only in (("*CCO", True), ("*C(F)(F)F", True), ("*N(CC)CC", True), ("*C(=O)O", False), ("*c1ccccc1", False), ("CC#N", True),
                       ("*C(C)N.Cl", False), ("*" + "C" * 2_000, False)):
        found, piece, root = smiles_codec._rooted_decoration(text)
        keys = [smiles_codec._random_keys(len(piece.texts), str(seed)) for seed in range(30)]
        for key in keys:
            key[root] = -1.0
        spellings = {smiles_codec.spell(*piece, key) for key in keys}
        assert (found is not None) == only and (not only or spellings == {found})
    assert smiles_codec._rooted_decoration("*C(") == ("*C(", None, -1)


def test_standardising_reads_each_molecule_once_per_step(spark):
    done = Ch.standardise(spark.createDataFrame([("CC(=O)[O-].[Na+]",), ("CCCCCCC",), ("C(",), (None,)], "smiles string"), "smiles")
    plan = done._jdf.queryExecution().optimizedPlan().toString()
    assert "ArrowEvalPython" not in plan and "MapInArrow" not in plan
    assert {tuple(r) for r in done.collect()} == {("CC(=O)[O-].[Na+]", "C(C)(=O)O", None), ("CCCCCCC", None, "long_chains"),
                                                  ("C(", None, "validity"), (None, None, None)}
