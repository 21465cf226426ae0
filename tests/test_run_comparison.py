"""Novelty, discovery, splits and swap effects on small tables made up for the tests, with hand-worked results."""

import os
import random
from itertools import combinations

import pytest

from molsieve.operators import swaps
from molsieve.plans import  slices

MEMORY = "run_path string, step long, scaffold string, smiles string, total_score double"


@pytest.fixture
def root(spark, tmp_path):
    nan = float("nan")
    memories = [("a", 1, "x", "CCO", 0.5), ("a", 1, "x", " OCC", nan), ("a", 4, "x", "C(C)O", 0.9), ("a", 2, "x", "c1ccccc1", None),
                ("a", 3, "x", "C1CC", 1.0), ("a", 3, "x", "C(C)(C)(C)(C)C", 1.0), ("a", 5, "x", "C%01CC1", 0.7), ("b", 9, "x", "C1(", 0.1)]
    parents = [("s[*]", "*C", "OCC\r"), ("t[*]", "*C", "c2ccccc2"), ("t[*]", "*C", None), ("u[*]", "*C", "C(O)C"), ("t[*]", None, "CN")]
    spark.createDataFrame(memories, MEMORY).write.parquet(str(tmp_path / "run_memories.parquet"))
    spark.createDataFrame(parents, "scaffolds string, decorations string, original string").write.parquet(str(tmp_path / "slices.parquet"))
    return str(tmp_path)


def test_splits_share_neither_scaffolds_nor_molecules(spark, root, tmp_path):
    import hashlib

    held = next(f"c{i}[*]" for i in range(200) if hashlib.md5(f"c{i}[*]".encode()).hexdigest()[0] == "0")
    more = spark.createDataFrame([(held, "*C", "CCO"), (held, "*C", None)], "scaffolds string, decorations string, original string")
    folder = tmp_path / "more"
    spark.read.parquet(f"{root}/slices.parquet").union(more).write.parquet(str(folder / "slices.parquet"))
    found = sorted((r.scaffolds, r.part) for r in slices.sliced_split(spark, str(folder), str(folder / "out")).collect())
    parts = {"s[*]": "dropped", "u[*]": "dropped", "t[*]": "training", held: "validation"}
    assert found == sorted((s, parts[s]) for s in ["s[*]", "u[*]", "t[*]", "t[*]", "t[*]", held, held])
    assert spark.read.text(str(folder / "out" / "validation")).count() == 2
    assert {r.value for r in spark.read.text(str(folder / "out" / "training")).collect()} == {
        "t[*]\t*C\tc2ccccc2", "t[*]\t*C\t", "t[*]\t\tCN"}


@pytest.fixture
def scaffold_runs(spark, tmp_path):
    rows = [("a.x", 5, "C([*])C([*])=O|*N|O", "NCC(O)=O", 0.5), ("a.x", 3, "O=C([*])C([*])|O|N", "C(N)C(=O)O", 0.7),
            ("b", 8, "C([*])C([*])=O|N|O", "OC(=O)CN", 0.9), ("b", 9, "C([*])C([*])=O|F|O", "FCC(O)=O", 0.1)]
    spark.createDataFrame(rows, MEMORY).write.parquet(str(tmp_path / "run_memories.parquet"))
    return str(tmp_path)


def plain_slices(atoms, bonds, cuts, most):
    """Count slices by listing every set of cuts and looking at the pieces that it leaves."""
    total = 0
    for k in range(1, most + 1):
        for chosen in combinations(sorted(cuts), k):
            piece = list(range(atoms))
            for _ in range(atoms):
                for number, (a, b) in enumerate(bonds):
                    if number not in chosen:
                        piece[a] = piece[b] = min(piece[a], piece[b])
            total += sum(all(p in (piece[bonds[c][0]], piece[bonds[c][1]]) for c in chosen) for p in set(piece))
    return total


def test_swaps_in_a_setting_of_thousands_are_found_block_by_block(spark):
    rng = random.Random(8)
    scores = [(setting, f"d{i}", rng.random()) for setting, size in ((b"hot", 1500), (b"warm", 60), (b"cold", 2)) for i in range(size)]
    known = {}
    for setting, decoration, score in scores:
        known.setdefault(setting, {})[decoration] = score
    pairs = {}
    for of in known.values():
        for a, b in combinations(sorted(of), 2):
            if int(a[1:]) < 60 and int(b[1:]) < 60:
                pairs.setdefault((a, b), []).append((of[a], of[b]))
    found = swaps.swap_effects(spark.createDataFrame(scores, "setting binary, decoration string, score double"), block=100).collect()
    assert {(r.decoration_a, r.decoration_b): (r.n_settings, pytest.approx(r.score_a), pytest.approx(r.score_b)) for r in found} == {
        pair: (len(s), sum(x for x, _ in s) / len(s), sum(y for _, y in s) / len(s)) for pair, s in pairs.items() if len(s) > 1}
