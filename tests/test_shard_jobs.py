import os
from collections import Counter

import pytest

from molsieve.plans import shards as Sh


def _root(folder):
    return os.path.join(os.environ["TEST_DATA_DIR"], folder)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_permutations_are_bijections_fixed_by_seed(spark, folder):
    root = _root(folder)
    names = {}
    for r in spark.read.parquet(f"{root}/shard_lines.parquet").select("directory", "shard").distinct().collect():
        names.setdefault(r[0], set()).add(r[1])
    rows = Sh.shard_permutations(spark, root).collect()
    maps = {}
    for r in rows:
        maps.setdefault((r["directory"], r["permutation"]), {})[r["source"]] = r["dest"]
    assert {k[1] for k in maps} == {0, 1, 2}
    for (d, p), m in maps.items():
        assert set(m) == names[d] and set(m.values()) == names[d]
    again = {(r["directory"], r["permutation"], r["source"], r["dest"])
             for r in Sh.shard_permutations(spark, root).repartition(7).collect()}
    assert again == {(r["directory"], r["permutation"], r["source"], r["dest"]) for r in rows}
    other = {(r["directory"], r["permutation"], r["source"], r["dest"])
             for r in Sh.shard_permutations(spark, root, seed=1).collect()}
    assert other != again


def test_manifest_lists_destinations_in_source_order(spark, sf001):
    mapping = {(r["directory"], r["permutation"], r["source"]): r["dest"]
               for r in Sh.shard_permutations(spark, sf001).collect()}
    for r in Sh.permutation_manifest(spark, sf001).collect():
        sources = sorted(s for (d, p, s) in mapping if d == r["directory"] and p == r["permutation"])
        assert r["line"] == "".join(mapping[(r["directory"], r["permutation"], s)] + "\t" for s in sources)


def test_file_shuffling_moves_whole_shards(spark, sf001, tmp_path):
    lines = spark.read.parquet(f"{sf001}/shard_lines.parquet").collect()
    out = Sh.file_shuffling(spark, sf001, output_path=str(tmp_path / "out"))
    rows = out.collect()
    assert len(rows) == 3 * len(lines)
    mapping = {(r["directory"], r["permutation"], r["source"]): r["dest"]
               for r in Sh.shard_permutations(spark, sf001).collect()}
    want = Counter((l["directory"], p, mapping[(l["directory"], p, l["shard"])], l["line_no"], l["value"])
                   for l in lines for p in range(3))
    got = Counter((r["directory"], r["permutation"], r["shard"], r["line_no"], r["value"]) for r in rows)
    assert got == want
    assert (tmp_path / "out" / "permutations").is_dir()
    assert (tmp_path / "out" / "permutation_list").is_dir()
    with pytest.raises(Exception):
        Sh.file_shuffling(spark, sf001, output_path=str(tmp_path / "out"))
