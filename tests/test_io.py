import os

from pyspark.sql import functions as F

from molsieve.plans import slices as S
from molsieve.sinks import writers
from molsieve.sources import compounds as src


def test_folder_reader_numbers_lines_and_keeps_text(spark, tmp_path):
    folder = tmp_path / "compounds"
    folder.mkdir()
    # Made-up compound files for the test, with a backslash, '#', CR and an empty line.
    (folder / "a.smi").write_bytes(b"CCO\tid1\nF/C=C\\Cl\t\nC#N\r\n\nc1ccccc1\n")
    (folder / "b.csv").write_bytes(b"smiles,id\nCCN,x\n")
    rows = {(r["file"], r["line_no"]): r["line"]
            for r in src.read_compound_files(spark, str(folder)).collect()}
    assert rows[("a.smi", 0)] == "CCO\tid1"
    assert rows[("a.smi", 1)] == "F/C=C\\Cl\t"
    assert rows[("a.smi", 2)] == "C#N\r"
    assert rows[("a.smi", 3)] == ""
    assert rows[("a.smi", 4)] == "c1ccccc1"
    assert ("a.smi", 5) not in rows
    assert rows[("b.csv", 0)] == "smiles,id" and rows[("b.csv", 1)] == "CCN,x"
    lines = src.read_compound_files(spark, str(folder))
    mols = {r["smiles"] for r in src.molecule_lines(lines).collect()}
    assert mols == {"CCO", "F/C=C\\Cl", "C#N", "c1ccccc1", "CCN"}


def test_slice_lines_read_back_to_the_same_fields(spark, sf001, tmp_path):
    out = str(tmp_path / "tsv")
    S.sink_slices_tsv(spark, sf001, output_path=out)
    back = spark.read.text(out, lineSep="\n").select(F.split("value", "\t", -1).alias("f"))
    got = sorted(tuple(r["f"]) for r in back.collect())
    src_rows = spark.read.parquet(f"{sf001}/slices.parquet").collect()
    want = sorted(tuple("" if r[c] is None else r[c] for c in ("scaffolds", "decorations", "original"))
                  for r in src_rows)
    assert got == want
    assert len(os.listdir(out)) > 2


def test_writers_refuse_existing_paths(spark, tmp_path):
    df = spark.createDataFrame([("x",)], "line string")
    writers.write_lines(df, str(tmp_path / "t"))
    try:
        writers.write_lines(df, str(tmp_path / "t"))
        raised = False
    except Exception:
        raised = True
    assert raised
