"""Jobs that need molecule graphs: validity, descriptors, canonical keys, standardisation,
reassembly and the whole profiling job on raw compounds."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.operators import chemistry as Ch
from molsieve.operators import filters, profile
from molsieve.operators import molecules as M
from molsieve.session import read_table
from molsieve.sinks import writers
from molsieve.sources import compounds as src


def _molecules(spark: SparkSession, root: str) -> DataFrame:
    return src.molecule_lines(read_table(spark, root, "compound_lines"))


def _parents(spark: SparkSession, root: str) -> DataFrame:
    slices = read_table(spark, root, "slices")
    return slices.where(F.col("original").isNotNull()).select("original").distinct()


def explode_molecule_graph(spark: SparkSession, root: str) -> DataFrame:
    """Atom and bond rows of every distinct readable molecule, in one long table.

    ``kind`` is ``atom`` or ``bond``; atoms carry element, aromaticity, charge,
    hydrogens, isotope, ring flag and point number; bonds carry their two atom
    indices, order (5 = aromatic) and ring flag.
    """
    parsed = M.parse_texts(_molecules(spark, root), "smiles").where(F.col("error").isNull())
    atoms = parsed.select("smiles", F.posexplode("atoms").alias("idx", "a")).select(
        "smiles", F.lit("atom").alias("kind"), "idx", F.col("a.el").alias("element"),
        F.col("a.arom").alias("aromatic"), F.col("a.charge").alias("charge"), F.col("a.h").alias("hydrogens"),
        F.col("a.iso").alias("isotope"), F.col("a.label").alias("point"),
        F.lit(None).cast("int").alias("src"), F.lit(None).cast("int").alias("dst"),
        F.lit(None).cast("int").alias("bond_order"), F.col("a.ring").alias("in_ring"))
    bonds = parsed.select("smiles", F.posexplode("bonds").alias("idx", "b")).select(
        "smiles", F.lit("bond").alias("kind"), "idx", F.lit(None).cast("string").alias("element"),
        F.lit(None).cast("boolean").alias("aromatic"), F.lit(None).cast("int").alias("charge"),
        F.lit(None).cast("int").alias("hydrogens"), F.lit(None).cast("int").alias("isotope"),
        F.lit(None).cast("int").alias("point"), F.col("b.a").alias("src"), F.col("b.b").alias("dst"),
        F.col("b.order").alias("bond_order"), F.col("b.ring").alias("in_ring"))
    return atoms.unionByName(bonds)


def filter_valid(spark: SparkSession, root: str, rejects_path: str | None = None) -> DataFrame:
    """Readable molecule lines; empty, null and unreadable ones go to a reject table with a reason.

    Every non-header line counts, so empty first fields are rejected as
    ``empty``. With ``rejects_path`` the reject table is written as Parquet.
    """
    lines = read_table(spark, root, "compound_lines")
    first = src.trim_whitespace(F.regexp_extract("line", r"^[^\t,]*", 0))
    mols = (lines.where(~src.is_csv_header(F.col("file"), F.col("line_no")))
            .select("file", "line_no", first.alias("smiles")))
    valid, rejects = Ch.split_valid(mols, "smiles")
    if rejects_path:
        writers.write_parquet(rejects, rejects_path)
    return valid


def _descriptor(spark: SparkSession, root: str, name: str) -> DataFrame:
    return Ch.with_graph_descriptors(_parents(spark, root), "original", [name])


def mol_wts(spark: SparkSession, root: str) -> DataFrame:
    """Monoisotopic mass of every distinct parent molecule, hydrogens included."""
    return _descriptor(spark, root, "mol_wts")


def num_aromatic_rings(spark: SparkSession, root: str) -> DataFrame:
    """Rings made only of aromatic bonds, per distinct parent molecule."""
    return _descriptor(spark, root, "num_aromatic_rings")


def hbond_donors(spark: SparkSession, root: str) -> DataFrame:
    """N, O and S atoms bearing hydrogen, per distinct parent molecule."""
    return _descriptor(spark, root, "hbond_donors")


def hbond_acceptors(spark: SparkSession, root: str) -> DataFrame:
    """Hydrogen-bond acceptor atoms, per distinct parent molecule."""
    return _descriptor(spark, root, "hbond_acceptors")


def rotatable_bonds(spark: SparkSession, root: str) -> DataFrame:
    """Rotatable bonds, per distinct parent molecule."""
    return _descriptor(spark, root, "rotatable_bonds")


def filter_long_chains(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines without an unbranched acyclic chain of five or more carbons."""
    return Ch.filter_long_chains(_molecules(spark, root), "smiles", 5)


def canonicalise_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct molecule text with its canonical key (stereo marks dropped)."""
    texts = _molecules(spark, root).select("smiles").distinct()
    return Ch.canonical_keys(texts, "smiles")


def neutralise_charges(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct molecule text with protonated amines and anions neutralised."""
    texts = _molecules(spark, root).select("smiles").distinct()
    return Ch.neutralise_charges(texts, "smiles")


def standardise(spark: SparkSession, root: str, config: dict | None = None) -> DataFrame:
    """Every molecule line with its standardised text (null when a step rejects it)."""
    return Ch.standardise(_molecules(spark, root), "smiles", config)


def reassemble_slices(spark: SparkSession, root: str) -> DataFrame:
    """Every slice row with the molecule rebuilt from its scaffold and decorations."""
    return Ch.reassemble(read_table(spark, root, "slices").select("scaffolds", "decorations", "original"))


def check_reassembly(spark: SparkSession, root: str) -> DataFrame:
    """Every slice row flagged with whether it rebuilds its parent molecule."""
    return Ch.check_reassembly(read_table(spark, root, "slices").select("scaffolds", "decorations", "original"))


def reagent_validation(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Whole reassembly job: rebuilt molecule and identity flag per slice; written as CSV when asked."""
    checked = check_reassembly(spark, root).select("scaffolds", "decorations", "original", "reconstructed",
                                                   "identity")
    if output_path:
        writers.write_report_csv(checked, output_path)
    return checked


def randomise_molecules(spark: SparkSession, root: str, copies: int = 2, seed: int = 0) -> DataFrame:
    """Distinct readable molecules with ``copies`` reproducible random spellings each."""
    texts = _molecules(spark, root).select("smiles").distinct()
    return Ch.randomise_molecules(texts, "smiles", copies, seed)


# Profiling bounds of the tutorial's filter, inclusive.
DEFAULT_BOUNDS = {"num_rings": (1, 10), "num_atoms": (6, None), "carbon_fraction": (0.5, None),
                  "token_atom_ratio": (None, 2.0)}
GRAPH_PROPERTIES = ("mol_wts", "num_aromatic_rings", "hbond_donors", "hbond_acceptors", "rotatable_bonds")


def stats_extraction_compounds(spark: SparkSession, root: str, output_path: str | None = None,
                               properties=("num_atoms", "num_rings", "mol_wts", "hbond_donors",
                                           "hbond_acceptors", "carbon_fraction"),
                               bounds=None, standardisation_config: dict | None = None) -> DataFrame:
    """Whole profiling job on raw compounds.

    Reads the first comma field of every line (files read as headerless CSV) up to a tab, behind which an id may stand,
    standardises, deduplicates, computes the requested properties, keeps
    molecules inside ``bounds`` and returns the histograms
    ``(property, value, counts)``. With ``output_path`` it also writes the
    standardised and the filtered molecules, one CSV per histogram, the token
    distribution and the token-count and token-per-atom histograms.
    """
    bounds = DEFAULT_BOUNDS if bounds is None else bounds
    lines = read_table(spark, root, "compound_lines")
    raw = lines.where(F.length(src.trim_whitespace(F.col("line"))) > 0).select(
        F.substring_index(F.substring_index("line", ",", 1), "\t", 1).alias("raw"))
    std = Ch.standardise(raw, "raw", standardisation_config)
    mols = std.where(F.col("standardised").isNotNull()).select(F.col("standardised").alias("smiles")).distinct()
    token_props = [p for p in set(properties) | set(bounds) if p in profile.TOKEN_PROPERTIES]
    graph_props = [p for p in set(properties) | set(bounds) if p in GRAPH_PROPERTIES]
    unknown = (set(properties) | set(bounds)) - set(profile.TOKEN_PROPERTIES) - set(GRAPH_PROPERTIES)
    if unknown:
        raise ValueError(f"unknown properties: {sorted(unknown)}")
    props = profile.with_token_descriptors(mols, "smiles", token_props)
    if graph_props:
        props = Ch.with_graph_descriptors(props, "smiles", graph_props)
    kept = props.where(filters.bounds_predicate(bounds)) if bounds else props
    numeric = kept.select("smiles", *[F.col(p).cast("double").alias(p) for p in properties])
    hist = profile.property_histogram(numeric, list(properties))
    if output_path:
        kept = kept.persist()
        writers.write_lines(mols.select(F.col("smiles").alias("line")), os.path.join(output_path, "standardised"))
        writers.write_lines(kept.select(F.col("smiles").alias("line")), os.path.join(output_path, "filtered"))
        for p in properties:
            writers.write_report_csv(hist.where(F.col("property") == p).select(F.col("value").alias(p), "counts"),
                                     os.path.join(output_path, "data", f"{p}_original"), order_by=[p])
        writers.write_report_csv(profile.token_counts(kept, "smiles"),
                                 os.path.join(output_path, "data", "token_distribution_original"),
                                 order_by=[F.col("counts").desc(), "token"])
        writers.write_report_csv(profile.token_length_histogram(kept, "smiles"),
                                 os.path.join(output_path, "data", "num_tokens_original"), order_by=["num_tokens"])
        writers.write_report_csv(profile.token_atom_ratio_histogram(kept, "smiles"),
                                 os.path.join(output_path, "data", "token_atom_ratio_original"),
                                 order_by=["token_atom_ratio"])
    return hist

