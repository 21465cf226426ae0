"""Molecule graphs as per-molecule rows, and the descriptors Spark computes from them.

A parsed molecule is one row holding ``atoms`` and ``bonds`` arrays plus a few
whole-molecule facts (see :mod:`molsieve.operators.smiles_codec`). Texts are
parsed once per distinct value; descriptors are single-pass native array
expressions over those rows, so they run map-side with no shuffle, and
callers join results back on the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from molsieve.operators.smiles_codec import GRAPH_TYPE, canonical_smiles, parse_graphs, random_smiles
from molsieve.session import ship_package

# Largest valence allowed for a neutral atom of each element; a charge moves
# it up for N, O, S, P, Se, As and Te and down for other elements.
MAX_VALENCE = {"H": 1, "B": 3, "C": 4, "N": 3, "O": 2, "F": 1, "Si": 4, "P": 5, "S": 6, "Cl": 1,
               "Se": 6, "Br": 1, "I": 5, "Te": 6, "As": 5}

# Monoisotopic mass of the most abundant isotope and its mass number, per element.
MONOISOTOPIC_MASS = {
    "H": (1.00782503207, 1), "Li": (7.01600455, 7), "B": (11.0093054, 11), "C": (12.0, 12),
    "N": (14.0030740048, 14), "O": (15.99491461956, 16), "F": (18.99840322, 19),
    "Na": (22.9897692809, 23), "Mg": (23.985041700, 24), "Al": (26.98153863, 27),
    "Si": (27.9769265325, 28), "P": (30.97376163, 31), "S": (31.97207100, 32),
    "Cl": (34.96885268, 35), "K": (38.96370668, 39), "Ca": (39.96259098, 40),
    "Fe": (55.9349375, 56), "Co": (58.9331950, 59), "Cu": (62.9295975, 63), "Zn": (63.9291422, 64),
    "As": (74.9215965, 75), "Se": (79.9165213, 80), "Br": (78.9183371, 79), "Sn": (119.9021947, 120),
    "Te": (129.9062244, 130), "I": (126.904473, 127), "Pt": (194.9647911, 195), "Hg": (201.970643, 202),
}
HYDROGEN_MASS = 1.00782503207
# Exact masses of isotopes that molecule texts name, by element and mass number.
ISOTOPE_MASS = {"H2": 2.0141017778, "H3": 3.0160492777, "C13": 13.0033548378, "C14": 14.003241989, "N15": 15.0001088982,
                "O17": 16.99913170, "O18": 17.9991610, "F18": 18.0009380, "S34": 33.96786690, "Cl37": 36.96590259,
                "Br81": 80.9162906}
HEAVY_EXCLUDED = ("H", "*")


def _lit_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def spread_for_python(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows evenly before a CPU-heavy Python step.

    Adaptive execution sizes partitions by bytes, which would pack many short
    molecule texts into one task; an explicit round-robin repartition to the
    configured shuffle width keeps every core busy and is never coalesced.
    """
    ship_package(df.sparkSession)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n)


def parse_texts(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """Parse each distinct non-null text once: ``column`` plus the graph columns."""
    texts = spread_for_python(df.select(column).where(F.col(column).isNotNull()).distinct(), partitions)
    return texts.mapInArrow(parse_graphs, T.StructType([texts.schema[column], *GRAPH_TYPE]))


def reject_reason() -> Column:
    """Why a parsed molecule is unusable: its parse error or an over-valent atom; null when valid."""
    def over(a: Column) -> Column:
        base = F.try_element_at(_lit_map(MAX_VALENCE), a["el"])
        shift = F.when(a["el"].isin("N", "O", "S", "P", "Se", "As", "Te"), a["charge"]).when(
            a["el"] == "B", -a["charge"]).otherwise(-F.abs(a["charge"]))
        return F.coalesce(a["valence"] > base + shift, F.lit(False))

    return F.when(F.col("error").isNotNull(), F.col("error")).when(F.exists("atoms", over), F.lit("valence"))


def _count(pred) -> Column:
    return F.size(F.filter("atoms", pred))


def heavy_atom_count() -> Column:
    return _count(lambda a: ~a["el"].isin(*HEAVY_EXCLUDED))


def mol_wt() -> Column:
    """Monoisotopic mass including hydrogens; attachment points weigh zero; null for untabled elements."""
    masses = _lit_map({k: m for k, (m, _) in MONOISOTOPIC_MASS.items()})
    numbers = _lit_map({k: n for k, (_, n) in MONOISOTOPIC_MASS.items()})

    def atom_mass(a: Column) -> Column:
        base = F.try_element_at(masses, a["el"])
        shifted = F.when(a["iso"] > 0, F.coalesce(
            F.try_element_at(_lit_map(ISOTOPE_MASS), F.concat(a["el"], a["iso"].cast("string"))), base + (a["iso"] - F.try_element_at(numbers, a["el"])))).otherwise(base)
        return F.when(a["el"] == "*", F.lit(0.0)).otherwise(shifted) + a["h"] * F.lit(HYDROGEN_MASS)

    return F.aggregate("atoms", F.lit(0.0).cast("double"), lambda acc, a: acc + atom_mass(a))


def hbond_donors() -> Column:
    """N, O or S atoms bearing at least one hydrogen."""
    return _count(lambda a: a["el"].isin("N", "O", "S") & (a["h"] > 0))


def hbond_acceptors() -> Column:
    """Acceptor atoms by the usual pattern-based definition.

    Counted: neutral O or S of valence 2 without hydrogen; neutral O or S
    with one hydrogen whose neighbour has no double bond to O, N, P or S (acid
    OH is not an acceptor); negatively charged O or S; neutral trivalent N whose
    single-bonded neighbours carry no acyclic double bond to O, N, P or S
    (amide and sulfonamide N are not acceptors); aromatic n without hydrogen,
    and aromatic o and s.
    """
    def acceptor(a: Column) -> Column:
        os_ = a["el"].isin("O", "S") & ~a["arom"]
        neutral = a["charge"] == 0
        return (
            (os_ & neutral & (a["valence"] == 2) & (a["h"] == 0))
            | (os_ & neutral & (a["valence"] == 2) & (a["h"] == 1) & ~a["nbr_double_onps"])
            | (os_ & (a["charge"] < 0))
            | ((a["el"] == "N") & ~a["arom"] & neutral & (a["valence"] == 3) & ~a["nbr_single_acyclic_double_onps"])
            | (a["arom"] & neutral & (((a["el"] == "N") & (a["h"] == 0)) | a["el"].isin("O", "S"))))

    return _count(acceptor)


def rotatable_bonds() -> Column:
    """Acyclic single bonds between non-terminal heavy atoms, none of them beside a triple bond."""
    return F.size(F.filter("bonds", lambda b: b["rotatable"]))


def ring_count() -> Column:
    """Independent rings: bonds - atoms + connected components."""
    return F.size("bonds") - F.size("atoms") + F.col("components")


def has_long_chain(length: int = 5) -> Column:
    """An unbranched acyclic chain of ``length`` or more carbons exists."""
    return F.col("longest_chain") >= length


def canonical_text(extra: Column | None = None) -> Column:
    """Canonical SMILES of the parsed graph; ``extra`` optionally adds a text invariant per atom."""
    x = extra if extra is not None else F.lit(None).cast("array<string>")
    return canonical_smiles(F.col("atoms"), F.col("bonds"), x)


def random_text(seed: Column) -> Column:
    """A random spelling of the parsed graph, fixed by the ``seed`` text."""
    return random_smiles(F.col("atoms"), F.col("bonds"), seed)


def descriptor_columns() -> dict[str, Column]:
    """All graph descriptors by the names the profiling jobs use."""
    return {"mol_wts": mol_wt(), "num_atoms": heavy_atom_count(), "num_rings": ring_count(),
            "num_aromatic_rings": F.col("aromatic_rings"), "hbond_donors": hbond_donors(),
            "hbond_acceptors": hbond_acceptors(), "rotatable_bonds": rotatable_bonds()}
