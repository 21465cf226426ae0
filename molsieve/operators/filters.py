"""Row filters over molecule texts, all as native predicates or joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molsieve.functions import tokens as T
from molsieve.operators.profile import with_token_descriptors

# Elements the default standardisation keeps (hydrogen is implicit or explicit).
DEFAULT_ELEMENTS = ("H", "C", "N", "O", "F", "S", "Cl", "Br")


def filter_heavy_atoms(df: DataFrame, column: str = "smiles", low: int = 2, high: int = 70) -> DataFrame:
    """Keep molecules whose heavy-atom count (all dot-joined parts) is in ``[low, high]``."""
    return (df.withColumn("num_atoms", T.num_heavy_atoms(T.tokenise(column)))
            .where(F.col("num_atoms").between(low, high)))


def filter_elements(df: DataFrame, column: str = "smiles", allowed=DEFAULT_ELEMENTS) -> DataFrame:
    """Keep molecules whose every atom token has an allowed element."""
    return df.where(T.all_elements_in(T.tokenise(column), list(allowed)))


def largest_component(smiles: Column) -> Column:
    """The dot-separated component with most heavy atoms; ties go to the smallest text."""
    parts = F.split(smiles, r"\.", -1)
    keyed = F.transform(parts, lambda p: F.struct(
        (-T.num_heavy_atoms(T.tokenise(p))).alias("k"), p.alias("text")))
    return F.array_min(keyed)["text"]


def strip_salts(df: DataFrame, column: str = "smiles", out: str = "stripped") -> DataFrame:
    """Add ``out``: the largest component, dropping counter-ions and solvents."""
    return df.withColumn(out, largest_component(F.col(column)))


def filter_blocked_patterns(df: DataFrame, patterns: DataFrame, column: str = "smiles",
                            pattern_column: str = "pattern") -> DataFrame:
    """Drop rows whose text contains any pattern as a literal, case-sensitive substring.

    Null patterns and null texts match nothing.
    """
    wanted = patterns.select(F.col(pattern_column).alias("_blocked")).where("_blocked is not null").distinct()
    return df.join(wanted, F.contains(F.col(column), F.col("_blocked")), "left_anti")


def filter_rare_tokens(df: DataFrame, keys: list[str], column: str = "smiles",
                       min_count: int = 10) -> DataFrame:
    """Drop rows holding a token with fewer than ``min_count`` occurrences in the whole input.

    Token counts are a partial aggregate; rare tokens are joined back to the
    token occurrences (the rare set is small, so adaptive execution broadcasts
    it) and offending rows are removed with an anti join on ``keys``.
    """
    occ = df.select(*keys, F.explode(T.tokenise(column)).alias("token"))
    counts = occ.groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rare = counts.where(F.col("n") < min_count).select("token")
    bad = occ.join(rare, "token", "left_semi").select(*keys).distinct()
    return df.join(bad, keys, "left_anti")


def check_token_coverage(df: DataFrame, column: str = "smiles") -> DataFrame:
    """Rows whose tokens do not join back to the text; ``joined`` holds the concatenation."""
    return (df.withColumn("joined", T.joined_tokens(T.tokenise(column)))
            .where(F.col("joined") != F.col(column)))


def bounds_predicate(bounds: Mapping[str, tuple[float | None, float | None]]) -> Column:
    """AND of inclusive ``low <= col <= high`` bounds; a null value fails."""
    pred = F.lit(True)
    for name, (low, high) in bounds.items():
        c = F.col(name)
        if low is not None:
            pred = pred & (c >= F.lit(low))
        if high is not None:
            pred = pred & (c <= F.lit(high))
        pred = pred & c.isNotNull()
    return pred


def filter_property_bounds(df: DataFrame, column: str = "smiles",
                           rings=(1, 10), min_atoms: int = 6, min_carbon_fraction: float = 0.5,
                           max_token_atom_ratio: float = 2.0) -> DataFrame:
    """Keep molecules inside the profiling bounds, compared exactly.

    The fractional bounds are checked in integer arithmetic (carbons against a
    multiple of the atom count) so a ratio that equals a bound is never lost
    to floating-point rounding.
    """
    tok = T.tokenise(column)
    staged = df.withColumn("__tok", tok).withColumns({
        "num_rings": T.num_rings(F.col("__tok")),
        "num_atoms": T.num_heavy_atoms(F.col("__tok")),
        "__carbons": T.num_carbons(F.col("__tok")),
        "__tokens": T.num_tokens(F.col("__tok")),
    })
    a = F.col("num_atoms").cast("double")
    keep = (F.col("num_rings").between(rings[0], rings[1])
            & (F.col("num_atoms") >= min_atoms)
            & (F.col("num_atoms") > 0)
            & (F.col("__carbons").cast("double") >= F.lit(min_carbon_fraction) * a)
            & (F.col("__tokens").cast("double") <= F.lit(max_token_atom_ratio) * a))
    return (staged.where(keep)
            .withColumn("carbon_fraction", T.safe_ratio(F.col("__carbons"), F.col("num_atoms")))
            .withColumn("token_atom_ratio", T.safe_ratio(F.col("__tokens"), F.col("num_atoms")))
            .drop("__tok", "__carbons", "__tokens"))


def with_descriptors_for_bounds(df: DataFrame, column: str, names) -> DataFrame:
    """Compute only the token descriptors that a set of bounds needs."""
    return with_token_descriptors(df, column, properties=list(names))
