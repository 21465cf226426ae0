"""Profiling operators: token-level descriptors, histograms and token counts.

Descriptor work is regular-expression heavy, so operators that count rows
first collapse repeated texts with a partial aggregate and compute the
descriptors once per distinct text, carrying the repeat count as a weight.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.functions import tokens as T

# Properties computable from tokens alone, by the names the profiling job uses.
TOKEN_PROPERTIES = ("num_tokens", "num_atoms", "num_rings", "carbon_fraction", "token_atom_ratio")


def with_token_descriptors(df: DataFrame, column: str = "smiles",
                           properties=TOKEN_PROPERTIES, ratio_digits: int | None = None) -> DataFrame:
    """Add token-level descriptor columns of ``column``.

    ``num_tokens``, ``num_atoms`` (heavy atoms), ``num_rings``,
    ``carbon_fraction`` (carbon over heavy atoms; the older name
    ``hetero_atom_ratio`` is accepted as an alias) and ``token_atom_ratio``.
    """
    unknown = set(properties) - set(TOKEN_PROPERTIES) - {"hetero_atom_ratio"}
    if unknown:
        raise ValueError(f"unknown token properties: {sorted(unknown)}")
    tok = "__tokens"
    out = df.withColumn(tok, T.tokenise(column))
    t = F.col(tok)
    exprs = {
        "num_tokens": T.num_tokens(t),
        "num_atoms": T.num_heavy_atoms(t),
        "num_rings": T.num_rings(t),
        "carbon_fraction": T.carbon_fraction(t),
        "hetero_atom_ratio": T.carbon_fraction(t),
        "token_atom_ratio": T.token_atom_ratio(t, ratio_digits),
    }
    out = out.withColumns({p: exprs[p] for p in properties})
    return out.drop(tok)


def distinct_texts(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-null texts of one column, renamed ``smiles``."""
    return df.select(F.col(column).alias("smiles")).where(F.col("smiles").isNotNull()).distinct()


def property_histogram(items: DataFrame, properties=("num_atoms", "num_rings"),
                       weight: str | None = None) -> DataFrame:
    """Count items per exact value of each property: ``(property, value, counts)``.

    ``items`` must hold the property columns. One unpivot and one aggregate
    serve all properties. With ``weight`` each item counts that many times.
    """
    stacked = items.unpivot(ids=[weight] if weight else [], values=list(properties),
                            variableColumnName="property", valueColumnName="value")
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return stacked.groupBy("property", "value").agg(n.cast("long").alias("counts"))


def token_counts(df: DataFrame, column: str = "smiles", weight: str | None = None) -> DataFrame:
    """Occurrences of every token: ``(token, counts)``, counted after a map-side combine."""
    exploded = df.select(F.explode(T.tokenise(column)).alias("token"),
                         *([F.col(weight)] if weight else []))
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return exploded.groupBy("token").agg(n.cast("long").alias("counts"))


def weighted_texts(df: DataFrame, column: str) -> DataFrame:
    """Collapse repeated texts: ``(smiles, n)``; later steps weight by ``n``."""
    return df.groupBy(F.col(column).alias("smiles")).agg(F.count(F.lit(1)).alias("n"))


def token_length_histogram(df: DataFrame, column: str = "smiles") -> DataFrame:
    """Rows per token count: ``(num_tokens, counts)``."""
    w = weighted_texts(df, column).withColumn("num_tokens", T.num_tokens(T.tokenise("smiles")))
    return w.groupBy("num_tokens").agg(F.sum("n").cast("long").alias("counts"))


def token_atom_ratio_histogram(df: DataFrame, column: str = "smiles", digits: int = 6) -> DataFrame:
    """Rows per tokens-per-heavy-atom ratio rounded to ``digits``; null ratios form one row."""
    w = weighted_texts(df, column).withColumn("token_atom_ratio",
                                              T.token_atom_ratio(T.tokenise("smiles"), digits))
    return w.groupBy("token_atom_ratio").agg(F.sum("n").cast("long").alias("counts"))


def attachment_histogram(slices: DataFrame, column: str = "scaffolds") -> DataFrame:
    """Rows per number of ``*`` characters in the scaffold, before any filter."""
    return (slices.select(T.count_char(column, "*").alias("num_decorations"))
            .groupBy("num_decorations").agg(F.count(F.lit(1)).alias("count")))


def tokenise_rows(df: DataFrame, column: str = "smiles") -> DataFrame:
    """One row per token occurrence with its 0-based position."""
    return df.select(column, F.posexplode(T.tokenise(column)).alias("position", "token"))
