"""Operators over sliced tables ``(scaffolds, decorations, original)``.

Sliced sets are dominated by a few scaffolds and decorations, so every
grouping here aggregates in two levels: first on the full key including the
parent (which spreads a hot scaffold across tasks and combines repeats
map-side), then on the coarser key over the much smaller partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from molsieve.functions import attachment as A

KEY = ["scaffolds", "decorations"]
COLUMNS = ["scaffolds", "decorations", "original"]


def dedupe_slices(slices: DataFrame) -> DataFrame:
    """One row per (scaffolds, decorations): the smallest non-null parent and the row count."""
    return (slices.where(F.col("decorations").isNotNull())
            .groupBy(*KEY)
            .agg(F.min("original").alias("original"), F.count(F.lit(1)).alias("n_rows")))


def _parent_counts(slices: DataFrame) -> DataFrame:
    """Rows per (scaffolds, decorations, original) with non-null parent."""
    return (slices.where(F.col("original").isNotNull())
            .groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n")))


def find_duplicate_groups(slices: DataFrame) -> DataFrame:
    """Pairs with more than one parent row: ``count`` and ``parents`` sorted, repeats kept.

    Parents are gathered as (parent, repeat count) pairs, so a pair's list
    holds each distinct parent once until the final expansion.
    """
    per_parent = _parent_counts(slices)
    grouped = (per_parent.groupBy(*KEY)
               .agg(F.sum("n").alias("count"),
                    F.sort_array(F.collect_list(F.struct("original", "n"))).alias("_parents"))
               .where(F.col("count") > 1))
    parents = F.flatten(F.transform("_parents", lambda p: F.array_repeat(p["original"], p["n"].cast("int"))))
    return grouped.select(*KEY, F.col("count").cast("long"), parents.alias("parents"))


def count_duplicate_groups(slices: DataFrame) -> DataFrame:
    """Number of pairs with more than one non-null parent row, as one row ``n_groups``."""
    per_pair = (_parent_counts(slices).groupBy(*KEY).agg(F.sum("n").alias("c"))
                .where(F.col("c") > 1))
    return per_pair.agg(F.count(F.lit(1)).alias("n_groups"))


def remove_duplicate_rows(slices: DataFrame) -> DataFrame:
    """Distinct rows over all three columns; null equals null."""
    return slices.select(*COLUMNS).dropDuplicates(COLUMNS)


def explode_decorations(slices: DataFrame) -> DataFrame:
    """One row per decoration piece with its position; empty pieces and repeats kept."""
    return (slices.where(F.col("decorations").isNotNull())
            .select("scaffolds", "original",
                    F.posexplode(A.split_decorations("decorations")).alias("position", "decoration")))


def validate_slice_rows(slices: DataFrame) -> DataFrame:
    """Tag rows with missing fields or unequal point and decoration counts.

    ``reject_reason`` is ``missing_field``, ``point_mismatch`` or null.
    """
    points = A.count_points("scaffolds")
    decs = F.when(F.col("decorations").isNotNull(), F.size(A.split_decorations("decorations")))
    reason = (F.when(F.col("decorations").isNull() | F.col("original").isNull(), F.lit("missing_field"))
              .when(F.col("num_points") != F.col("num_decorations"), F.lit("point_mismatch")))
    return (slices.select(*COLUMNS, points.alias("num_points"), decs.alias("num_decorations"))
            .withColumn("reject_reason", reason))


def scaffold_frequency(slices: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` most frequent scaffolds with row and distinct-parent counts, ranked."""
    per_parent = slices.groupBy("scaffolds", "original").agg(F.count(F.lit(1)).alias("n"))
    per_scaffold = per_parent.groupBy("scaffolds").agg(
        F.sum("n").alias("n_rows"), F.count("original").alias("n_parents"))
    ordered = [F.col("n_rows").desc(), F.col("scaffolds").asc()]
    best = per_scaffold.orderBy(*ordered).limit(top)
    # The window runs over at most `top` rows that the limit already gathered.
    return best.select(F.row_number().over(Window.orderBy(*ordered)).alias("rank"),
                       "scaffolds", F.col("n_rows").cast("long"), F.col("n_parents").cast("long"))


def decoration_usage(slices: DataFrame) -> DataFrame:
    """Per decoration text: occurrences and the number of distinct scaffolds carrying it."""
    pieces = (slices.where(F.col("decorations").isNotNull())
              .select("scaffolds", F.explode(A.split_decorations("decorations")).alias("decoration")))
    per_scaffold = pieces.groupBy("decoration", "scaffolds").agg(F.count(F.lit(1)).alias("n"))
    return per_scaffold.groupBy("decoration").agg(
        F.sum("n").cast("long").alias("occurrences"), F.count("scaffolds").cast("long").alias("n_scaffolds"))


def fragment_property(fragments: DataFrame, name: str = "clogp") -> DataFrame:
    """One value per fragment text: the largest non-null value among its rows."""
    return fragments.groupBy("fragment").agg(F.max(name).alias(name))


def filter_decorations_by_property(slices: DataFrame, fragments: DataFrame, low: float | None,
                                   high: float | None, name: str = "clogp") -> DataFrame:
    """Keep rows whose every decoration has a known ``name`` value inside ``[low, high]``.

    The check runs once per distinct decorations text and the verdict is
    joined back, so repeated rows and hot decorations cost nothing extra.
    """
    texts = slices.where(F.col("decorations").isNotNull()).select("decorations").distinct()
    pieces = texts.select("decorations", F.explode(A.split_decorations("decorations")).alias("fragment"))
    values = pieces.join(fragment_property(fragments, name), "fragment", "left")
    ok = F.col(name).isNotNull()
    if low is not None:
        ok = ok & (F.col(name) >= low)
    if high is not None:
        ok = ok & (F.col(name) <= high)
    passing = (values.groupBy("decorations").agg(F.min(ok.cast("int")).alias("ok"))
               .where(F.col("ok") == 1).select("decorations"))
    return slices.join(passing, "decorations", "left_semi").select(*COLUMNS)


def tsv_line(columns=COLUMNS) -> F.Column:
    """Headerless tab-separated line; null fields become empty text so every line has all tabs."""
    return F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
