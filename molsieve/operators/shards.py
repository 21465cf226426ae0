"""Shard sets: reproducible renaming of whole shard files.

"Shuffling" a dataset folder means giving its shard files new names by a
permutation; lines never move between shards. Permutations are drawn from a
seeded hash of (seed, directory, permutation, shard), so they depend on
nothing else, not on partitioning or retries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def shard_names(lines: DataFrame) -> DataFrame:
    """Distinct ``(directory, shard)`` of a shard-line table."""
    return lines.select("directory", "shard").distinct()


def shard_permutations(names: DataFrame, n_permutations: int = 1, seed: int = 0) -> DataFrame:
    """``(directory, permutation, source, dest)``: one bijection of shard names per permutation.

    Sources ranked by a seeded hash are matched to names ranked by text, so
    each permutation maps the name set onto itself.
    """
    perms = names.withColumn("permutation", F.explode(F.sequence(F.lit(0), F.lit(n_permutations - 1))))
    key = F.md5(F.concat_ws("\u0001", F.lit(str(seed)), "directory",
                            F.col("permutation").cast("string"), "shard"))
    by_dir = Window.partitionBy("directory", "permutation")
    ranked_src = perms.select("directory", "permutation", F.col("shard").alias("source"),
                              F.row_number().over(by_dir.orderBy(key, "shard")).alias("_r"))
    ranked_dst = perms.select("directory", "permutation", F.col("shard").alias("dest"),
                              F.row_number().over(by_dir.orderBy("shard")).alias("_r"))
    return (ranked_src.join(ranked_dst, ["directory", "permutation", "_r"])
            .select("directory", F.col("permutation").cast("int"), "source", "dest"))


def permutation_manifest(mapping: DataFrame) -> DataFrame:
    """One line per permutation: destination names in ascending source order, each followed by a tab."""
    listed = mapping.groupBy("directory", "permutation").agg(
        F.sort_array(F.collect_list(F.struct("source", "dest"))).alias("_m"))
    line = F.array_join(F.transform("_m", lambda x: F.concat(x["dest"], F.lit("\t"))), "")
    return listed.select("directory", "permutation", line.alias("line"))


def apply_shard_permutations(lines: DataFrame, mapping: DataFrame) -> DataFrame:
    """One copy of every line per permutation, under its shard's destination name.

    The mapping has one row per directory, permutation and shard.
    """
    m = mapping.select("directory", "permutation", F.col("source").alias("shard"), "dest")
    joined = lines.join(m, ["directory", "shard"])
    return joined.select("directory", "permutation", F.col("shard").alias("source"),
                         F.col("dest").alias("shard"), "line_no", "value")
