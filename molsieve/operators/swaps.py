"""Effects of swapping one decoration for another where all else is equal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molsieve.session import write_and_read

# Decorations of one setting that one task compares with as many others.
BLOCK = 1000


def decoration_scores(memories: DataFrame) -> DataFrame:
    """``setting, decoration, score``: the mean total score of each decoration in each setting.

    ``memories`` has ``core``, ``decorations``, ``total_score`` and a null
    ``reject_reason``. A decoration's setting is the core, its position and the
    other decorations in order; it is kept as a 128-bit digest of these.
    """
    bare = F.transform("decorations", lambda d: F.regexp_replace(d, r"^\*", ""))
    placed = memories.where(F.col("reject_reason").isNull()).select("core", "total_score", bare.alias("bare"))
    placed = placed.select("core", "total_score", "bare", F.posexplode("bare").alias("place", "decoration"))
    others = F.transform("bare", lambda d, i: F.when(i == F.col("place"), F.lit("")).otherwise(d))
    setting = F.unhex(F.md5(F.concat_ws("|", "core", F.col("place").cast("string"), F.array_join(others, "|"))))
    return (placed.select(setting.alias("setting"), "decoration", "total_score")
            .groupBy("setting", "decoration").agg(F.avg("total_score").alias("score")))


def swap_effects(scores: DataFrame, fewest_settings: int = 2, block: int = BLOCK) -> DataFrame:
    """Pairs of decorations that share at least ``fewest_settings`` settings, with the mean score of each there.

    Returns ``decoration_a, decoration_b, n_settings, score_a, score_b`` with a
    before b in binary order. Decorations that occur in too few settings can't
    be in a pair and go first. A setting's decorations are dealt to blocks, and
    pairs of blocks meet in different tasks, so a setting with very many
    decorations is no bottleneck.
    """
    often = scores.groupBy("decoration").agg(F.count("*").alias("n")).where(F.col("n") >= fewest_settings).select("decoration")
    scores = write_and_read(scores.join(often, "decoration", "left_semi"), "decoration-scores")
    sizes = scores.groupBy("setting").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"), F.count("*").alias("n"))
    dealt = scores.join(sizes.where("n > 1").drop("n"), "setting").withColumn("block", F.pmod(F.xxhash64("decoration"), F.col("blocks")).cast("int"))
    one = dealt.select("setting", F.col("decoration").alias("decoration_a"), F.col("score").alias("a"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    other = dealt.select("setting", F.col("decoration").alias("decoration_b"), F.col("score").alias("b"), "block")
    return (one.join(other, ["setting", "block"]).where("decoration_a < decoration_b")
            .groupBy("decoration_a", "decoration_b")
            .agg(F.count("*").alias("n_settings"), F.avg("a").alias("score_a"), F.avg("b").alias("score_b"))
            .where(F.col("n_settings") >= fewest_settings))
