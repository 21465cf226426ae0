"""Augmentation jobs: reproducible random respelling of sliced sets, one copy per epoch.

Randomness is a function of (seed, epoch, row text), so a retried task or a
different partitioning gives the same copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from molsieve.operators import chemistry as Ch
from molsieve.operators import slices as S
from molsieve.session import read_table, write_and_read
from molsieve.sinks import writers


def _slices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "slices").select(*S.COLUMNS)


def _respelled(slices: DataFrame, seed: int, epoch: Column | int) -> DataFrame:
    """Respell the slices; those without decorations have nothing to pair with their points and stay as they are."""
    whole = F.col("decorations").isNotNull()
    return Ch.randomise_slices(slices.where(whole), seed, epoch).select(slices.columns).union(slices.where(~whole))


def randomise_slices(spark: SparkSession, root: str, seed: int = 0) -> DataFrame:
    """Each slice respelled at random, decorations kept on their points; ``original`` unchanged."""
    return _respelled(_slices(spark, root), seed, 0)


def expand_epochs_of(slices: DataFrame, number_of_files: int, seed: int = 0) -> DataFrame:
    """``number_of_files`` independent randomised copies, tagged ``epoch`` 0..n-1."""
    copies = slices.withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(number_of_files - 1))))
    return _respelled(copies, seed, F.col("epoch"))


def expand_epochs(spark: SparkSession, root: str, number_of_files: int = 2, seed: int = 0) -> DataFrame:
    """Independent randomised copies of the sliced set, one per epoch."""
    return expand_epochs_of(_slices(spark, root), number_of_files, seed).select("epoch", *S.COLUMNS)


def flag_rebuilds(copies: DataFrame) -> DataFrame:
    """Add ``rebuilds``: whether the respelled slice still reassembles to its original molecule.

    The check reads the copies several times, so they are written once first.
    """
    checked = Ch.check_reassembly(write_and_read(copies, "randomised-slices"))
    return checked.withColumnRenamed("identity", "rebuilds").drop("reconstructed_error")


def check_randomisation(spark: SparkSession, root: str, number_of_files: int = 1, seed: int = 0) -> DataFrame:
    """Every randomised row with ``rebuilds``; rows that no longer rebuild are reported, never dropped."""
    copies = expand_epochs_of(_slices(spark, root), number_of_files, seed)
    return flag_rebuilds(copies).select("epoch", *S.COLUMNS, "reconstructed", "rebuilds")


def shard_lines_of(copies: DataFrame) -> DataFrame:
    """``(shard, line)``: epoch e goes to shard ``eee.smi`` as headerless tab-separated lines."""
    shard = F.concat(F.lpad(F.col("epoch").cast("string"), 3, "0"), F.lit(".smi"))
    return copies.select(shard.alias("shard"), S.tsv_line().alias("line"))


def sink_epoch_shards(spark: SparkSession, root: str, output_path: str | None = None,
                      number_of_files: int = 2, seed: int = 0) -> DataFrame:
    """Each randomised copy as its own numbered shard, ``000.smi`` onward (written when asked)."""
    lines = shard_lines_of(expand_epochs_of(_slices(spark, root), number_of_files, seed))
    if output_path:
        writers.write_lines(lines, output_path, partition_by=["shard"])
    return lines


def data_randomization(spark: SparkSession, root: str, output_path: str | None = None,
                       number_of_files: int = 2, seed: int = 0, validate_randomization: bool = True,
                       check: Observation | None = None) -> DataFrame:
    """Whole augmentation job: N complete randomised copies of the sliced set.

    With ``validate_randomization`` every copy is checked by reassembly and
    the number of rows that no longer rebuild is counted while the shards are
    written; no row is dropped. Pass an ``Observation`` as ``check`` to read
    ``not_rebuilt`` and ``rows`` from it afterwards. Returns the copies.
    """
    copies = expand_epochs_of(_slices(spark, root), number_of_files, seed)
    if validate_randomization:
        copies = flag_rebuilds(copies).select("epoch", *S.COLUMNS, "rebuilds")
        copies = copies.observe(check or Observation(),
                                F.count(F.when(~F.col("rebuilds"), 1)).alias("not_rebuilt"),
                                F.count(F.lit(1)).alias("rows"))
    if output_path:
        writers.write_lines(shard_lines_of(copies), output_path, partition_by=["shard"])
    return copies
