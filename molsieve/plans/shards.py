"""Jobs over folders of shard files (``shard_lines``)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from molsieve.operators import shards as Sh
from molsieve.session import read_table, shared_path
from molsieve.sinks import writers
from molsieve.sources.folders import sliced_fields


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "shard_lines")


def shard_permutations(spark: SparkSession, root: str, n_permutations: int = 3, seed: int = 0) -> DataFrame:
    """Reproducible bijections of each folder's shard names, one per permutation."""
    return Sh.shard_permutations(Sh.shard_names(_lines(spark, root)), n_permutations, seed)


def permutation_manifest(spark: SparkSession, root: str, n_permutations: int = 3, seed: int = 0) -> DataFrame:
    """Per folder and permutation, destination names in ascending source order."""
    return Sh.permutation_manifest(shard_permutations(spark, root, n_permutations, seed))


def renamed_shards(lines: DataFrame, mapping: DataFrame, output_path: str | None = None) -> DataFrame:
    """Write one folder of renamed shards per permutation and return all copied lines.

    The files lie below ``permutations`` in ``output_path``, or in the shared
    checkpoint folder if there is none, partitioned by permutation, folder and
    destination shard. A shard's lines keep their order.
    """
    copies = Sh.apply_shard_permutations(lines, mapping)
    shard = ["permutation", "directory", "shard"]
    writers.write_lines(copies.withColumnRenamed("value", "line").repartition(*shard).sortWithinPartitions(*shard, "line_no"),
                        os.path.join(output_path or shared_path(lines.sparkSession, "renamed-shards"), "permutations"),
                        partition_by=shard)
    return copies


def file_shuffling(spark: SparkSession, root: str, output_path: str | None = None,
                   n_permutations: int = 3, seed: int = 0, save_permutations: bool = True) -> DataFrame:
    """Whole shard-renaming job: one renamed copy of every folder per permutation.

    Returns ``(directory, permutation, shard, line_no, value)`` with ``shard``
    the destination name. With ``output_path`` each permutation is written as
    its own folder partitioned by folder and destination shard (failing if it
    exists), and the permutation list goes to ``permutation_list``.
    """
    lines = _lines(spark, root)
    mapping = Sh.shard_permutations(Sh.shard_names(lines), n_permutations, seed)
    copies = renamed_shards(lines, mapping, output_path) if output_path else Sh.apply_shard_permutations(lines, mapping)
    if output_path:
        if save_permutations:
            writers.write_lines(Sh.permutation_manifest(mapping).orderBy("directory", "permutation"),
                                os.path.join(output_path, "permutation_list"))
    return copies.select("directory", "permutation", "shard", "line_no", "value")


def scan_sliced(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the sliced files as scaffold, decorations and parent."""
    return sliced_fields(_lines(spark, root)).select("directory", "shard", "line_no", "scaffolds", "decorations", "original")


SCAN_SLICED_SQL = """SELECT directory, shard, line_no, nullif(p[1], '') AS scaffolds,
  string_split(nullif(p[2], ''), '|') AS decorations, nullif(p[3], '') AS original
FROM (SELECT *, string_split(value, chr(9)) AS p FROM shard_lines)"""
