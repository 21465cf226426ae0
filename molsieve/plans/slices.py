"""Jobs over sliced sets ``(scaffolds, decorations, original)``.

Every job takes ``(spark, root)`` with ``root`` a folder of Parquet tables and
reads ``slices`` (plus ``slice_conditions`` and ``fragment_clogp`` for the
fragment filter). Whole jobs also accept an ``output_path``; without one they
only return their main result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.functions import attachment as A
from molsieve.functions import tokens as T
from molsieve.operators import chemistry as Ch
from molsieve.operators import profile
from molsieve.operators import slices as S
from molsieve.operators.config_tables import bounds_for
from molsieve.plans.sql_fragments import carbons, heavy, rings, tokens
from molsieve.session import read_table, shared_path, write_and_read
from molsieve.sinks import writers


def _slices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "slices").select(*S.COLUMNS)


def dedupe_slices(spark: SparkSession, root: str) -> DataFrame:
    """One parent (the smallest) per scaffold and decorations pair, with the pair's row count."""
    return S.dedupe_slices(_slices(spark, root))


DEDUPE_SLICES_SQL = """SELECT scaffolds, decorations, min(original) AS original, count(*) AS n_rows
FROM slices WHERE decorations IS NOT NULL GROUP BY scaffolds, decorations"""


def find_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with more than one parent row, with the count and the sorted parents."""
    return S.find_duplicate_groups(_slices(spark, root))


FIND_DUPLICATE_GROUPS_SQL = """SELECT scaffolds, decorations, count(original) AS count,
       list_sort(list(original) FILTER (WHERE original IS NOT NULL)) AS parents
FROM slices GROUP BY scaffolds, decorations HAVING count(original) > 1"""


def count_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Number of pairs with more than one parent row."""
    return S.count_duplicate_groups(_slices(spark, root))


COUNT_DUPLICATE_GROUPS_SQL = """SELECT count(*) AS n_groups FROM (
  SELECT 1 FROM slices GROUP BY scaffolds, decorations HAVING count(original) > 1)"""


def remove_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows equal in all three columns collapsed to one."""
    return S.remove_duplicate_rows(_slices(spark, root))


REMOVE_DUPLICATE_ROWS_SQL = "SELECT DISTINCT scaffolds, decorations, original FROM slices"


def duplicate_removal(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Whole duplicate job: report pairs with several parents, return the set without repeated rows.

    With ``output_path`` it writes ``duplicates/`` (pair, count and parents as
    a JSON array, tab-separated), ``duplicate_count/`` (the number of such
    pairs) and ``no_duplicate/`` (the deduplicated rows as headerless TSV).
    """
    slices = _slices(spark, root)
    deduped = S.remove_duplicate_rows(slices)
    if output_path:
        groups = S.find_duplicate_groups(slices)
        line = F.concat_ws("\t", F.coalesce("scaffolds", F.lit("")), F.coalesce("decorations", F.lit("")),
                           F.col("count").cast("string"), F.to_json("parents"))
        writers.write_lines(groups.select(line.alias("line")), os.path.join(output_path, "duplicates"))
        writers.write_report_csv(S.count_duplicate_groups(slices), os.path.join(output_path, "duplicate_count"))
        writers.write_slices_tsv(deduped, os.path.join(output_path, "no_duplicate"))
    return deduped


def attachment_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Sliced rows per number of ``*`` in the scaffold, before any filter."""
    return profile.attachment_histogram(_slices(spark, root), "scaffolds")


ATTACHMENT_HISTOGRAM_SQL = """SELECT CAST(length(scaffolds) - length(replace(scaffolds, '*', '')) AS INTEGER)
  AS num_decorations, count(*) AS count FROM slices GROUP BY 1"""


def molecule_descriptors(spark: SparkSession, root: str) -> DataFrame:
    """Token-level descriptors of every distinct parent molecule."""
    parents = _slices(spark, root).where(F.col("original").isNotNull()).select("original").distinct()
    return profile.with_token_descriptors(parents, "original")


MOLECULE_DESCRIPTORS_SQL = f"""WITH p AS (SELECT original, {tokens('original')} AS toks
  FROM (SELECT DISTINCT original FROM slices WHERE original IS NOT NULL)),
d AS (SELECT original, CAST(len(toks) AS INTEGER) AS num_tokens, CAST({heavy('toks')} AS INTEGER) AS num_atoms,
  {rings('toks')} AS num_rings, {carbons('toks')} AS nc FROM p)
SELECT original, num_tokens, num_atoms, num_rings,
  CASE WHEN num_atoms = 0 THEN NULL ELSE CAST(nc AS DOUBLE) / num_atoms END AS carbon_fraction,
  CASE WHEN num_atoms = 0 THEN NULL ELSE CAST(num_tokens AS DOUBLE) / num_atoms END AS token_atom_ratio
FROM d"""


def tokenise_smiles(spark: SparkSession, root: str) -> DataFrame:
    """One row per token occurrence of every distinct parent molecule."""
    parents = _slices(spark, root).where(F.col("original").isNotNull()).select("original").distinct()
    return profile.tokenise_rows(parents, "original")


TOKENISE_SMILES_SQL = f"""SELECT original, CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS position,
  unnest(toks) AS token
FROM (SELECT original, {tokens('original')} AS toks
      FROM (SELECT DISTINCT original FROM slices WHERE original IS NOT NULL))"""


def explode_decorations(spark: SparkSession, root: str) -> DataFrame:
    """One row per decoration with its attachment position."""
    return S.explode_decorations(_slices(spark, root))


EXPLODE_DECORATIONS_SQL = """SELECT scaffolds, original, CAST(generate_subscripts(p, 1) - 1 AS INTEGER) AS position,
  unnest(p) AS decoration
FROM (SELECT scaffolds, original, string_split(decorations, '|') AS p FROM slices WHERE decorations IS NOT NULL)"""


def number_attachment_points(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct scaffold with its points numbered ``[*:0]``, ``[*:1]``, … left to right."""
    scaffolds = _slices(spark, root).select("scaffolds").distinct()
    return scaffolds.select("scaffolds", A.number_points("scaffolds").alias("numbered"),
                            A.count_points("scaffolds").alias("num_points"))


NUMBER_ATTACHMENT_POINTS_SQL = """SELECT scaffolds,
  array_to_string(list_transform(string_split(scaffolds, '[*]'),
    lambda p, i: CASE WHEN i = 1 THEN p ELSE '[*:' || CAST(i - 2 AS VARCHAR) || ']' || p END), '') AS numbered,
  CAST(len(string_split(scaffolds, '[*]')) - 1 AS INTEGER) AS num_points
FROM (SELECT DISTINCT scaffolds FROM slices)"""


def validate_slice_rows(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Every row tagged with point and decoration counts and a reject reason.

    With ``quarantine_path`` the rejected rows are also written there as Parquet.
    """
    tagged = S.validate_slice_rows(_slices(spark, root))
    if quarantine_path:
        writers.write_parquet(tagged.where(F.col("reject_reason").isNotNull()), quarantine_path)
    return tagged


VALIDATE_SLICE_ROWS_SQL = """SELECT scaffolds, decorations, original, num_points, num_decorations,
  CASE WHEN decorations IS NULL OR original IS NULL THEN 'missing_field'
       WHEN num_points <> num_decorations THEN 'point_mismatch' END AS reject_reason
FROM (SELECT *, CAST((length(scaffolds) - length(replace(scaffolds, '[*]', ''))) / 3 AS INTEGER) AS num_points,
       CAST(len(string_split(decorations, '|')) AS INTEGER) AS num_decorations FROM slices)"""


def sink_slices_tsv(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Headerless tab-separated lines of a sliced table; written when ``output_path`` is given."""
    slices = _slices(spark, root)
    if output_path:
        writers.write_slices_tsv(slices, output_path)
    return slices.select(S.tsv_line().alias("line"))


SINK_SLICES_TSV_SQL = """SELECT coalesce(scaffolds, '') || chr(9) || coalesce(decorations, '') || chr(9)
  || coalesce(original, '') AS line FROM slices"""


def scaffold_frequency(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most frequent scaffolds with row and distinct parent counts."""
    return S.scaffold_frequency(_slices(spark, root), 100)


SCAFFOLD_FREQUENCY_SQL = """SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, scaffolds) AS INTEGER) AS rank,
  scaffolds, n_rows, n_parents FROM (
  SELECT scaffolds, count(*) AS n_rows, count(DISTINCT original) AS n_parents FROM slices GROUP BY scaffolds)
ORDER BY rank LIMIT 100"""


def decoration_usage(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of each decoration and the number of distinct scaffolds carrying it."""
    return S.decoration_usage(_slices(spark, root))


DECORATION_USAGE_SQL = """SELECT decoration, count(*) AS occurrences, count(DISTINCT scaffolds) AS n_scaffolds
FROM (SELECT scaffolds, unnest(string_split(decorations, '|')) AS decoration FROM slices
      WHERE decorations IS NOT NULL) GROUP BY decoration"""


def filter_fragment_clogp(spark: SparkSession, root: str) -> DataFrame:
    """Slices whose every decoration meets the decoration clogp bounds of the caller's fragment table."""
    low, high = bounds_for(read_table(spark, root, "slice_conditions"), "decoration", "clogp")
    return S.filter_decorations_by_property(_slices(spark, root), read_table(spark, root, "fragment_clogp"),
                                            low, high, "clogp")


FILTER_FRAGMENT_CLOGP_SQL = """WITH b AS (SELECT max(min) AS lo, min(max) AS hi FROM slice_conditions
  WHERE role = 'decoration' AND name = 'clogp'),
f AS (SELECT fragment, max(clogp) AS clogp FROM fragment_clogp GROUP BY fragment),
s AS (SELECT *, row_number() OVER () AS rid FROM slices WHERE decorations IS NOT NULL),
p AS (SELECT rid, unnest(string_split(decorations, '|')) AS fragment FROM s),
bad AS (SELECT DISTINCT rid FROM p LEFT JOIN f USING (fragment), b
        WHERE f.clogp IS NULL OR (b.lo IS NOT NULL AND f.clogp < b.lo) OR (b.hi IS NOT NULL AND f.clogp > b.hi))
SELECT scaffolds, decorations, original FROM s WHERE rid NOT IN (SELECT rid FROM bad)"""


def _sliced_items(slices: DataFrame) -> DataFrame:
    """Profiling items: one per scaffold row and one per decoration piece, weighted by repeats."""
    scaffolds = slices.where(F.col("scaffolds").isNotNull()).select(
        F.lit("scaffolds").alias("column_name"), F.col("scaffolds").alias("text"))
    decorations = slices.where(F.col("decorations").isNotNull()).select(
        F.lit("decorations").alias("column_name"), F.explode(A.split_decorations("decorations")).alias("text"))
    items = scaffolds.unionByName(decorations)
    return items.groupBy("column_name", "text").agg(F.count(F.lit(1)).alias("n"))


def stats_extraction_slices(spark: SparkSession, root: str, output_path: str | None = None,
                            properties=("num_atoms", "num_tokens", "token_atom_ratio")) -> DataFrame:
    """Whole profiling job on a sliced set: per column, histograms of token-level properties.

    Items are scaffolds (one per row) and decoration pieces; repeated texts are
    profiled once and weighted. A null value keeps a row with count 0. With
    ``output_path`` it writes one CSV per property and column (ascending by
    value), token counts per column (most frequent first) and the
    attachment-point histogram of the scaffolds.
    """
    slices = _slices(spark, root)
    weighted = _sliced_items(slices)
    tok = T.tokenise("text")
    props = weighted.withColumns({
        "num_atoms": T.num_heavy_atoms(tok).cast("double"),
        "num_tokens": T.num_tokens(tok).cast("double"),
        "token_atom_ratio": T.token_atom_ratio(tok, 6),
    })
    stacked = props.unpivot(["column_name", "n"], list(properties), "property", "value")
    hist = stacked.groupBy("column_name", "property", "value").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).cast("long").alias("counts"))
    if output_path:
        hist = hist.persist()
        for column in ("scaffolds", "decorations"):
            for prop in properties:
                part = hist.where((F.col("column_name") == column) & (F.col("property") == prop))
                writers.write_report_csv(part.select(F.col("value").alias(prop), "counts"),
                                         os.path.join(output_path, f"{prop}_{column}"), order_by=[prop])
            tokens_report = profile.token_counts(weighted.where(F.col("column_name") == column), "text", "n")
            writers.write_report_csv(tokens_report, os.path.join(output_path, f"token_distribution_{column}"),
                                     order_by=[F.col("counts").desc(), "token"])
        writers.write_report_csv(profile.attachment_histogram(slices), os.path.join(output_path, "num_decorations"),
                                 order_by=["num_decorations"])
    return hist


STATS_EXTRACTION_SLICES_SQL = f"""WITH items AS (
  SELECT 'scaffolds' AS column_name, scaffolds AS text FROM slices WHERE scaffolds IS NOT NULL
  UNION ALL
  SELECT 'decorations', unnest(string_split(decorations, '|')) FROM slices WHERE decorations IS NOT NULL),
p AS (SELECT column_name, {heavy(tokens('text'))} AS na, len({tokens('text')}) AS nt FROM items),
v AS (SELECT column_name, 'num_atoms' AS property, CAST(na AS DOUBLE) AS value FROM p
      UNION ALL SELECT column_name, 'num_tokens', CAST(nt AS DOUBLE) FROM p
      UNION ALL SELECT column_name, 'token_atom_ratio',
        CASE WHEN na = 0 THEN NULL ELSE round(CAST(nt AS DOUBLE) / na, 6) END FROM p)
SELECT column_name, property, value, count(value) AS counts FROM v GROUP BY ALL"""


def sliced_split(spark: SparkSession, root: str, output_path: str | None = None) -> DataFrame:
    """Whole split job: training and validation rows that share no scaffold and no parent molecule.

    A scaffold is held out when the MD5 digest of its text starts with 0. Other
    rows whose parent is the parent of a held-out row, in any spelling, are
    ``dropped``. Both sets are written as sliced files below ``output_path``, or
    below the shared checkpoint folder if there is none.
    """
    rows = read_table(spark, root, "slices").select(*S.COLUMNS)
    held = F.md5(F.col("scaffolds").cast("binary")).startswith("0")
    keyed = Ch.molecule_keys(rows, "original")
    taken = keyed.where(held & F.col("molecule").isNotNull()).select("molecule").distinct().withColumn("taken", F.lit(True))
    part = F.when(held, "validation").when(F.col("taken"), "dropped").otherwise("training")
    split = write_and_read(keyed.join(taken, "molecule", "left").select(*S.COLUMNS, part.alias("part")), "split-slices")
    folder = output_path or shared_path(spark, "sliced-split")
    for name in ("training", "validation"):
        writers.write_slices_tsv(split.where(F.col("part") == name), os.path.join(folder, name))
    return split
