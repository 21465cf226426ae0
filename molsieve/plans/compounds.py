"""Jobs over raw compound files: scans, deduplication, profiling and filters.

Every job takes ``(spark, root)`` where ``root`` is a folder of Parquet tables
and reads ``compound_lines`` (plus ``blocked_patterns`` where noted). Each
``*_SQL`` constant is an independent DuckDB statement of the same result,
used by the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molsieve.functions import tokens as T
from molsieve.operators import filters, profile
from molsieve.plans.sql_fragments import MOLECULES_CTE, carbons, element, heavy, rings, tokens
from molsieve.session import read_table
from molsieve.sources import compounds as src


def _molecules(spark: SparkSession, root: str) -> DataFrame:
    return src.molecule_lines(read_table(spark, root, "compound_lines"))


def distinct_molecules(spark: SparkSession, root: str) -> DataFrame:
    """Distinct molecule texts with the number of lines holding each."""
    return (_molecules(spark, root).groupBy("smiles")
            .agg(F.count(F.lit(1)).alias("n_lines")))


DISTINCT_MOLECULES_SQL = f"""WITH {MOLECULES_CTE}
SELECT smiles, count(*) AS n_lines FROM molecules GROUP BY smiles"""


def property_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Distinct molecules per exact heavy-atom count and per ring count."""
    items = profile.distinct_texts(_molecules(spark, root), "smiles")
    items = profile.with_token_descriptors(items, "smiles", ["num_atoms", "num_rings"])
    hist = profile.property_histogram(items, ["num_atoms", "num_rings"])
    return hist.select("property", F.col("value").cast("int"), "counts")


PROPERTY_HISTOGRAM_SQL = f"""WITH {MOLECULES_CTE},
items AS (SELECT DISTINCT smiles FROM molecules),
props AS (SELECT {heavy(tokens('smiles'))} AS num_atoms, {rings(tokens('smiles'))} AS num_rings FROM items)
SELECT 'num_atoms' AS property, CAST(num_atoms AS INTEGER) AS value, count(*) AS counts FROM props GROUP BY 2
UNION ALL
SELECT 'num_rings', CAST(num_rings AS INTEGER), count(*) FROM props GROUP BY 2"""


def token_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of every token over all molecule lines, most frequent first."""
    w = profile.weighted_texts(_molecules(spark, root), "smiles")
    return profile.token_counts(w, "smiles", weight="n").orderBy(F.col("counts").desc(), "token")


TOKEN_DISTRIBUTION_SQL = f"""WITH {MOLECULES_CTE}
SELECT token, count(*) AS counts FROM (SELECT unnest({tokens('smiles')}) AS token FROM molecules)
GROUP BY token"""


def token_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines per token count."""
    return profile.token_length_histogram(_molecules(spark, root), "smiles")


TOKEN_LENGTH_HISTOGRAM_SQL = f"""WITH {MOLECULES_CTE}
SELECT CAST(len({tokens('smiles')}) AS INTEGER) AS num_tokens, count(*) AS counts FROM molecules GROUP BY 1"""


def token_atom_ratio_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines per tokens-per-heavy-atom ratio, rounded to six places."""
    return profile.token_atom_ratio_histogram(_molecules(spark, root), "smiles", 6)


TOKEN_ATOM_RATIO_HISTOGRAM_SQL = f"""WITH {MOLECULES_CTE},
p AS (SELECT len({tokens('smiles')}) AS nt, {heavy(tokens('smiles'))} AS na FROM molecules)
SELECT CASE WHEN na = 0 THEN NULL ELSE round(CAST(nt AS DOUBLE) / na, 6) END AS token_atom_ratio,
       count(*) AS counts FROM p GROUP BY 1"""


def filtered_token_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Token counts over distinct molecules inside the profiling bounds.

    Bounds: 1 to 10 rings, at least 6 heavy atoms, carbon fraction at least
    0.5 and at most 2 tokens per heavy atom.
    """
    items = profile.distinct_texts(_molecules(spark, root), "smiles")
    kept = filters.filter_property_bounds(items, "smiles")
    return profile.token_counts(kept, "smiles").orderBy(F.col("counts").desc(), "token")


_BOUNDS_PROPS = f"""SELECT *, {rings('toks')} AS num_rings, {heavy('toks')} AS num_atoms,
       {carbons('toks')} AS n_carbons, len(toks) AS n_tokens"""

FILTERED_TOKEN_DISTRIBUTION_SQL = f"""WITH {MOLECULES_CTE},
items AS (SELECT smiles, {tokens('smiles')} AS toks FROM (SELECT DISTINCT smiles FROM molecules)),
p AS ({_BOUNDS_PROPS} FROM items),
kept AS (SELECT * FROM p WHERE num_rings BETWEEN 1 AND 10 AND num_atoms >= 6
         AND 2 * n_carbons >= num_atoms AND n_tokens <= 2 * num_atoms)
SELECT token, count(*) AS counts FROM (SELECT unnest(toks) AS token FROM kept) GROUP BY token"""


def filter_property_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines inside the profiling bounds, with the bounded descriptors."""
    kept = filters.filter_property_bounds(_molecules(spark, root), "smiles")
    return kept.select("file", "line_no", "smiles", "num_rings", "num_atoms",
                       "carbon_fraction", "token_atom_ratio")


FILTER_PROPERTY_BOUNDS_SQL = f"""WITH {MOLECULES_CTE},
items AS (SELECT file, line_no, smiles, {tokens('smiles')} AS toks FROM molecules),
p AS ({_BOUNDS_PROPS} FROM items)
SELECT file, line_no, smiles, num_rings, num_atoms,
       CAST(n_carbons AS DOUBLE) / num_atoms AS carbon_fraction,
       CAST(n_tokens AS DOUBLE) / num_atoms AS token_atom_ratio
FROM p WHERE num_rings BETWEEN 1 AND 10 AND num_atoms >= 6
  AND 2 * n_carbons >= num_atoms AND n_tokens <= 2 * num_atoms"""


def filter_heavy_atoms(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines with 2 to 70 heavy atoms over all dot-joined parts."""
    kept = filters.filter_heavy_atoms(_molecules(spark, root), "smiles", 2, 70)
    return kept.select("file", "line_no", "smiles", "num_atoms")


FILTER_HEAVY_ATOMS_SQL = f"""WITH {MOLECULES_CTE}
SELECT * FROM (SELECT file, line_no, smiles, CAST({heavy(tokens('smiles'))} AS INTEGER) AS num_atoms
FROM molecules) WHERE num_atoms BETWEEN 2 AND 70"""


def filter_elements(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines whose atoms are all H, C, N, O, F, S, Cl or Br."""
    return filters.filter_elements(_molecules(spark, root), "smiles").select("file", "line_no", "smiles")


FILTER_ELEMENTS_SQL = f"""WITH {MOLECULES_CTE}
SELECT file, line_no, smiles FROM molecules
WHERE len(list_filter({tokens('smiles')}, lambda t: (regexp_full_match(t, 'Br?|Cl?|[NOSPFIbcnosp]')
      OR starts_with(t, '[')) AND {element('t')} NOT IN ('H','C','N','O','F','S','Cl','Br'))) = 0"""


def strip_salts(spark: SparkSession, root: str) -> DataFrame:
    """Each molecule line with its largest dot-separated component."""
    return filters.strip_salts(_molecules(spark, root), "smiles").select("file", "line_no", "smiles", "stripped")


STRIP_SALTS_SQL = f"""WITH {MOLECULES_CTE},
parts AS (SELECT file, line_no, smiles, unnest(string_split(smiles, '.')) AS part FROM molecules),
scored AS (SELECT *, {heavy(tokens('part'))} AS h FROM parts),
ranked AS (SELECT *, row_number() OVER (PARTITION BY file, line_no ORDER BY h DESC, part ASC) AS r
           FROM scored)
SELECT file, line_no, smiles, part AS stripped FROM ranked WHERE r = 1"""


def filter_blocked_patterns(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines containing none of the blocked substrings."""
    kept = filters.filter_blocked_patterns(_molecules(spark, root), read_table(spark, root, "blocked_patterns"))
    return kept.select("file", "line_no", "smiles")


FILTER_BLOCKED_PATTERNS_SQL = f"""WITH {MOLECULES_CTE}
SELECT file, line_no, smiles FROM molecules m
WHERE NOT EXISTS (SELECT 1 FROM blocked_patterns b WHERE b.pattern IS NOT NULL AND contains(m.smiles, b.pattern))"""


def filter_rare_tokens(spark: SparkSession, root: str, min_count: int = 10) -> DataFrame:
    """Molecule lines whose every token occurs at least ``min_count`` times in the input."""
    kept = filters.filter_rare_tokens(_molecules(spark, root), ["file", "line_no"], "smiles", min_count)
    return kept.select("file", "line_no", "smiles")


FILTER_RARE_TOKENS_SQL = f"""WITH {MOLECULES_CTE},
occ AS (SELECT file, line_no, unnest({tokens('smiles')}) AS token FROM molecules),
counts AS (SELECT token, count(*) AS n FROM occ GROUP BY token),
bad AS (SELECT DISTINCT file, line_no FROM occ JOIN counts USING (token) WHERE n < 10)
SELECT file, line_no, smiles FROM molecules ANTI JOIN bad USING (file, line_no)"""


def check_token_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Molecule lines holding characters outside the token grammar."""
    return filters.check_token_coverage(_molecules(spark, root), "smiles").select(
        "file", "line_no", "smiles", "joined")


CHECK_TOKEN_COVERAGE_SQL = f"""WITH {MOLECULES_CTE}
SELECT * FROM (SELECT file, line_no, smiles, array_to_string({tokens('smiles')}, '') AS joined FROM molecules)
WHERE joined <> smiles"""


def scan_smiles_lines(spark: SparkSession, root: str) -> DataFrame:
    """First tab field of every ``.smi`` line, untrimmed."""
    return src.scan_smiles_lines(read_table(spark, root, "compound_lines"))


SCAN_SMILES_LINES_SQL = r"""SELECT file, line_no, split_part(line, chr(9), 1) AS smiles
FROM compound_lines WHERE file LIKE '%.smi'"""


def scan_smiles_csv(spark: SparkSession, root: str) -> DataFrame:
    """First comma field of every non-blank ``.csv`` line, header included."""
    return src.scan_smiles_csv(read_table(spark, root, "compound_lines"))


SCAN_SMILES_CSV_SQL = r"""SELECT file, line_no, split_part(line, ',', 1) AS smiles
FROM compound_lines WHERE file LIKE '%.csv' AND length(regexp_replace(line, '^\s+|\s+$', '', 'g')) > 0"""


def scan_delimited(spark: SparkSession, root: str, num: int = 100, num_fields: int = 2) -> DataFrame:
    """First ``num`` lines of each ``.smi`` file, right-trimmed, first ``num_fields`` fields."""
    return src.scan_delimited(read_table(spark, root, "compound_lines"), num, num_fields)


SCAN_DELIMITED_SQL = r"""SELECT file, line_no, string_split(regexp_replace(line, '\s+$', ''), chr(9))[1:2] AS fields
FROM compound_lines WHERE file LIKE '%.smi' AND line_no < 100"""
