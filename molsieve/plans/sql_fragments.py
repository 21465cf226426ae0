"""Reusable DuckDB SQL fragments for the reference queries that test the jobs.

Each job module states, as a top-level constant, one SQL query that computes
its result independently of Spark; these helpers spell the shared token
rules in DuckDB's dialect.
"""

from molsieve.functions.tokens import BRACKET_ELEMENT_PATTERN, TOKEN_PATTERN

MOLECULES_CTE = r"""molecules AS (
  SELECT file, line_no, smiles FROM (
    SELECT file, line_no,
           regexp_replace(regexp_extract(line, '^[^\t,]*', 0), '^\s+|\s+$', '', 'g') AS smiles
    FROM compound_lines
    WHERE NOT (file LIKE '%.csv' AND line_no = 0)
  ) WHERE length(smiles) > 0
)"""


def tokens(x: str) -> str:
    return f"regexp_extract_all({x}, '{TOKEN_PATTERN}')"


def _elem(t: str) -> str:
    return f"regexp_extract({t}, '{BRACKET_ELEMENT_PATTERN}', 1)"


def heavy(toks: str) -> str:
    return (f"len(list_filter({toks}, lambda t: regexp_full_match(t, 'Br?|Cl?|[NOSPFIbcnosp]') "
            f"OR (starts_with(t, '[') AND {_elem('t')} NOT IN ('H', '*'))))")


def carbons(toks: str) -> str:
    return (f"len(list_filter({toks}, lambda t: t IN ('C', 'c') "
            f"OR (starts_with(t, '[') AND {_elem('t')} IN ('C', 'c'))))")


def ring_labels(toks: str) -> str:
    return (f"list_sum(list_transform({toks}, lambda t: CASE WHEN t = '10' THEN 2 "
            f"WHEN regexp_full_match(t, '[0-9]|%[0-9]{{2}}') THEN 1 ELSE 0 END))")


def rings(toks: str) -> str:
    return f"CAST(floor(coalesce({ring_labels(toks)}, 0) / 2) AS INTEGER)"


def element(t: str) -> str:
    raw = f"(CASE WHEN starts_with({t}, '[') THEN {_elem(t)} ELSE {t} END)"
    return f"(upper(substr({raw}, 1, 1)) || substr({raw}, 2, 1))"
