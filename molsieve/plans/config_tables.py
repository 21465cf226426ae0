"""Jobs that load the small configuration tables: reaction rules and slicing bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from molsieve.operators import config_tables as Ct
from molsieve.session import read_table


def scan_reaction_rules(spark: SparkSession, root: str) -> DataFrame:
    """The rule table with malformed and repeated lines reported."""
    return Ct.scan_reaction_rules(read_table(spark, root, "reaction_rules"))


SCAN_REACTION_RULES_SQL = r"""SELECT rule_no, rule,
  len(string_split(rule, '>>')) = 2 AND length(string_split(rule, '>>')[1]) > 0
    AND length(string_split(rule, '>>')[2]) > 0 AS well_formed,
  min(rule_no) OVER (PARTITION BY rule) AS first_rule_no
FROM (SELECT rule_no, regexp_replace(smirks, '^\s+|\s+$', '', 'g') AS rule FROM reaction_rules)
WHERE length(rule) > 0"""


def scan_slice_conditions(spark: SparkSession, root: str) -> DataFrame:
    """One inclusive bound per role and property, unknown property names flagged."""
    return Ct.scan_slice_conditions(read_table(spark, root, "slice_conditions"))


SCAN_SLICE_CONDITIONS_SQL = """SELECT role, name, max(min) AS min, min(max) AS max,
  name IN ('ring_count', 'molecular_weight', 'hydrogen_bond_donors', 'hydrogen_bond_acceptors',
           'rotatable_bonds', 'clogp') AS known
FROM slice_conditions GROUP BY role, name"""
