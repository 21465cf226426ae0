"""Token-level molecule descriptors as native Column expressions.

A SMILES string is split into tokens by one regular expression evaluated in
the JVM (``regexp_extract_all``), so none of these functions leaves
whole-stage code generation for Python. Descriptors that need a molecule
graph (masses, hydrogen-bond counts) live in :mod:`molsieve.operators.graph`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token grammar of the profiling jobs, first match wins: a bracket atom; Br or
# B; Cl or C; the organic-subset letters N O S P F I and aromatic b c n o s p;
# bond, branch and other punctuation ( ) . = # - + \ / : ~ @ ? > * $; a
# two-digit ring label %nn; the literal 10; one digit. Anything else is skipped.
TOKEN_PATTERN = r"(\[[^\]]+\]|Br|Cl|[BCNOPSFIbcnops]|%[0-9]{2}|10|[0-9]|[-+=#$:~.()/\\@?>*])"

# Element symbol of a bracket atom after its isotope digits: '*', an upper-case
# letter with an optional lower-case one, the aromatic 'se' or 'as', or one
# lower-case aromatic letter.
BRACKET_ELEMENT_PATTERN = r"^\[[0-9]*(\*|[A-Z][a-z]?|se|as|[a-z])"

# Unbracketed atom tokens (organic subset, aliphatic and aromatic).
ORGANIC_ATOM_PATTERN = r"^(Br?|Cl?|[NOSPFIbcnosp])$"

# Ring-closure label tokens outside brackets; '10' is one token but two labels.
RING_LABEL_PATTERN = r"^([0-9]|%[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenise(smiles: Column | str) -> Column:
    """Tokens of a SMILES text, left to right, as ``array<string>``."""
    return F.regexp_extract_all(_col(smiles), F.lit(TOKEN_PATTERN), 0)


def bracket_element(token: Column) -> Column:
    """Raw element symbol of a bracket-atom token ('' when none is found)."""
    return F.regexp_extract(token, BRACKET_ELEMENT_PATTERN, 1)


def is_bracket(token: Column) -> Column:
    return token.startswith("[")


def is_atom_token(token: Column) -> Column:
    return token.rlike(ORGANIC_ATOM_PATTERN) | is_bracket(token)


def is_heavy_atom_token(token: Column) -> Column:
    """Heavy atom: any organic-subset atom, or a bracket atom other than H or *."""
    return (token.rlike(ORGANIC_ATOM_PATTERN)
            | (is_bracket(token) & ~bracket_element(token).isin("H", "*")))


def is_carbon_token(token: Column) -> Column:
    return token.isin("C", "c") | (is_bracket(token) & bracket_element(token).isin("C", "c"))


def element_symbol(token: Column) -> Column:
    """Element of an atom token with its first letter upper-cased ('Cl', 'N', 'Se')."""
    raw = F.when(is_bracket(token), bracket_element(token)).otherwise(token)
    return F.concat(F.upper(F.substring(raw, 1, 1)), F.substring(raw, 2, 2))


def _count(tokens: Column, predicate) -> Column:
    return F.aggregate(tokens, F.lit(0),
                       lambda acc, t: acc + F.when(predicate(t), 1).otherwise(0))


def num_tokens(tokens: Column) -> Column:
    return F.size(tokens)


def num_heavy_atoms(tokens: Column) -> Column:
    """Heavy-atom count of a token array."""
    return _count(tokens, is_heavy_atom_token)


def num_carbons(tokens: Column) -> Column:
    return _count(tokens, is_carbon_token)


def num_ring_labels(tokens: Column) -> Column:
    return F.aggregate(tokens, F.lit(0),
                       lambda acc, t: acc + F.when(t == "10", 2)
                       .when(t.rlike(RING_LABEL_PATTERN), 1).otherwise(0))


def num_rings(tokens: Column) -> Column:
    """Ring count from ring-closure labels outside brackets: each ring opens and closes once."""
    return F.floor(num_ring_labels(tokens) / 2).cast("int")


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Double ratio, null when the denominator is zero."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def carbon_fraction(tokens: Column) -> Column:
    """Carbon atoms over heavy atoms (the profiling job's ``hetero_atom_ratio``)."""
    return safe_ratio(num_carbons(tokens), num_heavy_atoms(tokens))


def token_atom_ratio(tokens: Column, digits: int | None = None) -> Column:
    """Tokens per heavy atom; optionally rounded half up to ``digits`` places."""
    ratio = safe_ratio(num_tokens(tokens), num_heavy_atoms(tokens))
    return F.round(ratio, digits) if digits is not None else ratio


def all_elements_in(tokens: Column, allowed: list[str]) -> Column:
    """True when every atom token's element is in ``allowed``."""
    return F.forall(tokens, lambda t: ~is_atom_token(t) | element_symbol(t).isin(*allowed))


def joined_tokens(tokens: Column) -> Column:
    """Tokens concatenated back; differs from the text when characters were skipped."""
    return F.array_join(tokens, "")


def count_char(text: Column | str, char: str) -> Column:
    """Occurrences of one literal character, without a regular expression."""
    c = _col(text)
    return (F.length(c) - F.length(F.replace(c, F.lit(char), F.lit("")))).cast("int")


def count_substring(text: Column | str, sub: str) -> Column:
    """Non-overlapping occurrences of a literal substring."""
    c = _col(text)
    return ((F.length(c) - F.length(F.replace(c, F.lit(sub), F.lit("")))) / len(sub)).cast("int")
