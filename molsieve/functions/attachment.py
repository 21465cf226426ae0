"""Attachment-point bookkeeping for scaffolds and decorations.

Scaffolds mark attachment points as ``[*]``; numbered scaffolds write the i-th
point as ``[*:i]``. Decorations are ``|``-separated and the i-th decoration
plugs into the i-th point. All functions are native Column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POINT = "[*]"
NUMBERED_POINT_PATTERN = r"\[\*:([0-9]+)\]"
DECORATION_SEPARATOR = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_decorations(decorations: Column | str) -> Column:
    """Decoration pieces in order; empty pieces are kept."""
    return F.split(_col(decorations), r"\|", -1)


def join_decorations(pieces: Column) -> Column:
    return F.array_join(pieces, DECORATION_SEPARATOR)


def count_points(scaffold: Column | str) -> Column:
    """Occurrences of ``[*]``."""
    c = _col(scaffold)
    return ((F.length(c) - F.length(F.replace(c, F.lit(POINT), F.lit("")))) / 3).cast("int")


def number_points(scaffold: Column | str, from_right: bool = False) -> Column:
    """Rewrite the i-th ``[*]`` from the left as ``[*:i]``.

    With ``from_right`` the numbers run n-1 down to 0 instead.
    """
    parts = F.split(_col(scaffold), r"\[\*\]", -1)
    n = F.size(parts) - 1

    def piece(p: Column, i: Column) -> Column:
        label = (n - i) if from_right else (i - 1)
        return F.when(i == 0, p).otherwise(F.concat(F.lit("[*:"), label.cast("string"), F.lit("]"), p))

    return F.array_join(F.transform(parts, piece), "")


def list_points(numbered: Column | str) -> Column:
    """Numbers of all ``[*:k]`` in text order, as ``array<int>``."""
    found = F.regexp_extract_all(_col(numbered), F.lit(NUMBERED_POINT_PATTERN), 1)
    return F.transform(found, lambda v: v.cast("int"))


def strip_point_numbers(numbered: Column | str) -> Column:
    """Turn every ``[*:n]`` back into ``[*]``."""
    return F.regexp_replace(_col(numbered), NUMBERED_POINT_PATTERN, "[*]")


def reorder(pieces: Column, labels: Column) -> Column:
    """``new[i] = old[labels[i]]`` for 0-based labels; out-of-range labels give null."""
    return F.transform(labels, lambda v: F.get(pieces, v))
