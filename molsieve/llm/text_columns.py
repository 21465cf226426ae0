"""Column expressions over whole texts, built from Spark functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white space characters as a regular expression class, and their complement.
SPACES = r"[\x20\x09-\x0D]"
NO_SPACES = r"[^\x20\x09-\x0D]"


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it, also inside lambdas."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text: runs of characters that are not ASCII white space. A null text has none."""
    return F.array_remove(F.split(F.coalesce(text.cast("string"), F.lit("")), SPACES + "+"), "")


def spans(text: Column, pattern: str) -> Column:
    """All matches of ``pattern`` as an array of ``start, end, value, before``.

    Matches are leftmost and do not overlap; offsets count code points from 0
    and ``end`` is exclusive. ``before`` is the text between the previous match
    and this one. Splitting by the pattern gives the texts between matches,
    whose lengths place the matches.
    """
    parts = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, value: F.struct(before.alias("before"), value.alias("value")))
    item = "struct<start:int,end:int,value:string,before:string>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{item}>").alias("found"))

    def add(done: Column, part: Column) -> Column:
        first = done["at"] + F.length(part["before"])
        last = first + F.length(part["value"])
        found = F.struct(first.alias("start"), last.alias("end"), part["value"].alias("value"),
                         part["before"].alias("before"))
        return F.struct(last.alias("at"), F.concat(done["found"], F.array(found)).cast(f"array<{item}>").alias("found"))

    return F.aggregate(F.filter(parts, lambda p: p["value"].isNotNull()), start, add)["found"]
