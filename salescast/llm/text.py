"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of anything but the ASCII white space characters.
BLANKS = r"[ \x09-\x0D]+"
WORD = r"[^ \x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for null. With one kind of blank
    left, the text splits without a regular expression's cost."""
    plain = F.coalesce(text, F.lit(""))
    for blank in "\t\n\v\f\r":
        plain = F.replace(plain, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(plain, " "), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where ``body`` uses
    it inside a lambda that runs for every element of an array."""
    return F.transform(F.array(value), body)[0]


def characters_of(text: Column, pattern: str) -> Column:
    """How many characters of ``text`` belong to matches of ``pattern``."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))
