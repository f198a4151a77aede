"""Calendar expressions shared by the weekly operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def week_ending(day: Column | str) -> Column:
    """Sunday that closes the Monday-to-Sunday week holding ``day``.

    ``next_day`` alone would move a Sunday to the following week, so the day
    is shifted back by one first; a Sunday is its own week end.
    """
    d = F.to_date(day) if isinstance(day, str) else F.to_date(day)
    return F.next_day(F.date_sub(d, 1), "Sun")


def season(month: Column | str) -> Column:
    """Meteorological season of a month number: Dec-Feb Winter, Mar-May
    Spring, Jun-Aug Summer, anything else (including null) Fall."""
    m = F.col(month) if isinstance(month, str) else month
    return (
        F.when(m.isin(12, 1, 2), F.lit("Winter"))
        .when(m.isin(3, 4, 5), F.lit("Spring"))
        .when(m.isin(6, 7, 8), F.lit("Summer"))
        .otherwise(F.lit("Fall"))
    )


def year_bounds(year: int) -> tuple[str, str]:
    """First day of ``year`` and first day of the next, as ISO strings.

    Filters written as bounds on the raw column reach the Parquet scan as
    pushed predicates, which ``year(c) <> n`` does not.
    """
    return f"{year:04d}-01-01", f"{year + 1:04d}-01-01"


# Day text accepted by the lenient parser: year-month-day with '-'
# separators, one- or two-digit month and day, optionally a space and a
# clock time, which is ignored.
ISO_DAY_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})(?: \d{1,2}:\d{2}(?::\d{2}(?:\.\d+)?)?)?$"

# Padded days that a cast reads just as the format ``yyyy-MM-dd`` does. Year 0
# is left to the format. ``\z`` is the very end: ``$`` lets a line break follow.
PADDED_DAY_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"


def parse_day(text: Column | str) -> Column:
    """Lenient day parser: the date, or null when the text is not a real
    calendar day in the accepted form (``2024-02-30`` and ``05/03/2024``
    give null).

    Zero-padded ``yyyy-MM-dd`` text, the common case, takes a plain cast, several
    times as fast as a parse by format; only other shapes go through the pattern."""
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(PADDED_DAY_PATTERN), t.try_cast("date")).otherwise(_parse_day_pattern(t))


def _parse_day_pattern(t: Column) -> Column:
    y = F.regexp_extract(t, ISO_DAY_PATTERN, 1)
    m = F.regexp_extract(t, ISO_DAY_PATTERN, 2)
    d = F.regexp_extract(t, ISO_DAY_PATTERN, 3)
    canonical = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.when(t.rlike(ISO_DAY_PATTERN), F.try_to_date(canonical, "yyyy-MM-dd"))


def checked(value: Column, text: Column | str) -> Column:
    """The string or boolean ``value``, unless ``text`` is neither null nor a valid day: that raises
    an error naming it. Put around a column that a job can't leave out, so the
    check runs even where the day itself isn't used."""
    t = F.col(text) if isinstance(text, str) else text
    error = F.raise_error(F.concat(F.lit("malformed date: '"), t, F.lit("'")))
    return F.when(t.isNotNull() & parse_day(t).isNull(), error).otherwise(value)


def strict_day(text: Column | str) -> Column:
    """Strict day parser: null stays null, and a non-null text that is not a
    valid day raises an error naming the offending value when evaluated."""
    t = F.col(text) if isinstance(text, str) else text
    parsed = parse_day(t)
    return F.when(t.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("malformed date: '"), t, F.lit("'"))).cast("date")))
