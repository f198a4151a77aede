"""Headed CSV extract files, given as one row per physical line.

The lines table ``(file_name, line_no, line)`` is parsed entirely with
built-in expressions: each file's header (line 1, a byte-order mark
removed) is split into column names, joined back to that file's data lines,
and every target column is picked by its header position. Fields split on
commas outside double quotes; enclosing quotes are removed and doubled
quotes inside them unescaped. Missing-value tokens become NULL.

Files can name the columns in any order and add columns; extra columns are
ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescast.functions.cleaning import MISSING_TOKENS
from salescast.functions.dates import checked, parse_day

DAILY_COLUMNS = [
    "date", "sku", "brand", "segment", "category", "channel", "region", "pack_type",
    "price_unit", "promotion_flag", "delivery_days", "stock_available", "delivered_qty", "units_sold",
]
TEXT_COLUMNS = ["sku", "brand", "segment", "category", "channel", "region", "pack_type"]
DOUBLE_COLUMNS = ["price_unit", "units_sold"]
INT_COLUMNS = ["promotion_flag", "delivery_days", "stock_available"]
LONG_COLUMNS = ["delivered_qty"]

# A comma is a separator only when an even number of quotes follows it.
FIELD_SPLIT = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


class FeedInputMissing(FileNotFoundError):
    """The extract input does not exist."""


class MissingDateColumn(ValueError):
    """An extract file's header does not name the date column."""


def clean_line(line: Column) -> Column:
    """Removes a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def _unquote(f: Column) -> Column:
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = f.substr(F.lit(2), F.length(f) - 2)
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(f)


def split_fields(text: Column) -> Column:
    """Array of field texts with enclosing quotes removed."""
    return F.transform(F.split(text, FIELD_SPLIT, -1), _unquote)


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its column names, from line 1 without a BOM."""
    first = lines.where(F.col("line_no") == 1).select(
        "file_name", F.regexp_replace(clean_line(F.col("line")), "^﻿", "").alias("_text"))
    return first.select("file_name", split_fields(F.col("_text")).alias("names"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines after the header, carriage returns removed."""
    return (lines.where(F.col("line_no") > 1)
            .select("file_name", "line_no", clean_line(F.col("line")).alias("_text"))
            .where(F.trim(F.col("_text")) != ""))


def _pos_col(name: str) -> str:
    return f"_pos_{name}"


def pick(name: str) -> Column:
    """The field under header ``name`` (positions are resolved once per
    file on the header side), NULL for a missing-value token."""
    v = F.get(F.col("fields"), F.col(_pos_col(name)))
    return F.when(~v.isin(MISSING_TOKENS), v)


def _to_int(text: Column, kind: str) -> Column:
    """Integer parse that also accepts an integral decimal such as '5.0'."""
    as_double = text.try_cast("double")
    integral = F.when(as_double == F.floor(as_double), as_double.try_cast(kind))
    return F.coalesce(text.try_cast(kind), integral)


def header_positions(names: DataFrame) -> DataFrame:
    """One row per file: its header names and the 0-based field position of
    every daily column (-1 when the header lacks it)."""
    return names.select(
        "file_name", "names",
        *[(F.array_position(F.col("names"), F.lit(c)) - 1).cast("int").alias(_pos_col(c)) for c in DAILY_COLUMNS])


def fields_table(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header positions and split fields. The
    header table has one small row per file; adaptive execution broadcasts
    it when its measured size allows, leaving the lines where they are."""
    return data_lines(lines).join(header_positions(headers(lines)), "file_name", "left").withColumn(
        "fields", split_fields(F.col("_text")))


def typed_rows(fielded: DataFrame) -> DataFrame:
    """Typed columns picked by header name; adds ``date_text`` (the raw
    date field) and ``date`` (parsed, null when it does not parse)."""
    date = [pick("date").alias("date_text"), parse_day(pick("date")).alias("date")]
    return fielded.select("file_name", "line_no", *date, *typed_columns())


def typed_columns() -> list[Column]:
    """Every daily column but the date, from split fields and their positions."""
    cols = []
    cols += [pick(c).alias(c) for c in TEXT_COLUMNS]
    cols += [pick(c).try_cast("double").alias(c) for c in DOUBLE_COLUMNS]
    cols += [_to_int(pick(c), "int").alias(c) for c in INT_COLUMNS]
    cols += [_to_int(pick(c), "bigint").alias(c) for c in LONG_COLUMNS]
    return cols


OUTPUT_COLUMNS = ["file_name", "line_no", "date"] + TEXT_COLUMNS + [
    "price_unit", "promotion_flag", "delivery_days", "stock_available", "delivered_qty", "units_sold"]


def check_date_column(lines: DataFrame) -> None:
    """Raises :class:`MissingDateColumn` naming a file whose header lacks
    the date column. Reads only the header lines."""
    bad = headers(lines).where(~F.array_contains(F.col("names"), "date")).select("file_name").limit(1).collect()
    if bad:
        raise MissingDateColumn(f"extract file {bad[0][0]} has no 'date' column in its header")


def parse_feed(lines: DataFrame, check: bool = True) -> DataFrame:
    """Typed daily rows of every data line whose date parses; rows with a
    missing or malformed date are dropped. Repeated lines stay."""
    if check:
        check_date_column(lines)
    return typed_rows(fields_table(lines)).where(F.col("date").isNotNull()).select(*OUTPUT_COLUMNS)


def parse_feed_strict(lines: DataFrame, check: bool = True) -> DataFrame:
    """As :func:`parse_feed`, but a null date is kept and a non-null date
    that does not parse fails the job with an error quoting it."""
    if check:
        check_date_column(lines)
    # in a filter, so that it also runs where the date column isn't read
    t = typed_rows(fields_table(lines)).where(checked(F.lit(True), "date_text"))
    return t.select("file_name", "line_no", "date", "sku", "units_sold")


def validation_report(lines: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Per file: whether the header names every daily column, how many
    non-blank data lines it has, and how many of them are kept or dropped
    for a missing or malformed date."""
    required = required or DAILY_COLUMNS
    hdr = headers(lines).select(
        "file_name", F.forall(F.array(*[F.lit(c) for c in required]),
                              lambda c: F.array_contains(F.col("names"), c)).alias("header_ok"))
    t = typed_rows(fields_table(lines))
    counts = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count(F.col("date")).alias("kept"))
    return (hdr.join(counts, "file_name", "left")
            .select("file_name", F.coalesce("header_ok", F.lit(False)).alias("header_ok"),
                    F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
                    F.coalesce("kept", F.lit(0)).cast("bigint").alias("kept"))
            .withColumn("dropped", F.col("data_lines") - F.col("kept")))
