"""Null handling for dirty numeric and text inputs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that mean "missing" in the extract files.
MISSING_TOKENS = ["", "NA", "N/A", "null", "NaN"]


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL so that null-skipping aggregates skip it too."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def missing_to_null(c: Column | str, tokens: list[str] | None = None) -> Column:
    """A text field equal to one of the missing-value tokens becomes NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(tokens if tokens is not None else MISSING_TOKENS), col)
