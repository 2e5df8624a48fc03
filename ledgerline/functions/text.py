"""Text keys used for comparisons that ignore case or padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rtrim_lower(col: str | Column) -> Column:
    """Value with trailing spaces removed and case folded.

    This is the class key of a case-insensitive collation that ignores
    trailing spaces: leading spaces, inner spaces and accents still count.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def trim_lower(col: str | Column) -> Column:
    """Value with surrounding white space removed and case folded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def upper_trim(col: str | Column) -> Column:
    """Value with surrounding spaces removed, upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.trim(c))
