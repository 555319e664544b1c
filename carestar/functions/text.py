"""Whitespace handling for landed text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve Latin-1 characters treated as whitespace around text fields:
# U+0009-U+000D, U+001C-U+0020, U+0085 (next line) and U+00A0 (no-break space).
WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0"

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing whitespace (tab and no-break space included)."""
    return F.btrim(col, F.lit(WHITESPACE))


def rtrim_spaces(col: Column) -> Column:
    """Remove trailing U+0020 spaces only, as fixed-width text comparison does."""
    return F.rtrim(col)
