"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space in the Unicode sense (spaces, tabs, line breaks, no-break and
# other separator spaces), written so that Java and RE2 regexes agree.
WHITE_SPACE = r"[\t\n\x{0B}\f\r \x{85}\p{Z}]"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space, no-break spaces included."""
    return F.regexp_replace(c, f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")
