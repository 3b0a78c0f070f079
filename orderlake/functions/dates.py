"""Dates as the exports write them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three date forms the exports use: YYYY-MM-DD, YYYY/M/D with one or two
# digits for month and day, and YYYYMMDD. ASCII digits only, nothing trimmed.
_DASHED = r"^(\d{4})-(\d{2})-(\d{2})\z"
_SLASHED = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
_COMPACT = r"^(\d{4})(\d{2})(\d{2})\z"


def _from_parts(text: Column, pattern: str) -> Column:
    year = F.regexp_extract(text, pattern, 1)
    month = F.lpad(F.regexp_extract(text, pattern, 2), 2, "0")
    day = F.lpad(F.regexp_extract(text, pattern, 3), 2, "0")
    return F.try_to_date(F.concat_ws("-", year, month, day), "yyyy-MM-dd")


def parse_export_date(text: Column | str) -> Column:
    """The calendar date of an export date text, or NULL if it is in none of
    the three forms or names no real day (such as 2022-02-30)."""
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(text.rlike(_DASHED), _from_parts(text, _DASHED))
        .when(text.rlike(_SLASHED), _from_parts(text, _SLASHED))
        .when(text.rlike(_COMPACT), _from_parts(text, _COMPACT))
    )
