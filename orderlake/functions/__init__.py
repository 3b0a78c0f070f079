"""Column expressions shared by the readers and reports. All are built-in
Spark SQL expressions, so they run inside whole-stage code generation."""

from orderlake.functions.text import (
    csv_field_count,
    decode_gbk,
    first_csv_fields,
    replacement_count,
    split_fields,
    strip_white,
    trim_spaces,
    without_trailing_cr,
)
from orderlake.functions.keys import row_key
from orderlake.functions.dates import parse_export_date

__all__ = [
    "csv_field_count",
    "decode_gbk",
    "first_csv_fields",
    "parse_export_date",
    "replacement_count",
    "row_key",
    "split_fields",
    "strip_white",
    "trim_spaces",
    "without_trailing_cr",
]
