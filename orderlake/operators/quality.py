"""Line classification: headers, rejects and accepted lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.layouts import Layout

SHORT_ROW = "short_row"
HEADER = "header"
EMPTY_KEY = "empty_key"
ACCEPTED = "accepted"


def line_status(layouts: Sequence[Layout]) -> Column:
    """Class of a bound line, first match wins: short_row (fewer fields than
    its layout's width; a blank line has one field, a NULL line none), header (the layout's
    header text, exactly, in its header column), empty_key (record ID ''),
    else accepted."""
    header = F.lit(False)
    key = F.lit(None).cast("string")
    for layout in reversed(layouts):
        is_layout = F.col("layout") == layout.name
        header = F.when(is_layout, F.col(layout.header_column).eqNullSafe(layout.header_text)).otherwise(header)
        key = F.when(is_layout, F.col(layout.key)).otherwise(key)
    return (
        F.when(~F.coalesce(F.col("_wide_enough"), F.lit(False)), F.lit(SHORT_ROW))
        .when(header, F.lit(HEADER))
        .when(key == "", F.lit(EMPTY_KEY))
        .otherwise(F.lit(ACCEPTED))
    )


def classify(bound: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Add ``status`` to lines bound by :func:`orderlake.operators.bind.bind_by_path`."""
    return bound.withColumn("status", line_status(layouts))


def drop_header_rows(rows: DataFrame, column: str, header_text: str) -> DataFrame:
    """Remove rows whose ``column`` is exactly the header text, wherever they
    occur. NULL and padded variants are kept."""
    return rows.where(~F.col(column).eqNullSafe(header_text))
