"""Satisfaction surveys and complaint tickets.

Two readings exist. The CSV reading honours double quotes, skips the first
line of each file and blank lines, and gives NULL for an empty or missing
field. The *wide* reading splits the full exports on every comma, like the
order readers, so a quoted comma shifts the later fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import first_csv_fields
from orderlake.layouts import (
    COMPLAINT_COLUMNS,
    COMPLAINT_FULL,
    COMPLAINT_NARROW,
    COMPLAINT_WIDE,
    SATISFACTION_COLUMNS,
    SURVEY_FULL,
    SURVEY_NARROW,
    SURVEY_WIDE,
    Layout,
)
from orderlake.operators.bind import bind_by_path
from orderlake.sources.lines import decode_lines, path_in, split_lines


def read_csv_lines(lines: DataFrame, layouts: Sequence[Layout], columns: Sequence[str],
                   *kept: Column) -> DataFrame:
    """Parse feedback lines as CSV and bind each file with the layout of its folder.

    One JVM CSV parse per line (``from_csv``) with a schema as wide as the
    widest layout; each layout then picks its positions. Columns:
    file_path, line_no, delivered_at, ``columns``, and ``kept`` expressions over the
    decoded ``text``.
    """
    width = max(layout.width for layout in layouts)
    schema = ", ".join(f"f{i} string" for i in range(width))
    in_any = F.lit(False)
    for layout in layouts:
        in_any = in_any | path_in(layout)
    parsed = (
        decode_lines(lines.where(in_any & (F.col("line_no") > 1)))
        .where(F.col("text") != "")
        .withColumn("_csv", F.from_csv(first_csv_fields("text", width), schema, {"escape": '"'}))
    )
    bound = []
    for name in columns:
        value = F.lit(None).cast("string")
        for layout in reversed(layouts):
            pos = dict(layout.fields)[name]
            value = F.when(path_in(layout), F.col(f"_csv.f{pos}")).otherwise(value)
        bound.append(value.alias(name))
    return parsed.select("file_path", "line_no", "delivered_at", *bound, *kept)


def read_satisfaction(survey_lines: DataFrame) -> DataFrame:
    """Surveys of both layouts: file_path, line_no, delivered_at, company,
    overall_feeling, survey_date. Repeats are kept; text is as parsed."""
    return read_csv_lines(survey_lines, (SURVEY_NARROW, SURVEY_FULL), SATISFACTION_COLUMNS)


def read_complaints(complaint_lines: DataFrame) -> DataFrame:
    """Complaints of both layouts: file_path, line_no, delivered_at,
    complaint_date, company, complaint_product."""
    return read_csv_lines(complaint_lines, (COMPLAINT_NARROW, COMPLAINT_FULL), COMPLAINT_COLUMNS)


def _wide(lines: DataFrame, layout: Layout) -> DataFrame:
    bound = bind_by_path(split_lines(lines.where(path_in(layout))), (layout,))
    return (bound.where(F.col("_wide_enough"))
            .where(~F.col(layout.header_column).eqNullSafe(layout.header_text))
            .select("file_path", "line_no", *layout.columns))


def satisfaction_wide(survey_lines: DataFrame) -> DataFrame:
    """Full survey export by plain split: company 0, overall_feeling 14,
    survey_date 15; short and header lines dropped, '' kept."""
    return _wide(survey_lines, SURVEY_WIDE)


def complaints_wide(complaint_lines: DataFrame) -> DataFrame:
    """Full complaint export by plain split: complaint_date 0, company 6,
    complaint_product 10; short and header lines dropped, '' kept."""
    return _wide(complaint_lines, COMPLAINT_WIDE)
