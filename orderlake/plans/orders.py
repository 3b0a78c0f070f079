"""Order exports: binding, auditing and loading into the store's order family.

The export tree holds two layouts of one order-line record: the current one
under ``orders/`` and the legacy one under ``orders/legacy/``. Every plan
here reads the lines once, binds each file with the layout of its folder and
classifies each line as short_row, header, empty_key or accepted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import row_key
from orderlake.layouts import (
    COMPANY_HEADER,
    ORDER_COLUMNS,
    ORDER_FAMILY,
    ORDER_LAYOUTS,
    ORDERS_CURRENT,
    ORDERS_LEGACY,
    Layout,
)
from orderlake.operators.bind import bind_by_path
from orderlake.operators.quality import ACCEPTED, EMPTY_KEY, SHORT_ROW, classify, drop_header_rows
from orderlake.operators.upsert import VERSION_COLUMNS, upsert_latest, upsert_with_rejects
from orderlake.sources.lines import path_in, split_lines
from orderlake.sources.store import family_rows

ORDER_TABLE_COLUMNS = ("row_key", *ORDER_COLUMNS)
BOUND_COLUMNS = ("file_path", "line_no", "layout", *ORDER_COLUMNS)


def order_lines(order_files: DataFrame, layouts: Sequence[Layout] = ORDER_LAYOUTS) -> DataFrame:
    """Every order line of the given layouts' folders, decoded, bound and classified.

    Columns: file_path, line_no, delivered_at, line, text, fields, layout,
    n_fields, the eight order columns and status.
    """
    in_layouts = F.lit(False)
    for layout in layouts:
        in_layouts = in_layouts | path_in(layout)
    bound = bind_by_path(split_lines(order_files.where(in_layouts)), layouts)
    return classify(bound, layouts)


def orders_current_layout(order_files: DataFrame) -> DataFrame:
    """The eight fields of every current-layout line with at least 12 fields,
    headers and repeats included."""
    return (order_lines(order_files, (ORDERS_CURRENT,)).where(F.col("_wide_enough"))
            .select("file_path", "line_no", *ORDER_COLUMNS))


def orders_legacy_layout(order_files: DataFrame) -> DataFrame:
    """The eight fields of every legacy-layout line with at least 10 fields."""
    return (order_lines(order_files, (ORDERS_LEGACY,)).where(F.col("_wide_enough"))
            .select("file_path", "line_no", *ORDER_COLUMNS))


def union_orders(order_files: DataFrame) -> DataFrame:
    """Rows of both layouts with their layout name, all kept. Each file is read
    with the layout of its folder only, in a single scan."""
    return order_lines(order_files).where(F.col("_wide_enough")).select(*BOUND_COLUMNS)


def order_rows_without_headers(order_files: DataFrame) -> DataFrame:
    """:func:`union_orders` without header lines, wherever they occur."""
    return drop_header_rows(union_orders(order_files), "company", COMPANY_HEADER)


def keyed_order_rows(order_files: DataFrame) -> DataFrame:
    """Order rows with a non-empty ID keyed by the reversed ID:
    file_path, line_no, order_id, row_key."""
    return (order_rows_without_headers(order_files).where(F.col("order_id") != "")
            .select("file_path", "line_no", "order_id", row_key("order_id").alias("row_key")))


def rejected_records(order_files: DataFrame, layouts: Sequence[Layout] = ORDER_LAYOUTS) -> DataFrame:
    """Lines that cannot be loaded, with the reason: short_row or empty_key.

    Accepted, header and rejected lines together are exactly all lines.
    """
    return (order_lines(order_files, layouts).where(F.col("status").isin(SHORT_ROW, EMPTY_KEY))
            .select("file_path", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")))


def rejects_by_day(order_files: DataFrame) -> DataFrame:
    """Rejected order lines per delivery day and reason, with the number of
    files they came from, to spot an export run that went wrong."""
    return (order_lines(order_files).where(F.col("status").isin(SHORT_ROW, EMPTY_KEY))
            .groupBy(F.to_date("delivered_at").alias("delivery_date"), F.col("status").alias("reason"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_path").alias("files")))


def accepted_order_lines(order_files: DataFrame, layouts: Sequence[Layout] = ORDER_LAYOUTS,
                         strict: bool = False) -> DataFrame:
    """Accepted lines keyed for the store: row_key, the order columns and the
    line's version (delivered_at, file_path, line_no), plus layout.

    With ``strict`` a short or empty-key line fails the job instead of being
    left for :func:`rejected_records`.
    """
    status = F.col("status")
    keep = status == ACCEPTED
    if strict:
        failure = F.raise_error(F.concat(F.lit("rejected order line "), F.col("file_path"), F.lit(":"),
                                         F.col("line_no").cast("string"), F.lit(" "), status))
        keep = F.when(status.isin(SHORT_ROW, EMPTY_KEY), failure).otherwise(keep)
    return (order_lines(order_files, layouts).where(keep)
            .select(row_key("order_id").alias("row_key"), *ORDER_COLUMNS, *VERSION_COLUMNS, "layout"))


def stored_orders(store_cells: DataFrame) -> DataFrame:
    """The order family as stored: one row per key, latest value per cell."""
    return family_rows(store_cells, ORDER_FAMILY)


def upsert_orders(existing: DataFrame, accepted: DataFrame) -> DataFrame:
    """Merge accepted lines into an order family table; versions are kept."""
    return upsert_latest(existing, accepted, "row_key", ORDER_TABLE_COLUMNS)


def load_orders(order_files: DataFrame, store_cells: DataFrame,
                layouts: Sequence[Layout] = ORDER_LAYOUTS, strict: bool = False) -> DataFrame:
    """The order family after loading the lines of ``layouts`` over the stored
    family: one row per key, last write wins, with version columns."""
    return upsert_orders(stored_orders(store_cells), accepted_order_lines(order_files, layouts, strict))


def load_orders_with_rejects(order_files: DataFrame, store_cells: DataFrame,
                             layouts: Sequence[Layout] = ORDER_LAYOUTS) -> DataFrame:
    """:func:`load_orders` and the lines it rejects, told apart by ``status``, from one scan."""
    lines = order_lines(order_files, layouts).withColumn("row_key", row_key("order_id"))
    return upsert_with_rejects(stored_orders(store_cells), lines, "row_key", ORDER_TABLE_COLUMNS)


def order_family(loaded: DataFrame) -> DataFrame:
    """A loaded order family without its version columns."""
    return loaded.select(*ORDER_TABLE_COLUMNS)


def list_order_dates(order_files: DataFrame) -> DataFrame:
    """The date text of every raw current-layout line, headers and repeats kept."""
    return orders_current_layout(order_files).select("file_path", "line_no", "order_date")
