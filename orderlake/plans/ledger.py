"""Subscription ledger snapshots: binding, auditing and loading into the
store's summary (C1) and detail (C2) families.

The summary reader needs 45 fields and the detail reader 84, so a line of 45
to 83 fields loads into the summary family only.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import row_key
from orderlake.layouts import DETAIL_FAMILY, LEDGER_DETAIL, LEDGER_SUMMARY, SUMMARY_FAMILY, Layout
from orderlake.operators.bind import bind_by_path
from orderlake.operators.quality import ACCEPTED, EMPTY_KEY, SHORT_ROW, classify
from orderlake.operators.upsert import VERSION_COLUMNS, upsert_latest, upsert_with_rejects
from orderlake.sources.lines import path_in, split_lines
from orderlake.sources.store import family_rows

FAMILY_LAYOUTS = {SUMMARY_FAMILY: LEDGER_SUMMARY, DETAIL_FAMILY: LEDGER_DETAIL}


def _bound(ledger_files: DataFrame, layout: Layout) -> DataFrame:
    return classify(bind_by_path(split_lines(ledger_files), (layout,)), (layout,))


def ledger_summary(ledger_files: DataFrame) -> DataFrame:
    """The 11 summary fields of every line with at least 45 fields, headers included."""
    return (_bound(ledger_files, LEDGER_SUMMARY).where(F.col("_wide_enough"))
            .select("file_path", "line_no", *LEDGER_SUMMARY.columns))


def ledger_detail(ledger_files: DataFrame) -> DataFrame:
    """The 58 named detail fields of every line with at least 84 fields."""
    return (_bound(ledger_files, LEDGER_DETAIL).where(F.col("_wide_enough"))
            .select("file_path", "line_no", *LEDGER_DETAIL.columns))


def accepted_ledger_lines(ledger_files: DataFrame, family: str) -> DataFrame:
    layout = FAMILY_LAYOUTS[family]
    return (_bound(ledger_files, layout).where(F.col("status") == ACCEPTED)
            .select(row_key("subscription_id").alias("row_key"), *layout.columns, *VERSION_COLUMNS))


def rejected_ledger_lines(ledger_files: DataFrame, family: str) -> DataFrame:
    """Lines the family's load cannot take, with the reason (short_row or empty_key)."""
    layout = FAMILY_LAYOUTS[family]
    return (_bound(ledger_files, layout).where(F.col("status").isin(SHORT_ROW, EMPTY_KEY))
            .select("file_path", "line_no", F.col("text").alias("line"), F.col("status").alias("reason")))


def ledger_rejected_records(ledger_files: DataFrame) -> DataFrame:
    """Every ledger line a family load cannot take, once per family: the
    summary load needs 45 fields and the detail load 84, and both need a
    non-empty ID. Columns: family, file_path, line_no, line, reason."""
    size, reasons = F.coalesce(F.size("fields"), F.lit(0)), []
    for family, layout in FAMILY_LAYOUTS.items():
        record_id = F.get("fields", F.lit(dict(layout.fields)[layout.key]))
        reason = F.when(size < layout.width, SHORT_ROW).when(record_id == "", EMPTY_KEY)
        reasons.append(F.struct(F.lit(family).alias("family"), reason.alias("reason")))
    # Each line is read and decoded once for both families.
    return (split_lines(ledger_files)
            .select("file_path", "line_no", F.col("text").alias("line"), F.inline(F.array(*reasons)))
            .where("reason is not null").select("family", "file_path", "line_no", "line", "reason"))


def load_ledger(ledger_files: DataFrame, store_cells: DataFrame, family: str) -> DataFrame:
    """The summary or detail family after loading the ledger over the stored
    family: one row per key, last write wins, version columns kept."""
    layout = FAMILY_LAYOUTS[family]
    return upsert_latest(family_rows(store_cells, family), accepted_ledger_lines(ledger_files, family),
                         "row_key", ("row_key", *layout.columns))


def load_ledger_with_rejects(ledger_files: DataFrame, store_cells: DataFrame, family: str) -> DataFrame:
    """:func:`load_ledger` and the lines the family cannot take, told apart by ``status``, from one scan."""
    layout = FAMILY_LAYOUTS[family]
    lines = _bound(ledger_files, layout).withColumn("row_key", row_key("subscription_id"))
    return upsert_with_rejects(family_rows(store_cells, family), lines, "row_key", ("row_key", *layout.columns))


def ledger_families(store_cells: DataFrame, ledger_files: DataFrame | None = None,
                    columns: dict[str, Sequence[str]] | None = None) -> DataFrame:
    """Both families in one row per key, as structs named for them, from one pass over the ledger.

    A struct is NULL where the key has no row in the family. ``columns`` narrows the structs; without
    ``ledger_files`` the stored families are taken as they are.
    """
    wanted = {f: [c for c in layout.columns if columns is None or c in columns[f]] for f, layout in FAMILY_LAYOUTS.items()}
    kinds = {f: "struct<" + ",".join(f"{c}:string" for c in names) + ">" for f, names in wanted.items()}
    version = {"delivered_at": "timestamp_ntz", "file_path": "string", "line_no": "int"}
    parts = [family_rows(store_cells, family).select(
        "row_key", *(F.lit(None).cast(t).alias(c) for c, t in version.items()),
        *((F.struct(*wanted[f]) if f == family else F.lit(None).cast(kinds[f])).alias(f) for f in wanted))
        for family in wanted]
    if ledger_files is not None:
        structs, record_id = [], F.get("fields", F.lit(dict(LEDGER_SUMMARY.fields)[LEDGER_SUMMARY.key]))
        for family, layout in FAMILY_LAYOUTS.items():
            at = dict(layout.fields)
            header = F.get("fields", F.lit(at[layout.header_column])).eqNullSafe(layout.header_text)
            taken = path_in(layout) & (F.size("fields") >= layout.width) & ~header & (record_id != "")
            structs.append(F.when(taken, F.struct(*(F.get("fields", F.lit(at[c])).alias(c) for c in wanted[family])))
                           .alias(family))
        parts.append(split_lines(ledger_files).select(row_key(record_id).alias("row_key"), *VERSION_COLUMNS, *structs)
                     .where(" or ".join(f"{f} is not null" for f in wanted)))
    newest = [F.max_by(f, F.when(F.col(f).isNotNull(), F.struct(*VERSION_COLUMNS))).alias(f) for f in wanted]
    return reduce(DataFrame.union, parts).groupBy("row_key").agg(*newest)


def family_columns(loaded: DataFrame, family: str) -> DataFrame:
    return loaded.select("row_key", *FAMILY_LAYOUTS[family].columns)


LINE_CLASSES = ("under_45", "header", "empty_key", "summary_only", "full")


def ledger_line_class() -> Column:
    """The class of a split ledger line, first match wins: under_45, header, empty_key, summary_only (45-83 fields), full (84+)."""
    size, record_id = F.size("fields"), F.get("fields", F.lit(0))
    return (F.when(size < LEDGER_SUMMARY.width, "under_45")
            .when(record_id == LEDGER_SUMMARY.header_text, "header")
            .when(record_id == "", "empty_key")
            .when(size < LEDGER_DETAIL.width, "summary_only")
            .otherwise("full"))


def ledger_load_audit(ledger_files: DataFrame) -> DataFrame:
    """Per file: lines and the count of each of :func:`ledger_line_class`."""
    lines = split_lines(ledger_files).select("file_path", ledger_line_class().alias("_class"))
    return lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), *[F.count(F.when(F.col("_class") == c, 1)).alias(c) for c in LINE_CLASSES])


def subscription_history(accepted: DataFrame) -> DataFrame:
    """Per subscription, the periods in which its status and revenue stayed the same.

    ``accepted`` holds the detail lines of all snapshots. Of a subscription's lines in
    one delivery the last counts. A period runs from its first delivery to the next
    period's; the last one is open (``valid_to`` NULL). A state that comes back starts a
    new period, and a snapshot without the subscription ends none.

    Lines are first reduced to one per subscription and delivery, with a partial
    aggregate before the shuffle, so a window never holds more rows than deliveries.
    """
    state = F.struct("order_status", "est_month_revenue")
    snapshots = (accepted.groupBy("subscription_id", "delivered_at")
                 .agg(F.max_by(state, F.struct("file_path", "line_no")).alias("state")))
    in_order = Window.partitionBy("subscription_id").orderBy("delivered_at")
    return (snapshots.withColumn("before", F.lag("state").over(in_order))
            .where(F.col("before").isNull() | (F.col("before") != F.col("state")))
            .select("subscription_id", "state.*", F.col("delivered_at").alias("valid_from"),
                    F.lead("delivered_at").over(in_order).alias("valid_to")))
