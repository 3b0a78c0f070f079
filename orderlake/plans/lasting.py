"""The lasting store: all families as cells in one folder, one version per load.

Layout under the store's folder::

    cells/v=<n>/family=<family>   row_key, qualifier, value, written_at, file_path, line_no
    rejects/v=<n>                 family, file_path, line_no, line, reason

``file_path`` and ``line_no`` name the line that wrote a cell; they are NULL for cells
that were there before the first load. A load writes a new version and leaves
the older ones as they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.layouts import DETAIL_FAMILY, FAMILY_QUALIFIERS, ORDER_FAMILY, SUMMARY_FAMILY
from orderlake.operators.upsert import VERSION_COLUMNS, latest_per_key
from orderlake.plans import ledger, orders
from orderlake.sinks import complete_versions, write_table
from orderlake.sources.store import scan_keyed

CELL_COLUMNS = ("row_key", "family", "qualifier", "value", "written_at")
_LINE = {"file_path": "string", "line_no": "int"}


def _cells_of(accepted: DataFrame, family: str) -> DataFrame:
    """Accepted lines as row_key, family, version and an array of their cells."""
    cells = F.array(*(F.struct(F.lit(q).alias("qualifier"), F.col(c).alias("value")) for q, c in FAMILY_QUALIFIERS[family]))
    return accepted.select("row_key", F.lit(family).alias("family"), *VERSION_COLUMNS, cells.alias("cells"))


def refresh(cells: DataFrame, order_files: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """The store's cells after loading all order and ledger lines.

    The last line of a key in (delivered_at, file_path, line_no) writes every cell of its
    layout. It gives way only to a later line of an earlier load; cells that no line
    wrote are replaced whatever their time. All other cells stay in their newest version.

    Loading the same lines again changes nothing, nor does the order in which
    batches are loaded. Only keys are compared with the stored cells, so the new cells
    themselves are not shuffled.
    """
    accepted = [_cells_of(orders.accepted_order_lines(order_files), ORDER_FAMILY),
                *(_cells_of(ledger.accepted_ledger_lines(ledger_files, f), f) for f in (SUMMARY_FAMILY, DETAIL_FAMILY))]
    winners = latest_per_key(reduce(DataFrame.union, accepted), ["row_key", "family"], VERSION_COLUMNS)
    if "file_path" in cells.columns:
        loaded = (cells.where("file_path is not null").groupBy("row_key", "family")
                  .agg(F.max(F.struct("written_at", "file_path", "line_no")).alias("standing")))
        winners = (winners.join(loaded, ["row_key", "family"], "left")
                   .where(F.col("standing").isNull() | (F.struct(*VERSION_COLUMNS) >= F.col("standing"))))
        newest = cells
    else:
        newest = scan_keyed(cells).withColumns({c: F.lit(None).cast(t) for c, t in _LINE.items()})
    winners = winners.select("row_key", "family", *VERSION_COLUMNS, "cells").checkpoint()

    written = F.lit(False)
    for family, qualifiers in FAMILY_QUALIFIERS.items():
        written |= (F.col("family") == family) & F.col("qualifier").isin([q for q, _ in qualifiers])
    replaced = winners.select("row_key", "family", F.lit(True).alias("_loaded"))
    kept = (newest.join(replaced, ["row_key", "family"], "left")
            .where(F.col("_loaded").isNull() | ~written))
    new = winners.select("row_key", "family", F.inline("cells"), F.col("delivered_at").alias("written_at"), *_LINE)
    return kept.select(*CELL_COLUMNS, *_LINE).union(new.select(*CELL_COLUMNS, *_LINE))


def rejects(order_files: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Every line that a family cannot take, with the reason."""
    return (orders.rejected_records(order_files).select(F.lit(ORDER_FAMILY).alias("family"), "*")
            .union(ledger.ledger_rejected_records(ledger_files)))


def write_version(cells: DataFrame, rejected: DataFrame, store_dir: str) -> int:
    """Write the store's next version; its cells come last, as they complete it."""
    root = store_dir.rstrip("/")
    spark = cells.sparkSession
    version = 1 + max([0, *complete_versions(spark, f"{root}/cells", "v="), *complete_versions(spark, f"{root}/rejects", "v=")])
    write_table(rejected, f"{root}/rejects/v={version}")
    cells.write.partitionBy("family").parquet(f"{root}/cells/v={version}")
    return version


def read_cells(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """The newest version's cells, with the lines that wrote them; None if there is no version."""
    root = store_dir.rstrip("/")
    versions = complete_versions(spark, f"{root}/cells", "v=")
    if not versions:
        return None
    schema = "row_key string, qualifier string, value string, written_at timestamp_ntz, file_path string, " \
             "line_no int, family string"
    return (spark.read.schema(schema).parquet(f"{root}/cells/v={versions[-1]}")
            .select(*CELL_COLUMNS, *_LINE))
