"""Loads that run as exports land.

A landing folder receives line-table files (Parquet with the columns of
:data:`orderlake.sources.lines.LINE_SCHEMA`), each holding the lines of one
export file. Structured Streaming picks them up oldest first, a few files per
micro-batch, and records its progress in a checkpoint folder.

Where all exports already lie in one line table, the landing folder of a family load
receives announcements instead: files with the columns of :data:`EXPORT_SCHEMA`, one
row per export. A batch then reads the exports it names from the table, each whole
and all in parallel.

A family load keeps, under its table folder:

* ``delta/batch=<id>``: the winning line per key of micro-batch ``id``, with
  its version (delivered_at, file_path, line_no). A batch writes only this,
  so its cost follows the batch, not the table.
* ``base/v=<id>``: every ``compact_every`` batches, the family merged with
  all deltas up to batch ``id``.

The current family is the newest base merged with the later deltas. Rows
carry their version and a merge keeps the greatest, so merging is order-free
and idempotent: a micro-batch replayed after a failure rewrites its own delta
with the same rows, and nothing is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.layouts import DETAIL_FAMILY
from orderlake.operators.feedback import clean_complaints
from orderlake.operators.upsert import VERSION_COLUMNS, latest_per_key, upsert_latest
from orderlake.plans import ledger, orders
from orderlake.sinks import complete_versions
from orderlake.sources.feedback import read_complaints
from orderlake.sources.lines import LINE_SCHEMA

VERSION_PREFIX = "v="
BATCH_PREFIX = "batch="
COMPACT_EVERY = 10
# Files per micro-batch. Every file lands whole in one batch and batches keep
# delivery order; taking a few files at once spreads the fixed cost of a
# micro-batch (planning, offset and commit logs) over more lines.
FILES_PER_BATCH = 8
EXPORT_SCHEMA = "file_path string, delivered_at timestamp_ntz"


def landing_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = FILES_PER_BATCH,
                   schema: str = LINE_SCHEMA) -> DataFrame:
    """The files of a landing folder as a stream, oldest first."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("maxFileAge", "36500d")
            .parquet(landing_dir))


def version_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/{VERSION_PREFIX}{batch_id}"


def _delta_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/delta/{BATCH_PREFIX}{batch_id}"


def _base_path(table_dir: str, batch_id: int) -> str:
    return f"{table_dir.rstrip('/')}/base/{VERSION_PREFIX}{batch_id}"


def current_family(spark: SparkSession, table_dir: str, initial: DataFrame, key: str,
                   columns: Sequence[str], upto: int | None = None) -> DataFrame:
    """The family after every delta (up to batch ``upto``): newest base, or
    ``initial`` if there is none yet, merged with the later deltas."""
    bases = [b for b in complete_versions(spark, f"{table_dir.rstrip('/')}/base", VERSION_PREFIX)
             if upto is None or b <= upto]
    start = bases[-1] if bases else -1
    family = spark.read.parquet(_base_path(table_dir, start)) if bases else initial
    deltas = [d for d in complete_versions(spark, f"{table_dir.rstrip('/')}/delta", BATCH_PREFIX)
              if d > start and (upto is None or d <= upto)]
    if not deltas:
        return family
    later = spark.read.parquet(*[_delta_path(table_dir, d) for d in deltas])
    return upsert_latest(family, later, key, columns)


def _write_manifest(spark: SparkSession, table_dir: str, batch_id: int) -> None:
    """Record the table version after a batch: its base (NULL: the initial family) and deltas."""
    root = table_dir.rstrip("/")
    base = max((b for b in complete_versions(spark, f"{root}/base", VERSION_PREFIX) if b <= batch_id), default=None)
    deltas = [d for d in complete_versions(spark, f"{root}/delta", BATCH_PREFIX)
              if d <= batch_id and (base is None or d > base)]
    (spark.createDataFrame([(batch_id, base, deltas)], "batch long, base long, deltas array<long>")
     .coalesce(1).write.mode("overwrite").json(f"{root}/manifest/{BATCH_PREFIX}{batch_id}"))


def _family_batches(table_dir: str, initial: Callable[[], DataFrame], key: str, columns: Sequence[str],
                    accepted: Callable[[DataFrame], DataFrame],
                    rejects: Callable[[DataFrame], DataFrame] | None, compact_every: int):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if rejects is not None:
            rejects(batch).write.mode("overwrite").parquet(
                f"{table_dir.rstrip('/')}/rejects/{BATCH_PREFIX}{batch_id}")
        winners = latest_per_key(accepted(batch), key, VERSION_COLUMNS).select(key, *columns[1:],
                                                                              *VERSION_COLUMNS)
        winners.write.mode("overwrite").parquet(_delta_path(table_dir, batch_id))
        # A replayed batch finds its base complete, and may be reading it.
        base_dir = f"{table_dir.rstrip('/')}/base"
        if (batch_id + 1) % compact_every == 0 and batch_id not in complete_versions(spark, base_dir, VERSION_PREFIX):
            merged = current_family(spark, table_dir, initial(), key, columns, upto=batch_id)
            merged.write.mode("overwrite").parquet(_base_path(table_dir, batch_id))
        _write_manifest(spark, table_dir, batch_id)
    return run


def _start(spark: SparkSession, landing_dir: str, checkpoint_dir: str, run, available_now: bool,
           files_per_batch: int, lines: DataFrame | None) -> StreamingQuery:
    def named(exports: DataFrame, batch_id: int) -> None:
        run(lines.join(exports.distinct(), ["file_path", "delivered_at"], "left_semi"), batch_id)

    stream = landing_stream(spark, landing_dir, files_per_batch, LINE_SCHEMA if lines is None else EXPORT_SCHEMA)
    writer = stream.writeStream.foreachBatch(run if lines is None else named).option(
        "checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_order_load(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                     stored_family: DataFrame, available_now: bool = True,
                     compact_every: int = COMPACT_EVERY, files_per_batch: int = FILES_PER_BATCH,
                     lines: DataFrame | None = None) -> StreamingQuery:
    """Upsert landing order files into the order family, file by file.

    Each batch is decoded, bound by folder layout, headers dropped, short and
    empty-key lines written to ``<table>/rejects`` with their reason, and the
    accepted lines' winners written as the batch's delta. ``stored_family``
    is the family before the first batch; read the result with
    :func:`current_order_family`. With ``lines`` the landing folder holds
    announcements of exports in that line table.
    """
    run = _family_batches(table_dir, lambda: stored_family, "row_key", orders.ORDER_TABLE_COLUMNS,
                          orders.accepted_order_lines, orders.rejected_records, compact_every)
    return _start(spark, landing_dir, checkpoint_dir, run, available_now, files_per_batch, lines)


def current_order_family(spark: SparkSession, table_dir: str, stored_family: DataFrame,
                         upto: int | None = None) -> DataFrame:
    """The order family after every micro-batch, or as of batch ``upto``."""
    return current_family(spark, table_dir, stored_family, "row_key", orders.ORDER_TABLE_COLUMNS, upto)


def start_ledger_load(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      stored_family: DataFrame, family: str = DETAIL_FAMILY, available_now: bool = True,
                      compact_every: int = COMPACT_EVERY, files_per_batch: int = FILES_PER_BATCH,
                      lines: DataFrame | None = None) -> StreamingQuery:
    """Upsert landing ledger snapshots into the detail (or summary) family,
    quarantining lines too short for it or with an empty ID. ``lines`` as in
    :func:`start_order_load`."""
    columns = ("row_key", *ledger.FAMILY_LAYOUTS[family].columns)
    run = _family_batches(table_dir, lambda: stored_family, "row_key", columns,
                          lambda batch: ledger.accepted_ledger_lines(batch, family),
                          lambda batch: ledger.rejected_ledger_lines(batch, family), compact_every)
    return _start(spark, landing_dir, checkpoint_dir, run, available_now, files_per_batch, lines)


def current_ledger_family(spark: SparkSession, table_dir: str, stored_family: DataFrame,
                          family: str = DETAIL_FAMILY, upto: int | None = None) -> DataFrame:
    """The ledger family after every micro-batch, or as of batch ``upto``."""
    return current_family(spark, table_dir, stored_family, "row_key",
                          ("row_key", *ledger.FAMILY_LAYOUTS[family].columns), upto)


def complaint_counts_stream(lines: DataFrame) -> DataFrame:
    """Running clean-complaint counts per (delivery_date, complaint_product).

    The state holds one count per delivery day and product, so a file that
    lands late still adds to its own day; no watermark drops it.
    """
    complaints = clean_complaints(read_complaints(lines))
    return (complaints.groupBy(F.to_date("delivered_at").alias("delivery_date"), "complaint_product")
            .agg(F.count(F.lit(1)).alias("complaints")))


def start_complaint_counts(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                           available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Keep complaint counts current as complaint files land; each batch
    writes the complete counts (one row per day and product) as a new table
    version."""
    def run(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(version_path(table_dir, batch_id))

    writer = (complaint_counts_stream(landing_stream(spark, landing_dir, files_per_batch)).writeStream
              .outputMode("complete").foreachBatch(run).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_counts(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The newest complete complaint counts, or None before the first batch."""
    versions = complete_versions(spark, table_dir, VERSION_PREFIX)
    return spark.read.parquet(version_path(table_dir, versions[-1])) if versions else None
