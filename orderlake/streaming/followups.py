"""Complaints that follow an order within days, found while both exports land.

Order and complaint files land in two folders, each in order of delivery. The two streams are joined by company, product
type and time. Watermarks tell Spark which orders no later complaint can match, so the state
holds little more than the last 30 days. Which files share a batch makes no difference, as whichever side comes first
waits for the other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators.feedback import clean_complaints
from orderlake.plans.customers import company_norm
from orderlake.plans.orders import accepted_order_lines
from orderlake.plans.reports import spelling_norm
from orderlake.sources.feedback import read_complaints
from orderlake.streaming.loads import FILES_PER_BATCH, VERSION_PREFIX, landing_stream, version_path
from orderlake.sinks import complete_versions

WITHIN_DAYS = 30
# Lines may land later than younger ones by this much.
DISORDER = "1 day"
_COMPLAINT = "file_path string, line_no int, complaint_date string, company string, complaint_product string, " \
             "landed_at timestamp_ntz, order_landed_at timestamp_ntz"


def _clock(when: str) -> Column:
    """A time without zone as a timestamp, which watermarks need; read as UTC, it has no gaps."""
    return F.make_timestamp_ltz(F.year(when), F.month(when), F.day(when), F.hour(when), F.minute(when),
                                F.date_part(F.lit("SECOND"), when), F.lit("UTC"))


def complaints_after_orders(order_files: DataFrame, complaint_files: DataFrame, within_days: int = WITHIN_DAYS) -> DataFrame:
    """Each clean complaint with every delivery of a matching order at most ``within_days`` before its own.

    Both inputs are streams of lines. An order delivery counts once per company and product type, however many lines it has.
    """
    orders = (accepted_order_lines(order_files)
              .select(company_norm("company").alias("order_norm"), spelling_norm("product_type").alias("order_type"),
                      F.col("delivered_at").alias("order_landed_at"), _clock("delivered_at").alias("order_clock"))
              .where("order_norm <> '' and order_type <> ''")
              .withWatermark("order_clock", DISORDER).dropDuplicates(["order_norm", "order_type", "order_clock"]))
    complaints = (clean_complaints(read_complaints(complaint_files))
                  .select("file_path", "line_no", "complaint_date", "company", "complaint_product",
                          F.col("delivered_at").alias("landed_at"), _clock("delivered_at").alias("clock"),
                          company_norm("company").alias("norm"), spelling_norm("complaint_product").alias("type"))
                  .withWatermark("clock", DISORDER))
    soon = F.expr(f"order_clock <= clock and order_clock >= clock - interval {within_days} days")
    same = (F.col("norm") == F.col("order_norm")) & (F.col("type") == F.col("order_type"))
    return complaints.join(orders, same & soon).select(*(c.split()[0] for c in _COMPLAINT.split(", ")))


def start(spark: SparkSession, order_dir: str, complaint_dir: str, table_dir: str, checkpoint_dir: str,
          available_now: bool = True, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
    """Follow both landing folders; each batch writes what it finds under its own number, so a repeat adds nothing."""
    found = complaints_after_orders(landing_stream(spark, order_dir, files_per_batch),
                                    landing_stream(spark, complaint_dir, files_per_batch))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(version_path(table_dir, batch_id))

    writer = found.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current(spark: SparkSession, table_dir: str) -> DataFrame:
    """The complaints found so far, one row each, with the latest delivery of a matching order."""
    paths = [version_path(table_dir, v) for v in complete_versions(spark, table_dir, VERSION_PREFIX)]
    found = spark.read.schema(_COMPLAINT).parquet(*paths) if paths else spark.createDataFrame([], _COMPLAINT)
    complaint = [c for c in found.columns if c != "order_landed_at"]
    return found.groupBy(*complaint).agg(F.max("order_landed_at").alias("order_landed_at")).drop("line_no")
