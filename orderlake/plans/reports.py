"""Audits and profiles of the exports and the loaded store.

Everything here aggregates before it joins, and joins on unique keys such as
(file_path, line_no), so a company or key that holds a large share of the
lines does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import csv_field_count, parse_export_date, strip_white, trim_spaces
from orderlake.layouts import ORDER_COLUMNS
from orderlake.operators.feedback import VALID_SCORES
from orderlake.operators.quality import ACCEPTED, EMPTY_KEY, HEADER, SHORT_ROW
from orderlake.operators.upsert import VERSION_COLUMNS
from orderlake.sources.lines import split_lines

# Order lines reach their order date at most this many days before delivery
# before they count as late.
LATE_AFTER_DAYS = 90


def load_audit(classified: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per order file: layout, line counts per class and the accepted lines
    that lost their key to a later line (exact repeats included).

    ``classified`` is :func:`orderlake.plans.orders.order_lines`; ``loaded``
    is a loaded order family with its version columns. Every winning row is
    one accepted line of the file it names, so a file's superseded lines are
    its accepted lines minus its winners: two aggregates per file, joined on
    the file, and no line is shuffled.
    """
    status = F.col("status")
    per_file = classified.groupBy("file_path", "layout").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(status == HEADER, 1)).alias("headers"),
        F.count(F.when(status == SHORT_ROW, 1)).alias("short_rows"),
        F.count(F.when(status == EMPTY_KEY, 1)).alias("empty_keys"),
        F.count(F.when(status == ACCEPTED, 1)).alias("accepted"),
    )
    winners = (loaded.where(F.col("file_path").isNotNull()).groupBy("file_path")
               .agg(F.count(F.lit(1)).alias("_winners")))
    return (per_file.join(winners, "file_path", "left")
            .withColumn("superseded", F.col("accepted") - F.coalesce("_winners", F.lit(0)))
            .drop("_winners"))


def late_order_lines(accepted: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Accepted lines delivered more than ``late_after_days`` after their order
    date, and lines whose date cannot be read (lag_days NULL)."""
    lag = F.datediff(F.to_date("delivered_at"), parse_export_date("order_date")).cast("int")
    return (accepted.withColumn("lag_days", lag)
            .where(F.col("lag_days").isNull() | (F.col("lag_days") > late_after_days))
            .select("file_path", "line_no", "order_id", "order_date", "lag_days"))


def duplicate_order_deliveries(accepted: DataFrame) -> DataFrame:
    """Order IDs accepted at least twice: deliveries, distinct files, distinct
    versions of the eight fields, and whether they disagree."""
    return (
        accepted.groupBy("order_id").agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.count_distinct("file_path").alias("files"),
            F.count_distinct(F.struct(*ORDER_COLUMNS)).alias("versions"),
        )
        .where(F.col("deliveries") >= 2)
        .withColumn("changed", F.col("versions") > 1)
    )


# order_change_log windows an order ID with more lines than this in runs: consecutive lines of one file, at most this
# many. So an order ID delivered millions of times is spread over many tasks.
RUN_LINES = 100_000


def order_change_log(accepted: DataFrame, run_lines: int = RUN_LINES) -> DataFrame:
    """Per order ID, one row per line and field that differs from the same
    field of the previous line, lines in delivery order; seq is 1-based.

    Delivery order is (delivered_at, file_path, line_no), so a run of one
    file's lines is contiguous in it. Each run is windowed on its own; a
    table of one row per run (its size and last line) is ordered per order ID
    to give each run its offset and the line before it. Only order IDs with
    more than ``run_lines`` lines need runs; all others are windowed whole.
    """
    # Each of these has over run_lines lines, so even a huge export has few of them to broadcast.
    long = F.broadcast(accepted.groupBy("order_id").agg(F.count(F.lit(1)).alias("_lines"))
                       .where(F.col("_lines") > run_lines).select(F.col("order_id").alias("_long")))
    is_long = F.col("order_id") == F.col("_long")
    run = F.struct("delivered_at", "file_path", F.floor((F.col("line_no") - 1) / run_lines).alias("part"))
    lines = accepted.join(long, is_long, "left").withColumn("_run", F.when(F.col("_long").isNotNull(), run))
    in_run = Window.partitionBy("order_id", "_run").orderBy(*VERSION_COLUMNS)
    local = lines.select(
        "_run", *VERSION_COLUMNS, *ORDER_COLUMNS,
        F.row_number().over(in_run).alias("_pos"),
        *[F.lag(c).over(in_run).alias(f"_prev_{c}") for c in ORDER_COLUMNS],
    )
    run_order = Window.partitionBy("order_id").orderBy("_run")
    runs = (
        accepted.join(long, is_long).groupBy("order_id", run.alias("_run"))
        .agg(F.count(F.lit(1)).alias("_size"), F.max_by(F.struct(*ORDER_COLUMNS), "line_no").alias("_last"))
        .select(
            "order_id", "_run",
            F.sum("_size").over(run_order.rowsBetween(Window.unboundedPreceding, -1)).alias("_offset"),
            F.lag("_last").over(run_order).alias("_before"),
        )
    )
    steps = local.join(runs, ["order_id", "_run"], "left").dropna(subset=["order_id", *VERSION_COLUMNS]).select(
        "order_id", "delivered_at", (F.coalesce("_offset", F.lit(0)) + F.col("_pos")).cast("int").alias("seq"),
        F.array(*[
            F.struct(F.lit(c).alias("field"),
                     F.when(F.col("_pos") == 1, F.col(f"_before.{c}")).otherwise(F.col(f"_prev_{c}"))
                     .alias("old_value"),
                     F.col(c).alias("new_value"))
            for c in ORDER_COLUMNS
        ]).alias("_changes"),
    )
    return (
        steps.where(F.col("seq") > 1)
        .select("order_id", "seq", "delivered_at", F.explode("_changes").alias("c"))
        .where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
        .select("order_id", "seq", "c.field", "c.old_value", "c.new_value", "delivered_at")
    )


def pair_first_seen(accepted: DataFrame) -> DataFrame:
    """First delivery and number of accepted lines per (company, product_type)."""
    return (accepted.where(F.col("company").isNotNull() & F.col("product_type").isNotNull())
            .groupBy("company", "product_type")
            .agg(F.min("delivered_at").alias("first_delivered_at"), F.count(F.lit(1)).alias("lines")))


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spelling_norm(text) -> F.Column:
    """Surrounding white space (ASCII and U+3000) removed, Latin A-Z lower-cased."""
    return F.translate(strip_white(text), _UPPER, _UPPER.lower())


def product_type_variants(order_types: DataFrame, complaint_products: DataFrame) -> DataFrame:
    """Spellings of a product type that differ only in case or surrounding
    white space: norm, variant and its occurrences across both inputs. Each
    input has one column of text; NULLs are ignored."""
    texts = (order_types.toDF("variant").unionByName(complaint_products.toDF("variant"))
             .where(F.col("variant").isNotNull()))
    counted = texts.groupBy("variant").agg(F.count(F.lit(1)).alias("occurrences")) \
        .withColumn("norm", spelling_norm("variant"))
    spellings = Window.partitionBy("norm")
    return (counted.withColumn("_variants", F.count(F.lit(1)).over(spellings))
            .where(F.col("_variants") >= 2).select("norm", "variant", "occurrences"))


def quoted_comma_lines(lines: DataFrame) -> DataFrame:
    """Lines where a plain comma split and a quote-aware CSV parse disagree on
    the number of fields."""
    return (split_lines(lines)
            .select("file_path", "line_no", F.size("fields").cast("int").alias("plain_fields"),
                    csv_field_count("text").alias("csv_fields"))
            .where(F.col("plain_fields") != F.col("csv_fields")))


def survey_score_values(surveys: DataFrame) -> DataFrame:
    """Each distinct overall-feeling text (NULL included), its surveys, and
    whether the rating can use it."""
    return (surveys.groupBy("overall_feeling").agg(F.count(F.lit(1)).alias("surveys"))
            .withColumn("valid", F.coalesce(trim_spaces("overall_feeling").isin(*VALID_SCORES), F.lit(False))))


# A plain decimal number: optional minus, digits, optional fraction.
_PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_USUAL_DECIMAL = r"^-?[0-9]{1,18}(\.[0-9]{1,10})?\z"


def revenue_sums(amount: str = "est_month_revenue") -> tuple[Column, Column]:
    """Aggregates that sum plain decimal amounts; other texts are skipped.

    Amounts of usual length are summed as decimals, so the total does not depend on
    the order in which tasks add up; longer ones are added as doubles.
    """
    text = F.col(amount)
    return (F.sum(F.when(text.rlike(_USUAL_DECIMAL), text.try_cast("decimal(38,10)"))),
            F.sum(F.when(text.rlike(_PLAIN_DECIMAL) & ~text.rlike(_USUAL_DECIMAL), text.cast("double"))))


def total_revenue(exact: Column, long: Column) -> Column:
    """The two sums of :func:`revenue_sums` together, NULL if neither has an amount."""
    return F.coalesce(exact.cast("double") + long, exact.cast("double"), long)


def subscriptions_by_status(detail: DataFrame) -> DataFrame:
    """Subscriptions and summed monthly revenue per (resource pool, order status)."""
    exact, long = revenue_sums()
    return (detail.groupBy("resource_pool_name", "order_status")
            .agg(F.count(F.lit(1)).alias("subscriptions"), exact.alias("exact"), long.alias("long"))
            .select("resource_pool_name", "order_status", "subscriptions",
                    total_revenue(F.col("exact"), F.col("long")).alias("revenue")))


def manager_portfolio(summary: DataFrame) -> DataFrame:
    """Per account manager: distinct companies and subscriptions."""
    return summary.groupBy("manager_id").agg(
        F.count_distinct("company_name").alias("companies"), F.count(F.lit(1)).alias("subscriptions"))


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Order keys and distinct companies per order month and product type.

    The month is the first day of the month of the order date in any of the
    export forms; keys whose date cannot be read fall under a NULL month.
    """
    month = F.trunc(parse_export_date("order_date"), "month")
    return (orders.where(F.col("product_type").isNotNull())
            .groupBy(month.alias("order_month"), "product_type")
            .agg(F.count(F.lit(1)).alias("orders"), F.count_distinct("company").alias("companies")))


def orders_per_company(orders: DataFrame) -> DataFrame:
    """Per company: order keys, distinct product types and share of all keys.

    The per-company counts are checkpointed (one row per company, in the
    session's checkpoint folder), so the total is a scalar subquery over that
    small table: the orders are read once and nothing is joined.
    """
    per_company = (orders.groupBy("company")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.count_distinct("product_type").alias("product_types"))
                   .checkpoint())
    total = per_company.select(F.sum("orders")).scalar()
    return per_company.withColumn("share", F.col("orders") / total)
