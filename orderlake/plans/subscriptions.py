"""Reports on subscriptions: how long they last, and what they pay."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.layouts import CANCELLED
from orderlake.plans.reports import revenue_sums, total_revenue

MONTH_DAYS = 30
PRODUCT_LEVELS = ("product_l0_name", "product_l1_name", "product_l2_name", "product_l3_name")
SPANS = (1, 3, 12)
QUANTILES = (0.25, 0.5, 0.75, 0.9, 0.99)
# Sketches of this size place a quantile within half a hundredth of its rank.
SKETCH_SIZE = 800
_AMOUNT = r"^[0-9]+(\.[0-9]+)?\z"


def _full_days(start: Column, end: Column) -> Column:
    clock = "HH:mm:ss.SSSSSS"
    return F.date_diff(end, start) - (F.date_format(end, clock) < F.date_format(start, clock)).cast("int")


def subscription_survival(history: DataFrame, ledger_files: DataFrame) -> DataFrame:
    """Per month of age, the share of subscriptions that live longer (the product-limit estimate).

    ``history`` has the periods of :func:`orderlake.plans.ledger.subscription_history`. A subscription ends with
    its first cancelled period; the others are still open at the last delivery, and count as at risk until
    then. Those that begin as cancelled are left out.
    """
    ended = F.min(F.when(F.col("order_status") == CANCELLED, F.col("valid_from")))
    lives = history.groupBy("subscription_id").agg(F.min("valid_from").alias("start"), ended.alias("ended")) \
        .where("ended is null or ended > start")
    latest = ledger_files.select(F.max("delivered_at")).scalar()
    age = F.floor(_full_days(F.col("start"), F.coalesce("ended", latest)) / MONTH_DAYS).cast("int")
    # From here on there is a row per month.
    ages = lives.groupBy(age.alias("month")).agg(F.count("*").alias("ends"), F.count("ended").alias("cancelled"))
    months = ages.agg(F.max("month").alias("last")).where("last is not null") \
        .select(F.explode(F.sequence(F.lit(0), "last")).alias("month"))
    in_order = Window.orderBy("month")
    left = F.col("cancelled") / F.col("at_risk")
    return (months.join(ages, "month", "left").fillna(0)
            .withColumn("at_risk", F.sum("ends").over(in_order.rowsBetween(0, Window.unboundedFollowing)))
            .withColumn("kept", F.collect_list(1 - left).over(in_order))
            .select("month", "at_risk", "cancelled",
                    F.aggregate("kept", F.lit(1.0), lambda product, share: product * share).alias("survival")))


def revenue_by_product_level(detail: DataFrame) -> DataFrame:
    """Subscriptions and revenue per level of the product hierarchy, for each resource pool and for all.

    ``level`` tells how many names a row tells apart; the others are NULL, and so is the pool where ``all_pools``.
    The subscriptions are reduced to one row per product and pool before the subtotals are formed.
    """
    pool, exact_long = "resource_pool_name", revenue_sums()
    finest = detail.groupBy(*PRODUCT_LEVELS, pool).agg(
        F.count("*").alias("subscriptions"), *(s.alias(n) for s, n in zip(exact_long, ("exact", "long"), strict=True)))
    sets = [[*PRODUCT_LEVELS[:level], *pools] for level in range(len(PRODUCT_LEVELS) + 1) for pools in ([pool], [])]
    told_apart = sum((1 - F.grouping(c) for c in PRODUCT_LEVELS), F.lit(0))
    sums = [F.sum(c).alias(c) for c in ("subscriptions", "exact", "long")]
    return (finest.groupingSets(sets, *PRODUCT_LEVELS, pool)
            .agg(told_apart.cast("int").alias("level"), (F.grouping(pool) == 1).alias("all_pools"), *sums)
            .where("subscriptions is not null")
            .select("level", *PRODUCT_LEVELS, "all_pools", pool, "subscriptions",
                    total_revenue(F.col("exact"), F.col("long")).alias("revenue")))


def monthly_revenue_sketches(accepted: DataFrame) -> DataFrame:
    """``month, lines, sketch``: what :func:`revenue_quantiles` needs of each month's ledger lines.

    Only amounts of digits, with or without a decimal point, count. A month's row depends on
    its own lines alone, so a new month is added to the stored table without reading earlier ones.
    """
    amount = F.when(F.col("est_month_revenue").rlike(_AMOUNT), F.col("est_month_revenue")).cast("double")
    return (accepted.select(F.trunc("delivered_at", "month").alias("month"), amount.alias("amount")).where("amount is not null")
            .groupBy("month").agg(F.count("*").alias("lines"), F.kll_sketch_agg_double("amount", SKETCH_SIZE).alias("sketch")))


def revenue_quantiles(sketches: DataFrame, spans: Sequence[int] = SPANS, quantiles: Sequence[float] = QUANTILES) -> DataFrame:
    """Revenue quantiles of the last 1, 3 and 12 months before the end of each month, from the sketches alone."""
    within = F.explode(F.array(*map(F.lit, spans))).alias("months")
    ends = (sketches.select(F.col("month").alias("own"), "lines", "sketch", within)
            .select("*", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("later"))
            .withColumn("month", F.add_months("own", F.col("later"))))
    merged = (ends.join(sketches.select("month"), "month", "left_semi").groupBy("month", "months")
              .agg(F.sum("lines").alias("lines"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch")))
    answers = F.arrays_zip(F.array(*map(F.lit, quantiles)).alias("q"),
                           F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, quantiles))).alias("value"))
    return (merged.select("month", "months", "lines", F.explode(answers).alias("at"))
            .select("month", "months", F.col("at.q").alias("q"), "lines", F.col("at.value").alias("value")))
