"""Company-by-product-type ratings from orders, surveys and complaints.

For each ordered (company, product type) with neither side NULL::

    order_count  = stored order keys of the pair
    penalty      = clean complaints of the same company about that exact product type
    score_sum, n = sum and count of the company's valid survey scores, (3, 1) if none
    rating       = (order_count * score_sum) / (5 * n * (1 + penalty))

Numerator and denominator are integers and meet in one double division, so the
rating is exact to the last bit. Every input is aggregated to one row per pair
or per company before it is joined, so the joins carry no raw-row skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.feedback import company_satisfaction

# Defaults for a company without a valid survey score: one neutral answer of 3.
DEFAULT_SCORE_SUM = 3
DEFAULT_SCORES = 1


def non_null_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("company").isNotNull() & F.col("product_type").isNotNull())


def order_counts_by_pair(orders: DataFrame) -> DataFrame:
    """Order keys per (company, product_type), neither NULL."""
    return (non_null_pairs(orders).groupBy("company", "product_type")
            .agg(F.count(F.lit(1)).alias("order_count")))


def complaint_counts(clean_complaints: DataFrame) -> DataFrame:
    """Clean complaints per (company, product_type), repeats counted."""
    return (clean_complaints.groupBy("company", F.col("complaint_product").alias("product_type"))
            .agg(F.count(F.lit(1)).alias("complaints")))


def complaint_penalty(pairs: DataFrame, clean_complaints: DataFrame) -> DataFrame:
    """The number of clean complaints per ordered pair, 0 if none; complaints
    about pairs never ordered are ignored."""
    return (
        non_null_pairs(pairs).select("company", "product_type")
        .join(complaint_counts(clean_complaints), ["company", "product_type"], "left")
        .select("company", "product_type", F.coalesce("complaints", F.lit(0)).cast("bigint").alias("penalty"))
    )


def adjusted_ratings(orders: DataFrame, clean_surveys: DataFrame, clean_complaints: DataFrame) -> DataFrame:
    """company, product_type, order_count, penalty, rating for every ordered pair."""
    counts = order_counts_by_pair(orders)
    penalties = complaint_counts(clean_complaints)
    scores = company_satisfaction(clean_surveys).select("company", "scores", "score_sum")
    rated = (
        counts.join(penalties, ["company", "product_type"], "left")
        .join(scores, "company", "left")
        .withColumn("penalty", F.coalesce("complaints", F.lit(0)).cast("bigint"))
    )
    numerator = F.col("order_count") * F.coalesce("score_sum", F.lit(DEFAULT_SCORE_SUM))
    denominator = 5 * F.coalesce("scores", F.lit(DEFAULT_SCORES)) * (1 + F.col("penalty"))
    return rated.select(
        "company", "product_type", "order_count", "penalty",
        (numerator.cast("double") / denominator.cast("double")).alias("rating"),
    )


def baseline_ratings(pairs: DataFrame) -> DataFrame:
    """Every pair with neither side NULL, rated 0.0."""
    return non_null_pairs(pairs).select("company", "product_type", F.lit(0.0).alias("rating"))


def companies_without_feedback(companies: DataFrame, clean_surveys: DataFrame,
                               clean_complaints: DataFrame) -> DataFrame:
    """Ordering companies with no valid survey score and no clean complaint."""
    scored = company_satisfaction(clean_surveys).select("company")
    complained = clean_complaints.select("company").distinct()
    return (companies.where(F.col("company").isNotNull())
            .join(scored, "company", "left_anti")
            .join(complained, "company", "left_anti"))


def unmatched_complaints(pairs: DataFrame, clean_complaints: DataFrame) -> DataFrame:
    """Clean complaints about pairs never ordered, counted per pair."""
    counts = complaint_counts(clean_complaints)
    ordered = non_null_pairs(pairs).select("company", "product_type")
    return (counts.join(ordered, ["company", "product_type"], "left_anti")
            .select("company", F.col("product_type").alias("complaint_product"), "complaints"))


def complaint_rate_by_product_type(orders: DataFrame, clean_complaints: DataFrame) -> DataFrame:
    """Per non-NULL product type: order keys, clean complaints about it, and their ratio."""
    order_totals = (orders.where(F.col("product_type").isNotNull()).groupBy("product_type")
                    .agg(F.count(F.lit(1)).alias("orders")))
    complaint_totals = (clean_complaints.groupBy(F.col("complaint_product").alias("product_type"))
                        .agg(F.count(F.lit(1)).alias("complaints")))
    return (order_totals.join(complaint_totals, "product_type", "left")
            .select("product_type", "orders", F.coalesce("complaints", F.lit(0)).cast("bigint").alias("complaints"))
            .withColumn("rate", F.col("complaints") / F.col("orders")))
