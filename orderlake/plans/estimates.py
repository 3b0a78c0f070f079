"""Estimates that stay cheap at any scale: mergeable sketches instead of
exact distinct sets.

Distinct counts use Spark's HLL sketches (Apache DataSketches). Each task
ships one sketch per group, whatever the group's size. Up to a few hundred
distinct values a sketch keeps the hashed values themselves, so small counts
come out exact; beyond that the relative error is about 1.04 / sqrt(2 ** lg_k).
Values are sketched as 64-bit hashes: the sketch ignores empty strings, and
'' is a company like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# lg_k = 12 gives about 1.6 % relative standard error, lg_k = 14 about 0.8 %.
COMPANIES_LG_K = 12
PAIRS_LG_K = 14
QUANTILES = (0.25, 0.5, 0.75, 0.9)
# percentile_approx accuracy: the rank error is at most N / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_companies_by_type(orders: DataFrame, lg_k: int = COMPANIES_LG_K) -> DataFrame:
    """Estimated distinct companies per product type, both non-NULL."""
    rows = orders.where(F.col("company").isNotNull() & F.col("product_type").isNotNull())
    return (rows.groupBy("product_type")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("company"), lg_k)).alias("companies")))


def pair_count(orders: DataFrame, lg_k: int = PAIRS_LG_K) -> DataFrame:
    """Estimated distinct (company, product_type) pairs, neither NULL; one row."""
    rows = orders.where(F.col("company").isNotNull() & F.col("product_type").isNotNull())
    return rows.agg(F.hll_sketch_estimate(
        F.hll_sketch_agg(F.xxhash64("company", "product_type"), lg_k)).alias("pairs"))


def rating_quantiles(ratings: DataFrame, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of ``rating``: one row per q with a rating that occurs."""
    qs = F.array(*[F.lit(q) for q in quantiles])
    approx = ratings.agg(F.percentile_approx("rating", qs, accuracy).alias("_values"))
    return approx.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("_values").alias("value"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))
