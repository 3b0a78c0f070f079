"""Product types that the same companies order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_COMPANIES = 5


def product_type_rules(pairs: DataFrame, min_companies: int = MIN_COMPANIES) -> DataFrame:
    """Which product types are ordered together more often than chance explains.

    ``pairs`` holds each ordered (company, product_type) once, neither NULL, and is read
    several times. Two types need ``min_companies`` companies that ordered both.
    ``confidence`` is the share of the first type's companies that also ordered the
    second; ``lift`` compares it with the share among all companies.

    Types with too few companies go first. A company's types are combined only among
    themselves and counted before the shuffle, so what travels grows with the
    catalogue, not with the number of companies.
    """
    total = pairs.select(F.count_distinct("company")).scalar()
    sizes = (pairs.groupBy("product_type").agg(F.count("*").alias("ordered"))
             .where(F.col("ordered") >= min_companies))
    frequent = pairs.join(sizes, "product_type", "left_semi").select("company", "product_type")
    together = (frequent.join(frequent.toDF("company", "other_type"), "company")
                .where("product_type < other_type")
                .groupBy("product_type", "other_type").agg(F.count("*").alias("companies"))
                .where(F.col("companies") >= min_companies))
    both_ways = together.union(together.select("other_type", "product_type", "companies"))
    return (both_ways.join(sizes, "product_type")
            .join(sizes.toDF("other_type", "other_ordered"), "other_type")
            .select("product_type", "other_type", "companies",
                    (F.col("companies") / F.col("ordered")).alias("confidence"),
                    (F.col("companies") * total / (F.col("ordered").cast("double") * F.col("other_ordered")))
                    .alias("lift")))
