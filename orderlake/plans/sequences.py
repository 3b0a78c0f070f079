"""Which product types companies order one after another."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parse_export_date

# A pattern counts if at least one in this many companies follows it.
ONE_IN = 20


def histories(orders: DataFrame) -> DataFrame:
    """``sequence``: for each company, the different product types of each of its order dates, in order of date.

    Orders without a company, a type or a readable date don't count.
    """
    dated = (orders.withColumn("date", parse_export_date("order_date"))
             .where("company is not null and product_type is not null and date is not null"))
    # A task sends each date and type of a company once, straight to where the company's history is put together.
    bought = dated.groupBy("company").agg(F.collect_set(F.struct("date", "product_type")).alias("bought"))
    return bought.select(F.transform(
        F.array_sort(F.array_distinct("bought.date")),
        lambda date: F.filter("bought", lambda order: order["date"] == date)["product_type"]).alias("sequence"))


def next_product_types(orders: DataFrame, one_in: int = ONE_IN) -> DataFrame:
    """Patterns of two or three product types, each ordered on a later date than the one before.

    ``companies`` follow the whole pattern; ``confidence`` is their share of those that follow it up to
    ``next_type``. ``second_type`` is NULL in patterns of two. A company's orders are first reduced to its :func:`histories`.
    """
    found = histories(orders).checkpoint()
    companies = found.count()
    # A little under the wanted share, as a rounded product could exclude a pattern that just reaches it.
    mined = PrefixSpan(minSupport=(1 - 1e-9) / one_in, maxPatternLength=3).findFrequentSequentialPatterns(found)
    single = (mined.where(~F.exists("sequence", lambda types: F.size(types) > 1)).where(F.col("freq") * one_in >= companies)
              .select(F.flatten("sequence").alias("types"), F.col("freq").alias("companies"))).checkpoint()
    before = single.select(F.col("types").alias("begun"), F.col("companies").alias("began"))
    size = F.size("types")
    return (single.where(size > 1).withColumn("begun", F.slice("types", F.lit(1), size - 1)).join(before, "begun")
            .select(F.get("types", F.lit(0)).alias("first_type"), F.when(size == 3, F.get("types", F.lit(1))).alias("second_type"),
                    F.element_at("types", -1).alias("next_type"), "companies",
                    (F.col("companies") / F.col("began")).alias("confidence")))
