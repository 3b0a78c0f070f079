"""Complaints beside the orders as they stood at the time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions import parse_export_date
from orderlake.operators.upsert import VERSION_COLUMNS
from orderlake.plans.customers import company_norm
from orderlake.plans.reports import spelling_norm

# Days are numbered from 0 below 2 ** LEVELS, which covers the calendar up to the year 9999.
LEVELS = 22
_FIRST_DAY = 1 << 20
_ORDER = ("order_id", "resource_pool", "order_date")
_PAIR = ("company_norm", "type_norm")


def _day(date: Column) -> Column:
    return F.unix_date(date) + _FIRST_DAY


def _spans(start: str, end: str) -> Column:
    """The days from ``start`` until before ``end`` as few aligned spans, at most two of each power of two."""
    def at(level: Column) -> Column:
        size = F.pow(F.lit(2), level)
        lo, hi = F.ceil(F.col(start) / size), F.floor(F.col(end) / size)
        inside = lo < hi
        return F.array(F.when(inside & (lo % 2 == 1), F.struct(level.alias("level"), lo.alias("span"))),
                       F.when(inside & (hi % 2 == 1), F.struct(level.alias("level"), (hi - 1).alias("span"))))
    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(LEVELS)), at)))


def held_lines(accepted: DataFrame) -> DataFrame:
    """``company_norm, type_norm, line, day, until``: the last line of each order and day, held until before the order's next one."""
    version = [F.col(c) for c in VERSION_COLUMNS]
    keys = [company_norm("company").alias("company_norm"), spelling_norm("product_type").alias("type_norm")]
    daily = (accepted.groupBy("order_id", _day(F.to_date("delivered_at")).alias("day"))
             .agg(F.max(F.struct(*version, *keys, "resource_pool", "order_date")).alias("line")))
    until = F.lead("day", 1, 1 << LEVELS).over(Window.partitionBy("order_id").orderBy("day"))
    return (daily.withColumn("until", until).where("line.company_norm <> '' and line.type_norm <> ''")
            .select("line.company_norm", "line.type_norm", F.struct(*(f"line.{c}" for c in VERSION_COLUMNS), "order_id",
                    "line.resource_pool", "line.order_date").alias("line"), "day", "until"))


def with_period(days: DataFrame) -> DataFrame:
    """Add the period of its company and product type to each ``company_norm, type_norm, day``: ``first`` until before ``end``.

    ``pair`` is a hash of the two. Pairs that share one share their period, which is then longer than needed.
    """
    same = Window.partitionBy("pair")
    return days.withColumn("pair", F.xxhash64(*_PAIR)).select(
        "*", F.min("day").over(same).alias("first"), (F.max("day").over(same) + 1).alias("end"))


def latest_by_span(held: DataFrame, days: DataFrame) -> DataFrame:
    """The latest of the :func:`held_lines` for each company, product type and span of days.

    ``days`` comes from :func:`with_period`. Only days within the period are split into spans. Lines that don't hold on
    any of them are dropped before, and of those that hold on the same days only the latest is split.
    """
    periods = days.select("pair", "first", "end").distinct()
    return (held.withColumn("pair", F.xxhash64(*_PAIR)).join(periods.hint("shuffle_hash"), "pair")
            .where("day < end and until > first")
            .groupBy(*_PAIR, F.greatest("day", "first").alias("day"), F.least("until", "end").alias("until"))
            .agg(F.max("line").alias("line"))
            .select(*_PAIR, "line", F.inline(_spans("day", "until")))
            .groupBy(*_PAIR, "level", "span").agg(F.max("line").alias("line")))


def complaints_at_the_time(complaints: DataFrame, accepted: DataFrame) -> DataFrame:
    """Each complaint with the order of its company and product type as it stood at the end of its day.

    ``complaints`` are clean ones, ``accepted`` the accepted order lines. A line holds until the next one of its
    order. Of several orders that match, the one delivered last counts; none gives NULLs.

    No complaint is compared with its company's orders one by one, of which there may be millions: the days for which a line
    holds are split into aligned spans, of each span only the latest line is kept, and a complaint looks up
    the spans that its day lies in.
    """
    asked = complaints.select("*", company_norm("company").alias("company_norm"),
                              spelling_norm("complaint_product").alias("type_norm"),
                              _day(parse_export_date("complaint_date")).alias("day"))
    days = with_period(asked.where("day is not null").select(*_PAIR, "day").distinct())
    size = F.pow(F.lit(2), F.col("level"))
    # Each day becomes a row for every size of span that fits into its period. Spark's size estimate leaves that out, and it
    # would broadcast far too large a table.
    found = (days.select("*", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))).alias("level"))
             .where(size <= F.col("end") - F.col("first"))
             .select(*_PAIR, "day", "level", F.floor(F.col("day") / size).alias("span"))
             .hint("merge").join(latest_by_span(held_lines(accepted), days), [*_PAIR, "level", "span"])
             .groupBy(*_PAIR, "day").agg(F.max("line").alias("line")))
    return (asked.join(found, [*_PAIR, "day"], "left")
            .select(*complaints.columns, *(F.col(f"line.{c}").alias(c) for c in _ORDER), F.col("line.delivered_at").alias("held_since")))
