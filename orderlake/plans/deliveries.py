"""Watching the exports as they arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.quality import EMPTY_KEY, SHORT_ROW
from orderlake.plans.ledger import ledger_line_class
from orderlake.plans.orders import order_lines
from orderlake.sources.lines import split_lines

DAYS_BEFORE = 30
FEWEST_DAYS = 5
SPREADS = 5


def lines_by_day(order_files: DataFrame, ledger_files: DataFrame, survey_files: DataFrame,
                 complaint_files: DataFrame) -> DataFrame:
    """``source, delivery_date, lines, rejects``: what each export delivered on each day."""
    never = F.lit(False)
    sources = {"order_files": (order_lines(order_files), F.col("status").isin(SHORT_ROW, EMPTY_KEY)),
               "ledger_files": (split_lines(ledger_files), ledger_line_class().isin("under_45", "empty_key")),
               "survey_files": (survey_files, never), "complaint_files": (complaint_files, never)}
    return reduce(DataFrame.union, (
        lines.groupBy(F.lit(name).alias("source"), F.to_date("delivered_at").alias("delivery_date"))
        .agg(F.count("*").alias("lines"), F.count(F.when(rejected, 1)).alias("rejects"))
        for name, (lines, rejected) in sources.items()))


def _median(numbers: Column) -> Column:
    ordered, size = F.sort_array(numbers), F.size(numbers)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def unusual_days(daily: DataFrame) -> DataFrame:
    """Mark the days of :func:`lines_by_day` whose lines or rejects are far from those of the days before.

    A count is unusual if it is more than ``SPREADS`` times as far from the median of the last ``DAYS_BEFORE`` days as
    these usually are (their median distance from it, at least 1). The first ``FEWEST_DAYS`` days are never marked.
    """
    before = Window.partitionBy("source").orderBy("delivery_date").rowsBetween(-DAYS_BEFORE, -1)
    out = daily
    for count in ("lines", "rejects"):
        out = out.withColumn(f"_{count}", F.collect_list(count).over(before))
        usual = F.when(F.size(f"_{count}") >= FEWEST_DAYS, _median(F.col(f"_{count}")))
        out = out.withColumn(f"usual_{count}", usual)
        spread = F.greatest(F.lit(1.0), _median(F.expr(f"transform(_{count}, x -> abs(x - usual_{count}))")))
        far = F.abs(F.col(count) - F.col(f"usual_{count}")) > SPREADS * spread
        out = out.withColumn(f"unusual_{count}", F.coalesce(far, F.lit(False)))
    return out.select("source", "delivery_date", "lines", "rejects", "usual_lines", "usual_rejects", "unusual_lines", "unusual_rejects")
