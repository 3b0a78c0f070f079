"""Customers across all exports.

Orders, ledger, surveys and complaints spell the same company in different ways,
and only the first two carry its code. Spellings are brought to a common form, and the
code seen most often with that form stands for the customer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions import parse_export_date
from orderlake.layouts import (
    COMPLAINT_FULL,
    COMPLAINT_NARROW,
    LEDGER_COMPANY,
    LEGACY_ORDER_COMPANY,
    ORDER_COMPANY,
    SURVEY_FULL,
    SURVEY_NARROW,
)
from orderlake.operators.feedback import valid_score
from orderlake.plans.reports import revenue_sums, total_revenue
from orderlake.sources.feedback import read_csv_lines
from orderlake.sources.lines import decode_lines

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# White space (ASCII and U+3000) and commas, which a company's spellings differ in.
_IGNORED = " \t\n\v\f\r\u3000,"


def company_norm(company: Column | str) -> Column:
    """A company text without white space and commas, A-Z in lower case."""
    return F.translate(company, _UPPER + _IGNORED, _UPPER.lower())


def _company_rows(lines: DataFrame, layouts: tuple, columns: tuple[str, ...], kind: str) -> DataFrame:
    """``company, code, kind`` of every line but those that repeat their file's first line."""
    mark = F.xxhash64("text").alias("_mark")
    first = decode_lines(lines.where(F.col("line_no") == 1)).select("file_path", mark).distinct()
    rows = read_csv_lines(lines, layouts, columns, mark).join(first, ["file_path", "_mark"], "left_anti")
    code = F.col("code") if "code" in columns else F.lit(None).cast("string")
    return rows.select("company", code.alias("code"), F.lit(kind).alias("kind"))


def company_counts(order_files: DataFrame, ledger_files: DataFrame, survey_files: DataFrame,
                   complaint_files: DataFrame) -> DataFrame:
    """Lines of each export per company text and code: ``company, code, order_lines,
    ledger_lines, surveys, complaints``."""
    sources = {
        "order_lines": (order_files, (ORDER_COMPANY, LEGACY_ORDER_COMPANY), ("company", "code")),
        "ledger_lines": (ledger_files, (LEDGER_COMPANY,), ("company", "code")),
        "surveys": (survey_files, (SURVEY_NARROW, SURVEY_FULL), ("company",)),
        "complaints": (complaint_files, (COMPLAINT_NARROW, COMPLAINT_FULL), ("company",)),
    }
    rows = reduce(DataFrame.union, (_company_rows(*source, kind) for kind, source in sources.items()))
    return rows.groupBy("company", "code").agg(*(F.count(F.when(F.col("kind") == k, 1)).alias(k) for k in sources))


def resolve_companies(counts: DataFrame) -> DataFrame:
    """One row per company text, with the code of the customer it names.

    The code is the one on most order and ledger lines of the text's common form
    (``norm``), the least of equals, NULL if none has one; ``codes`` counts the
    different ones. Texts of nothing but white space and commas are left out.
    ``counts`` comes from :func:`company_counts` and is read twice.
    """
    named = counts.withColumn("norm", company_norm("company")).where("norm <> ''")
    per_code = (named.where("code is not null").groupBy("norm", "code")
                .agg(F.sum(F.col("order_lines") + F.col("ledger_lines")).alias("lines")))
    codes = (per_code.groupBy("norm")
             .agg(F.min(F.struct((-F.col("lines")).alias("rank"), "code")).alias("best"), F.count("*").alias("codes")))
    sizes = ("order_lines", "ledger_lines", "surveys", "complaints")
    return (named.groupBy("company", "norm").agg(*(F.sum(c).alias(c) for c in sizes))
            .join(codes, "norm", "left")
            .select("company", "norm", F.col("best.code").alias("company_code"),
                    F.coalesce("codes", F.lit(0)).cast("long").alias("codes"), *sizes))


_MEASURES = {"orders": "long", "subscriptions": "long", "exact": "decimal(38,10)", "long": "double",
             "scores": "long", "score_sum": "long", "complaints": "long"}


def customer_overview(resolved: DataFrame, orders: DataFrame, detail: DataFrame, clean_surveys: DataFrame,
                      clean_complaints: DataFrame) -> DataFrame:
    """Per customer code: orders, product types, subscriptions, revenue, scores and complaints.

    Whatever names no company with a code is counted in the row whose code is NULL, which is
    always there, so each count adds up to the size of its input. Every input is
    reduced to one row per common form (orders: and product type) before it meets the codes.
    """
    def measured(rows: DataFrame, company: str, *more: str, **measures: Column) -> DataFrame:
        found = rows.groupBy(company_norm(company).alias("norm"), *more).agg(
            *(value.alias(name) for name, value in measures.items()))
        return shaped(found)

    def shaped(rows: DataFrame) -> DataFrame:
        texts = [(F.col(c) if c in rows.columns else F.lit(None)).cast("string").alias(c)
                 for c in ("norm", "company", "product_type")]
        return rows.select(*texts, *((F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
                                     for c, kind in _MEASURES.items()))

    every, score = F.count(F.lit(1)), valid_score("overall_feeling")
    exact, long = revenue_sums()
    parts = [
        measured(orders, "company", "product_type", orders=every),
        measured(detail, "company_name", subscriptions=every, exact=exact, long=long),
        measured(clean_surveys, "company", scores=F.count(score), score_sum=F.sum(score)),
        measured(clean_complaints, "company", complaints=every),
        shaped(resolved.select("norm", "company")),
        shaped(resolved.sparkSession.range(1).select(F.lit(None).cast("string").alias("norm"))),
    ]
    codes = resolved.where("company_code is not null").select("norm", "company_code").distinct()
    sums = {name: F.sum(name) for name in _MEASURES}
    counts = {name: F.coalesce(sums[name], F.lit(0)).cast("long").alias(name)
              for name in ("orders", "subscriptions", "scores", "complaints")}
    return (reduce(DataFrame.union, parts).join(codes, "norm", "left").groupBy("company_code").agg(
        F.min(F.when(F.col("company_code").isNotNull(), F.col("company"))).alias("company"),
        counts["orders"], F.count_distinct("product_type").alias("product_types"), counts["subscriptions"],
        total_revenue(sums["exact"], sums["long"]).alias("revenue"), counts["scores"],
        F.try_divide(sums["score_sum"], sums["scores"]).alias("mean_score"), counts["complaints"]))


def latest_order_dates(resolved: DataFrame, orders: DataFrame) -> DataFrame:
    """``company_code, latest``: the latest readable order date of each customer that has one."""
    codes = resolved.where("company_code is not null").select("norm", "company_code").distinct()
    dates = orders.groupBy(company_norm("company").alias("norm")).agg(F.max(parse_export_date("order_date")).alias("latest"))
    return (dates.where("latest is not null").join(codes, "norm")
            .groupBy("company_code").agg(F.max("latest").alias("latest")))


def manager_contacts(summary: DataFrame) -> DataFrame:
    """``norm, manager_id, manager_name, manager_phone``: the contact on most subscriptions
    of each company, whatever its spelling; the least of equals."""
    contact = ("manager_id", "manager_name", "manager_phone")
    counted = (summary.where("manager_id <> ''")
               .groupBy(company_norm("company_name").alias("norm"), *contact).agg(F.count("*").alias("n")))
    return (counted.where("norm <> ''").groupBy("norm")
            .agg(F.min(F.struct((-F.col("n")).alias("rank"), *contact)).alias("best"))
            .select("norm", *(F.col(f"best.{c}").alias(c) for c in contact)))


def manager_call_list(recommendations: DataFrame, summary: DataFrame) -> DataFrame:
    """What each account manager should offer to which company, best first.

    Every recommendation gives one row; the manager is NULL where no subscription names one.
    """
    return (recommendations.withColumn("norm", company_norm("company"))
            .join(manager_contacts(summary), "norm", "left")
            .select("manager_id", "manager_name", "manager_phone", "company", "rank", "product_type"))
