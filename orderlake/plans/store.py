"""Views of the whole store: order info, merged families and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import strip_white
from orderlake.layouts import COMPANY_HEADER, DETAIL_FAMILY, SUMMARY_FAMILY
from orderlake.operators.merge import merge_families
from orderlake.sources.store import family_keys


def order_info(orders: DataFrame, store_cells: DataFrame) -> DataFrame:
    """Company, order date and product type for every key of the store.

    ``orders`` is the order family; the other keys are those with cells in
    the summary or detail family, which get NULL for all three. The order
    family comes out of its upsert partitioned by key, so only the (distinct)
    ledger keys are shuffled for the full join.
    """
    others = family_keys(store_cells, [SUMMARY_FAMILY, DETAIL_FAMILY])
    return (orders.select("row_key", "company", "order_date", "product_type")
            .join(others, "row_key", "full"))


def company_product_pairs(info: DataFrame) -> DataFrame:
    """Distinct (company, product_type); NULLs group together."""
    return info.select("company", "product_type").distinct()


def distinct_companies(info: DataFrame) -> DataFrame:
    return info.select("company").distinct()


def distinct_product_types(info: DataFrame) -> DataFrame:
    return info.select("product_type").distinct()


def merged_store(orders: DataFrame, ledger: DataFrame) -> DataFrame:
    """One row per key with nullable ``orders``, ``summary`` and ``detail`` structs.

    ``ledger`` holds both ledger families, see :func:`orderlake.plans.ledger.ledger_families`.
    """
    return merge_families({"orders": orders, "ledger": ledger}).select(
        "row_key", "orders", F.col(f"ledger.{SUMMARY_FAMILY}").alias("summary"),
        F.col(f"ledger.{DETAIL_FAMILY}").alias("detail"))


def ledger_only_keys(merged: DataFrame) -> DataFrame:
    """Keys with ledger data but no order line."""
    return merged.where(F.col("orders").isNull()).select(
        "row_key",
        F.coalesce(F.col("summary.subscription_id"), F.col("detail.subscription_id")).alias("subscription_id"),
        F.col("summary").isNotNull().alias("has_summary"),
        F.col("detail").isNotNull().alias("has_detail"),
    )


def order_only_keys(merged: DataFrame) -> DataFrame:
    """Order lines with no subscription data in either ledger family."""
    return merged.where(
        F.col("orders").isNotNull() & F.col("summary").isNull() & F.col("detail").isNull()
    ).select("row_key", F.col("orders.order_id").alias("order_id"),
             F.col("orders.company").alias("company"), F.col("orders.product_type").alias("product_type"))


def order_ledger_mismatch(merged: DataFrame) -> DataFrame:
    """Keys in both orders and the ledger summary whose company names differ
    once surrounding white space (ASCII and U+3000) is removed."""
    both = merged.where(F.col("orders").isNotNull() & F.col("summary").isNotNull())
    order_company = F.col("orders.company")
    ledger_company = F.col("summary.company_name")
    return both.where(~strip_white(order_company).eqNullSafe(strip_white(ledger_company))).select(
        "row_key", order_company.alias("order_company"), ledger_company.alias("ledger_company"))


def stored_header_rows(orders: DataFrame) -> DataFrame:
    """Keys whose company is exactly the header text: header lines stored as orders."""
    return orders.where(F.col("company") == COMPANY_HEADER).select("row_key", "order_id", "product_type")
