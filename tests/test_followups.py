"""Complaints soon after an order, as streams with a restart, against a batch join."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans.customers import company_norm
from orderlake.plans.reports import spelling_norm
from orderlake.streaming import followups
from tests.helpers import line_table, rows_of


def plainly(orders, complaints):
    """``orders``: norm, type, time; ``complaints``: the reported columns and then the same."""
    out = Counter()
    for *row, norm, kind, landed in complaints:
        before = [t for n, k, t in orders if n and k and (n, k) == (norm, kind) and landed - dt.timedelta(days=30) <= t <= landed]
        if before:
            out[*row, landed, max(before)] += 1
    return out


def landed(spark, lines, folder, part):
    lines.where(part).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("cuts", [[40], [5, 33, 34, 70]])
def test_batches_and_restarts_change_nothing(spark, scratch, cuts):
    start = dt.datetime(2022, 3, 1, 12)

    def table(kind, rows):
        files, times = {}, {}
        for k, (day, company, product) in enumerate(rows):
            path = f"{kind}/{k:02}.csv"
            files[path] = (["h", f"x,{company},x,x,x,x,{k},x,{product},p,r,d"] * 2 if kind == "orders"
                           else ["h,h,h", f"d,{company},{product}", f"d,{company},{product}", f"d,{company},无"])
            times[path] = start + dt.timedelta(days=day)
        return line_table(spark, files, times)

    orders = table("orders", [(0, "Acme Co", "VM"), (3, "acmeco", "vm"), (33, "Acme Co", "disk"), (60, "乙", "VM"), (61, "", "VM"), (90, "乙", "VM")])
    complaints = table("complaint/narrow", [(2.9, "ACMECO", " vm"), (3, "Acme Co", "VM"), (33, "Acme Co", "VM"), (33.1, "Acme Co", "VM"),
                                            (59, "乙", "VM"), (63, "Acme Co", "disk"), (91, "乙", "vm")])
    for low, high in zip([-1, *cuts], [*cuts, 999], strict=True):
        day = F.col("delivered_at").between(*(F.lit(start + dt.timedelta(days=d, seconds=s)) for d, s in ((low, 1), (high, 0))))
        # The younger complaints may come before their orders.
        for name, lines in (("c", complaints), ("o", orders)):
            landed(spark, lines, f"{scratch}/{name}", day)
        followups.start(spark, f"{scratch}/o", f"{scratch}/c", f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
    found = [((r.landed_at - start).total_seconds() / 86400, (r.order_landed_at - start).days) for r in
             followups.current(spark, f"{scratch}/table").collect()]
    assert sorted(found) == sorted([(2.9, 0), (3, 3), (33, 3), (63, 33), (91, 90)] * 2)


def test_nothing_found_yet(spark, scratch):
    assert followups.current(spark, f"{scratch}/none").isEmpty()


def test_streams_equal_a_plain_join_on_the_exports(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    tables = {n: jobs.read(spark, data, n) for n in ("order_files", "complaint_files")}
    # Complaints are moved to the days after the orders' last delivery, so that some match.
    last = tables["order_files"].agg(F.max("delivered_at")).first()[0]
    tables["complaint_files"] = tables["complaint_files"].withColumn("delivered_at", F.lit(last + dt.timedelta(days=5)))
    for name, lines in tables.items():
        landed(spark, lines, f"{scratch}/{name}", F.lit(True))
    followups.start(spark, f"{scratch}/order_files", f"{scratch}/complaint_files", f"{scratch}/t", f"{scratch}/cp").awaitTermination()
    orders = [tuple(r) for r in jobs._accepted(spark, data).select(
        company_norm("company"), spelling_norm("product_type"), "delivered_at").distinct().collect()]
    complaints = [(*tuple(r), last + dt.timedelta(days=5)) for r in jobs.clean_complaints(spark, data).select(
        "file_path", "complaint_date", "company", "complaint_product", company_norm("company"), spelling_norm("complaint_product")).collect()]
    wanted = plainly(orders, complaints)
    assert rows_of(followups.current(spark, f"{scratch}/t")) == wanted and wanted
