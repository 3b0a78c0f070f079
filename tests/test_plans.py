"""Plan shape: no Python evaluation, one scan per input, pushed filters."""

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.layouts import DETAIL_FAMILY, SUMMARY_FAMILY
from orderlake.plans import ledger, orders
from tests.helpers import rows_of


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_is_jvm_only_with_one_scan_per_input(spark, small_dir):
    plan = _plan(jobs.all_orders(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan
    assert plan.count("order_files.parquet") == 1
    assert plan.count("store_cells.parquet") == 1
    assert "WindowGroupLimit" in plan


def test_flagship_shuffles(spark, small_dir):
    plan = _plan(jobs.company_product_pairs(spark, small_dir))
    assert "Python" not in plan
    # store family, line upsert, ledger keys and the final distinct: four shuffles.
    assert plan.count("Exchange hashpartitioning") == 4


def test_family_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.scan_keyed(spark, small_dir, ["C1"]))
    assert "PushedFilters: [In(family, [C1])]" in plan or "EqualTo(family,C1)" in plan


def test_ledger_rejects_read_the_ledger_once(spark, small_dir):
    assert _plan(jobs.ledger_rejected_records(spark, small_dir)).count("ledger_files.parquet") == 1


def test_loads_read_the_exports_once(spark, small_dir):
    def inputs(plan):
        return {name: plan.count(f"{name}.parquet") for name in ("order_files", "ledger_files")}

    order_files, ledger_files, cells = (jobs.read(spark, small_dir, n) for n in ("order_files", "ledger_files", "store_cells"))
    assert inputs(_plan(orders.load_orders_with_rejects(order_files, cells))) == {"order_files": 1, "ledger_files": 0}
    for family in (SUMMARY_FAMILY, DETAIL_FAMILY):
        assert inputs(_plan(ledger.load_ledger_with_rejects(ledger_files, cells, family))) == {"order_files": 0, "ledger_files": 1}
    assert inputs(_plan(jobs.merge_families(spark, small_dir))) == {"order_files": 1, "ledger_files": 1}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_loads_keep_their_rejected_lines(spark, request, which):
    data = request.getfixturevalue(which)
    order_files, ledger_files, cells = (jobs.read(spark, data, n) for n in ("order_files", "ledger_files", "store_cells"))
    columns = ["file_path", "line_no", "line", "reason"]
    loads = [(orders.load_orders_with_rejects(order_files, cells), orders.rejected_records(order_files))]
    loads += [(ledger.load_ledger_with_rejects(ledger_files, cells, f),
               ledger.ledger_rejected_records(ledger_files).where(F.col("family") == f)) for f in (SUMMARY_FAMILY, DETAIL_FAMILY)]
    for loaded, rejected in loads:
        found = loaded.where("status <> 'accepted'").withColumnRenamed("status", "reason")
        assert rows_of(found, columns) == rows_of(rejected, columns)
