import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import lasting, orders
from orderlake.sources.store import family_rows
from tests.helpers import rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_later_jobs_read_the_store_without_the_exports(spark, request, scratch, which):
    data = request.getfixturevalue(which)
    first = rows_of(jobs.refresh_store(spark, data, f"{scratch}/store"))
    assert max(first.values()) == 1
    wanted = [jobs.company_product_pairs, jobs.adjusted_ratings_plan, jobs.subscriptions_by_status, jobs.order_only_keys]
    expected = [rows_of(job(spark, data)) for job in wanted]
    spark.conf.set(jobs.STORE_SETTING, f"{scratch}/store")
    try:
        for job, rows in zip(wanted, expected, strict=True):
            found = job(spark, data)
            assert not [f for f in found.inputFiles() if "order_files" in f or "ledger_files" in f]
            assert rows_of(found) == rows
    finally:
        spark.conf.unset(jobs.STORE_SETTING)
    assert rows_of(jobs.refresh_store(spark, data, f"{scratch}/store")) == first
    assert spark.read.parquet(f"{scratch}/store/rejects/v=2").where("family = 'order'").count() == \
        jobs.rejected_records(spark, data).count()


def test_batches_in_any_order_give_the_same_store(spark, small_dir, scratch):
    cells, order_files, ledger_files = (jobs.read(spark, small_dir, n) for n in ("store_cells", "order_files", "ledger_files"))
    early = F.col("delivered_at") < F.lit(dt.datetime(2022, 7, 1))
    expected = rows_of(lasting.refresh(cells, order_files, ledger_files))
    for k, order in enumerate(([early, ~early], [~early, early])):
        state = cells
        for part in order:
            lasting.write_version(lasting.refresh(state, order_files.where(part), ledger_files.where(part)),
                                  lasting.rejects(order_files.where(part), ledger_files.where(part)), f"{scratch}/{k}")
            state = lasting.read_cells(spark, f"{scratch}/{k}")
        assert rows_of(state) == expected
    # Cells alone, without the lines that wrote them, do for batches in order.
    plain = lasting.refresh(cells, order_files.where(early), ledger_files.where(early)).select(*lasting.CELL_COLUMNS)
    again = lasting.refresh(plain, order_files.where(~early), ledger_files.where(~early))
    assert rows_of(again, list(lasting.CELL_COLUMNS)) == rows_of(
        lasting.refresh(cells, order_files, ledger_files), list(lasting.CELL_COLUMNS))


def test_a_load_replaces_newer_cells_and_keeps_strange_ones(spark, small_dir):
    order_files = jobs.read(spark, small_dir, "order_files")
    key = orders.accepted_order_lines(order_files).first().row_key
    late = dt.datetime(2030, 1, 1)
    cells = spark.createDataFrame(
        [(key, "order", "company", "old", late), (key, "order", "note", "kept", late), (key, "other", "x", "kept", late)],
        "row_key string, family string, qualifier string, value string, written_at timestamp_ntz")
    found = lasting.refresh(cells, order_files, jobs.read(spark, small_dir, "ledger_files")).where(F.col("row_key") == key)
    own = {(r.family, r.qualifier): r.value for r in found.collect()}
    assert own["order", "note"] == own["other", "x"] == "kept"
    assert own["order", "company"] == family_rows(found, "order").first().company != "old"
