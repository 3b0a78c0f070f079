from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions import decode_gbk
from orderlake.layouts import ORDERS_CURRENT, ORDERS_LEGACY
from orderlake.plans import orders, store
from tests import brute
from tests.helpers import line_table, rows_of

CURRENT_FILE = [
    "x,集团名称,x,地市,联系人手机,x,订单唯一明细,x,产品类型,产品,资源池,日期",
    "x,甲公司,x,东城,0001,x,1200,x,云主机,标准型,池一,2022-01-01",
    "x,甲公司,x,东城,0001,x,1200,x,云存储,归档型,池一,2022-01-02",
    "x,乙公司,x,,0002,x,1201,x,云主机,标准型,池二,",
    "x,丙公司,x,西城,0003,x,,x,云主机,标准型,池二,2022-01-03",
    "x,丁公司,x",
]
LEGACY_FILE = ["0002,南城,x,乙公司,x,1201,云网络,专线,池三,2021-12-31"]


@pytest.fixture
def empty_store(spark):
    return spark.createDataFrame([], "row_key string, family string, qualifier string, value string, "
                                     "written_at timestamp_ntz")


def test_current_tree_load(spark, empty_store):
    lines = line_table(spark, {"orders/a.csv": CURRENT_FILE, "orders/legacy/b.csv": LEGACY_FILE})
    loaded = orders.order_family(orders.load_orders(lines, empty_store, (ORDERS_CURRENT,)))
    got = {r.row_key: r for r in loaded.collect()}
    assert set(got) == {"0021", "1021"}
    assert got["0021"].product_type == "云存储"
    assert got["1021"].city == "" and got["1021"].order_date == ""
    rejects = rows_of(orders.rejected_records(lines.where(F.col("file_path") == "orders/a.csv")),
                      ["line_no", "reason"])
    assert rejects == Counter({(5, "empty_key"): 1, (6, "short_row"): 1})


def test_legacy_after_current_and_pairs(spark, empty_store):
    lines = line_table(spark, {"orders/a.csv": CURRENT_FILE, "orders/legacy/b.csv": LEGACY_FILE})
    current = orders.load_orders(lines, empty_store, (ORDERS_CURRENT,))
    both = orders.upsert_orders(current, orders.accepted_order_lines(lines, (ORDERS_LEGACY,)))
    got = {r.row_key: r for r in both.collect()}
    assert len(got) == 2
    assert (got["1021"].city, got["1021"].product_type) == ("南城", "云网络")
    pairs = rows_of(store.company_product_pairs(store.order_info(orders.order_family(both), empty_store)))
    assert pairs == Counter({("甲公司", "云存储"): 1, ("乙公司", "云网络"): 1})


def test_upsert_is_idempotent_and_order_free(spark, empty_store):
    lines = line_table(spark, {"orders/a.csv": CURRENT_FILE, "orders/legacy/b.csv": LEGACY_FILE})
    once = orders.load_orders(lines, empty_store)
    twice = orders.upsert_orders(once, orders.accepted_order_lines(lines))
    assert rows_of(once) == rows_of(twice)
    # Legacy first, then current: the later delivery still wins.
    legacy_first = orders.upsert_orders(
        orders.load_orders(lines, empty_store, (ORDERS_LEGACY,)),
        orders.accepted_order_lines(lines, (ORDERS_CURRENT,)))
    assert rows_of(legacy_first) == rows_of(once)


def test_header_variants_and_blank_lines(spark, empty_store):
    lines = line_table(spark, {"orders/c.csv": [
        "x,集团名称,x,a,b,x,1,x,t,p,r,d",
        "x, 集团名称,x,a,b,x,2,x,t,p,r,d",
        "",
        "x,戊公司,x,a,b,x,3,x,t,p,r,d,",
    ]})
    status = rows_of(orders.order_lines(lines), ["line_no", "status"])
    assert status == Counter({(1, "header"): 1, (2, "accepted"): 1, (3, "short_row"): 1, (4, "accepted"): 1})
    kept = rows_of(orders.order_rows_without_headers(lines), ["line_no"])
    assert kept == Counter({(2,): 1, (4,): 1})


def test_stored_keys_survive_and_lose_to_lines(spark):
    cells = spark.createDataFrame(
        [("0021", "order", "company", "旧公司", __import__("datetime").datetime(2021, 1, 1)),
         ("0021", "order", "product_type", "旧类型", __import__("datetime").datetime(2021, 1, 1)),
         ("0021", "order", "product_type", "新类型", __import__("datetime").datetime(2021, 6, 1)),
         ("9999", "order", "company", "", __import__("datetime").datetime(2021, 1, 1)),
         ("8888", "C1", "orderId", "8888", __import__("datetime").datetime(2021, 1, 1))],
        "row_key string, family string, qualifier string, value string, written_at timestamp_ntz")
    stored = {r.row_key: r for r in orders.stored_orders(cells).collect()}
    assert stored["0021"].product_type == "新类型" and stored["0021"].city is None
    assert stored["9999"].company == "" and "8888" not in stored
    lines = line_table(spark, {"orders/a.csv": CURRENT_FILE})
    loaded = {r.row_key: r for r in orders.load_orders(lines, cells).collect()}
    assert loaded["0021"].product_type == "云存储" and loaded["9999"].company == ""
    info = rows_of(store.order_info(orders.order_family(orders.load_orders(lines, cells)), cells),
                   ["row_key", "company"])
    assert info[("8888", None)] == 1


def _decoded(spark, path):
    df = spark.read.parquet(path)
    return df.withColumn("text", decode_gbk("line")).select(
        "file_path", "line_no", "delivered_at", "text").toPandas()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_all_orders_matches_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    lines = _decoded(spark, f"{data}/order_files.parquet")
    cells = spark.read.parquet(f"{data}/store_cells.parquet").toPandas()
    expected = brute.load_all_orders(lines, cells)
    got = jobs.all_orders(spark, data)
    assert rows_of(got) == Counter((k, *v) for k, v in expected.items())
    for layout, fn in (("current", orders.ORDERS_CURRENT), ("legacy", orders.ORDERS_LEGACY)):
        exp = brute.load_all_orders(lines, cells, (layout,))
        got = orders.order_family(orders.load_orders(spark.read.parquet(f"{data}/order_files.parquet"),
                                                     spark.read.parquet(f"{data}/store_cells.parquet"), (fn,)))
        assert rows_of(got) == Counter((k, *v) for k, v in exp.items())
    info = brute.order_info(expected, cells)
    pairs = Counter({(c, t): 1 for c, _, t in info.values()})
    assert rows_of(jobs.company_product_pairs(spark, data)) == pairs


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_every_line_is_accounted_for(spark, request, which):
    data = request.getfixturevalue(which)
    lines = _decoded(spark, f"{data}/order_files.parquet")
    expected = Counter((r["file_path"], r["line_no"], r["status"]) for r in brute.classify_orders(lines))
    got = rows_of(orders.order_lines(spark.read.parquet(f"{data}/order_files.parquet")),
                  ["file_path", "line_no", "status"])
    assert got == expected
    rejected = rows_of(jobs.rejected_records(spark, data), ["file_path", "line_no", "reason"])
    assert rejected == Counter({k: v for k, v in expected.items() if k[2] in ("short_row", "empty_key")})


def test_strict_load_fails_on_rejects(spark, empty_store):
    lines = line_table(spark, {"orders/a.csv": CURRENT_FILE})
    with pytest.raises(Exception, match="rejected order line orders/a.csv:5 empty_key|rejected order line"):
        orders.load_orders(lines, empty_store, strict=True).collect()
    clean = line_table(spark, {"orders/a.csv": CURRENT_FILE[:4]})
    assert orders.load_orders(clean, empty_store, strict=True).count() == 2


def test_load_job_refuses_its_input(spark, small_dir):
    from orderlake.sinks import write_table

    with pytest.raises(ValueError):
        write_table(jobs.all_orders(spark, small_dir), f"{small_dir}/order_files.parquet",
                    [f"{small_dir}/order_files.parquet"])


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_rejects_by_day(spark, request, which):
    data = request.getfixturevalue(which)
    lines = _decoded(spark, f"{data}/order_files.parquet")
    per = {}
    for r in brute.classify_orders(lines):
        if r["status"] in ("short_row", "empty_key"):
            key = (r["delivered_at"].date(), r["status"])
            n, files = per.get(key, (0, set()))
            per[key] = (n + 1, files | {r["file_path"]})
    expected = Counter((d, s, n, len(f)) for (d, s), (n, f) in per.items())
    assert rows_of(jobs.order_rejects_by_day(spark, data)) == expected
