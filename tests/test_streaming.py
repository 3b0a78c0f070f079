import calendar
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from orderlake.plans import orders
from orderlake.streaming import loads
from tests.helpers import line_table, rows_of

FILES = {
    "orders/a.csv": ["x,集团名称,x,地市,p,x,订单唯一明细,x,t,p,r,d",
                     "x,甲公司,x,东城,1,x,1200,x,云主机,p,r,2022-01-01",
                     "x,乙公司,x,西城,2,x,1201,x,云主机,p,r,2022-01-01"],
    "orders/b.csv": ["x,甲公司,x,东城,1,x,1200,x,云存储,p,r,2022-02-01", "x,丙公司,x"],
    "orders/legacy/c.csv": ["2,南城,x,乙公司,x,1201,云网络,p,r,2022-03-01"],
    "orders/d.csv": ["x,丁公司,x,北城,4,x,1300,x,云主机,p,r,2022-04-01",
                     "x,甲公司,x,东城,1,x,1200,x,云存储,p,r,2022-02-01"],
}


def _land(spark, lines, folder, paths):
    for path in paths:
        staging = os.path.join(folder, "_staging", path.replace("/", "_"))
        lines.where(F.col("file_path") == path).coalesce(1).write.parquet(staging)
        target = os.path.join(folder, path.replace("/", "_") + ".parquet")
        os.rename(glob.glob(os.path.join(staging, "part-*.parquet"))[0], target)
        when = lines.where(F.col("file_path") == path).first().delivered_at
        stamp = calendar.timegm(when.timetuple())
        os.utime(target, (stamp, stamp))


def _empty(spark):
    return spark.createDataFrame([], "row_key string, company string, city string, phone string, order_id string, "
                                     "product_type string, product string, resource_pool string, order_date string")


def test_order_stream_with_restart_equals_batch(spark, scratch):
    lines = line_table(spark, FILES)
    paths = list(FILES)
    stored = _empty(spark)
    for part in (paths[:2], paths[2:]):
        _land(spark, lines, f"{scratch}/landing", part)
        loads.start_order_load(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp", stored,
                               files_per_batch=1, compact_every=2).awaitTermination()
    got = loads.current_order_family(spark, f"{scratch}/table", stored).select(*orders.ORDER_TABLE_COLUMNS)
    expected = orders.order_family(orders.upsert_orders(stored, orders.accepted_order_lines(lines)))
    assert rows_of(got) == rows_of(expected)
    assert {r.row_key: r.product_type for r in got.collect()}["1021"] == "云网络"
    rejects = spark.read.parquet(f"{scratch}/table/rejects")
    assert rows_of(rejects, ["reason"]) == rows_of(orders.rejected_records(lines), ["reason"])


def test_announced_exports_are_read_from_the_line_table(spark, scratch):
    lines, stored = line_table(spark, FILES), _empty(spark)
    for part in (list(FILES)[:1], list(FILES)[1:3], list(FILES)[3:]):
        (lines.where(F.col("file_path").isin(part)).select("file_path", "delivered_at").distinct()
         .coalesce(1).write.mode("append").parquet(f"{scratch}/landing"))
        loads.start_order_load(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp", stored,
                               files_per_batch=1, compact_every=2, lines=lines).awaitTermination()
    expected = orders.upsert_orders(stored, orders.accepted_order_lines(lines))
    assert rows_of(loads.current_order_family(spark, f"{scratch}/table", stored)) == rows_of(expected)
    first = spark.read.parquet(f"{scratch}/table/delta/batch=0")
    assert {r.file_path for r in first.collect()} == {"orders/a.csv"}


def test_replayed_batch_changes_nothing(spark, scratch):
    lines = line_table(spark, FILES)
    stored = _empty(spark)
    run = loads._family_batches(f"{scratch}/table", lambda: stored, "row_key", orders.ORDER_TABLE_COLUMNS,
                                orders.accepted_order_lines, None, compact_every=3)
    for batch_id, path in enumerate(FILES):
        run(lines.where(F.col("file_path") == path), batch_id)
    once = rows_of(loads.current_order_family(spark, f"{scratch}/table", stored))
    first_two = orders.upsert_orders(stored, orders.accepted_order_lines(
        lines.where(F.col("file_path").isin(list(FILES)[:2]))))
    assert rows_of(loads.current_order_family(spark, f"{scratch}/table", stored, upto=1)) == rows_of(first_two)
    run(lines.where(F.col("file_path") == "orders/d.csv"), 3)
    run(lines.where(F.col("file_path") == "orders/a.csv"), 0)
    assert rows_of(loads.current_order_family(spark, f"{scratch}/table", stored)) == once


def test_complaint_counts_survive_restart(spark, scratch):
    files = {
        "complaint/narrow/1.csv": ["h,h,h", "2022-01-01,甲公司,云主机", "2022-01-01,甲公司,无"],
        "complaint/full/2.csv": ["h" + ",h" * 11, "2022-01-02,t,x,x,x,x,乙公司,\"a,b\",x,x,云主机,x"],
        "complaint/narrow/3.csv": ["h,h,h", "2022-01-03,,云主机", "2022-01-03,丙公司,云存储"],
    }
    day = dt.datetime(2022, 5, 1)
    lines = line_table(spark, files, {p: day + dt.timedelta(days=i) for i, p in enumerate(files)})
    paths = list(files)
    for part in (paths[:1], paths[1:]):
        _land(spark, lines, f"{scratch}/landing", part)
        loads.start_complaint_counts(spark, f"{scratch}/landing", f"{scratch}/table", f"{scratch}/cp",
                                     files_per_batch=1).awaitTermination()
    got = rows_of(loads.current_counts(spark, f"{scratch}/table"))
    assert got == {(dt.date(2022, 5, 1), "云主机", 1): 1, (dt.date(2022, 5, 2), "云主机", 1): 1,
                   (dt.date(2022, 5, 3), "云存储", 1): 1}
