from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions import decode_gbk
from tests import brute
from tests.helpers import rows_of


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_bindings_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    raw = spark.read.parquet(f"{data}/order_files.parquet")
    lines = raw.withColumn("text", decode_gbk("line")).select("file_path", "line_no", "delivered_at", "text").toPandas()
    classified = brute.classify_orders(lines)
    wide = [r for r in classified if r["status"] != "short_row"]
    expected = Counter((r["file_path"], r["line_no"], r["layout"], *[r[c] for c in brute.ORDER_COLS]) for r in wide)
    assert rows_of(jobs.union_orders(spark, data)) == expected
    no_headers = Counter({k: v for k, v in expected.items() if k[3] != "集团名称"})
    assert rows_of(jobs.drop_header_rows(spark, data)) == no_headers
    current = Counter((k[0], k[1], *k[3:]) for k in expected.elements() if k[2] == "current")
    assert rows_of(jobs.orders_current_layout(spark, data)) == current
    assert rows_of(jobs.list_order_dates(spark, data)) == Counter((k[0], k[1], k[9]) for k in current.elements())
    keyed = jobs.with_row_key(spark, data)
    assert keyed.where(F.reverse("row_key") != F.col("order_id")).count() == 0
    assert keyed.count() == sum(1 for k in no_headers.elements() if k[6] != "")
    tree = rows_of(jobs.scan_tree(spark, data, "orders/legacy/", ()), ["file_path", "line_no"])
    assert tree == Counter((r.file_path, r.line_no) for r in lines.itertuples()
                           if r.file_path.startswith("orders/legacy/"))
    everything = jobs.scan_delimited(spark, data)
    assert everything.count() == len(lines)
    assert everything.where(F.size("fields") < 1).count() == 0
