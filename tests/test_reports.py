import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions import decode_gbk
from orderlake.layouts import ORDER_COLUMNS
from orderlake.plans import orders, reports
from tests import brute
from tests.helpers import line_table, rows_of


def _decoded(spark, path):
    df = spark.read.parquet(path)
    return df.withColumn("text", decode_gbk("line")).select(
        "file_path", "line_no", "delivered_at", "text").toPandas()


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_load_audit_adds_up(spark, request, which):
    data = request.getfixturevalue(which)
    classified = brute.classify_orders(_decoded(spark, f"{data}/order_files.parquet"))
    winners = {}
    for r in classified:
        if r["status"] == "accepted":
            v = (r["delivered_at"], r["file_path"], r["line_no"])
            winners[r["order_id"]] = max(winners.get(r["order_id"], v), v)
    won = set(winners.values())
    expected = defaultdict(Counter)
    for r in classified:
        e = expected[r["file_path"]]
        e["lines"] += 1
        e[r["status"]] += 1
        if r["status"] == "accepted" and (r["delivered_at"], r["file_path"], r["line_no"]) not in won:
            e["superseded"] += 1
    for row in jobs.load_audit(spark, data).collect():
        e = expected[row.file_path]
        assert (row.lines, row.headers, row.short_rows, row.empty_keys, row.accepted, row.superseded) == (
            e["lines"], e["header"], e["short_row"], e["empty_key"], e["accepted"], e["superseded"])
        assert row.headers + row.short_rows + row.empty_keys + row.accepted == row.lines


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_change_log_and_duplicates_match_brute_force(spark, request, which):
    data = request.getfixturevalue(which)
    accepted = [r for r in brute.classify_orders(_decoded(spark, f"{data}/order_files.parquet"))
                if r["status"] == "accepted"]
    by_id = defaultdict(list)
    for r in accepted:
        by_id[r["order_id"]].append(r)
    log, dups = Counter(), Counter()
    for oid, rows in by_id.items():
        rows.sort(key=lambda r: (r["delivered_at"], r["file_path"], r["line_no"]))
        for seq, (prev, cur) in enumerate(zip(rows, rows[1:]), start=2):
            for c in brute.ORDER_COLS:
                if prev[c] != cur[c]:
                    log[(oid, seq, c, prev[c], cur[c])] += 1
        if len(rows) >= 2:
            versions = len({tuple(r[c] for c in brute.ORDER_COLS) for r in rows})
            dups[(oid, len(rows), len({r["file_path"] for r in rows}), versions, versions > 1)] += 1
    assert rows_of(jobs.order_change_log(spark, data),
                   ["order_id", "seq", "field", "old_value", "new_value"]) == log
    assert rows_of(jobs.duplicate_order_deliveries(spark, data)) == dups


def test_late_lines_and_variants(spark):
    lines = line_table(spark, {"orders/a.csv": [
        "x,甲,x,c,p,x,1,x,云主机,p,r,2021-01-01",
        "x,甲,x,c,p,x,2,x,云主机 ,p,r,2021/12/30",
        "x,甲,x,c,p,x,3,x,云主机,p,r,",
        "x,甲,x,c,p,x,4,x,云主机,p,r,20211001",
        "x,甲,x,c,p,x,5,x,CloudVM,p,r,2022-13-01",
        "x,甲,x,c,p,x,6,x,cloudvm,p,r,2021-12-31",
    ]}, delivered={"orders/a.csv": dt.datetime(2022, 1, 1, 23, 0)})
    accepted = orders.accepted_order_lines(lines)
    late = {r.order_id: r.lag_days for r in reports.late_order_lines(accepted).collect()}
    assert late == {"1": 365, "3": None, "4": 92, "5": None}
    variants = rows_of(reports.product_type_variants(accepted.select("product_type"),
                                                     spark.createDataFrame([("　云主机",)], "p string")))
    assert variants == Counter({("云主机", "云主机", 3): 1, ("云主机", "云主机 ", 1): 1,
                                ("云主机", "　云主机", 1): 1, ("cloudvm", "CloudVM", 1): 1,
                                ("cloudvm", "cloudvm", 1): 1})


def test_estimates_within_bounds(spark, small_dir):
    family = jobs.all_orders(spark, small_dir).where("company IS NOT NULL AND product_type IS NOT NULL")
    exact = {r.product_type: r.n for r in family.groupBy("product_type")
             .agg(__import__("pyspark.sql.functions", fromlist=["x"]).count_distinct("company").alias("n"))
             .collect()}
    approx = {r.product_type: r.companies for r in jobs.approx_distinct_companies_by_type(spark, small_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert approx[k] == n if n < 100 else abs(approx[k] - n) <= 0.1 * n
    pairs = family.select("company", "product_type").distinct().count()
    assert abs(jobs.approx_pair_count(spark, small_dir).first().pairs - pairs) <= 0.05 * pairs
    ratings = sorted(r.rating for r in jobs.adjusted_ratings_plan(spark, small_dir).collect())
    n = len(ratings)
    for row in jobs.approx_rating_quantiles(spark, small_dir).collect():
        ranks = [i + 1 for i, v in enumerate(ratings) if v == row.value]
        assert ranks and min(abs(r - row.q * n) for r in ranks) <= 0.01 * n


def test_change_log_across_runs(spark):
    # Made-up deliveries of one order ID, spread over two files and several runs.
    first = [f"x,甲,x,c,p,x,7,x,t{i // 3},p,r,d" for i in range(10)]
    second = ["x,乙,x,c,p,x,7,x,t3,p,r,d", "x,乙,x,c,p,x,8,x,t,p,r,d"]
    lines = line_table(spark, {"orders/a.csv": first, "orders/b.csv": second})
    accepted = orders.accepted_order_lines(lines)
    expected = rows_of(reports.order_change_log(accepted, run_lines=1_000_000))
    for run in (1, 2, 3, 4):
        assert rows_of(reports.order_change_log(accepted, run_lines=run)) == expected
    assert expected == Counter({("7", 4, "product_type", "t0", "t1", dt.datetime(2022, 1, 1)): 1,
                                ("7", 7, "product_type", "t1", "t2", dt.datetime(2022, 1, 1)): 1,
                                ("7", 10, "product_type", "t2", "t3", dt.datetime(2022, 1, 1)): 1,
                                ("7", 11, "company", "甲", "乙", dt.datetime(2022, 1, 1, 1)): 1})


def test_change_log_of_lines_without_key_or_delivery(spark):
    # Made-up lines: no order ID, no delivery time, and a line that comes twice.
    first, second = dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2)
    rows = [(None, "a", first, 1), (None, "b", second, 1), ("7", "a", None, 1), ("7", "b", None, 2), ("7", "c", first, 1),
            ("7", "c", first, 1), ("7", None, second, 1), ("", "a", first, 1), ("", "b", second, 1)]
    empty = {c: F.lit(None).cast("string") for c in ORDER_COLUMNS if c not in ("order_id", "company")}
    accepted = (spark.createDataFrame(rows, "order_id string, company string, delivered_at timestamp_ntz, line_no int")
                .withColumns({**empty, "file_path": F.lit("orders/a.csv")}))
    for run_lines in (1, 2, 100):
        assert rows_of(reports.order_change_log(accepted, run_lines)) == Counter({
            ("7", 3, "company", "b", "c", first): 1, ("7", 5, "company", "c", None, second): 1,
            ("", 2, "company", "a", "b", second): 1})


def test_change_log_moves_lines_once(spark, small_dir):
    found = jobs.order_change_log(spark, small_dir)
    assert found.collect()
    final = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert final.count("Exchange hashpartitioning") == 1
