"""Store views and reports against straightforward single-process versions."""

import csv
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions import decode_gbk
from tests import brute
from tests.helpers import rows_of

CUTOFFS = ["2021-06-01 00:00:00", "2022-06-01 00:00:00", "2022-10-01 00:00:00", "2024-01-01 00:00:00"]


def _decoded(spark, data, table):
    df = spark.read.parquet(f"{data}/{table}.parquet")
    return df.withColumn("text", decode_gbk("line")).select(
        "file_path", "line_no", "delivered_at", "text").toPandas()


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def case(request, spark):
    data = request.getfixturevalue(request.param)
    lines = _decoded(spark, data, "order_files")
    cells = spark.read.parquet(f"{data}/store_cells.parquet").toPandas()
    family = brute.load_all_orders(lines, cells)
    complaints = brute.parse_feedback(_decoded(spark, data, "complaint_files"),
                                      {"complaint/narrow/": [0, 1, 2], "complaint/full/": [0, 6, 10]})
    surveys = brute.parse_feedback(_decoded(spark, data, "survey_files"),
                                   {"survey/narrow/": [0, 1, 2], "survey/full/": [0, 14, 15]})
    clean = [c for c in complaints if c[2] is not None and c[3] is not None and c[3] != "无"]
    return dict(data=data, lines=lines, cells=cells, family=family, complaints=clean, surveys=surveys)


@pytest.mark.parametrize("cutoff", CUTOFFS)
def test_incremental_upsert_equals_full_load(spark, case, cutoff):
    got = jobs.incremental_order_upsert(spark, case["data"], cutoff)
    assert rows_of(got) == Counter((k, *v) for k, v in case["family"].items())


def test_orders_per_company(spark, case):
    family = case["family"].values()
    total = len(case["family"])
    per = defaultdict(list)
    for v in family:
        per[v[0]].append(v[4])
    expected = Counter((c, len(ts), len({t for t in ts if t is not None}), len(ts) / total) for c, ts in per.items())
    assert rows_of(jobs.orders_per_company(spark, case["data"])) == expected


def test_complaint_views(spark, case):
    pairs = {(v[0], v[4]) for v in case["family"].values() if v[0] is not None and v[4] is not None}
    counts = Counter((c[2], c[3]) for c in case["complaints"])
    unmatched = Counter((c, p, n) for (c, p), n in counts.items() if (c, p) not in pairs)
    assert rows_of(jobs.unmatched_complaints(spark, case["data"])) == unmatched
    penalty = Counter((c, t, counts.get((c, t), 0)) for c, t in pairs)
    assert rows_of(jobs.complaint_penalty(spark, case["data"])) == penalty
    per_type = Counter(v[4] for v in case["family"].values() if v[4] is not None)
    by_product = Counter(c[3] for c in case["complaints"])
    rate = Counter((t, n, by_product.get(t, 0), by_product.get(t, 0) / n) for t, n in per_type.items())
    assert rows_of(jobs.complaint_rate_by_product_type(spark, case["data"])) == rate
    scored = {s[1] for s in case["surveys"] if s[1] is not None and s[2] is not None
              and s[2].strip(" ") in ("1", "2", "3", "4", "5")}
    complained = {c[2] for c in case["complaints"]}
    companies = {v[0] for v in case["family"].values() if v[0] is not None}
    assert rows_of(jobs.companies_without_feedback(spark, case["data"])) == Counter(
        (c,) for c in companies - scored - complained)


def test_survey_profiles(spark, case):
    feelings = Counter(s[2] for s in case["surveys"])
    expected = Counter((f, n, f is not None and f.strip(" ") in ("1", "2", "3", "4", "5"))
                       for f, n in feelings.items())
    assert rows_of(jobs.survey_score_values(spark, case["data"])) == expected


def test_wide_readers(spark, case):
    expected = Counter()
    for r in _decoded(spark, case["data"], "survey_files").itertuples():
        f = r.text.split(",")
        if r.file_path.startswith("survey/full/") and len(f) >= 16 and f[0] != "集团名称":
            expected[(r.file_path, r.line_no, f[0], f[14], f[15])] += 1
    assert rows_of(jobs.satisfaction_wide(spark, case["data"])) == expected
    expected = Counter()
    for r in _decoded(spark, case["data"], "complaint_files").itertuples():
        f = r.text.split(",")
        if r.file_path.startswith("complaint/full/") and len(f) >= 11 and f[6] != "集团名称":
            expected[(r.file_path, r.line_no, f[0], f[6], f[10])] += 1
    assert rows_of(jobs.complaints_wide(spark, case["data"])) == expected


def test_quoted_commas(spark, case):
    expected = Counter()
    for r in case["lines"].itertuples():
        plain = r.text.count(",") + 1
        parsed = len(next(csv.reader([r.text]))) if r.text else 1
        if plain != parsed:
            expected[(r.file_path, r.line_no, plain, parsed)] += 1
    assert rows_of(jobs.quoted_comma_lines(spark, case["data"])) == expected


def _ledger_family(spark, case, width, positions):
    best = {}
    for r in _decoded(spark, case["data"], "ledger_files").itertuples():
        f = r.text.split(",")
        if len(f) < width or f[0] in ("订购ID", ""):
            continue
        v = (r.delivered_at, r.file_path, r.line_no)
        if f[0][::-1] not in best or v > best[f[0][::-1]][0]:
            best[f[0][::-1]] = (v, [f[p] for p in positions])
    return {k: v for k, (_, v) in best.items()}


def test_store_views(spark, case):
    cells = case["cells"]
    summary = _ledger_family(spark, case, 45, [0, 16, 37])
    for key, cm in brute.current_cells(cells, "C1").items():
        summary.setdefault(key, [cm.get("orderId"), cm.get("companyName"), cm.get("managerId")])
    detail = _ledger_family(spark, case, 84, [0, 9, 4, 24])
    for key, cm in brute.current_cells(cells, "C2").items():
        detail.setdefault(key, [cm.get("订购ID"), cm.get("资源池名称"), cm.get("订单状态"), None])
    orders = case["family"]
    only_ledger = Counter((k, (summary.get(k) or detail.get(k))[0] if k in summary else detail[k][0],
                           k in summary, k in detail)
                          for k in set(summary) | set(detail) if k not in orders)
    assert rows_of(jobs.ledger_only_keys(spark, case["data"])) == only_ledger
    only_orders = Counter((k, v[3], v[0], v[4]) for k, v in orders.items() if k not in summary and k not in detail)
    assert rows_of(jobs.order_only_keys(spark, case["data"])) == only_orders

    def strip(x):
        return None if x is None else x.strip(" \t\n\r\x0b\x0c　")

    mismatch = Counter((k, v[0], summary[k][1]) for k, v in orders.items()
                       if k in summary and strip(v[0]) != strip(summary[k][1]))
    assert rows_of(jobs.order_ledger_mismatch(spark, case["data"])) == mismatch
    managers = defaultdict(list)
    for v in summary.values():
        managers[v[2]].append(v[1])
    assert rows_of(jobs.manager_portfolio(spark, case["data"])) == Counter(
        (m, len({c for c in cs if c is not None}), len(cs)) for m, cs in managers.items())
    groups = defaultdict(list)
    for v in detail.values():
        groups[(v[1], v[2])].append(v[3])
    expected = Counter()
    for (pool, status), revenues in groups.items():
        parsed = [Decimal(x) for x in revenues
                  if x is not None and __import__("re").fullmatch(r"-?[0-9]+(\.[0-9]+)?", x)]
        expected[(pool, status, len(revenues), float(sum(parsed)) if parsed else None)] += 1
    assert rows_of(jobs.subscriptions_by_status(spark, case["data"])) == expected
    headers = Counter((k, v[3], v[4]) for k, v in orders.items() if v[0] == "集团名称")
    assert rows_of(jobs.stored_header_rows(spark, case["data"])) == headers


def test_pair_history(spark, case):
    first, count = {}, Counter()
    for r in brute.classify_orders(case["lines"]):
        if r["status"] != "accepted":
            continue
        key = (r["company"], r["product_type"])
        count[key] += 1
        first[key] = min(first.get(key, r["delivered_at"]), r["delivered_at"])
    got = {(r.company, r.product_type): (r.first_delivered_at, r.lines)
           for r in jobs.pair_first_seen(spark, case["data"]).collect()}
    assert got == {k: (first[k].to_pydatetime(), count[k]) for k in count}


def test_undecodable_counts(spark, case):
    got = rows_of(jobs.undecodable_lines(spark, case["data"]).where(F.col("source") == "order_files"),
                  ["file_path", "line_no", "bad_bytes"])
    expected = Counter((r.file_path, r.line_no, r.text.count("�"))
                       for r in case["lines"].itertuples() if "�" in r.text)
    assert got == expected


def test_ledger_rejects_and_monthly_orders(spark, case):
    expected = Counter()
    for r in _decoded(spark, case["data"], "ledger_files").itertuples():
        f = r.text.split(",")
        for family, width in (("C1", 45), ("C2", 84)):
            if len(f) < width:
                expected[(family, r.file_path, r.line_no, "short_row")] += 1
            elif f[0] == "":
                expected[(family, r.file_path, r.line_no, "empty_key")] += 1
    got = rows_of(jobs.ledger_rejected_records(spark, case["data"]), ["family", "file_path", "line_no", "reason"])
    assert got == expected
    import datetime as dt
    import re

    def month(text):
        for pattern in (r"(\d{4})-(\d{2})-(\d{2})", r"(\d{4})/(\d{1,2})/(\d{1,2})", r"(\d{4})(\d{2})(\d{2})"):
            m = re.fullmatch(pattern, text or "", flags=re.ASCII)
            if m:
                try:
                    return dt.date(int(m[1]), int(m[2]), int(m[3])).replace(day=1)
                except ValueError:
                    return None
        return None

    groups = defaultdict(list)
    for v in case["family"].values():
        if v[4] is not None:
            groups[(month(v[7]), v[4])].append(v[0])
    assert rows_of(jobs.orders_by_month(spark, case["data"])) == Counter(
        (m, t, len(cs), len({c for c in cs if c is not None})) for (m, t), cs in groups.items())
