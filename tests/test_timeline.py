"""Complaints beside orders, and order sequences, against one-row-at-a-time versions."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import product

import pytest

from orderlake import jobs
from orderlake.functions import parse_export_date
from orderlake.plans import sequences, timeline
from orderlake.plans.customers import company_norm
from orderlake.plans.reports import spelling_norm


def _slowly(complaints, lines):
    """``complaints`` and ``lines`` hold norms and days; lines are in delivery order."""
    ends = {}
    for k in reversed(range(len(lines))):
        lines[k]["end"] = ends.get(lines[k]["order_id"])
        ends[lines[k]["order_id"]] = lines[k]["delivered_at"]
    by_pair = defaultdict(list)
    for line in lines:
        by_pair[line["c"], line["t"]].append(line)
    out = Counter()
    for row, c, t, day in complaints:
        held = None
        if day and c and t:
            moment = dt.datetime.combine(day, dt.time.max)
            held = next((x for x in reversed(by_pair[c, t]) if x["delivered_at"] <= moment and (
                x["end"] is None or x["end"] > moment)), None)
        out[*row, *((held[k] for k in ("order_id", "resource_pool", "order_date", "delivered_at")) if held else [None] * 4)] += 1
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_complaints_see_the_orders_of_their_day(spark, request, which):
    data = request.getfixturevalue(which)
    complaints = jobs.clean_complaints(spark, data)
    asked = [(tuple(r)[:-3], *tuple(r)[-3:]) for r in complaints.select(
        "*", company_norm("company"), spelling_norm("complaint_product"), parse_export_date("complaint_date")).collect()]
    lines = [r.asDict() for r in jobs._accepted(spark, data).select(
        "order_id", "resource_pool", "order_date", "delivered_at", company_norm("company").alias("c"),
        spelling_norm("product_type").alias("t")).orderBy("delivered_at", "file_path", "line_no").collect()]
    found = Counter(tuple(r) for r in jobs.complaints_at_the_time(spark, data).collect())
    assert found == _slowly(asked, lines) and any(r[-1] for r in found)


def test_a_superseded_line_no_longer_holds(spark):
    def line(k, day, company, order="1"):
        return order, company, " VM", f"pool{k}", "d", dt.datetime(2022, 1, day, 23, 59), f"f{k}", 1
    lines = spark.createDataFrame(
        [line(0, 1, "Acme Co"), line(1, 3, "Other"), line(2, 5, "acme,co"), line(3, 5, ""), line(4, 2, "ACMECO", "2")],
        "order_id string, company string, product_type string, resource_pool string, order_date string, "
        "delivered_at timestamp_ntz, file_path string, line_no int")
    asked = [("AcmeCo", "vm", d) for d in ("2021-12-31", "2022-01-01", "20220102", "2022/1/4", "2022-01-05", "?", None)]
    asked += [(" ", "vm", "2022-01-05"), ("AcmeCo", "vm", "9999-12-31")]
    found = timeline.complaints_at_the_time(
        spark.createDataFrame(asked, "company string, complaint_product string, complaint_date string"), lines)
    assert {r.complaint_date: r.resource_pool for r in found.where("company <> ' '").collect()} == {
        "2021-12-31": None, "2022-01-01": "pool0", "20220102": "pool4", "2022/1/4": "pool4", "2022-01-05": "pool4",
        "?": None, None: None, "9999-12-31": "pool4"}
    assert found.where("company = ' '").first().order_id is None


def test_the_spans_of_days_are_never_broadcast(spark, small_dir):
    found = jobs.complaints_at_the_time(spark, small_dir)
    found.collect()
    joins = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Join [" in line and "span#" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_only_days_between_complaints_are_split(spark):
    rows = [("acme", "vm", 5, 1 << 22), ("acme", "vm", 7, 12), ("acme", "vm", 20, 1 << 22), ("acme", "disk", 1, 1 << 22)]
    held = spark.createDataFrame([(*r[:2], (str(r[2]),), *r[2:]) for r in rows],
                                 "company_norm string, type_norm string, line struct<version string>, day int, until int")
    days = timeline.with_period(spark.createDataFrame(
        [("acme", "vm", 8), ("acme", "vm", 9), ("other", "disk", 2)], "company_norm string, type_norm string, day int"))
    assert [tuple(r) for r in timeline.latest_by_span(held, days).collect()] == [("acme", "vm", 1, 4, ("7",))]


def test_complaints_and_lines_with_missing_values(spark):
    when = dt.datetime(2022, 1, 1)
    lines = spark.createDataFrame(
        [("1", "Acme", "VM", "p1", None, when, "f1", 1), ("1", "Acme", "VM", "p1", None, when, "f1", 1),
         ("2", None, "VM", "p2", "d", when, "f1", 2), ("3", "Acme", None, "p3", "d", when, "f1", 3),
         ("4", "Acme", "VM", "p4", "d", None, "f2", 1)],
        "order_id string, company string, product_type string, resource_pool string, order_date string, "
        "delivered_at timestamp_ntz, file_path string, line_no int")
    asked = [("Acme", "VM", "2022-01-02")] * 2 + [(None, "VM", "2022-01-02"), ("Acme", None, "2022-01-02"), ("Acme", "VM", None)]
    schema = "company string, complaint_product string, complaint_date string"
    found = timeline.complaints_at_the_time(spark.createDataFrame(asked, schema), lines)
    assert Counter(tuple(r) for r in found.collect()) == Counter(
        {(*asked[0], "1", "p1", None, when): 2, **{(*a, None, None, None, None): 1 for a in asked[2:]}})
    assert timeline.complaints_at_the_time(spark.createDataFrame([], schema), lines).isEmpty()


def _follows(days, pattern):
    last = dt.date.min
    for wanted in pattern:
        last = min((d for d, types in days.items() if d > last and wanted in types), default=None)
        if last is None:
            return False
    return True


def test_sequences_equal_a_count_of_every_pattern(spark, small_dir):
    orders = jobs.all_orders(spark, small_dir).where("product_type in ('云主机', '云硬盘', '对象存储', '云数据库')")
    histories = defaultdict(lambda: defaultdict(set))
    for r in orders.select("company", "product_type", parse_export_date("order_date").alias("day")).collect():
        if None not in tuple(r):
            histories[r.company][r.day].add(r.product_type)
    types = sorted({t for days in histories.values() for own in days.values() for t in own})
    count = {p: sum(_follows(days, p) for days in histories.values()) for k in (1, 2, 3) for p in product(types, repeat=k)}
    wanted = {(p[0], p[1] if len(p) == 3 else None, p[-1], n, n / count[p[:-1]])
              for p, n in count.items() if len(p) > 1 and n * 20 >= len(histories)}
    found = sequences.next_product_types(orders).collect()
    assert len(found) == len(wanted) > 0 and {tuple(r) for r in found} == wanted


def test_a_pattern_of_exactly_the_wanted_share_counts(spark):
    rows = [(f"c{k}", t, d) for k in range(60) for t, d in (("A", "2022-01-01"), ("B" if k < 3 else "A", "20220102"))]
    rows += [(None, "A", "2022-01-01"), ("c", None, "2022-01-01"), ("d", "A", "?")]
    orders = spark.createDataFrame(rows, "company string, product_type string, order_date string")
    found = {tuple(r) for r in sequences.next_product_types(orders).collect()}
    assert found == {("A", None, "B", 3, 3 / 60), ("A", None, "A", 57, 57 / 60)}
    assert sequences.next_product_types(orders.limit(0)).isEmpty()


def test_a_history_moves_its_orders_once(spark):
    # Made-up orders: repeated, several types on one date, and some that don't count.
    rows = [("a", "VM", "2022-01-02"), ("a", "VM", "20220102"), ("a", "Disk", "2022/1/2"), ("a", "VM", "2022-01-01"),
            ("b", "", "2022-01-01"), ("", "VM", "2022-01-01"), (None, "VM", "2022-01-01"), ("c", None, "2022-01-01"), ("d", "VM", None)]
    orders = spark.createDataFrame(rows, "company string, product_type string, order_date string")
    found = sequences.histories(orders)
    assert sorted([sorted(types) for types in r.sequence] for r in found.collect()) == [[[""]], [["VM"]], [["VM"], ["Disk", "VM"]]]
    plan = sequences.histories(orders)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Aggregate(") == 2
