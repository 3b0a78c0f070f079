"""Inputs that are larger, stranger or more uneven than the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.functions import csv_field_count, parse_export_date
from orderlake.plans import customers, orders, recommend, reports
from orderlake.sources import feedback
from orderlake.streaming import loads

from .helpers import line_table


def test_quoted_fields_of_any_length(spark):
    long = "a," * 100_000
    rows = spark.createDataFrame([(f'x,"{long}",y',), (f'x,"{long}',), ('"a ""b"", c",5',)], "text string")
    assert [r[0] for r in rows.select(csv_field_count("text")).collect()] == [3, 2, 2]


def test_revenue_of_any_length_counts(spark):
    big = "1" + "0" * 29
    detail = spark.createDataFrame([("p", "s", big), ("p", "s", "0.5"), ("p", "s", "1e5"), ("p", "s", "5\n")],
                                   "resource_pool_name string, order_status string, est_month_revenue string")
    row = reports.subscriptions_by_status(detail).first()
    assert row.subscriptions == 4 and abs(row.revenue / 1e29 - 1) < 1e-9


def test_csv_quotes_and_backslashes(spark):
    lines = {"survey/narrow/a.csv": ["h,h,h", '"a ""b"", c",5,d', '"co\\",4,d'],
             "survey/full/b.csv": ["h" + ",h" * 16, '"a ""b"", c"' + ",x" * 13 + ",5,d,e", '"co\\"' + ",x" * 13 + ",4,d,e"]}
    got = {(r.company, r.overall_feeling) for r in feedback.read_satisfaction(line_table(spark, lines)).collect()}
    assert got == {('a "b", c', "5"), ("co\\", "4")}


def test_lines_of_too_many_fields_for_a_parser(spark):
    # Made-up damage: thousands of fields after, and quoted commas inside, the ones that count.
    commas, quoted = ",x" * 25_000, '"' + "a," * 25_000 + '"'
    surveys = line_table(spark, {
        "survey/narrow/a.csv": ["h,h,h", "co,5,d" + commas, quoted + ",4,d", f'"a ""b"", c",3,d{commas}', '"co"x,2,d' + commas],
        "survey/full/b.csv": ["h" + ",h" * 16, "co" + ",x" * 13 + ",5,d,e" + commas, "," * 30_000]})
    got = sorted((r.company or "", r.overall_feeling, r.survey_date)
                 for r in feedback.read_satisfaction(surveys).collect())
    assert got == sorted([("co", "5", "d"), (quoted[1:-1], "4", "d"), ('a "b", c', "3", "d"), ('"co"x', "2", "d"),
                          ("co", "5", "d"), ("", None, None)])
    complaints = line_table(spark, {"complaint/full/a.csv": ["h", "d" + ",x" * 5 + ",co,s,x,x,云主机,e" + commas]})
    assert [(r.complaint_date, r.company, r.complaint_product) for r in feedback.read_complaints(complaints).collect()] == [
        ("d", "co", "云主机")]
    orders_too = line_table(spark, {"orders/a.csv": ["h", "x,co,H1" + commas]})
    ledger = line_table(spark, {"ledger/a.csv": ["h", ",".join(["x"] * 16 + ["co", "H1"]) + commas]})
    counts = customers.company_counts(orders_too, ledger, surveys.where("file_path like '%full%'"), complaints)
    found = {r.company: tuple(r)[2:] for r in customers.resolve_companies(counts).collect()}
    assert found == {"co": ("H1", 1, 1, 1, 1, 1)}


def test_dates_take_no_line_break(spark):
    rows = spark.createDataFrame([("2022-03-04",), ("2022-03-04\r",), ("20220304\n",)], "d string")
    assert [r[0] for r in rows.select(parse_export_date("d")).collect()] == [dt.date(2022, 3, 4), None, None]


def test_files_outside_the_order_folder_are_counted(spark):
    lines = line_table(spark, {"misc/a.csv": ["too,short"]})
    assert [(r.file_path, r.reason) for r in orders.rejected_records(lines).collect()] == [("misc/a.csv", "short_row")]


def test_replay_of_a_compacting_batch(spark, scratch):
    files = {f"orders/{k}.csv": [f"1,c{k},x,x,x,x,{k},x,t{k},p,r,2022-01-01"] for k in range(3)}
    lines = line_table(spark, files)
    stored = orders.stored_orders(spark.createDataFrame(
        [], "row_key string, family string, qualifier string, value string, written_at timestamp"))
    run = loads._family_batches(f"{scratch}/table", lambda: stored, "row_key", orders.ORDER_TABLE_COLUMNS,
                                orders.accepted_order_lines, None, compact_every=2)
    paths = list(files)
    for batch in (0, 1, 1):
        run(lines.where(F.col("file_path") == paths[batch]), batch)
    run(lines.where(F.col("file_path") == paths[2]), 2)
    family = loads.current_order_family(spark, f"{scratch}/table", stored)
    assert sorted(r.order_id for r in family.collect()) == ["0", "1", "2"]
    manifest = spark.read.json(f"{scratch}/table/manifest/*").orderBy(F.col("batch").desc()).first()
    assert (manifest.batch, manifest.base, manifest.deltas) == (2, 1, [2])


def test_a_company_with_every_type_leaves_other_candidates_alone(spark):
    # Made-up ratings: one company ordered nearly everything, the others two types each.
    rows = [("all", f"t{j}", 1.0) for j in range(60)] + [
        (f"c{c}", f"t{(c + j) % 62}", 1.0) for c in range(62) for j in (0, 1)]
    rated = spark.createDataFrame(rows, "company string, product_type string, rating double")
    companies = recommend.dense_ids(rated, "company", "company_id").checkpoint()
    types = recommend.dense_ids(rated, "product_type", "type_id").checkpoint()
    training = recommend.training_set(rated, companies, types).checkpoint()
    model = recommend.fit(training)
    sizes = {r.company: r.n for r in recommend._candidates(model, training, 5).join(companies, "company_id")
             .select("company", F.size("recommendations").alias("n")).collect()}
    assert max(n for c, n in sizes.items() if c != "all") <= 5 + 2 * 2
    counts = {r.company: r["count"] for r in
              recommend.recommend(model, training, companies, types, 5).groupBy("company").count().collect()}
    assert counts == {c: 2 if c == "all" else 5 for c in sizes}


def test_holdout_without_new_pairs(spark):
    pairs = spark.createDataFrame([("a", "t")], "company string, product_type string")
    row = recommend.holdout_eval(pairs, pairs, pairs).first()
    assert (row.held_out, row.hits, row.recall) == (0, 0, None)


def test_baseline_ratings_and_types(spark, small_dir):
    pairs = {(r.company, r.product_type) for r in jobs.company_product_pairs(spark, small_dir).collect()}
    whole = {p for p in pairs if None not in p}
    assert {tuple(r) for r in jobs.generate_ratings(spark, small_dir).collect()} == {(*p, 0.0) for p in whole}
    found = [r.product_type for r in jobs.distinct_product_types(spark, small_dir).collect()]
    assert len(found) == len(set(found)) and {t for _, t in whole} <= set(found) <= {t for _, t in pairs}


def test_audit_reads_no_stored_cells(spark, small_dir):
    plan = jobs.load_audit(spark, small_dir)._jdf.queryExecution().toString()
    assert "store_cells" not in plan
