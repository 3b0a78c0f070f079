"""Jobs over a folder of input tables, one function per job.

Each job takes a session and the folder that holds the line tables
(``order_files``, ``ledger_files``, ``survey_files``, ``complaint_files``)
and the store's cells (``store_cells``), each as ``<name>.parquet``, and
returns a DataFrame. Jobs whose purpose is to produce a table write it as a
new version under the session's work folder and return it read back.

:func:`refresh_store` loads all exports into one lasting store. With the session setting
``orderlake.store`` naming its folder, every job that needs loaded orders or
subscriptions reads them there, without the exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import session as sess
from orderlake.functions import parse_export_date
from orderlake.layouts import DETAIL_FAMILY, ORDERS_CURRENT, ORDERS_LEGACY, SUMMARY_FAMILY
from orderlake.operators import feedback as fb
from orderlake.operators.quality import ACCEPTED
from orderlake.operators.upsert import VERSION_COLUMNS, latest_per_key
from orderlake.plans import (
    customers,
    deliveries,
    estimates,
    lasting,
    ledger,
    orders,
    ratings,
    recommend,
    reports,
    rules,
    segments,
    sequences,
    similar,
    store,
    subscriptions,
    timeline,
    views,
)
from orderlake.sinks import write_table
from orderlake.sources import feedback as feedback_src
from orderlake.sources import lines as line_src
from orderlake.sources import store as store_src

INPUT_TABLES = ("order_files", "ledger_files", "survey_files", "complaint_files", "store_cells")
STORE_SETTING = "orderlake.store"


def table_path(data_dir: str, name: str) -> str:
    """Path of input table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, with the session flags the jobs need set."""
    sess.configure(spark)
    return spark.read.parquet(table_path(data_dir, name))


def stored_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """The store's cells: those of the lasting store if the session names one."""
    folder = spark.conf.get(STORE_SETTING, None)
    return lasting.read_cells(spark, folder) if folder else read(spark, data_dir, "store_cells")


def _inputs(data_dir: str, *names: str) -> list[str]:
    return [table_path(data_dir, n) for n in names]


# --- scans and bindings -------------------------------------------------------

def scan_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order export line as its comma-separated fields."""
    return line_src.scan_delimited(read(spark, data_dir, "order_files"))


def scan_tree(spark: SparkSession, data_dir: str, root: str = "orders/",
              exclude: tuple[str, ...] = ("orders/legacy/",)) -> DataFrame:
    """Decoded lines of the order files under ``root``, outside the excluded subtrees."""
    return line_src.scan_tree(read(spark, data_dir, "order_files"), root, exclude)


def scan_keyed(spark: SparkSession, data_dir: str, families: list[str] | None = None) -> DataFrame:
    """The newest value of every stored cell, optionally of some families only."""
    return store_src.scan_keyed(read(spark, data_dir, "store_cells"), families)


def orders_current_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight order fields of every current-layout line wide enough."""
    return orders.orders_current_layout(read(spark, data_dir, "order_files"))


def orders_legacy_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight order fields of every legacy-layout line wide enough."""
    return orders.orders_legacy_layout(read(spark, data_dir, "order_files"))


def union_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound order rows of both layouts with their layout name, all kept."""
    return orders.union_orders(read(spark, data_dir, "order_files"))


def drop_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bound order rows without header lines."""
    return orders.order_rows_without_headers(read(spark, data_dir, "order_files"))


def with_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows with an ID, keyed by the reversed ID."""
    return orders.keyed_order_rows(read(spark, data_dir, "order_files"))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines that cannot be loaded, with the reason."""
    return orders.rejected_records(read(spark, data_dir, "order_files"))


def order_rejects_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected order lines per delivery day and reason."""
    return orders.rejects_by_day(read(spark, data_dir, "order_files"))


def list_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The date text of every current-layout order line."""
    return orders.list_order_dates(read(spark, data_dir, "order_files"))


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11 summary fields of every ledger line with at least 45 fields."""
    return ledger.ledger_summary(read(spark, data_dir, "ledger_files"))


def ledger_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 58 named detail fields of every ledger line with at least 84 fields."""
    return ledger.ledger_detail(read(spark, data_dir, "ledger_files"))


def read_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surveys of both layouts read as CSV: company, overall feeling, survey date."""
    return (feedback_src.read_satisfaction(read(spark, data_dir, "survey_files"))
            .select("file_path", "company", "overall_feeling", "survey_date"))


def read_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints of both layouts read as CSV: date, company, product."""
    return (feedback_src.read_complaints(read(spark, data_dir, "complaint_files"))
            .select("file_path", "complaint_date", "company", "complaint_product"))


def satisfaction_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company, overall feeling and date of full survey lines by plain comma split."""
    return feedback_src.satisfaction_wide(read(spark, data_dir, "survey_files"))


def complaints_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, company and product of full complaint lines by plain comma split."""
    return feedback_src.complaints_wide(read(spark, data_dir, "complaint_files"))


def clean_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answered surveys."""
    return fb.clean_satisfaction(read_satisfaction(spark, data_dir))


def clean_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints naming a company and a real product."""
    return fb.clean_complaints(read_complaints(spark, data_dir))


def undecodable_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of all four exports that are not valid GBK."""
    names = ("order_files", "ledger_files", "survey_files", "complaint_files")
    return line_src.undecodable_lines({n: read(spark, data_dir, n) for n in names})


# --- loads --------------------------------------------------------------------

def _write_load(loaded: DataFrame, path: str, inputs: list[str]) -> DataFrame:
    """Write a family and the lines it rejects, and return the family. Rejected lines lie beside it,
    in folders of the same table named for their status."""
    written = write_table(loaded, path, inputs, "status")
    return written.where(F.col("status") == ACCEPTED).drop("status", "line")


def _load(spark: SparkSession, data_dir: str, layouts, name: str, strict: bool = False) -> DataFrame:
    """Write the new family table and, beside it, the batch's rejected lines.
    Only the order family is written; the store's other families are untouched.
    With ``strict`` a rejected line fails the load instead."""
    sources = [read(spark, data_dir, n) for n in ("order_files", "store_cells")]
    inputs, path = _inputs(data_dir, "order_files", "store_cells"), sess.new_table_path(spark, name)
    if strict:
        return orders.order_family(write_table(orders.load_orders(*sources, layouts, strict), path, inputs))
    return orders.order_family(_write_load(orders.load_orders_with_rejects(*sources, layouts), path, inputs))


def load_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Current-layout tree into the order family; writes the family table."""
    return _load(spark, data_dir, (ORDERS_CURRENT,), "order_family", strict)


def load_legacy_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Legacy-layout subtree into the order family; writes the family table."""
    return _load(spark, data_dir, (ORDERS_LEGACY,), "order_family", strict)


def load_all_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Both layouts in one run; writes the family table."""
    return _load(spark, data_dir, (ORDERS_CURRENT, ORDERS_LEGACY), "order_family", strict)


def all_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loaded order family as a lazy plan, for jobs that read it."""
    if spark.conf.get(STORE_SETTING, None):
        return orders.stored_orders(stored_cells(spark, data_dir))
    return orders.order_family(orders.load_orders(read(spark, data_dir, "order_files"),
                                                  read(spark, data_dir, "store_cells")))


def _load_ledger(spark: SparkSession, data_dir: str, family: str, name: str) -> DataFrame:
    """Write the new family table and, beside it, the lines the family cannot take."""
    loaded = ledger.load_ledger_with_rejects(read(spark, data_dir, "ledger_files"), read(spark, data_dir, "store_cells"),
                                             family)
    written = _write_load(loaded, sess.new_table_path(spark, name), _inputs(data_dir, "ledger_files", "store_cells"))
    return ledger.family_columns(written, family)


def load_ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger's 11 summary fields into the summary family (C1)."""
    return _load_ledger(spark, data_dir, SUMMARY_FAMILY, "summary_family")


def load_ledger_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 58 named detail fields into the detail family (C2)."""
    return _load_ledger(spark, data_dir, DETAIL_FAMILY, "detail_family")


def _ledger_family(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    if spark.conf.get(STORE_SETTING, None):
        return store_src.family_rows(stored_cells(spark, data_dir), family)
    loaded = ledger.load_ledger(read(spark, data_dir, "ledger_files"), read(spark, data_dir, "store_cells"),
                                family)
    return ledger.family_columns(loaded, family)


def refresh_store(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Load all order and ledger exports into one store that later jobs read.

    Writes the next version of the store at ``store_dir`` (a new one under the work folder
    by default) and returns its cells. A store's first version starts from
    ``store_cells``, each later one from the version before it.
    """
    folder = store_dir or sess.new_table_path(spark, "store")
    sess.work_dir(spark)
    order_files, ledger_files = read(spark, data_dir, "order_files"), read(spark, data_dir, "ledger_files")
    before = lasting.read_cells(spark, folder)
    cells = lasting.refresh(read(spark, data_dir, "store_cells") if before is None else before,
                            order_files, ledger_files)
    lasting.write_version(cells, lasting.rejects(order_files, ledger_files), folder)
    return lasting.read_cells(spark, folder).select(*lasting.CELL_COLUMNS)


# --- the store ----------------------------------------------------------------

def order_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order info of every store key, also exposed to every session of the
    application as the global view ``order_info``."""
    info = store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir))
    views.register_order_view(info)
    return info


def company_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which product types has each company ordered. The flagship query."""
    return store.company_product_pairs(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))


def distinct_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The companies of the stored orders."""
    return store.distinct_companies(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))


def distinct_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product types of the stored orders."""
    return store.distinct_product_types(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))


def _merged(spark: SparkSession, data_dir: str, columns: dict | None = None) -> DataFrame:
    stored = spark.conf.get(STORE_SETTING, None)
    ledger_files = None if stored else read(spark, data_dir, "ledger_files")
    return store.merged_store(all_orders(spark, data_dir),
                              ledger.ledger_families(stored_cells(spark, data_dir), ledger_files, columns))


# What reconciling the families needs of the ledger.
_MERGED_COLUMNS = {SUMMARY_FAMILY: ("subscription_id", "company_name"), DETAIL_FAMILY: ("subscription_id",)}


def merge_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key of the loaded store with orders, summary and detail structs."""
    return _merged(spark, data_dir)


def ledger_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store keys with ledger data but no order line."""
    return store.ledger_only_keys(_merged(spark, data_dir, _MERGED_COLUMNS))


def order_only_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order lines with no ledger data."""
    return store.order_only_keys(_merged(spark, data_dir, _MERGED_COLUMNS))


def order_ledger_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose order and ledger company names differ beyond surrounding spaces."""
    return store.order_ledger_mismatch(_merged(spark, data_dir, _MERGED_COLUMNS))


def stored_header_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Header lines that a load stored as orders."""
    return store.stored_header_rows(all_orders(spark, data_dir))


# --- ratings ------------------------------------------------------------------

def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.company_product_pairs(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))


def order_counts_by_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored order keys per company and product type."""
    return ratings.order_counts_by_pair(all_orders(spark, data_dir))


def company_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each company's valid survey scores: count, sum and mean."""
    return fb.company_satisfaction(clean_satisfaction(spark, data_dir))


def complaint_penalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints per ordered company and product type."""
    return ratings.complaint_penalty(_pairs(spark, data_dir), clean_complaints(spark, data_dir))


def adjusted_ratings_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The adjusted ratings as a lazy plan, without writing them."""
    return ratings.adjusted_ratings(all_orders(spark, data_dir), clean_satisfaction(spark, data_dir),
                                    clean_complaints(spark, data_dir))


def adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates every ordered pair and writes the ratings table."""
    return write_table(adjusted_ratings_plan(spark, data_dir), sess.new_table_path(spark, "adjusted_ratings"),
                       _inputs(data_dir, *INPUT_TABLES))


def generate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline rating job: scan the store, expose order info to every
    session and the raw feedback to this one, clean the feedback, list the
    pairs with SQL, rate each 0.0 and write the ratings table."""
    order_view = views.register_order_view(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))
    views.register_feedback_views(read_satisfaction(spark, data_dir), read_complaints(spark, data_dir))
    fb.clean_satisfaction(spark.table(views.SATISFACTION_VIEW)).createOrReplaceTempView("clean_satisfaction")
    fb.clean_complaints(spark.table(views.COMPLAINT_VIEW)).createOrReplaceTempView("clean_complaint")
    pairs = views.pairs_sql(spark, order_view)
    return write_table(ratings.baseline_ratings(pairs), sess.new_table_path(spark, "baseline_ratings"),
                       _inputs(data_dir, *INPUT_TABLES))


def companies_without_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordering companies with no valid score and no clean complaint."""
    companies = store.distinct_companies(
        store.order_info(all_orders(spark, data_dir), stored_cells(spark, data_dir)))
    return ratings.companies_without_feedback(companies, clean_satisfaction(spark, data_dir),
                                              clean_complaints(spark, data_dir))


def unmatched_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean complaints about pairs that were never ordered."""
    return ratings.unmatched_complaints(_pairs(spark, data_dir), clean_complaints(spark, data_dir))


def complaint_rate_by_product_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complaints against order keys per product type."""
    return ratings.complaint_rate_by_product_type(all_orders(spark, data_dir), clean_complaints(spark, data_dir))



# --- customers ----------------------------------------------------------------

def resolve_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a company with the code of the customer it names."""
    sess.work_dir(spark)
    names = ("order_files", "ledger_files", "survey_files", "complaint_files")
    counts = customers.company_counts(*(read(spark, data_dir, n) for n in names))
    return customers.resolve_companies(counts.checkpoint())


def customer_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, subscriptions, revenue, satisfaction and complaints per customer."""
    resolved = resolve_companies(spark, data_dir).checkpoint()
    return customers.customer_overview(
        resolved, all_orders(spark, data_dir), _ledger_family(spark, data_dir, DETAIL_FAMILY),
        clean_satisfaction(spark, data_dir), clean_complaints(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers grouped by how recently and how much they order, what they pay and how often they complain."""
    resolved = resolve_companies(spark, data_dir).checkpoint()
    found = orders.order_family(all_orders(spark, data_dir)).checkpoint()
    overview = customers.customer_overview(
        resolved, found, _ledger_family(spark, data_dir, DETAIL_FAMILY), clean_satisfaction(spark, data_dir),
        clean_complaints(spark, data_dir))
    return segments.customer_segments(overview, customers.latest_order_dates(resolved, found))


def manager_call_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommended product types with the account manager who should offer them."""
    return customers.manager_call_list(recommend_products(spark, data_dir),
                                       _ledger_family(spark, data_dir, SUMMARY_FAMILY))


def subscription_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which status and revenue each subscription had from when to when."""
    return ledger.subscription_history(
        ledger.accepted_ledger_lines(read(spark, data_dir, "ledger_files"), DETAIL_FAMILY))


def subscription_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of subscriptions still running after each month of their life."""
    return subscriptions.subscription_survival(subscription_history(spark, data_dir), read(spark, data_dir, "ledger_files"))


def revenue_by_product_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and revenue with subtotals at each level of the product hierarchy."""
    return subscriptions.revenue_by_product_level(_ledger_family(spark, data_dir, DETAIL_FAMILY))


def revenue_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and high revenues for spans of months; writes the monthly summaries that answer them."""
    accepted = ledger.accepted_ledger_lines(read(spark, data_dir, "ledger_files"), DETAIL_FAMILY)
    sketches = write_table(subscriptions.monthly_revenue_sketches(accepted), sess.new_table_path(spark, "revenue_sketches"),
                           _inputs(data_dir, "ledger_files"))
    return subscriptions.revenue_quantiles(sketches)


def product_type_rules(spark: SparkSession, data_dir: str, min_companies: int = rules.MIN_COMPANIES) -> DataFrame:
    """Product types that companies order together more often than chance explains."""
    pairs = write_table(ratings.non_null_pairs(_pairs(spark, data_dir)), sess.new_table_path(spark, "ordered_pairs"),
                        _inputs(data_dir, *INPUT_TABLES))
    return rules.product_type_rules(pairs, min_companies)


def misspelt_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Company names that differ only by typing errors or damaged characters."""
    return similar.misspelt_companies(resolve_companies(spark, data_dir))


def complaints_at_the_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each complaint with the order as it stood on the day of the complaint."""
    return timeline.complaints_at_the_time(clean_complaints(spark, data_dir), _accepted(spark, data_dir))


def next_product_types(spark: SparkSession, data_dir: str, one_in: int = sequences.ONE_IN) -> DataFrame:
    """Which product type companies order after others."""
    sess.work_dir(spark)
    return sequences.next_product_types(all_orders(spark, data_dir), one_in)


# --- audits and profiles ------------------------------------------------------

def unusual_export_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which an export delivered far more or fewer lines or rejects than usual."""
    names = ("order_files", "ledger_files", "survey_files", "complaint_files")
    return deliveries.unusual_days(deliveries.lines_by_day(*(read(spark, data_dir, n) for n in names)))


def _accepted(spark: SparkSession, data_dir: str) -> DataFrame:
    return orders.accepted_order_lines(read(spark, data_dir, "order_files"))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order file: line classes, accepted lines and the ones later superseded."""
    order_files = read(spark, data_dir, "order_files")
    winners = latest_per_key(orders.accepted_order_lines(order_files), "row_key", VERSION_COLUMNS)
    return reports.load_audit(orders.order_lines(order_files), winners)


def ledger_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger lines a family load cannot take, per family, with the reason."""
    return ledger.ledger_rejected_records(read(spark, data_dir, "ledger_files"))


def orders_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys and companies per order month and product type."""
    return reports.orders_by_month(all_orders(spark, data_dir))


def ledger_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ledger file: lines by class, from too short to detail-ready."""
    return ledger.ledger_load_audit(read(spark, data_dir, "ledger_files"))


def late_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted order lines delivered long after their date, or with an unreadable date."""
    return reports.late_order_lines(_accepted(spark, data_dir))


def duplicate_order_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order IDs accepted more than once, and whether the deliveries disagree."""
    return reports.duplicate_order_deliveries(_accepted(spark, data_dir))


def order_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order ID, each field change between consecutive deliveries."""
    return reports.order_change_log(_accepted(spark, data_dir))


def pair_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First delivery and line count per company and product type."""
    return reports.pair_first_seen(_accepted(spark, data_dir))


def product_type_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product type spellings that differ only in case or surrounding spaces."""
    return reports.product_type_variants(all_orders(spark, data_dir).select("product_type"),
                                         clean_complaints(spark, data_dir).select("complaint_product"))


def quoted_comma_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines whose quoted commas make a plain split disagree with CSV."""
    return reports.quoted_comma_lines(read(spark, data_dir, "order_files"))


def survey_score_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each overall-feeling text, its surveys, and whether ratings can use it."""
    return reports.survey_score_values(read_satisfaction(spark, data_dir))


def subscriptions_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriptions and monthly revenue per resource pool and order status."""
    return reports.subscriptions_by_status(_ledger_family(spark, data_dir, DETAIL_FAMILY))


def manager_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies and subscriptions per account manager."""
    return reports.manager_portfolio(_ledger_family(spark, data_dir, SUMMARY_FAMILY))


def orders_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order keys, product types and share of all keys per company."""
    sess.work_dir(spark)
    return reports.orders_per_company(all_orders(spark, data_dir))


# --- incremental load ---------------------------------------------------------

DEFAULT_CUTOFF = "2022-10-01 00:00:00"


def incremental_order_upsert(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Build the order family from lines delivered before ``cutoff`` once,
    then merge only the later lines into it as a new table version."""
    order_files = read(spark, data_dir, "order_files")
    when = F.lit(cutoff).cast("timestamp_ntz")
    inputs = _inputs(data_dir, "order_files", "store_cells")
    existing = write_table(
        orders.load_orders(order_files.where(F.col("delivered_at") < when), read(spark, data_dir, "store_cells")),
        sess.new_table_path(spark, "order_family"), inputs)
    batch = orders.accepted_order_lines(order_files.where(F.col("delivered_at") >= when))
    merged = write_table(orders.upsert_orders(existing, batch), sess.new_table_path(spark, "order_family"),
                         inputs)
    return orders.order_family(merged)


# --- estimates ----------------------------------------------------------------

def approx_distinct_companies_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct companies per product type."""
    return estimates.distinct_companies_by_type(all_orders(spark, data_dir))


def approx_pair_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct ordered company and product type pairs."""
    return estimates.pair_count(all_orders(spark, data_dir))


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of the adjusted ratings."""
    return estimates.rating_quantiles(adjusted_ratings_plan(spark, data_dir))


# --- recommendations ----------------------------------------------------------

def _numbered(spark: SparkSession, data_dir: str, rated: DataFrame):
    """Number companies and product types once; the mappings are written as tables."""
    inputs = _inputs(data_dir, *INPUT_TABLES)
    company_ids = write_table(recommend.dense_ids(rated, "company", "company_id"),
                              sess.new_table_path(spark, "company_ids"), inputs)
    type_ids = write_table(recommend.dense_ids(rated, "product_type", "type_id"),
                           sess.new_table_path(spark, "product_type_ids"), inputs)
    return company_ids, type_ids


def _model(spark: SparkSession, data_dir: str):
    rated = adjusted_ratings(spark, data_dir)
    company_ids, type_ids = _numbered(spark, data_dir, rated)
    training = recommend.training_set(rated, company_ids, type_ids).checkpoint()
    return recommend.fit(training), training, company_ids, type_ids


def recommend_products(spark: SparkSession, data_dir: str, n: int = recommend.TOP_N) -> DataFrame:
    """Top-n unordered product types per company; writes the recommendations table."""
    model, training, company_ids, type_ids = _model(spark, data_dir)
    recs = recommend.recommend(model, training, company_ids, type_ids, n)
    return write_table(recs, sess.new_table_path(spark, "recommendations"), _inputs(data_dir, *INPUT_TABLES))


def als_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned factor vectors of companies and product types, written as a table."""
    model, _, company_ids, type_ids = _model(spark, data_dir)
    return write_table(recommend.factors(model, company_ids, type_ids), sess.new_table_path(spark, "als_factors"),
                       _inputs(data_dir, *INPUT_TABLES))


def similar_product_types(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The most similar other product types of each, by their learned factors."""
    items = als_factors(spark, data_dir).where("kind = 'product_type'").select("name", "features")
    return similar.similar_items(items, n).select(
        F.col("name").alias("product_type"), F.col("other").alias("similar_type"), "similarity", "rank")


def recommendation_holdout_eval(spark: SparkSession, data_dir: str, n: int = recommend.TOP_N) -> DataFrame:
    """Hold out each company's orders of its latest order date, train on the
    rest, and measure how many new held-out pairs the top-n recommends."""
    family = all_orders(spark, data_dir)
    family = write_table(family, sess.new_table_path(spark, "holdout_orders"), _inputs(data_dir, *INPUT_TABLES))
    held = recommend.latest_orders(family, parse_export_date("order_date"))
    kept = family.join(held.select("row_key"), "row_key", "left_anti")
    rated = ratings.adjusted_ratings(kept, clean_satisfaction(spark, data_dir), clean_complaints(spark, data_dir))
    rated = write_table(rated, sess.new_table_path(spark, "holdout_ratings"), _inputs(data_dir, *INPUT_TABLES))
    company_ids, type_ids = _numbered(spark, data_dir, rated)
    training = recommend.training_set(rated, company_ids, type_ids).checkpoint()
    model = recommend.fit(training)
    recs = recommend.recommend(model, training, company_ids, type_ids, n)
    return recommend.holdout_eval(rated, held, recs, n)
