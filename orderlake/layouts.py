"""Column layouts of the exports, as data.

A layout names the zero-based comma positions a reader binds, the minimum
field count a line needs, the column holding the record ID, and the header
sentinel: the text a header line carries in one of its bound columns.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Layout:
    name: str
    width: int
    fields: tuple[tuple[str, int], ...]
    key: str | None = None
    header_column: str | None = None
    header_text: str | None = None
    # Files whose relative path starts with one of these prefixes use the layout,
    # unless they also start with one of ``excludes``.
    prefixes: tuple[str, ...] = ()
    excludes: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(name for name, _ in self.fields)


# Header texts of the exports: the company header of both order layouts and of
# the full survey and complaint exports, and the subscription ID header of the ledger.
COMPANY_HEADER = "集团名称"
SUBSCRIPTION_HEADER = "订购ID"

# The order status of a cancelled subscription.
CANCELLED = "已退订"
# The complaint product that means "no product".
NO_PRODUCT = "无"

ORDER_COLUMNS = ("company", "city", "phone", "order_id", "product_type", "product",
                 "resource_pool", "order_date")

# Any order file outside the legacy folder has the current layout, so no line goes uncounted.
ORDERS_CURRENT = Layout(
    name="current", width=12,
    fields=(("company", 1), ("city", 3), ("phone", 4), ("order_id", 6), ("product_type", 8),
            ("product", 9), ("resource_pool", 10), ("order_date", 11)),
    key="order_id", header_column="company", header_text=COMPANY_HEADER,
    prefixes=("",), excludes=("orders/legacy/",),
)

ORDERS_LEGACY = Layout(
    name="legacy", width=10,
    fields=(("company", 3), ("city", 1), ("phone", 0), ("order_id", 5), ("product_type", 6),
            ("product", 7), ("resource_pool", 8), ("order_date", 9)),
    key="order_id", header_column="company", header_text=COMPANY_HEADER,
    prefixes=("orders/legacy/",),
)

ORDER_LAYOUTS = (ORDERS_CURRENT, ORDERS_LEGACY)

# Ledger detail fields: (position, column, header name). The header names are
# also the qualifiers of the store's detail family.
LEDGER_DETAIL_FIELDS = (
    (0, "subscription_id", "订购ID"),
    (1, "accepted_at", "订单受理时间"),
    (2, "effective_at", "订单生效时间"),
    (3, "expires_at", "订单到期时间"),
    (4, "order_status", "订单状态"),
    (5, "account_status", "移动云口令_帐号状态"),
    (6, "account_effective_at", "移动云口令_帐号生效时间"),
    (7, "account_expires_at", "移动云口令_帐号失效时间"),
    (8, "resource_pool_id", "资源池ID"),
    (9, "resource_pool_name", "资源池名称"),
    (10, "product_spec", "产品规格"),
    (11, "physical_cores", "物理核数"),
    (12, "unit_price", "单价_元"),
    (13, "license_count", "LICENSE数"),
    (14, "city", "地市"),
    (15, "county", "区县"),
    (16, "company_name", "集团客户名称"),
    (17, "company_hq_id", "总部集团编号"),
    (18, "company_province_id", "省内集团编号"),
    (19, "caretaker_name", "看管人员姓名"),
    (20, "caretaker_id", "看管人员工号"),
    (21, "caretaker_phone", "看管人手机号码"),
    (22, "grid_name", "归属网格名称"),
    (23, "micro_grid_name", "微格名称"),
    (24, "est_month_revenue", "当月预估收入_元"),
    (25, "industry_major", "集团行业大类"),
    (26, "industry_minor", "集团行业小类"),
    (27, "industry_type", "集团行业类型"),
    (28, "company_value_tier", "集团价值等级"),
    (29, "company_created_at", "建档时间"),
    (30, "company_status", "集团状态"),
    (35, "manager_name", "客户经理姓名"),
    (36, "manager_phone", "客户经理电话"),
    (37, "manager_id", "客户经理ID"),
    (38, "acceptance_status", "受理状态"),
    (39, "province_code", "省份代码"),
    (40, "customer_modified_at", "客户最后一次修改时间"),
    (41, "payment_method", "基础口令支付方式"),
    (42, "is_test_customer", "是否测试客户"),
    (43, "product_code", "产品编码"),
    (44, "product_name", "产品名称"),
    (45, "product_l3_code", "EBOSS产品三级编码"),
    (46, "product_l3_name", "EBOSS产品三级名称"),
    (47, "product_l2_code", "EBOSS产品二级编码"),
    (48, "product_l2_name", "EBOSS产品二级名称"),
    (49, "product_l1_code", "EBOSS产品一级编码"),
    (50, "product_l1_name", "EBOSS产品一级名称"),
    (51, "product_l0_code", "EBOSS产品零级编码"),
    (52, "product_l0_name", "EBOSS产品零级名称"),
    (53, "tariff_code", "资费计划编码"),
    (54, "tariff_name", "资费计划名称"),
    (55, "upstream_order_id", "OP侧订单号"),
    (56, "upstream_detail_id", "OP明细的唯一编号"),
    (57, "upstream_order_status", "OP侧订单状态"),
    (58, "resource_id", "资源ID"),
    (81, "discount", "折扣"),
    (82, "record_status", "记录状态"),
    (83, "data_source", "数据来源"),
)

LEDGER_DETAIL = Layout(
    name="detail", width=84,
    fields=tuple((column, pos) for pos, column, _ in LEDGER_DETAIL_FIELDS),
    key="subscription_id", header_column="subscription_id", header_text=SUBSCRIPTION_HEADER,
    prefixes=("",),
)

LEDGER_SUMMARY = Layout(
    name="summary", width=45,
    fields=(("subscription_id", 0), ("accepted_at", 1), ("city", 14), ("county", 15),
            ("company_name", 16), ("company_province_id", 18), ("grid_name", 22),
            ("manager_name", 35), ("manager_phone", 36), ("manager_id", 37), ("product_name", 44)),
    key="subscription_id", header_column="subscription_id", header_text=SUBSCRIPTION_HEADER,
    prefixes=("",),
)

# Store families: family name in the store -> (qualifier, column) pairs in column order.
ORDER_FAMILY = "order"
SUMMARY_FAMILY = "C1"
DETAIL_FAMILY = "C2"

ORDER_QUALIFIERS = (
    ("company", "company"), ("city", "city"), ("phone", "phone"), ("order_Id", "order_id"),
    ("product_type", "product_type"), ("product", "product"), ("region", "resource_pool"),
    ("date", "order_date"),
)

SUMMARY_QUALIFIERS = (
    ("orderId", "subscription_id"), ("orderProcessTime", "accepted_at"), ("city", "city"),
    ("country", "county"), ("companyName", "company_name"), ("companyId", "company_province_id"),
    ("region", "grid_name"), ("managerName", "manager_name"), ("managerPhone", "manager_phone"),
    ("managerId", "manager_id"), ("productName", "product_name"),
)

DETAIL_QUALIFIERS = tuple((header, column) for _, column, header in LEDGER_DETAIL_FIELDS)

FAMILY_QUALIFIERS = {
    ORDER_FAMILY: ORDER_QUALIFIERS,
    SUMMARY_FAMILY: SUMMARY_QUALIFIERS,
    DETAIL_FAMILY: DETAIL_QUALIFIERS,
}

# Feedback exports read as CSV (quotes honoured, empty is NULL).
SATISFACTION_COLUMNS = ("company", "overall_feeling", "survey_date")
COMPLAINT_COLUMNS = ("complaint_date", "company", "complaint_product")

SURVEY_NARROW = Layout("narrow", 3, (("company", 0), ("overall_feeling", 1), ("survey_date", 2)),
                       prefixes=("survey/narrow/",))
SURVEY_FULL = Layout("full", 17, (("company", 0), ("overall_feeling", 14), ("survey_date", 15)),
                     header_column="company", header_text=COMPANY_HEADER,
                     prefixes=("survey/full/",))
COMPLAINT_NARROW = Layout("narrow", 3, (("complaint_date", 0), ("company", 1), ("complaint_product", 2)),
                          prefixes=("complaint/narrow/",))
COMPLAINT_FULL = Layout("full", 12, (("complaint_date", 0), ("company", 6), ("complaint_product", 10)),
                        header_column="company", header_text=COMPANY_HEADER,
                        prefixes=("complaint/full/",))

# The same full exports bound by a plain comma split: a line needs the
# highest bound position plus one fields.
SURVEY_WIDE = Layout("full", 16, SURVEY_FULL.fields, header_column="company",
                     header_text=COMPANY_HEADER, prefixes=("survey/full/",))
COMPLAINT_WIDE = Layout("full", 11, COMPLAINT_FULL.fields, header_column="company",
                        header_text=COMPANY_HEADER, prefixes=("complaint/full/",))

# Where the order and ledger exports name a company and its code, read as CSV.
ORDER_COMPANY = Layout("current", 3, (("company", 1), ("code", 2)), prefixes=("",), excludes=("orders/legacy/",))
LEGACY_ORDER_COMPANY = Layout("legacy", 5, (("company", 3), ("code", 4)), prefixes=("orders/legacy/",))
LEDGER_COMPANY = Layout("ledger", 18, (("company", 16), ("code", 17)), prefixes=("",))
