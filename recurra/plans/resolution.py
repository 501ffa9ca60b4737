"""Dimension resolution: links, arrangements, items, customers, orders and contracts.

Each job is one hop of the recurring-revenue detail report, runnable on its
own so a data team can inspect where a line's dimensions come from.  Lookups
keyed by customer are salted or broadcast after a size check, because one
customer can own a large share of all arrangements.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, expand_copies, has_hot_copies, weigh
from recurra.operators.filters import transaction_headers
from recurra.operators.joins import BROADCAST_ROW_LIMIT, left_lookup, renamed
from recurra.operators.lineage import (ACTUAL_PLAN, arrangement_elements, arrangement_frame, attach_contract,
                                       attach_recognition_links, attach_renewal_order, attach_successor_customer,
                                       contract_frame, dedupe_links, element_frame, header_frame, import_frame,
                                       item_frame, period_frame, recognition_link_frame, resolve_customer,
                                       resolve_end_user, resolve_renewal_item, resolve_source_transaction,
                                       subsidiary_frame)
from recurra.operators.recognition import contract_rejected
from recurra.sources.tables import load_table

ARR_HASH = ("arrangement_id", "arrangement_line_id")


def _load(spark: SparkSession, source: str, *names: str) -> list[DataFrame]:
    return [load_table(spark, source, n) for n in names]


def distinct_links(spark: SparkSession, source: str) -> DataFrame:
    """Links with exact repeats removed, all eight columns compared."""
    (links,) = _load(spark, source, "txn_links")
    return dedupe_links(links)


def recognition_links(spark: SparkSession, source: str) -> DataFrame:
    """Every ledger line with its recognition or revaluation links (kept when it has none)."""
    gl, links = _load(spark, source, "gl_lines", "txn_links")
    return attach_recognition_links(gl, links).select(
        "internal_id", "line_id", "link_type", F.col("link_applied_to_id").alias("applied_to_id"),
        F.col("link_applied_to_line_id").alias("applied_to_line_id"), "link_amount", "link_fxamount")


def link_arrangements(spark: SparkSession, source: str) -> DataFrame:
    """Each recognition or revaluation link with the arrangement line it applies to."""
    links, arr = _load(spark, source, "txn_links", "rev_arrangements")
    joined = left_lookup(recognition_link_frame(links), arrangement_frame(arr),
                         [("link_applied_to_id", "arrangement_id"),
                          ("link_applied_to_line_id", "arrangement_line_id")],
                         row_hash=("link_applying_id", "link_applying_line_id"))
    return joined.select(F.col("link_applying_id").alias("applying_id"),
                         F.col("link_applying_line_id").alias("applying_line_id"), "link_type",
                         "arrangement_id", "arrangement_line_id",
                         F.col("arrangement_element_id").alias("revenue_element_id"),
                         F.col("arrangement_entity_id").alias("entity_id"),
                         F.col("arrangement_customer_id").alias("customer_id"),
                         F.col("arrangement_item_id").alias("item_id"), "arrangement_fxamount")


def arrangement_elements_job(spark: SparkSession, source: str) -> DataFrame:
    """Each arrangement line with its element's term, amount, rate and reference."""
    arr, el = _load(spark, source, "rev_arrangements", "rev_elements")
    return arrangement_elements(arr, el).select(
        "arrangement_id", "arrangement_line_id", "element_id", "element_number",
        F.col("element_start_date").alias("start_date"), F.col("element_end_date").alias("end_date"),
        "sales_amount", "exchange_rate", F.col("element_reference_id").alias("reference_id"),
        "revenue_plan_status")


# ------------------------------------------------------------------ imports
def arrangement_plan_pairs(arrangements: DataFrame, plans: DataFrame) -> DataFrame:
    """Each arrangement line with each distinct Actual plan number of its element."""
    numbers = (plans.where(F.col("revenue_plan_type") == ACTUAL_PLAN)
               .select(F.col("created_from_id").alias("pair_element_id"), F.col("number").alias("plan_number"))
               .distinct())
    return arrangement_frame(arrangements).join(
        numbers, F.col("arrangement_element_id") == F.col("pair_element_id"), "inner").drop("pair_element_id")


def match_import_overrides(pairs: DataFrame, imports: DataFrame) -> DataFrame:
    return left_lookup(pairs, import_frame(imports),
                       [("arrangement_id", "import_arrangement_id"),
                        ("arrangement_fxamount", "import_amount_deferred"),
                        ("arrangement_entity_id", "import_customer_id"),
                        ("plan_number", "import_revenue_plan")],
                       broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=ARR_HASH)


def _import_rows(spark: SparkSession, source: str) -> DataFrame:
    arr, plans, imports = _load(spark, source, "rev_arrangements", "rev_plans", "deferral_imports")
    return match_import_overrides(arrangement_plan_pairs(arr, plans), imports)


def import_override_match(spark: SparkSession, source: str) -> DataFrame:
    """Imported item and end-user overrides matched to arrangement lines and plan numbers."""
    return _import_rows(spark, source).select("arrangement_id", "arrangement_line_id", "plan_number",
                                              "import_item_id", "ns_customer_internal_id", "ns_customer_id",
                                              "import_journal_id")


def transaction_item_resolution(spark: SparkSession, source: str) -> DataFrame:
    """The item each arrangement line was sold as: the override item, else its own."""
    rows = _import_rows(spark, source).withColumn(
        "item_key", F.coalesce("import_item_id", "arrangement_item_id"))
    (items,) = _load(spark, source, "catalog_items")
    looked = left_lookup(rows, item_frame(items, "transaction_item_").drop("transaction_item_renew_with_id"),
                         [("item_key", "transaction_item_id")], broadcast_rows=BROADCAST_ROW_LIMIT,
                         row_hash=ARR_HASH)
    return looked.select("arrangement_id", "arrangement_line_id", "plan_number", "transaction_item_id",
                         "transaction_item_name", "transaction_item_product_family",
                         "transaction_item_product_line_id", "transaction_item_product_line")


def renewal_item_resolution(spark: SparkSession, source: str) -> DataFrame:
    """For each catalog item, the item it renews as (one pointer hop)."""
    (items,) = _load(spark, source, "catalog_items")
    return resolve_renewal_item(items).select(
        F.col("transaction_item_id").alias("item_id"), F.col("item_id").alias("renewal_item_id"),
        F.col("item_name").alias("renewal_item_name"), F.col("item_product_family").alias("renewal_product_family"),
        F.col("item_product_line_id").alias("renewal_product_line_id"),
        F.col("item_product_line").alias("renewal_product_line"))


# ---------------------------------------------------------------- customers
def _successor_rows(spark: SparkSession, source: str) -> DataFrame:
    arr, customers = _load(spark, source, "rev_arrangements", "customer_accounts")
    return attach_successor_customer(arrangement_frame(arr), customers)


def successor_customer(spark: SparkSession, source: str) -> DataFrame:
    """Successor customer records of each arrangement line's customer, one hop."""
    return _successor_rows(spark, source).select(
        "arrangement_id", "arrangement_line_id", F.col("arrangement_customer_id").alias("customer_id"),
        "successor_id", "successor_primary_subsidiary_id")


def customer_resolution(spark: SparkSession, source: str) -> DataFrame:
    """The billed customer: the successor record when there is one, else the arrangement's."""
    (customers,) = _load(spark, source, "customer_accounts")
    rows = _successor_rows(spark, source).withColumn(
        "billed_key", F.coalesce("successor_id", "arrangement_customer_id"))
    looked = resolve_customer(rows, customers, "billed_key", "billed_", ARR_HASH)
    return looked.select("arrangement_id", "arrangement_line_id", "successor_id",
                         F.col("billed_id").alias("resolved_customer_id"),
                         F.col("billed_name").alias("customer_name"), F.col("billed_sales_rep").alias("sales_rep"),
                         F.col("billed_market_segment_name").alias("market_segment_name"))


def subsidiary_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Reporting subsidiary of each linked ledger line: successor's primary, else the line's own."""
    gl, links, arr, customers, subs = _load(spark, source, "gl_lines", "txn_links", "rev_arrangements",
                                            "customer_accounts", "subsidiaries")
    arr_succ = attach_successor_customer(arrangement_frame(arr), customers).select(
        "arrangement_id", "arrangement_line_id", "successor_id", "successor_primary_subsidiary_id")
    linked = attach_recognition_links(gl.select("internal_id", "line_id", "subsidiary_id"), links)
    traced = left_lookup(linked, arr_succ, [("link_applied_to_id", "arrangement_id"),
                                            ("link_applied_to_line_id", "arrangement_line_id")],
                         row_hash=("internal_id", "line_id"))
    keyed = traced.withColumn("sub_key", F.coalesce("successor_primary_subsidiary_id", "subsidiary_id"))
    looked = left_lookup(keyed, subsidiary_frame(subs), [("sub_key", "resolved_subsidiary_id")],
                         broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=("internal_id", "line_id"))
    return looked.select("internal_id", "line_id", "successor_id",
                         F.col("resolved_subsidiary_id").alias("subsidiary_id"), "subsidiary",
                         "subsidiary_no_hierarchy", "subsidiary_currency")


# ------------------------------------------------------- orders and contracts
ORDER_COLUMNS = (
    ("original_internal_id", "original_transaction_id"),
    ("original_document_number", "original_transaction_number"),
    ("original_trandate", "original_transaction_date"),
    ("original_type", "original_transaction_type"),
    ("original_end_user_id", "end_user_id"),
    ("original_contract_2_id", "contract_2_id"),
    ("original_from_contract_id", "from_contract_id"),
    ("original_contract_start_date", "contract_start_date"),
    ("original_contract_end_date", "contract_end_date"),
    ("original_is_declined", "is_declined"),
    ("original_status", "so_status"),
)


def _element_orders(elements: DataFrame, gl: DataFrame) -> DataFrame:
    return resolve_source_transaction(element_frame(elements), gl)


def source_order_resolution(spark: SparkSession, source: str) -> DataFrame:
    """The source sales order header named at the end of each element's reference text."""
    el, gl = _load(spark, source, "rev_elements", "gl_lines")
    orders = renamed(_element_orders(el, gl), [("element_id", "element_id"), *ORDER_COLUMNS, (COPIES, COPIES)])
    return _per_header(orders, gl, "element_id")


def _per_header(weighted: DataFrame, gl: DataFrame, *by: str) -> DataFrame:
    """Rows that matched a repeated document header, once for each time the ledger holds it."""
    return expand_copies(weighted, by, has_hot_copies(transaction_headers(gl), ("internal_id",)))


def _end_user_rows(spark: SparkSession, source: str) -> DataFrame:
    el, gl, customers = _load(spark, source, "rev_elements", "gl_lines", "customer_accounts")
    orders = renamed(_element_orders(el, gl), [("element_id", "order_element_id"),
                                               ("original_end_user_id", "original_end_user_id"), (COPIES, "order_copies")])
    rows = weigh(left_lookup(_import_rows(spark, source), orders, [("arrangement_element_id", "order_element_id")],
                             row_hash=ARR_HASH), "order_copies")
    rows = attach_successor_customer(rows, customers)
    return resolve_end_user(rows, customers, ARR_HASH)


def end_user_resolution(spark: SparkSession, source: str) -> DataFrame:
    """End user: imported end user, else the source order's, else the successor, else the customer."""
    rows = _end_user_rows(spark, source).select(
        "arrangement_id", "arrangement_line_id", "plan_number", "end_user_id", F.col("end_user_name").alias("end_user"), COPIES)
    return _per_header(rows, load_table(spark, source, "gl_lines"), *ARR_HASH, "plan_number")


def channel_partner(spark: SparkSession, source: str) -> DataFrame:
    """The billed customer as reselling partner when it differs from the end user."""
    (customers,) = _load(spark, source, "customer_accounts")
    rows = _end_user_rows(spark, source).withColumn("billed_key", F.coalesce("successor_id",
                                                                             "arrangement_customer_id"))
    rows = resolve_customer(rows, customers, "billed_key", "billed_", ARR_HASH)
    differs = F.col("billed_id") != F.col("end_user_id")
    rows = rows.select("arrangement_id", "arrangement_line_id", "plan_number", "end_user_id",
                       F.when(differs, F.col("billed_id")).alias("partner_id"),
                       F.when(differs, F.col("billed_name")).alias("partner"), COPIES)
    return _per_header(rows, load_table(spark, source, "gl_lines"), *ARR_HASH, "plan_number")


def _header_contracts(spark: SparkSession, source: str) -> DataFrame:
    gl, contracts = _load(spark, source, "gl_lines", "sub_contracts")
    heads = header_frame(gl, "h_")
    return attach_contract(heads, contracts, key="h_contract_2_id", row_hash=("h_internal_id",))


def contract_attachment(spark: SparkSession, source: str) -> DataFrame:
    """Each sales order header with the contract it names, its status and renewal order."""
    return _header_contracts(spark, source).select(
        F.col("h_internal_id").alias("internal_id"), "contract_id", F.col("contract_id").alias("contract"),
        "contract_status", "renewal_transaction_id", "renewal_transaction")


def rejected_contract_flag(spark: SparkSession, source: str) -> DataFrame:
    """Whether each header's contract was rejected at renewal or canceled (never NULL)."""
    return _header_contracts(spark, source).select(
        F.col("h_internal_id").alias("internal_id"), F.col("h_contract_2_id").alias("contract_2_id"),
        contract_rejected().alias("is_contract_rejected"))


def renewal_order_attachment(spark: SparkSession, source: str) -> DataFrame:
    """Each contract with its renewal sales order header and whether it was declined."""
    contracts, gl = _load(spark, source, "sub_contracts", "gl_lines")
    joined = attach_renewal_order(contract_frame(contracts), gl)
    rows = joined.select("contract_id", "renewal_transaction_id", "renewing_document_number",
                         F.col("renewing_is_declined").alias("is_renewing_so_declined"), COPIES)
    return _per_header(rows, gl, "contract_id")


def planned_period_end(spark: SparkSession, source: str) -> DataFrame:
    """End date of the accounting period each plan row was planned for."""
    plans, periods = _load(spark, source, "rev_plans", "fiscal_periods")
    rows = plans.select(F.col("internal_id").alias("plan_id"), "revenue_plan_type", "planned_period_id")
    looked = left_lookup(rows, period_frame(periods), [("planned_period_id", "planned_period_key")],
                         broadcast_rows=BROADCAST_ROW_LIMIT, row_hash=("plan_id",))
    return looked.select("plan_id", "revenue_plan_type", "planned_period_id", "planned_period_end_date")


# ------------------------------------------------------------- DuckDB SQL
DISTINCT_LINKS_SQL = "SELECT DISTINCT * FROM txn_links"

RECOGNITION_LINKS_SQL = """
WITH l AS (SELECT DISTINCT * FROM txn_links
           WHERE link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation'))
SELECT g.internal_id, g.line_id, l.link_type, l.applied_to_id, l.applied_to_line_id,
       l.amount AS link_amount, l.fxamount AS link_fxamount
FROM gl_lines g LEFT JOIN l ON g.internal_id = l.applying_id AND g.line_id = l.applying_line_id
"""

LINK_ARRANGEMENTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM txn_links
           WHERE link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation'))
SELECT l.applying_id, l.applying_line_id, l.link_type, a.internal_id AS arrangement_id,
       a.line_id AS arrangement_line_id, a.revenue_element_id, a.entity_id, a.customer_id, a.item_id,
       a.fxamount AS arrangement_fxamount
FROM l LEFT JOIN rev_arrangements a ON a.internal_id = l.applied_to_id AND a.line_id = l.applied_to_line_id
"""

ARRANGEMENT_ELEMENTS_SQL = """
SELECT a.internal_id AS arrangement_id, a.line_id AS arrangement_line_id, e.internal_id AS element_id,
       e.number AS element_number, e.start_date, e.end_date, e.sales_amount, e.exchange_rate, e.reference_id,
       e.revenue_plan_status
FROM rev_arrangements a LEFT JOIN rev_elements e ON e.internal_id = a.revenue_element_id
"""

IMPORT_ROWS_CTE = """
WITH pn AS (SELECT DISTINCT created_from_id, number FROM rev_plans WHERE revenue_plan_type = 'Actual'),
ip AS (
  SELECT a.*, pn.number AS plan_number, i.item_internal_id AS import_item_id, i.ns_customer_internal_id,
         i.ns_customer_id, i.journal_id AS import_journal_id
  FROM rev_arrangements a JOIN pn ON pn.created_from_id = a.revenue_element_id
  LEFT JOIN deferral_imports i ON i.revenue_arrangement_id = a.internal_id AND i.amount_deferred = a.fxamount
   AND i.customer_id = a.entity_id AND i.revenue_plan = pn.number)
"""

IMPORT_OVERRIDE_MATCH_SQL = IMPORT_ROWS_CTE + """
SELECT internal_id AS arrangement_id, line_id AS arrangement_line_id, plan_number, import_item_id,
       ns_customer_internal_id, ns_customer_id, import_journal_id FROM ip
"""

TRANSACTION_ITEM_RESOLUTION_SQL = IMPORT_ROWS_CTE + """
SELECT ip.internal_id AS arrangement_id, ip.line_id AS arrangement_line_id, ip.plan_number,
       c.internal_id AS transaction_item_id, c.name AS transaction_item_name,
       c.product_family AS transaction_item_product_family, c.product_line_id AS transaction_item_product_line_id,
       c.product_line AS transaction_item_product_line
FROM ip LEFT JOIN catalog_items c ON c.internal_id = coalesce(ip.import_item_id, ip.item_id)
"""

RENEWAL_ITEM_RESOLUTION_SQL = """
SELECT t.internal_id AS item_id, r.internal_id AS renewal_item_id, r.name AS renewal_item_name,
       r.product_family AS renewal_product_family, r.product_line_id AS renewal_product_line_id,
       r.product_line AS renewal_product_line
FROM catalog_items t LEFT JOIN catalog_items r ON r.internal_id = coalesce(t.renew_with_id, t.internal_id)
"""

SUCCESSOR_CUSTOMER_SQL = """
SELECT a.internal_id AS arrangement_id, a.line_id AS arrangement_line_id, a.customer_id,
       s.internal_id AS successor_id, s.primary_subsidiary_id AS successor_primary_subsidiary_id
FROM rev_arrangements a LEFT JOIN customer_accounts s ON s.old_subsidiary_customer_id = a.customer_id
"""

CUSTOMER_RESOLUTION_SQL = """
SELECT a.internal_id AS arrangement_id, a.line_id AS arrangement_line_id, s.internal_id AS successor_id,
       c.internal_id AS resolved_customer_id, c.name AS customer_name, c.sales_rep, c.market_segment_name
FROM rev_arrangements a LEFT JOIN customer_accounts s ON s.old_subsidiary_customer_id = a.customer_id
LEFT JOIN customer_accounts c ON c.internal_id = coalesce(s.internal_id, a.customer_id)
"""

SUBSIDIARY_RESOLUTION_SQL = """
WITH l AS (SELECT DISTINCT * FROM txn_links
           WHERE link_type IN ('Revenue/Amortization Recognition', 'Sales Order Revenue Revaluation'))
SELECT g.internal_id, g.line_id, s.internal_id AS successor_id, sub.internal_id AS subsidiary_id,
       sub.name AS subsidiary, sub.name_no_hierarchy AS subsidiary_no_hierarchy, sub.base_currency AS subsidiary_currency
FROM gl_lines g LEFT JOIN l ON g.internal_id = l.applying_id AND g.line_id = l.applying_line_id
LEFT JOIN rev_arrangements a ON a.internal_id = l.applied_to_id AND a.line_id = l.applied_to_line_id
LEFT JOIN customer_accounts s ON s.old_subsidiary_customer_id = a.customer_id
LEFT JOIN subsidiaries sub ON sub.internal_id = coalesce(s.primary_subsidiary_id, g.subsidiary_id)
"""

_ORDER_ID_SQL = """CASE WHEN regexp_full_match(regexp_extract(e.reference_id, '[^,]*_(.*)', 1), '[+-]?[0-9]+')
                    AND regexp_matches(e.reference_id, '[^,]*_(.*)')
                   THEN TRY_CAST(regexp_extract(e.reference_id, '[^,]*_(.*)', 1) AS BIGINT) END"""

SOURCE_ORDER_RESOLUTION_SQL = f"""
SELECT e.internal_id AS element_id, h.internal_id AS original_transaction_id,
       h.document_number AS original_transaction_number, h.trandate AS original_transaction_date,
       h.type AS original_transaction_type, h.end_user_id, h.contract_2_id, h.from_contract_id,
       h.contract_start_date, h.contract_end_date, h.is_declined, h.status AS so_status
FROM rev_elements e LEFT JOIN gl_lines h ON h.line_id = 0 AND h.internal_id = {_ORDER_ID_SQL}
"""

END_USER_ROWS_CTE = IMPORT_ROWS_CTE + f"""
, so AS (
  SELECT e.internal_id AS element_id, h.end_user_id
  FROM rev_elements e LEFT JOIN gl_lines h ON h.line_id = 0 AND h.internal_id = {_ORDER_ID_SQL}),
eu AS (
  SELECT ip.internal_id AS arrangement_id, ip.line_id AS arrangement_line_id, ip.plan_number,
         s.internal_id AS successor_id, ip.customer_id AS arrangement_customer_id,
         c.internal_id AS end_user_id, c.name AS end_user
  FROM ip LEFT JOIN so ON so.element_id = ip.revenue_element_id
  LEFT JOIN customer_accounts s ON s.old_subsidiary_customer_id = ip.customer_id
  LEFT JOIN customer_accounts c
    ON c.internal_id = coalesce(ip.ns_customer_internal_id, so.end_user_id, s.internal_id, ip.customer_id))
"""

END_USER_RESOLUTION_SQL = END_USER_ROWS_CTE + """
SELECT arrangement_id, arrangement_line_id, plan_number, end_user_id, end_user FROM eu
"""

CHANNEL_PARTNER_SQL = END_USER_ROWS_CTE + """
SELECT eu.arrangement_id, eu.arrangement_line_id, eu.plan_number, eu.end_user_id,
       CASE WHEN b.internal_id <> eu.end_user_id THEN b.internal_id END AS partner_id,
       CASE WHEN b.internal_id <> eu.end_user_id THEN b.name END AS partner
FROM eu LEFT JOIN customer_accounts b ON b.internal_id = coalesce(eu.successor_id, eu.arrangement_customer_id)
"""

CONTRACT_ATTACHMENT_SQL = """
SELECT h.internal_id, c.internal_id AS contract_id, c.internal_id AS contract, c.status AS contract_status,
       c.renewal_transaction_id, c.renewal_transaction
FROM gl_lines h LEFT JOIN sub_contracts c ON c.internal_id = h.contract_2_id WHERE h.line_id = 0
"""

REJECTED_CONTRACT_FLAG_SQL = """
SELECT h.internal_id, h.contract_2_id, coalesce(c.status IN ('Renewal Rejected', 'Canceled'), false) AS is_contract_rejected
FROM gl_lines h LEFT JOIN sub_contracts c ON c.internal_id = h.contract_2_id WHERE h.line_id = 0
"""

RENEWAL_ORDER_ATTACHMENT_SQL = """
SELECT c.internal_id AS contract_id, c.renewal_transaction_id, h.document_number AS renewing_document_number,
       h.is_declined AS is_renewing_so_declined
FROM sub_contracts c LEFT JOIN gl_lines h ON h.internal_id = c.renewal_transaction_id AND h.line_id = 0
"""

PLANNED_PERIOD_END_SQL = """
SELECT p.internal_id AS plan_id, p.revenue_plan_type, p.planned_period_id, f.period_end_date AS planned_period_end_date
FROM rev_plans p LEFT JOIN fiscal_periods f ON f.internal_id = p.planned_period_id
"""
