"""Tracing a ledger line to its link, arrangement, element, plan and dimensions.

Every right side is first projected to role-named columns (``link_*``,
``arrangement_*``, ``element_*``, ``plan_*`` ...), so seventeen relation
instances can meet in one frame without name clashes.  All joins are left
outer equi-joins: a miss keeps the row with NULLs, each extra match adds a
row, and NULL keys never match.  Constant tests (link type, plan type, header
line) filter the right input before the join, never after it.

Fallbacks (``coalesce``) apply to NULL *keys*: a key that names no row gives
NULL columns and the next candidate is not tried.  Pointers (renewal item,
successor customer) are followed exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.references import source_order_id
from recurra.operators.copies import COPIES, collapse_copies, weigh
from recurra.operators.filters import transaction_headers
from recurra.operators.joins import BROADCAST_ROW_LIMIT, HOT_KEY_BUCKETS, left_lookup, renamed

# Link types that carry revenue recognition, and the revaluation type among them.
RECOGNITION = "Revenue/Amortization Recognition"
REVALUATION = "Sales Order Revenue Revaluation"
RECOGNITION_LINK_TYPES = (RECOGNITION, REVALUATION)
# Plan type of the schedule actually posted.
ACTUAL_PLAN = "Actual"
# The primary accounting book.
PRIMARY_BOOK = 1

LEDGER_KEY_HASH = ("internal_id", "line_id")


# ------------------------------------------------------------------ frames
def dedupe_links(links: DataFrame) -> DataFrame:
    """Links with exact repeats removed, comparing every column (NULL equals NULL).

    Runs before any projection: links differing only in a column no report
    reads must stay distinct.
    """
    return links.distinct()


def recognition_link_frame(links: DataFrame, types: Sequence[str] = RECOGNITION_LINK_TYPES) -> DataFrame:
    """Distinct links of the recognition types, as ``link_*`` columns.

    Deduplication comes first, so repeated link rows combine map-side before
    any shuffle (a group of copies stays one row); the type filter is pushed
    below it into the scan.
    """
    kept = dedupe_links(links).where(F.col("link_type").isin(*types))
    return renamed(kept, {
        "applying_id": "link_applying_id", "applying_line_id": "link_applying_line_id",
        "applied_to_id": "link_applied_to_id", "applied_to_line_id": "link_applied_to_line_id",
        "link_type": "link_type", "amount": "link_amount", "fxamount": "link_fxamount",
        "link_date": "link_date",
    })


def arrangement_frame(arrangements: DataFrame) -> DataFrame:
    return renamed(arrangements, {
        "internal_id": "arrangement_id", "line_id": "arrangement_line_id",
        "document_number": "arrangement_number", "revenue_element_id": "arrangement_element_id",
        "entity_id": "arrangement_entity_id", "customer_id": "arrangement_customer_id",
        "item_id": "arrangement_item_id", "fxamount": "arrangement_fxamount",
    })


def element_frame(elements: DataFrame) -> DataFrame:
    return renamed(elements, {
        "internal_id": "element_id", "number": "element_number",
        "revenue_plan_status": "revenue_plan_status", "currency": "element_currency",
        "reference_id": "element_reference_id", "start_date": "element_start_date",
        "end_date": "element_end_date", "sales_amount": "sales_amount",
        "exchange_rate": "exchange_rate",
    })


def actual_plan_frame(plans: DataFrame, plan_type: str = ACTUAL_PLAN) -> DataFrame:
    """Plan rows of ``plan_type`` as ``plan_*`` columns; other types never match."""
    return renamed(plans.where(F.col("revenue_plan_type") == plan_type), {
        "internal_id": "plan_id", "number": "plan_number", "created_from_id": "plan_element_id",
        "journal_id": "journal_id", "planned_period_id": "planned_period_id",
        "planned_period_name": "planned_period_name", "posting_period_id": "posting_period_id",
        "posting_period_name": "posting_period_name", "rev_rec_start_date": "rev_rec_start_date",
        "rev_rec_end_date": "rev_rec_end_date", "amount": "plan_amount",
        "amount_line_level": "amount_line_level",
    })


def import_frame(imports: DataFrame) -> DataFrame:
    return renamed(imports, {
        "revenue_arrangement_id": "import_arrangement_id", "amount_deferred": "import_amount_deferred",
        "customer_id": "import_customer_id", "revenue_plan": "import_revenue_plan",
        "item_internal_id": "import_item_id", "ns_customer_internal_id": "ns_customer_internal_id",
        "ns_customer_id": "ns_customer_id", "journal_id": "import_journal_id",
    })


def item_frame(items: DataFrame, prefix: str) -> DataFrame:
    return renamed(items, {
        "internal_id": f"{prefix}id", "name": f"{prefix}name",
        "product_family": f"{prefix}product_family", "product_line_id": f"{prefix}product_line_id",
        "product_line": f"{prefix}product_line", "renew_with_id": f"{prefix}renew_with_id",
    })


def successor_frame(customers: DataFrame) -> DataFrame:
    """Customer records that succeed another (``successor_of`` is the old record)."""
    return renamed(customers.where(F.col("old_subsidiary_customer_id").isNotNull()), {
        "internal_id": "successor_id", "old_subsidiary_customer_id": "successor_of",
        "primary_subsidiary_id": "successor_primary_subsidiary_id",
    })


def customer_frame(customers: DataFrame, prefix: str) -> DataFrame:
    return renamed(customers, {
        "internal_id": f"{prefix}id", "name": f"{prefix}name", "sales_rep": f"{prefix}sales_rep",
        "market_segment_name": f"{prefix}market_segment_name", "entity_number": f"{prefix}entity_number",
    })


HEADER_COLUMNS = ("internal_id", "line_id", "document_number", "trandate", "type", "status", "end_user_id",
                  "from_contract_id", "contract_2_id", "contract_start_date", "contract_end_date", "is_declined")


def header_frame(ledger: DataFrame, prefix: str) -> DataFrame:
    """Ledger header rows (line 0) as ``<prefix>*`` columns."""
    return renamed(transaction_headers(ledger), {c: f"{prefix}{c}" for c in HEADER_COLUMNS})


def header_lookup(ledger: DataFrame, prefix: str, columns: Sequence[str] = HEADER_COLUMNS) -> DataFrame:
    """Each document's header once, with ``<prefix>copies``, how often the ledger holds it.

    For the right side of a join: a header repeated a great many times still
    matches as one row, whose count multiplies the weight of what it matches.
    """
    heads = collapse_copies(transaction_headers(ledger), ("internal_id",), columns)
    return renamed(heads, {**{c: f"{prefix}{c}" for c in columns}, COPIES: f"{prefix}copies"})


def contract_frame(contracts: DataFrame) -> DataFrame:
    return renamed(contracts, {
        "internal_id": "contract_id", "status": "contract_status",
        "renewal_transaction_id": "renewal_transaction_id", "renewal_transaction": "renewal_transaction",
    })


def subsidiary_frame(subsidiaries: DataFrame) -> DataFrame:
    return renamed(subsidiaries, {
        "internal_id": "resolved_subsidiary_id", "name": "subsidiary",
        "name_no_hierarchy": "subsidiary_no_hierarchy", "base_currency": "subsidiary_currency",
    })


def period_frame(periods: DataFrame) -> DataFrame:
    return renamed(periods, {"internal_id": "planned_period_key", "period_end_date": "planned_period_end_date"})


def book_frame(books: DataFrame, book_id: int = PRIMARY_BOOK) -> DataFrame:
    return renamed(books.where(F.col("accounting_book_id") == book_id), {
        "internal_id": "book_internal_id", "line_id": "book_line_id", "trandate": "book_trandate",
        "accounting_book_id": "accounting_book_id", "accounting_book_name": "accounting_book_name",
    })


# --------------------------------------------------------------- operators
def restrict_to_book(ledger: DataFrame, books: DataFrame, book_id: int = PRIMARY_BOOK) -> DataFrame:
    """Inner join to the book's rows of the same line and date; repeated book rows repeat the line.

    The shuffle is keyed on ``(internal_id, line_id)`` only and the date is
    compared after it, so the link join that follows reuses this partitioning
    instead of shuffling the ledger again.

    Book rows are as many as ledger lines but compress to a few bytes each, so
    by file size Spark would take them for a small table and broadcast them
    through the driver; the hint rules that out.
    """
    b = book_frame(books, book_id).hint("merge")
    cond = ((F.col("internal_id") == F.col("book_internal_id"))
            & (F.col("line_id") == F.col("book_line_id"))
            & (F.datediff(F.col("trandate"), F.col("book_trandate")) == 0))
    return ledger.join(b, cond, "inner").drop("book_internal_id", "book_line_id", "book_trandate")


def attach_recognition_links(ledger: DataFrame, links: DataFrame,
                             types: Sequence[str] = RECOGNITION_LINK_TYPES) -> DataFrame:
    """Left join each line to its distinct recognition links on (internal_id, line_id)."""
    joined = left_lookup(ledger, recognition_link_frame(links, types),
                         [("internal_id", "link_applying_id"), ("line_id", "link_applying_line_id")],
                         spread_buckets=0)
    return joined.drop("link_applying_id", "link_applying_line_id")


def attach_element(df: DataFrame, elements: DataFrame, key: str = "arrangement_element_id",
                   row_hash: Sequence[str] = ("arrangement_id", "arrangement_line_id")) -> DataFrame:
    """Left join the revenue element named by the arrangement line's ``revenue_element_id``.

    The element's converted sales amount and term days are computed here, once
    per element, for the recognition measures.
    """
    el = element_frame(elements).withColumns({
        "element_sales_amount": F.col("sales_amount") * F.col("exchange_rate"),
        "element_term_in_days": (F.datediff("element_end_date", "element_start_date") + 1).cast("long")})
    return left_lookup(df, el, [(key, "element_id")], row_hash=row_hash)


def arrangement_elements(arrangements: DataFrame, elements: DataFrame) -> DataFrame:
    """Each arrangement line with its element (element ids are unique)."""
    return attach_element(arrangement_frame(arrangements), elements)


def attach_arrangement(df: DataFrame, arrangement_side: DataFrame, row_hash=LEDGER_KEY_HASH) -> DataFrame:
    """Left join on the link's target: (applied_to_id, applied_to_line_id) = arrangement line."""
    return left_lookup(df, arrangement_side,
                       [("link_applied_to_id", "arrangement_id"),
                        ("link_applied_to_line_id", "arrangement_line_id")],
                       row_hash=row_hash)


def attach_actual_plan(df: DataFrame, plans: DataFrame, row_hash=LEDGER_KEY_HASH) -> DataFrame:
    """Actual plan rows of the element, posted in the line's period by the line's journal."""
    p = actual_plan_frame(plans).withColumns({
        "plan_posting_key": F.col("posting_period_id"), "plan_journal_key": F.col("journal_id")})
    joined = left_lookup(df, p, [("element_id", "plan_element_id"), ("period_id", "plan_posting_key"),
                                 ("internal_id", "plan_journal_key")], row_hash=row_hash)
    return joined.drop("plan_element_id", "plan_posting_key", "plan_journal_key")


def attach_import_overrides(df: DataFrame, imports: DataFrame, row_hash=LEDGER_KEY_HASH,
                            broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Imports matching arrangement, exact deferred amount, customer and plan number."""
    return left_lookup(df, imports,
                       [("arrangement_id", "import_arrangement_id"),
                        ("arrangement_fxamount", "import_amount_deferred"),
                        ("arrangement_entity_id", "import_customer_id"),
                        ("plan_number", "import_revenue_plan")],
                       broadcast_rows=broadcast_rows, row_hash=row_hash)


def resolve_renewal_item(items: DataFrame, broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Each catalog item (``transaction_item_*``) with the item it renews as (``item_*``).

    The renewal item is ``renew_with_id`` when set, else the item itself;
    followed once.  A pointer naming no item gives NULL renewal columns.
    """
    sold = item_frame(items, "transaction_item_")
    renewal = item_frame(items, "item_").drop("item_renew_with_id")
    keyed = sold.withColumn("renewal_key", F.coalesce("transaction_item_renew_with_id", "transaction_item_id"))
    return left_lookup(keyed, renewal, [("renewal_key", "item_id")], broadcast_rows=broadcast_rows,
                       row_hash=("transaction_item_id",)).drop("renewal_key", "transaction_item_renew_with_id")


def resolve_transaction_item(df: DataFrame, item_side: DataFrame, key: str = "transaction_item_key",
                  broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT, row_hash=LEDGER_KEY_HASH) -> DataFrame:
    """Look up the sold item (and its renewal item) by ``key``."""
    return left_lookup(df, item_side, [(key, "transaction_item_id")], broadcast_rows=broadcast_rows,
                       row_hash=row_hash)


def attach_successor_customer(df: DataFrame, customers: DataFrame, customer_key: str = "arrangement_customer_id",
                              row_hash: Sequence[str] = ("arrangement_id", "arrangement_line_id"),
                              broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Customer records succeeding the line's customer (reverse pointer, one hop).

    Keyed by customer, so the hot-customer skew is salted when no broadcast is possible.
    """
    return left_lookup(df, successor_frame(customers), [(customer_key, "successor_of")],
                       broadcast_rows=broadcast_rows, hot_key_buckets=HOT_KEY_BUCKETS,
                       row_hash=row_hash).drop("successor_of")


def resolve_customer(df: DataFrame, customers: DataFrame, key: str, prefix: str,
                    row_hash: Sequence[str], broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Look up a customer record by the (possibly hot) id in ``key``."""
    return left_lookup(df, customer_frame(customers, prefix), [(key, f"{prefix}id")],
                       broadcast_rows=broadcast_rows, hot_key_buckets=HOT_KEY_BUCKETS, row_hash=row_hash)


def resolve_source_transaction(df: DataFrame, ledger: DataFrame, reference: str = "element_reference_id",
                        prefix: str = "original_", row_hash: Sequence[str] = ("element_id",)) -> DataFrame:
    """The header named by the id at the end of the element's reference text; repeated headers add weight, not rows."""
    keyed = df.withColumn("source_order_key", source_order_id(F.col(reference)))
    found = left_lookup(keyed, header_lookup(ledger, prefix), [("source_order_key", f"{prefix}internal_id")],
                        row_hash=row_hash).drop("source_order_key")
    return weigh(found, f"{prefix}copies")


def resolve_end_user(df: DataFrame, customers: DataFrame, row_hash: Sequence[str],
                     broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """The end user: first non-NULL of the imported end user, the source order's end user,
    the successor and the arrangement's customer, looked up as ``end_user_*`` columns.

    A key naming no customer gives NULLs; the next candidate is not tried.
    """
    keyed = df.withColumn("end_user_key", F.coalesce("ns_customer_internal_id", "original_end_user_id",
                                                      "successor_id", "arrangement_customer_id"))
    return resolve_customer(keyed, customers, "end_user_key", "end_user_", row_hash, broadcast_rows)


def attach_contract(df: DataFrame, contracts: DataFrame, key: str = "original_contract_2_id",
                    row_hash: Sequence[str] = ("element_id",)) -> DataFrame:
    return left_lookup(df, contract_frame(contracts), [(key, "contract_id")], row_hash=row_hash)


def attach_renewal_order(df: DataFrame, ledger: DataFrame, key: str = "renewal_transaction_id",
                         prefix: str = "renewing_", row_hash: Sequence[str] = ("contract_id",)) -> DataFrame:
    """The header of the contract's renewal order; repeated headers add weight, not rows."""
    heads = header_lookup(ledger, prefix, ("internal_id", "document_number", "is_declined"))
    return weigh(left_lookup(df, heads, [(key, f"{prefix}internal_id")], row_hash=row_hash), f"{prefix}copies")


def resolve_subsidiary(df: DataFrame, subsidiaries: DataFrame, key: str = "subsidiary_key",
                       broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT, row_hash=LEDGER_KEY_HASH) -> DataFrame:
    return left_lookup(df, subsidiary_frame(subsidiaries), [(key, "resolved_subsidiary_id")],
                       broadcast_rows=broadcast_rows, row_hash=row_hash)


def attach_planned_period(df: DataFrame, periods: DataFrame, key: str = "planned_period_id",
                          broadcast_rows: int | bool | None = BROADCAST_ROW_LIMIT, row_hash=LEDGER_KEY_HASH) -> DataFrame:
    return left_lookup(df, period_frame(periods), [(key, "planned_period_key")],
                       broadcast_rows=broadcast_rows, row_hash=row_hash).drop("planned_period_key")
