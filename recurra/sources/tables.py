"""Reading the accounting tables.

A *source* is either a folder holding one Parquet dataset per table
(``<source>/<table>.parquet``) or a catalog namespace (``db`` or
``catalog.db``) holding tables of the same names.  The same report therefore
serves any number of datasets: the caller picks the namespace.

Every table has a declared schema: the columns some report reads, with their
types.  Loading validates those columns (present, of a compatible type), casts
them to the declared type, and passes every other column through unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID = T.LongType()
MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(12, 6)
DATE = T.DateType()
FLAG = T.BooleanType()
TEXT = T.StringType()
STAMP = T.TimestampNTZType()

# Columns each report reads, per accounting table, with their declared types.
DECLARED_COLUMNS: dict[str, dict[str, T.DataType]] = {
    "gl_lines": {
        "internal_id": ID, "line_id": ID, "type": TEXT, "document_number": TEXT,
        "trandate": DATE, "period_id": ID, "period_start_date": DATE,
        "period_end_date": DATE, "subsidiary_id": ID, "entity_id": ID,
        "customer_name": TEXT, "account": TEXT, "account_num": TEXT,
        "account_type": TEXT, "class": TEXT, "department": TEXT, "status": TEXT,
        "currency": TEXT, "amount": MONEY, "fxsubamount": MONEY,
        "is_posting": FLAG, "is_declined": FLAG, "end_user_id": ID,
        "from_contract_id": ID, "contract_2_id": ID, "contract_start_date": DATE,
        "contract_end_date": DATE, "last_modified": STAMP,
    },
    "txn_links": {
        "applying_id": ID, "applying_line_id": ID, "applied_to_id": ID,
        "applied_to_line_id": ID, "link_type": TEXT, "amount": MONEY,
        "fxamount": MONEY, "link_date": DATE,
    },
    "rev_arrangements": {
        "internal_id": ID, "line_id": ID, "document_number": TEXT,
        "revenue_element_id": ID, "entity_id": ID, "customer_id": ID,
        "item_id": ID, "fxamount": MONEY,
    },
    "rev_elements": {
        "internal_id": ID, "number": TEXT, "revenue_plan_status": TEXT,
        "currency": TEXT, "reference_id": TEXT, "start_date": DATE,
        "end_date": DATE, "sales_amount": MONEY, "exchange_rate": RATE,
    },
    "rev_plans": {
        "internal_id": ID, "number": TEXT, "revenue_plan_type": TEXT,
        "created_from_id": ID, "journal_id": ID, "planned_period_id": ID,
        "planned_period_name": TEXT, "posting_period_id": ID,
        "posting_period_name": TEXT, "rev_rec_start_date": DATE,
        "rev_rec_end_date": DATE, "amount": MONEY, "amount_line_level": MONEY,
    },
    "catalog_items": {
        "internal_id": ID, "name": TEXT, "product_family": TEXT,
        "product_line_id": ID, "product_line": TEXT, "renew_with_id": ID,
    },
    "customer_accounts": {
        "internal_id": ID, "entity_number": TEXT, "name": TEXT,
        "old_subsidiary_customer_id": ID, "primary_subsidiary_id": ID,
        "sales_rep": TEXT, "market_segment_name": TEXT,
    },
    "book_lines": {
        "internal_id": ID, "line_id": ID, "trandate": DATE,
        "accounting_book_id": ID, "accounting_book_name": TEXT,
    },
    "subsidiaries": {
        "internal_id": ID, "name": TEXT, "name_no_hierarchy": TEXT,
        "base_currency": TEXT,
    },
    "sub_contracts": {
        "internal_id": ID, "contract_number": TEXT, "customer_id": ID,
        "status": TEXT, "start_date": DATE, "end_date": DATE,
        "renewal_transaction_id": ID, "renewal_transaction": TEXT,
    },
    "fiscal_periods": {
        "internal_id": ID, "period_name": TEXT, "period_start_date": DATE,
        "period_end_date": DATE,
    },
    "deferral_imports": {
        "revenue_arrangement_id": ID, "amount_deferred": MONEY, "customer_id": ID,
        "revenue_plan": TEXT, "item_internal_id": ID,
        "ns_customer_internal_id": ID, "ns_customer_id": TEXT, "journal_id": ID,
    },
}

ACCOUNTING_TABLES = tuple(DECLARED_COLUMNS)

# Columns of tables that some reports read beside the accounting export.
DECLARED_COLUMNS["other_revenue"] = {
    "customer_id": ID, "period_start_date": DATE, "usage_revenue": MONEY,
    "pass_through_amount": MONEY, "borrowing_base_revenue": MONEY,
}


class SchemaMismatch(ValueError):
    """A required column is missing or has a type no report can use."""


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    """Whether ``found`` converts to ``declared`` without losing meaning."""
    if found == declared:
        return True
    integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    if isinstance(declared, T.LongType):
        return isinstance(found, integral)
    if isinstance(declared, T.DecimalType):
        if isinstance(found, integral):
            return True
        if isinstance(found, T.DecimalType):
            return (found.scale <= declared.scale
                    and found.precision - found.scale <= declared.precision - declared.scale)
        return False
    if isinstance(declared, (T.TimestampNTZType, T.TimestampType)):
        return isinstance(found, (T.TimestampNTZType, T.TimestampType, T.DateType))
    return False


def conform(df: DataFrame, table: str, declared: dict[str, T.DataType] | None = None) -> DataFrame:
    """Check the columns a report reads and cast them to their declared types.

    Raises :class:`SchemaMismatch` naming the table and column when a declared
    column is missing or incompatible.  Columns not declared pass through.
    Names are matched case-insensitively, as Spark resolves them.
    """
    declared = DECLARED_COLUMNS[table] if declared is None else declared
    present = {f.name.lower(): f for f in df.schema.fields}
    casts = {}
    for name, dtype in declared.items():
        field = present.get(name.lower())
        if field is None:
            raise SchemaMismatch(f"table {table}: required column {name} is missing")
        if not _compatible(field.dataType, dtype):
            raise SchemaMismatch(
                f"table {table}: column {name} has type {field.dataType.simpleString()},"
                f" expected {dtype.simpleString()}")
        if field.dataType != dtype:
            casts[field.name] = F.col(field.name).cast(dtype)
    return df.withColumns(casts) if casts else df


def table_location(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def is_folder(source: str) -> bool:
    return "/" in source or ":" in source or source.startswith(".")


def load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one table of ``source`` (a folder or a catalog namespace).

    Accounting tables are conformed to their declared schema; other tables are
    returned as stored.
    """
    df = (spark.read.parquet(table_location(source, name)) if is_folder(source)
          else spark.table(f"{source}.{name}"))
    return conform(df, name) if name in DECLARED_COLUMNS else df


@dataclass(frozen=True)
class AccountingTables:
    """The twelve tables of an accounting export, each a lazily scanned DataFrame."""

    gl_lines: DataFrame
    txn_links: DataFrame
    rev_arrangements: DataFrame
    rev_elements: DataFrame
    rev_plans: DataFrame
    catalog_items: DataFrame
    customer_accounts: DataFrame
    book_lines: DataFrame
    subsidiaries: DataFrame
    sub_contracts: DataFrame
    fiscal_periods: DataFrame
    deferral_imports: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: str) -> "AccountingTables":
        return cls(**{f.name: load_table(spark, source, f.name) for f in fields(cls)})


def snapshot_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``row_count`` and ``distinct_row_count``.

    Both counts come from a single grouping of each table's rows (NULLs group
    together), so each table is scanned and shuffled once; partial aggregation
    collapses repeats before the shuffle.  Rows are told apart by two hashes of
    64 bits over all columns: tasks then hold and send 16 bytes for a row
    instead of all its texts.
    """
    parts = []
    for name, df in tables.items():
        # A hash passes over NULLs, so where they stand is hashed as well.
        values = [part for c in df.columns for part in (df[c], df[c].isNull())]
        grouped = df.groupBy(F.xxhash64(*values).alias("_a"), F.xxhash64(F.lit(1), *values).alias("_b")).agg(
            F.count(F.lit(1)).alias("_copies"))
        parts.append(grouped.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("row_count"),
            F.count(F.lit(1)).cast("long").alias("distinct_row_count"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def accounting_snapshot_load(spark: SparkSession, source: str) -> DataFrame:
    """Load the twelve accounting tables of ``source`` and count their rows.

    Fails on a missing or mistyped required column, naming table and column.
    """
    tables = AccountingTables.load(spark, source)
    return snapshot_counts({f.name: getattr(tables, f.name) for f in fields(tables)})


# ------------------------------------------------------------- DuckDB SQL
ACCOUNTING_SNAPSHOT_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM {name}) AS row_count, "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_row_count"
    for name in ACCOUNTING_TABLES)
