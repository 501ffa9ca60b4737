"""Row filters of the reports.

Each is a ``DataFrame -> DataFrame`` function over the named columns; every
test is a plain column predicate, so Catalyst pushes the comparisons it can
into the Parquet scan.  A NULL in a tested column fails the test.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.functions.dates import date_lit, months_before

# Account name fragments (matched lower-cased) that make an account recurring,
# and the fragment that excludes it.
RECURRING_ACCOUNT_WORDS = ("subscription", "maintenance")
EXCLUDED_ACCOUNT_WORDS = ("intergroup",)
# Account type of revenue lines.
INCOME = "Income"


def filter_date_range(df: DataFrame, date: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``date`` lies in ``[start, end]``."""
    return df.where(F.col(date).between(date_lit(start), date_lit(end)))


def filter_prior_year(df: DataFrame, date: str, start: str | dt.date, end: str | dt.date) -> DataFrame:
    """Rows whose ``date`` lies in ``[start, end]`` shifted one year back."""
    return df.where(F.col(date).between(months_before(start, 12), months_before(end, 12)))


def filter_trailing_months(df: DataFrame, date: str, end: str | dt.date, months: int = 25) -> DataFrame:
    """Rows whose ``date`` lies in ``[end - months, end]``."""
    return df.where(F.col(date).between(months_before(end, months), date_lit(end)))


def filter_posted_income(ledger: DataFrame, account_type: str = INCOME) -> DataFrame:
    """Ledger lines that post and whose account type is exactly ``account_type``."""
    return ledger.where((F.col("is_posting") == F.lit(True))
                        & (F.col("account_type") == F.lit(account_type)))


def filter_recurring_accounts(ledger: DataFrame,
                              include: tuple[str, ...] = RECURRING_ACCOUNT_WORDS,
                              exclude: tuple[str, ...] = EXCLUDED_ACCOUNT_WORDS) -> DataFrame:
    """Lines whose lower-cased account contains an ``include`` word and no ``exclude`` word."""
    account = F.lower(F.col("account"))
    keep = None
    for word in include:
        test = account.contains(word)
        keep = test if keep is None else keep | test
    for word in exclude:
        keep = keep & ~account.contains(word)
    return ledger.where(keep)


def transaction_headers(transactions: DataFrame) -> DataFrame:
    """Document header rows (``line_id`` 0): the ledger read in its second role, as sales orders."""
    return transactions.where(F.col("line_id") == 0)
