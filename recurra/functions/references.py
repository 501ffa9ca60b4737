"""Reading the source sales order out of a revenue element's reference text.

The reference text usually looks like ``SalesOrd_<id>``.  The order id is the
first capture group of the leftmost, greedy match of ``[^,]*_(.*)``: so
``a_b_7`` names 7 while ``a_1,b_2`` captures ``1,b_2``, which names nothing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Pattern whose first group holds the source order id.
SOURCE_ORDER_PATTERN = "[^,]*_(.*)"
# A capture names an order only when it is an optionally signed run of digits.
INTEGER_TEXT = "^[+-]?[0-9]+\\z"


def order_capture(reference: Column) -> Column:
    """Group 1 of the pattern's match, or NULL when the text does not match."""
    return F.when(reference.rlike(SOURCE_ORDER_PATTERN),
                  F.regexp_extract(reference, SOURCE_ORDER_PATTERN, 1))


def capture_is_integer(capture: Column) -> Column:
    """True when the capture is digits that fit a bigint."""
    return capture.rlike(INTEGER_TEXT) & capture.try_cast("long").isNotNull()


def source_order_id(reference: Column) -> Column:
    """The order id named by the reference, or NULL when it names none."""
    capture = order_capture(reference)
    return F.when(capture.rlike(INTEGER_TEXT), capture.try_cast("long"))


def strict_source_order_id(reference: Column, element_id: Column) -> Column:
    """As :func:`source_order_id`, but fail on a capture that is not an id.

    The error names the element.  Only rows that are evaluated can fail, so
    the check is applied after the element has been reached by a ledger line.
    """
    capture = order_capture(reference)
    return (F.when(capture.isNull(), F.lit(None).cast("long"))
            .when(capture_is_integer(capture), capture.try_cast("long"))
            .otherwise(F.raise_error(F.concat(
                F.lit("revenue element "), element_id.cast("string"),
                F.lit(" names no source order: reference "), reference)).cast("long")))
