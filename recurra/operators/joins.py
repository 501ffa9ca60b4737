"""Join helpers that stay balanced on skewed keys.

Left lookups in the reports meet two kinds of skew:

* NULL keys.  An unlinked ledger line carries NULL arrangement, element and
  plan keys down the whole chain.  A sort-merge join hashes every NULL key to
  the same reducer, so one task would receive all unlinked lines.  NULL keys
  never match, so :func:`left_lookup` routes them by a hash of the row
  instead (a *spread* column that is 0 on every matchable row).
* Hot keys.  One customer can own a large share of all lines.  For lookups
  keyed by customer, :func:`left_lookup` can *salt* the left side by a row
  hash into ``buckets`` groups and replicate the (much smaller) right side
  once per bucket, so the hot key is split over ``buckets`` tasks.

Small dimension tables are broadcast, but only after a bounded count proves
them small (:func:`fits_broadcast`); otherwise the salted sort-merge join runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) ever broadcast to every executor: the projections
# looked up are a few narrow columns, so this stays within tens of megabytes.
BROADCAST_ROW_LIMIT = 500_000
# Default number of hash buckets for NULL keys and hot keys.
SPREAD_BUCKETS = 64
HOT_KEY_BUCKETS = 32

_SPREAD_L, _SPREAD_R = "__spread_l", "__spread_r"
_SALT_L, _SALT_R = "__salt_l", "__salt_r"


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every task counts its own rows and sends one number, so no rows move.
    """
    return df.count() <= max_rows


def fits_broadcast_each(frames: dict[str, DataFrame], max_rows: int = BROADCAST_ROW_LIMIT) -> dict[str, bool]:
    """:func:`fits_broadcast` for several tables in one Spark job."""
    parts = [df.select(F.lit(name).alias("_table")) for name, df in frames.items()]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    counts = {r["_table"]: r["_rows"] for r in union.groupBy("_table").agg(F.count(F.lit(1)).alias("_rows")).collect()}
    return {name: counts.get(name, 0) <= max_rows for name in frames}


def _row_hash(columns: Sequence[str | Column]) -> Column:
    return F.xxhash64(*[F.col(c) if isinstance(c, str) else c for c in columns])


def left_lookup(left: DataFrame, right: DataFrame, on: Sequence[tuple[str, str]], *,
                how: str = "left",
                broadcast_rows: int | bool | None = None,
                hot_key_buckets: int = 0,
                spread_buckets: int = SPREAD_BUCKETS,
                row_hash: Sequence[str | Column] = ()) -> DataFrame:
    """Join ``right`` to ``left`` on ``(left_column, right_column)`` equalities.

    Column names of the two sides must not overlap.  ``broadcast_rows``
    broadcasts ``right`` when a bounded count shows at most that many rows
    (``True``: the caller has already checked; ``False``/``None``: no hint).
    Otherwise a shuffle join runs in which NULL left keys are spread over
    ``spread_buckets`` tasks and, with ``hot_key_buckets``, every key is split
    over that many tasks (the right side is replicated that many times).
    ``row_hash`` names left columns that vary between rows; it routes rows
    deterministically, so a recomputed task sends each row to the same place.
    """
    overlap = set(c.lower() for c in left.columns) & set(c.lower() for c in right.columns)
    if overlap:
        raise ValueError(f"left_lookup: overlapping column names {sorted(overlap)}")
    cond = [F.col(lc) == F.col(rc) for lc, rc in on]
    if broadcast_rows is True or (isinstance(broadcast_rows, int) and not isinstance(broadcast_rows, bool)
                                  and fits_broadcast(right, broadcast_rows)):
        return left.join(F.broadcast(right), _and(cond), how)

    hashed = _row_hash(list(row_hash) or [lc for lc, _ in on])
    left_keys_present = _and([F.col(lc).isNotNull() for lc, _ in on])
    helpers = []
    if spread_buckets and how == "left":
        left = left.withColumn(_SPREAD_L, F.when(left_keys_present, F.lit(0))
                               .otherwise(F.pmod(hashed, F.lit(spread_buckets)) + 1))
        # Derived from the data (never a literal), so the optimizer keeps it a join key.
        right = right.withColumn(_SPREAD_R, F.when(F.col(on[0][1]).isNull(), F.lit(-1)).otherwise(F.lit(0)))
        cond.append(F.col(_SPREAD_L) == F.col(_SPREAD_R))
        helpers += [_SPREAD_L, _SPREAD_R]
    if hot_key_buckets > 1:
        left = left.withColumn(_SALT_L, F.pmod(hashed, F.lit(hot_key_buckets)))
        right = right.withColumn(_SALT_R, F.explode(F.sequence(F.lit(0), F.lit(hot_key_buckets - 1))))
        cond.append(F.col(_SALT_L) == F.col(_SALT_R))
        helpers += [_SALT_L, _SALT_R]
    # By compressed file size, Spark would take millions of narrow rows for a small table and broadcast them.
    joined = left.join(right.hint("merge"), _and(cond), how)
    return joined.drop(*helpers) if helpers else joined


def _and(conditions: Sequence[Column]) -> Column:
    out = conditions[0]
    for c in conditions[1:]:
        out = out & c
    return out


def renamed(df: DataFrame, mapping: dict[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Select and rename: ``{source_column: output_name}`` in order."""
    pairs = mapping.items() if isinstance(mapping, dict) else mapping
    return df.select(*[F.col(src).alias(dst) for src, dst in pairs])
