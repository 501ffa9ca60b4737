"""Repeated rows carried as one row with a count.

An export may deliver a line or a header many times, and bag semantics keep
every copy in the result.  Joining the copies one by one would send them all
to one task, since they share every key.  Here they travel as a single row
with a weight (``_copies``):

* a join with collapsed rows multiplies the weights (:func:`weigh`), so even a
  repeated right side never multiplies rows;
* sums multiply by the weight (:func:`weighted_sum`, :func:`row_count`) and
  never expand;
* row results are expanded last (:func:`expand_copies`).  If some key is
  repeated so often that its copies are too many for one task, they are dealt
  out in chunks first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPIES = "_copies"
# Copies of one row that a task writes before others are dealt to further tasks.
COPY_CHUNK = 1024
# A key with more rows than this is hot: its copies are dealt out in chunks.
HOT_COPIES = 32


def collapse_copies(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per ``keys`` with a ``_copies`` count, for tables whose rows sharing ``keys`` are copies.

    Exact repeats collapse map-side before the shuffle, so a group of copies
    holding a large share of all rows costs one row in every later join, and
    the result is hash-partitioned on ``keys`` for joins on them.  The other
    ``columns`` are carried along; if two rows sharing ``keys`` ever differ in
    them the run fails, naming the key, rather than losing a variant.
    """
    others = [c for c in columns if c not in keys]
    variant = F.xxhash64(*[F.col(c) for c in others])
    grouped = df.groupBy(*keys).agg(*[F.first(c).alias(c) for c in others],
                                    F.count(F.lit(1)).alias(COPIES),
                                    F.min(variant).alias("_vmin"), F.max(variant).alias("_vmax"))
    differs = F.concat(F.lit("rows sharing "), F.to_json(F.struct(*keys)), F.lit(" are not copies"))
    checked = F.when(F.col("_vmin") == F.col("_vmax"), F.col(COPIES)).otherwise(F.raise_error(differs).cast("long"))
    return grouped.select(*keys, *others, checked.alias(COPIES))


def weigh(df: DataFrame, column: str) -> DataFrame:
    """Multiply each row's weight by ``column`` (NULL, where a join found nothing, counts 1), which is dropped."""
    own = F.col(COPIES) if COPIES in df.columns else F.lit(1)
    return df.withColumn("_weight", own * F.coalesce(column, F.lit(1))).drop(COPIES, column).withColumnRenamed("_weight", COPIES)


def row_count() -> Column:
    """How many rows the weighted rows of a group stand for."""
    return F.sum(COPIES)


def weighted_sum(column: str | Column, total: str = "decimal(28,2)") -> Column:
    """The exact sum of ``column`` over the rows that the weighted rows of a group stand for."""
    return F.sum((F.col(column) if isinstance(column, str) else column) * F.col(COPIES)).cast(total)


def has_hot_copies(df: DataFrame, keys: Sequence[str], limit: int = HOT_COPIES) -> bool:
    """Whether some ``keys`` have more than ``limit`` rows; only the keys are read and counts are added up map-side."""
    return not df.groupBy(*keys).agg(F.count(F.lit(1)).alias(COPIES)).where(F.col(COPIES) > limit).isEmpty()


def expand_copies(df: DataFrame, by: Sequence[str], hot: bool) -> DataFrame:
    """Each row repeated ``_copies`` times (the column is dropped).

    With ``hot`` (see :func:`has_hot_copies`), copies are first dealt to all tasks in chunks, by a
    hash of the columns ``by`` and the chunk's number, so one line delivered millions of
    times is written by many tasks.  Otherwise nothing is shuffled.
    """
    if hot:
        last = F.floor((F.col(COPIES) - 1) / COPY_CHUNK)
        chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last)))
        # A fixed number of partitions: these rows are few and small, and would otherwise be merged into one task.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        left = F.col(COPIES) - F.col("_chunk") * COPY_CHUNK
        df = (chunks.repartition(tasks, F.xxhash64(*by, "_chunk"))
              .withColumn(COPIES, F.least(F.lit(COPY_CHUNK).cast("long"), left)).drop("_chunk"))
    return df.withColumn(COPIES, F.explode(F.sequence(F.lit(1).cast("long"), F.col(COPIES)))).drop(COPIES)
