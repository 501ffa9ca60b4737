"""Exact stratified sampling without sorting a whole stratum in one task.

Draw exactly ``ceil(fraction * n)`` rows from each stratum of ``n`` rows,
uniformly at random and reproducibly from a seed.  A stratum may hold a large
share of all rows, so no step may rank a whole stratum in one task:

1. Identical rows are numbered: they collapse to one row with a count
   (map-side partial aggregation), which is dealt out in chunks of at most
   ``COPY_CHUNK`` copies before it becomes single rows again.
2. Each row gets a pseudo-random bucket (0..buckets-1) and a tie-break value,
   both hashes of the seed, the row and its copy number, so copies are drawn
   independently of each other.
3. A histogram of rows per (stratum, bucket) gives, by a running sum over
   at most ``buckets`` rows per stratum, the boundary bucket where the sample
   size is reached and how many rows it must still supply.
4. Buckets below the boundary are taken whole; inside the boundary bucket
   (about ``n / buckets`` rows) rows are ranked by the tie-break value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recurra.operators.copies import COPIES, COPY_CHUNK, row_count
from recurra.operators.joins import HOT_KEY_BUCKETS, left_lookup

SAMPLE_BUCKETS = 1 << 20


def stratified_sample(df: DataFrame, stratum: str, columns: Sequence[str], fraction: float, seed: int,
                      buckets: int = SAMPLE_BUCKETS) -> DataFrame:
    """``ceil(fraction * n)`` rows of ``columns`` from each ``stratum`` (NULL is a stratum of its own).

    A row of ``df`` with a weight (:mod:`recurra.operators.copies`) counts as that many rows.
    """
    cols = [c for c in columns if c != stratum]
    copies = row_count() if COPIES in df.columns else F.count(F.lit(1))
    rows = df.groupBy(stratum, *cols).agg(copies.alias("_copies"))
    chunks = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / COPY_CHUNK))))
    first = F.col("_chunk") * COPY_CHUNK
    rows = (chunks.repartition(F.xxhash64(stratum, *cols, "_chunk"))
            .withColumn("_copy", F.explode(F.sequence(first + 1, F.least(first + COPY_CHUNK, F.col("_copies"))))).drop("_chunk", "_copies"))
    key = [F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("_skey"),
           F.col(stratum).isNull().alias("_snull")]
    h = F.xxhash64(F.lit(seed), F.col(stratum), *[F.col(c) for c in cols], F.col("_copy"))
    rows = rows.select("*", *key, F.pmod(h, F.lit(buckets)).alias("_bucket"),
                       F.xxhash64(F.lit(seed + 1), h).alias("_tie"))

    hist = rows.groupBy("_skey", "_snull", "_bucket").agg(F.count(F.lit(1)).alias("_in_bucket"))
    per_stratum = Window.partitionBy("_skey", "_snull")
    running = Window.partitionBy("_skey", "_snull").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.select("*", F.sum("_in_bucket").over(per_stratum).alias("_n"),
                       F.sum("_in_bucket").over(running).alias("_upto"))
    hist = hist.withColumn("_k", F.ceil(F.col("_n") * F.lit(fraction)))
    boundary = (hist.where((F.col("_upto") - F.col("_in_bucket") < F.col("_k")) & (F.col("_upto") >= F.col("_k")))
                .select(F.col("_skey").alias("_b_skey"), F.col("_snull").alias("_b_snull"),
                        F.col("_bucket").alias("_b_bucket"),
                        (F.col("_k") - (F.col("_upto") - F.col("_in_bucket"))).alias("_need")))

    # One boundary row per stratum; salted so a stratum holding most rows is split over tasks.
    marked = left_lookup(rows, boundary, [("_skey", "_b_skey"), ("_snull", "_b_snull")], how="inner",
                         hot_key_buckets=HOT_KEY_BUCKETS, row_hash=("_tie",))
    whole = marked.where(F.col("_bucket") < F.col("_b_bucket")).select(stratum, *cols)
    order = Window.partitionBy("_skey", "_snull").orderBy("_tie", *cols, "_copy")
    edge = marked.where(F.col("_bucket") == F.col("_b_bucket")).withColumn("_place", F.row_number().over(order))
    return whole.unionByName(edge.where(F.col("_place") <= F.col("_need")).select(stratum, *cols))
