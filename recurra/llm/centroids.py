"""Clusters of vectors around centroids, with distances exact to the last bit.

A vector of 64 whole numbers is kept as bit planes: plane ``i`` is one 64-bit
integer that holds bit ``i`` of every component.  The inner product of two
vectors is then a weighted sum of the bits that a plane of one shares with a
plane of the other, so a distance takes only AND, a bit count and additions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.llm.arrays import binary_column
from recurra.llm.tables import checkpointed, handing_back, record_batch
from recurra.llm.vectors import matrix
from recurra.sources.tables import load_table

COMPONENTS = 64
# Whole numbers up to this size keep every squared distance below 2**63.
LARGEST = 1 << 26


def plane_weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts for; the last plane is the sign."""
    weights = 1 << np.arange(planes, dtype=np.int64)
    weights[-1] *= -1
    return weights


def to_planes(values: np.ndarray, planes: int) -> np.ndarray:
    """Rows of 64 whole numbers as rows of ``planes`` unsigned 64-bit integers."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def component_sums(planes: np.ndarray) -> np.ndarray:
    """The sum of the vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(planes).view(np.uint8).reshape(*planes.shape, 8), axis=2, bitorder="little")
    return plane_weights(planes.shape[1]) @ bits.sum(axis=0, dtype=np.int64)


def inner_products(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Of each row of ``planes`` with ``other``: one vector's planes, or as many rows."""
    weights = plane_weights(planes.shape[1])
    total = np.zeros(len(planes), np.int64)
    for i, outer in enumerate(weights):
        shared = np.zeros(len(planes), np.int64)
        for j, inner in enumerate(weights):
            shared += inner * np.bitwise_count(planes[:, i] & other[..., j])
        total += outer * shared
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid (ties: the first) and squared distance."""
    cluster, distance = np.zeros(len(planes), np.int32), np.full(len(planes), np.iinfo(np.int64).max)
    own = inner_products(planes, planes)
    for number, centroid in enumerate(to_planes(centroids, planes.shape[1])):
        here = own - 2 * inner_products(planes, centroid) + (centroids[number] ** 2).sum()
        closer = here < distance
        cluster[closer], distance[closer] = number, here[closer]
    return cluster, distance


def _planes(batch: pa.RecordBatch, planes: int) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("planes").to_pylist()), "<u8").reshape(-1, planes)


def packed_vectors(embeddings: DataFrame, scale: int) -> tuple[DataFrame, int]:
    """``vec_id`` and ``planes`` of the usable vectors, components taken as floor(``scale`` * x), and the number of planes."""
    vector = F.col("embedding").cast("array<double>")
    usable = embeddings.where(F.col("vec_id").isNotNull() & (F.size(vector) == COMPONENTS) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) < LARGEST))).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    size = usable.agg(F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()[0] or 0.0
    planes = int(np.ceil(size * scale)).bit_length() + 1

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = to_planes(np.floor(scale * matrix(batch.column("vector"))).astype(np.int64), planes)
                yield record_batch(vec_id=batch.column("vec_id"), planes=binary_column(
                    np.ascontiguousarray(rows).view(np.uint8).ravel(), 8 * planes * np.arange(len(rows) + 1)))

    return usable.mapInArrow(handing_back(pack), "vec_id long, planes binary"), planes


def _moved(vectors: DataFrame, planes: int, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the floored mean of its vectors; one without vectors stays."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, sums = np.zeros(len(centroids), np.int64), np.zeros((len(centroids), COMPONENTS), np.int64)
        for batch in batches:
            own = _planes(batch, planes)
            cluster, _ = nearest(own, centroids)
            for number in np.unique(cluster):
                rows[number] += (cluster == number).sum()
                sums[number] += component_sums(own[cluster == number])
        met = np.flatnonzero(rows)
        yield record_batch(cluster=met, rows=rows[met], sums=pa.array(sums[met].tolist(), pa.list_(pa.int64())))

    found = vectors.mapInArrow(handing_back(add_up), "cluster long, rows long, sums array<long>").groupBy("cluster").agg(
        F.sum("rows"), *[F.sum(F.col("sums")[i]) for i in range(COMPONENTS)])
    moved = centroids.copy()
    for number, rows, *sums in found.collect():  # one row for each centroid
        moved[number] = [total // rows for total in sums]
    return moved


def cluster_vectors(embeddings: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector (``vec_id``, ``embedding``) to the nearest of ``clusters`` centroids.

    Components are taken as floor(``scale`` * x).  The centroids start at the vectors
    whose ``<seed>:<vec_id>`` has the smallest SHA-256, and move ``rounds`` times to
    the floored mean of their vectors.  With fewer vectors there are fewer centroids.

    Returns ``vec_id``, ``cluster`` (from 0; ties go to the smaller number), ``distance``
    (squared), ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and
    over all) and ``centroid``.  Left out are rows without an id and vectors that do not
    have exactly 64 components or hold a null, a non-finite number or one that reaches
    2**26 after scaling.  Rows that share an id are vectors of their own.
    """
    packed, planes = packed_vectors(embeddings, scale)
    vectors = checkpointed(packed)
    start = vectors.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256), "planes").limit(clusters)
    held = np.frombuffer(b"".join(r["planes"] for r in start.select("planes").collect()), "<u8").reshape(-1, planes)
    centroids = np.array([component_sums(row[None]) for row in held], np.int64).reshape(-1, COMPONENTS)
    for _ in range(rounds):
        centroids = _moved(vectors, planes, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = nearest(_planes(batch, planes), centroids)
            yield record_batch(vec_id=batch.column("vec_id"), cluster=cluster, distance=distance)

    assigned = checkpointed(vectors.mapInArrow(handing_back(assign), "vec_id long, cluster int, distance long"))
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    each = F.array(*[F.lit(inertia.get(n, 0)).cast("long") for n in range(len(centroids))]).cast("array<long>")
    middles = F.array(*[F.array(*[F.lit(int(x)) for x in c]) for c in centroids]).cast("array<array<long>>")
    return assigned.select("vec_id", "cluster", "distance", each[F.col("cluster")].alias("cluster_inertia"),
                           F.lit(sum(inertia.values())).cast("long").alias("inertia"), middles[F.col("cluster")].alias("centroid"))


def clustered_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's cluster among 16, its squared distance, the clusters' inertia and a digest of the centroid."""
    found = cluster_vectors(load_table(spark, source, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
