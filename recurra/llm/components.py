"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurra.llm.tables import checkpointed, record_batch, whole_partition


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _stars(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """The links of one partition as stars: every node tied to the smallest one that they connect it with."""
    nodes, place = np.unique(np.concatenate([np.asarray(rows[c]) for c in ("a", "b")]), return_inverse=True)
    one, other = np.split(place, 2)
    label, before = np.arange(len(nodes)), None
    while before is None or (label != before).any():
        before = label.copy()
        least = np.minimum(before[one], before[other])
        for end in (one, other):
            np.minimum.at(label, before[end], least)
        while (label[label] != label).any():
            label = label[label]
    tied = np.flatnonzero(label != np.arange(len(nodes)))
    yield record_batch(a=nodes[tied], b=nodes[label[tied]])


def _tied(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.distinct().mapInArrow(whole_partition(_stars), "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Each round ties every node's larger neighbours, then its smaller ones, to
    the smallest of them, until every component is a star around its smallest node.  Rounds
    grow with the logarithm of the longest path, and each task first joins what its own
    links connect, which saves most of them.  Only minima are grouped, so a node with
    very many links does not fill one task.
    """
    edges = _tied(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    before = None
    while (state := _state(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
        larger = (both.join(least, F.col("a") == F.col("at")).where("b > a")
                  .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        least = larger.groupBy(F.col("a").alias("at")).agg(F.min("b").alias("least"))
        tied = larger.join(least, F.col("a") == F.col("at"))
        edges = _tied(tied.select("a", F.col("least").alias("b"))
                      .unionByName(tied.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
