"""Evaluating web captures against dated lists of domains.

A list changes over time: a domain is listed on one day and taken off on
another.  Its entries become intervals in which they hold, and every capture is
judged by the entries in force when it was fetched, so a rerun over old crawls gives
the decisions of their day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Longer names are no domain names, but may end in one.
LONGEST_HOST = 253


def host_of(url: str | Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^:/?#]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list``, ``domain``, ``valid_from`` and ``valid_to`` (excluded; null while in force).

    ``entries`` has ``list``, ``domain``, ``changed_at`` and ``listed``: whether the domain
    is on the list from then on.  Of several entries for one moment, one that lists the domain
    wins.  Entries with nulls are left out.
    """
    known = entries.select("list", F.lower("domain").alias("domain"), "changed_at", "listed").dropna()
    changes = known.groupBy("list", "domain", "changed_at").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list", "domain").orderBy("changed_at")
    return (changes.withColumn("valid_to", F.lead("changed_at").over(order)).where("listed")
            .select("list", "domain", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with ``lists`` (names in order) that its host or a parent domain was on when fetched, and ``blocked``.

    ``captures`` has ``url`` and ``fetched_at`` next to any other columns; columns
    named ``lists`` or ``blocked`` are replaced.  A capture without host or time is on no list.

    Each host is judged once per fetch time, whatever the number of its captures.
    """
    captures = captures.drop("lists", "blocked").withColumn("_host", host_of("url"))
    # Of an overlong host, only labels that lie whole within the last characters can start a domain name.
    labels = F.split(F.substring("_host", -LONGEST_HOST - 1, LONGEST_HOST + 1), r"\.")
    parents = F.slice(F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")), 2, F.size(labels))
    domains = F.concat(F.array("_host"), parents)
    visits = captures.where("_host is not null and fetched_at is not null").select("_host", "fetched_at").distinct()
    intervals = validity_intervals(entries)
    in_force = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = (visits.withColumn("_domain", F.explode(domains)).join(intervals, (F.col("_domain") == F.col("domain")) & in_force)
            .groupBy(F.col("_host").alias("_at"), F.col("fetched_at").alias("_when")).agg(F.sort_array(F.collect_set("list")).alias("lists")))
    return (captures.join(hits, (F.col("_host") == F.col("_at")) & (F.col("fetched_at") == F.col("_when")), "left")
            .drop("_host", "_at", "_when")
            .withColumn("lists", F.coalesce("lists", F.array().cast("array<string>")))
            .withColumn("blocked", F.size("lists") > 0))
