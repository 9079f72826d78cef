"""Filtering captured pages by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """The lower-case host of a URL without user, port and closing dot; null if there is none."""
    host = F.regexp_extract(F.lower(url.cast("string")), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def validity_intervals(entries: DataFrame, list_col: str = "list", host_col: str = "host", at_col: str = "listed_at",
                       active_col: str = "active") -> DataFrame:
    """Turn dated list entries into the intervals in which a list names a host.

    An entry says from when on a host is on a list (``active``) or off it. Each
    holds until the next entry for that list and host; of several entries at one
    moment, one that lists the host wins. Entries without a list, host, time or
    state say nothing. Returns ``list``, ``host``, ``since`` and ``until`` (null
    while it still holds).
    """
    known = entries.select(F.col(list_col).alias("list"), F.rtrim(F.lower(F.trim(host_col)), F.lit(".")).alias("host"),
                           F.col(at_col).cast("timestamp").alias("since"), F.col(active_col).alias("active")).dropna()
    states = known.groupBy("list", "host", "since").agg(F.max("active").alias("active"))
    history = Window.partitionBy("list", "host").orderBy("since")
    # Repeated states merge into the interval that they only confirm.
    changes = states.withColumn("was", F.lag("active").over(history)).where("was is null or was != active")
    return changes.withColumn("until", F.lead("since").over(history)).where("active").select(
        "list", "host", "since", "until")


def match_lists(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                fetched_col: str = "fetched_at") -> DataFrame:
    """Find the lists that named each capture's host, or a domain above it, when it was fetched.

    Returns one row per row of ``captures``: ``id_col``, ``host``, ``lists``
    (sorted names; empty if none) and ``blocked``. Captures without a host or a
    fetch time match no list. Repeated rows each get their row. Other columns
    are not read.

    Each distinct host and month of fetching meets the intervals that touch
    that month, so neither a host with many pages nor one with a long history
    brings all its rows together; pages look up the result by host and moment.
    """
    moment = F.col(fetched_col).cast("timestamp")
    pages = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), moment.alias("at"))
    month = F.trunc("at", "month")
    seen = pages.where("host is not null and at is not null").select("host", "at").distinct()
    parts = F.split("host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    asked = seen.select("host", "at", month.alias("month"), F.explode(above).alias("domain"))
    latest = F.lit(seen.agg(F.max("at")).first()[0]).cast("timestamp")
    held = validity_intervals(entries).where(F.col("since") <= latest)
    months = F.sequence(F.trunc("since", "month"), F.trunc(F.least(F.coalesce("until", latest), latest), "month"),
                        F.expr("interval 1 month"))
    held = held.select("list", F.col("host").alias("domain"), "since", "until", F.explode(months).alias("month"))
    found = asked.join(held, ["domain", "month"]).where("since <= at and (until is null or at < until)").groupBy(
        "host", "at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return pages.join(found, ["host", "at"], "left").select(
        F.col("id").alias(id_col), "host", lists.alias("lists"), (F.size(lists) > 0).alias("blocked"))
