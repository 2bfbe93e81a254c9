"""URL filter lists joined to captures as of their fetch time.

A filter list is a log of dated entries: on a day, a host is put on the list or
taken off it.  The entries of a host become validity intervals, each from one
entry to the next, and a capture is blocked if an interval of its host, or of a
domain above it, was in force when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or final dot; null if
    there is none."""
    host = F.regexp_extract(F.trim(url), r"(?i)^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(F.lower(host), r"\.$", ""), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host and the domains above it, down to two labels: lists name no
    whole top-level domain."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(labels) - 1)),
                       lambda n: F.array_join(F.slice(labels, n, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Blocked intervals of each domain: domain, category, valid_from, valid_to.

    ``entries`` has domain, category, listed (true: put on, false: taken off)
    and entry_time.  Of entries at the same time, one that takes off wins.  An
    interval ends where the domain's next entry of that category begins, and
    the last one is open.  Entries with a null in any of these are left out.
    """
    times = (entries.select(F.lower("domain").alias("domain"), "category", "listed", "entry_time")
             .dropna().groupBy("domain", "category", "entry_time").agg(F.min("listed").alias("listed")))
    in_order = Window.partitionBy("domain", "category").orderBy("entry_time")
    return (times.withColumn("valid_to", F.lead("entry_time").over(in_order)).where("listed")
            .select("domain", "category", F.col("entry_time").alias("valid_from"), "valid_to"))


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id", url_col: str = "url",
                    time_col: str = "fetch_time") -> DataFrame:
    """Verdict on each capture: id, host, fetch time, blocked, matched_domain
    and category.

    The longest matching domain is reported, then the first category.  Captures
    without a host or a time are not blocked.  Ids must be unique.
    """
    pages = captures.select(F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"),
                            F.col(time_col).alias("time"))
    asked = pages.select("*", F.explode_outer(domains_of(F.col("host"))).alias("asked"))
    in_force = ((F.col("asked") == F.col("domain")) & (F.col("time") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("time") < F.col("valid_to"))))
    match = F.when(F.col("domain").isNotNull(), F.struct(-F.length("domain"), "domain", "category"))
    return (asked.join(validity_intervals(entries), in_force, "left")
            .groupBy("id").agg(F.first("host").alias("host"), F.first("time").alias(time_col), F.min(match).alias("match"))
            .select(F.col("id").alias(id_col), "host", time_col, F.col("match").isNotNull().alias("blocked"),
                    F.col("match.domain").alias("matched_domain"), F.col("match.category").alias("category")))
