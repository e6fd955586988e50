"""Which list entries applied to a web capture when it was fetched.

List changes (a domain added to a list or taken off it at some time) become
intervals in which an entry is valid.  Entries hold for a domain and all below it.
Intervals are cut into spans of time by their length.  Each distinct host and time
looks up its domains in the spans that hold the time, and what was valid is combined
as it is found, so neither many captures nor many changes of one domain meet in a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SPANS = [0, 3, 6, 9, 12, 15]
"""Lengths of the spans of time, as powers of two of a day."""
OPEN = -1
"""In place of a length, for entries that are still valid: at most one per domain and list."""


def host_of(url: Column) -> Column:
    """The host of a url in lower case, without user, port or a final dot; empty where there is none."""
    return F.rtrim(F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)), F.lit("."))


def domains_of(host: Column) -> Column:
    """The host and every domain above it."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))


def validity(changes: DataFrame) -> DataFrame:
    """Changes (domain, list, action, changed_at, added) as intervals from ``since`` up to ``until`` (null: still valid).

    Of several changes at one time the removal counts last.  A change without domain,
    list or time is ignored.
    """
    order = Window.partitionBy("domain", "list").orderBy("changed_at", F.col("added").desc(), "action")
    known = changes.where("domain is not null and list is not null and changed_at is not null").withColumn("domain", F.rtrim(F.lower(F.trim("domain")), F.lit(".")))
    spans = known.withColumn("until", F.lead("changed_at").over(order)).where("added and (until is null or until > changed_at)")
    return spans.select("domain", "list", "action", F.col("changed_at").alias("since"), "until")


def _day(time: Column) -> Column:
    return F.unix_date(time.cast("timestamp").cast("date"))


def _spans_of_entry() -> Column:
    """The spans that an interval touches: at most eight of the shortest length that allows it, or else of the longest."""
    since, until = _day(F.col("since")), _day(F.col("until"))
    cover = lambda n: F.transform(F.sequence(F.shiftright(since, n), F.shiftright(until, n)), lambda at: F.struct(F.lit(n).alias("length"), at.alias("at")))
    found = F.when(F.col("until").isNull(), F.array(F.struct(F.lit(OPEN).alias("length"), F.lit(0).alias("at"))))
    for n in SPANS[:-1]:
        found = found.when(F.shiftright(until, n) - F.shiftright(since, n) < 8, cover(n))
    return found.otherwise(cover(SPANS[-1]))


def _spans_of_time(time: Column) -> Column:
    spans = [F.struct(F.lit(n).alias("length"), F.shiftright(_day(time), n).alias("at")) for n in SPANS]
    return F.array(F.struct(F.lit(OPEN).alias("length"), F.lit(0).alias("at")), *spans)


def judge_captures(captures: DataFrame, changes: DataFrame, id_col: str = "page_id", url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Evaluate every capture against the entries valid when it was fetched.

    One row per row of ``captures``: the id, url, time, ``action`` (that of the entry
    with the longest domain, then the latest; null if none applied), its ``domain``
    and ``list``, and ``n_entries``, all entries that applied.  A capture without a
    usable url or time meets no entry.
    """
    rows = captures.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(time_col).alias("at"), host_of(F.col(url_col)).alias("host"))
    moments = rows.where("host != '' and at is not null").select("host", "at").distinct()
    looked_up = moments.select("host", "at", F.explode(domains_of(F.col("host"))).alias("domain")).select("*", F.explode(_spans_of_time(F.col("at"))).alias("span"))
    entries = validity(changes).select("*", F.explode(_spans_of_entry()).alias("span"))
    entry = F.struct(F.length("domain").alias("size"), "since", "until", "domain", "list", "action")
    valid = looked_up.join(entries, ["domain", "span"]).where("since <= at and (until is null or at < until)")
    found = rows.join(valid.groupBy("host", "at").agg(F.max(entry).alias("best"), F.count("*").alias("n")), ["host", "at"], "left")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.col("at").alias(time_col), "best.action", "best.domain", "best.list", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_entries"))
