"""Dated URL lists: which lists held a page's host when the page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashgrid.llm.rows import column, fresh_name

# Scheme and user may be missing; what follows the host is not looked at, as crawled paths hold any sign.
_HOST = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?[/\\]{2,})?+(?:[^/?#\\]*@)?+(\[[^\]/]*+\]|[^/?#\\:@\s\[\]]++)(?=[/?#\\:]|\s*$)"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without port or closing dot; null if there is none."""
    host = F.regexp_extract(url, _HOST, 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.+$", "")), F.lit(""))


def list_intervals(changes: DataFrame) -> DataFrame:
    """Turn dated changes into the intervals in which an entry was listed.

    ``changes`` holds ``list``, ``entry`` (a host), ``changed_at`` and
    ``listed`` (true: added, false: removed).  The result has ``list``,
    ``entry``, ``valid_from`` (inclusive) and ``valid_to`` (exclusive, null:
    still listed).  Repeated additions or removals change nothing; of changes at
    the same time an addition counts last.  Changes with a null are left out.
    """
    entry = F.lower(F.trim("entry"))
    per_time = changes.dropna(subset=["list", "entry", "changed_at", "listed"]).groupBy(
        "list", entry.alias("entry"), "changed_at").agg(F.max("listed").alias("listed"))
    history = Window.partitionBy("list", "entry").orderBy("changed_at")
    turns = per_time.withColumn("before", F.lag("listed", 1, False).over(history)).where(F.col("listed") != F.col("before"))
    return turns.withColumn("valid_to", F.lead("changed_at").over(history)).where("listed").select(
        "list", "entry", F.col("changed_at").alias("valid_from"), "valid_to")


def match_lists(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at",
                name: str = "url_lists") -> DataFrame:
    """Add ``name`` to every capture: the entries that covered its URL when it was fetched.

    An entry covers its host and all hosts below it.  ``name`` is an array of
    ``list`` and ``entry`` in that order, empty for captures on no list and for
    those without a host or time.  Each host and time is looked up once, however
    many captures share it.
    """
    host, time = fresh_name(captures, "host"), fresh_name(captures, "time")
    keyed = captures.withColumn(host, host_of(column(url))).withColumn(time, column(fetched_at).cast("timestamp"))
    labels = F.split("asked_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    asked = keyed.select(F.col(host).alias("asked_host"), F.col(time).alias("asked_time")).dropna().distinct()
    active = (F.col("asked_time") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("asked_time") < F.col("valid_to")))
    hits = asked.withColumn("entry", F.explode(above)).join(list_intervals(changes), "entry").where(active).groupBy(
        "asked_host", "asked_time").agg(F.sort_array(F.collect_set(F.struct("list", "entry"))).alias("hits"))
    found = keyed.join(hits, (keyed[host] == hits["asked_host"]) & (keyed[time] == hits["asked_time"]), "left")
    return found.select(*(keyed[c] for c in captures.columns), F.coalesce(
        hits["hits"], F.array().cast("array<struct<list:string,entry:string>>")).alias(name))
