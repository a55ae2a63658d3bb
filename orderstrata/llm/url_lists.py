"""Judge captured URLs by the block lists as they stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def normal_url(url: str) -> Column:
    """Host in lower case and path, without scheme, user, port, query and fragment."""
    bare = F.regexp_replace(F.trim(F.col(url)), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?|[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^([^/:]*)", 1))
    path = F.regexp_replace(F.regexp_replace(bare, r"^[^/]*", ""), "/+$", "")
    return F.concat(host, path)


def lookup_keys(address: Column) -> Column:
    """What a list entry may say to cover the address: the host, each parent domain, or the host
    with a leading part of the path."""
    parts = F.split(address, "/")
    labels = F.split(parts[0], r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    paths = F.transform(F.sequence(F.lit(1), F.size(parts)),
                        lambda k: F.array_join(F.slice(parts, F.lit(1), k), "/"))
    return F.array_distinct(F.concat(domains, paths))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, pattern, valid_from, valid_to`` from dated additions and removals.

    ``entries`` has ``list_name, pattern, listed`` (true: added, false: removed) and
    ``changed_at``. An addition holds until the next change of its pattern on its list (``valid_to``
    null: until further notice); if a pattern is added and removed at one time, it is listed.
    Entries with a null in any of these columns say nothing and are ignored.
    """
    own = Window.partitionBy("list_name", "pattern").orderBy("changed_at")
    changes = entries.select("list_name", normal_url("pattern").alias("pattern"), "listed", "changed_at").dropna()
    changes = changes.filter("pattern <> ''").groupBy("list_name", "pattern", "changed_at").agg(F.max("listed").alias("listed"))
    return changes.select("list_name", "pattern", "listed", F.col("changed_at").alias("valid_from"),
                          F.lead("changed_at").over(own).alias("valid_to")).filter("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate every capture against the list entries active at its fetch time.

    ``captures`` has ``page_id, url, fetched_at``. Returns these with ``blocked``, the ``lists`` that
    held the URL and the ``patterns`` that covered it, both sorted. A domain entry covers
    its subdomains, a path entry everything below it. A capture without URL or time is not blocked.
    Repeated captures are reported once; other columns are not read. An entry counts from the moment it
    is listed and no longer at the moment of its removal.
    """
    captures = captures.select("page_id", "url", "fetched_at").distinct()
    asked = captures.select("page_id", "url", "fetched_at", F.explode(lookup_keys(normal_url("url"))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (
        F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    hits = asked.join(validity_intervals(entries), "pattern").filter(active).groupBy("page_id", "url", "fetched_at").agg(
        F.sort_array(F.collect_set("list_name")).alias("lists"),
        F.sort_array(F.collect_set("pattern")).alias("patterns"))
    hits = hits.withColumnsRenamed({"page_id": "id", "url": "address", "fetched_at": "time"})
    same = F.expr("page_id <=> id and url <=> address and fetched_at <=> time")
    none = F.array().cast("array<string>")
    return captures.join(hits, same, "left").select(
        "page_id", "url", "fetched_at", F.col("lists").isNotNull().alias("blocked"),
        F.coalesce("lists", none).alias("lists"), F.coalesce("patterns", none).alias("patterns"))
