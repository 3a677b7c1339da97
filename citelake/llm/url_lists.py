"""URL filter lists applied as they stood when each page was fetched.

A list is a log of dated changes: patterns come and go. Each addition becomes an interval that lasts until
the next change of the same pattern and category. A capture is checked against the intervals that hold its
fetch time. A pattern without a slash is a domain and covers its subdomains; one with a slash covers the
URLs of that host below the path. So each capture has a handful of keys, and the check is an equality join
with a condition on time, which Spark can split where a host is frequent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

URL = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#\s]+)(?::\d*)?([^?#\s]*)"


def url_keys(url: Column) -> Column:
    """All patterns that would cover a URL: its host, the domains above it, and the host with each path prefix."""
    host = F.rtrim(F.lower(F.regexp_extract(url, URL, 1)), F.lit("."))
    labels = F.split(host, r"\.")
    parts = F.filter(F.split(F.regexp_extract(url, URL, 2), "/"), lambda p: p != "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(parts, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, 1, i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def list_intervals(changes: DataFrame) -> DataFrame:
    """(pattern, category, listed_from, listed_until) from rows (pattern, category, action, changed_at).

    ``action`` is add or remove. At equal times a removal wins. An entry still listed has no end.
    Incomplete rows are left out.
    """
    host_and_path = F.regexp_replace(F.trim("pattern"), r"^[A-Za-z][A-Za-z0-9+.-]*://|/+$", "")
    log = changes.where("pattern is not null and category is not null and action is not null and changed_at is not null")
    log = log.select(host_and_path.alias("p"), "category", "action", "changed_at")
    host = F.substring_index("p", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("p", F.length(host) + 1))
    log = log.select(pattern.alias("pattern"), "category", "action", "changed_at").distinct()
    order = Window.partitionBy("pattern", "category").orderBy("changed_at", "action")
    spans = log.withColumn("listed_until", F.lead("changed_at").over(order)).where("action = 'add'")
    return spans.where("listed_until is null or listed_until > changed_at").select(
        "pattern", "category", F.col("changed_at").alias("listed_from"), "listed_until"
    )


def filter_captures(captures: DataFrame, changes: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` plus categories, those whose lists covered the URL when it was fetched, and blocked.

    Equal URLs fetched at one time are checked once. A capture without a host or a time is in no list. Input
    columns named like the added ones are replaced.
    """
    kept = [f"`{c}`" for c in captures.columns if c not in ("categories", "blocked")]
    rows = captures.select(F.struct(*kept).alias("capture"), F.col(f"`{url}`").alias("u"), F.col(f"`{fetched_at}`").alias("t"))
    keyed = rows.where("u is not null and t is not null").select("u", "t").distinct()
    keyed = keyed.select("u", "t", F.explode(url_keys(F.col("u"))).alias("pattern"))
    active = (F.col("t") >= F.col("listed_from")) & (F.col("listed_until").isNull() | (F.col("t") < F.col("listed_until")))
    found = keyed.join(list_intervals(changes), "pattern").where(active)
    found = found.groupBy("u", "t").agg(F.sort_array(F.collect_set("category")).alias("categories"))
    categories = F.coalesce("categories", F.array().cast("array<string>"))
    return rows.join(found, ["u", "t"], "left").select(
        "capture.*", categories.alias("categories"), F.col("categories").isNotNull().alias("blocked")
    )
