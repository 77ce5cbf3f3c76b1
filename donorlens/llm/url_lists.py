"""URL filtering with dated lists: each capture is judged by the entries in force when it was fetched.

List changes become validity intervals, gathered for each listed domain.  The
hosts of the captures (far fewer than the captures) look up their own name and
all parent domains, and every capture is then compared with its host's
intervals.  Hosts that hold many captures are spread over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A host is spread over several tasks where it has more than a PARTS-th of all captures (and more than LEAST).
PARTS, LEAST = 1_000, 1_000
#: An IP address as a host: it has no parent domains.
ADDRESS = r"^(\[.*\]|[0-9]+(\.[0-9]+){3})$"


def list_intervals(changes: DataFrame) -> DataFrame:
    """domain, category, valid_from and valid_to (null: still in force), from dated changes.

    ``changes`` has domain, category, action (``add`` or ``remove``) and
    changed_at.  Each ``add`` holds until the next change of the entry.
    """
    known = changes.where(F.col("domain").isNotNull() & F.col("changed_at").isNotNull())
    entry = Window.partitionBy("domain", "category").orderBy("changed_at", "action")
    named = known.select(F.lower(F.trim("domain")).alias("domain"), "category", "action", "changed_at").distinct()
    dated = named.withColumn("valid_to", F.lead("changed_at").over(entry))
    return dated.where("action = 'add'").select("domain", "category", F.col("changed_at").alias("valid_from"), "valid_to")


def host_of(url) -> F.Column:
    """The host name of a URL in lower case, without user, port or closing dot; null where there is none."""
    host = F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)", 1))
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def filter_urls(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was listed at the time of its fetch.

    ``captures`` has page_id, url and fetched_at.  Returns page_id, url,
    fetched_at, host, categories (sorted, of the entries for the host or a
    parent domain in force then) and blocked.  Captures without a host or a time
    match nothing.
    """
    pages = captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
    hosts = pages.groupBy("host").count().where(F.col("host").isNotNull())
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    parents = F.when(F.col("host").rlike(ADDRESS), F.array("host")).otherwise(parents)
    entry = F.struct("category", "valid_from", "valid_to")
    rules = list_intervals(changes).groupBy("domain").agg(F.collect_list(entry).alias("entries"))
    listed = hosts.select("host", F.explode(parents).alias("domain")).join(rules, "domain").groupBy("host").agg(F.flatten(F.collect_list("entries")).alias("entries"))

    most = max(LEAST, pages.count() // PARTS)
    busy = hosts.where(F.col("count") > most).select("host", F.ceil(F.col("count") / most).alias("salts"))
    busy = F.broadcast(busy)  # at most PARTS rows
    salted = pages.join(busy, "host", "left").withColumn("salt", F.coalesce(F.pmod(F.xxhash64("page_id", "url"), F.col("salts")), F.lit(0)))
    copies = listed.join(busy, "host", "left").withColumn("salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("salts", F.lit(1)).cast("long") - 1)))
    judged = salted.drop("salts").join(copies.drop("salts"), ["host", "salt"], "left")
    active = F.filter("entries", lambda e: (e["valid_from"] <= F.col("fetched_at")) & (e["valid_to"].isNull() | (F.col("fetched_at") < e["valid_to"])))
    categories = F.coalesce(F.array_sort(F.array_distinct(F.transform(active, lambda e: e["category"]))), F.array().cast("array<string>"))
    return judged.select("page_id", "url", "fetched_at", "host", categories.alias("categories")).withColumn("blocked", F.size("categories") > 0)
