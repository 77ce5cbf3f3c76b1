"""Web-archive revisits: finding the full response that a not-modified record stands for.

Each revisit is joined, by canonical URL, to the latest earlier full response.
Its validators must match that response; the permitted headers of the revisit
then replace those of the response.

A URL may hold a large part of all records.  The time line of such a URL is cut
into slices of about a thousandth of all records, which are joined in parallel;
the last response of each slice is carried into the next ones.  Revisits without
URL or time find nothing and skip the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Headers that a not-modified answer may update.
PERMITTED = ("cache-control", "content-location", "date", "etag", "expires", "vary")
VALIDATORS = ("etag", "last-modified")
#: A URL is cut where it has more than a SLICES-th of all records (and more than LEAST), so at most SLICES URLs are.
SLICES, LEAST = 1_000, 1_000


def canonical_url(url) -> F.Column:
    """A URL without scheme, ``www.``, default port, fragment, tracking parameters and closing slash, its host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"#.*$", "")
    bare = F.regexp_replace(bare, r"(?<=[?&])(utm_[a-z]+|fbclid|gclid|sessionid)=[^&]*(&|$)", "")
    bare = F.regexp_replace(bare, r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?", "")
    bare = F.regexp_replace(F.regexp_replace(bare, r"[?&/]+$", ""), r"^([^/?]*):(80|443)(?=[/?]|$)", "$1")
    host = F.regexp_extract(bare, r"^[^/?]*", 0)
    return F.concat(F.lower(host), F.substring(bare, F.length(host) + 1, F.length(bare)))


def _lower_keys(headers) -> F.Column:
    names = F.array_distinct(F.transform(F.map_keys(headers), lambda k: F.lower(k)))
    return F.map_from_arrays(names, F.transform(names, lambda n: F.element_at(F.map_values(F.map_filter(headers, lambda k, _: F.lower(k) == n)), 1)))


def _strong(validator) -> F.Column:
    """A validator without the mark of a weak one, which doesn't count when asking for changes."""
    return F.regexp_replace(validator, r"^\s*W/", "")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """The response behind each revisit.

    ``records`` has record_id, kind (``response`` or ``revisit``), url,
    fetched_at, status, headers (a map) and payload_digest.  Returns for each revisit record_id,
    url, fetched_at, response_id, outcome (``resolved``, ``changed`` where a
    validator or digest differs, ``missing`` without an earlier response),
    payload_digest and headers (merged; null unless resolved).  A full response
    has status 200.  One fetched at the same time isn't earlier; of several at
    one time the greatest record_id counts.  Other kinds, and records without
    url or time, give and find nothing.
    """
    known = records.select(
        "record_id", "kind", "url", canonical_url(F.col("url")).alias("key"), "fetched_at", "status", "payload_digest",
        _lower_keys(F.coalesce("headers", F.create_map().cast("map<string,string>"))).alias("headers"),
    ).where(((F.col("kind") == "response") & (F.col("status") == 200) & F.col("key").isNotNull() & F.col("fetched_at").isNotNull()) | (F.col("kind") == "revisit"))
    response = F.when(F.col("kind") == "response", F.struct("record_id", "headers", "payload_digest"))
    known = known.withColumn("response", response)
    dated = F.col("key").isNotNull() & F.col("fetched_at").isNotNull()
    aside = known.where(~dated).withColumn("full", F.lit(None).cast(known.schema["response"].dataType))
    known = known.where(dated)

    most = max(LEAST, known.count() // SLICES)
    busy = known.groupBy("key").count().where(F.col("count") > most)
    cuts = F.percentile_approx(F.unix_micros("fetched_at"), [i / SLICES for i in range(1, SLICES)]).alias("cuts")
    every = F.greatest(F.lit(1), F.floor(SLICES * F.lit(most) / F.col("count"))).cast("int")  # so that a slice holds about ``most`` records
    bounds = known.join(F.broadcast(busy), "key").groupBy("key", "count").agg(cuts)
    bounds = bounds.select("key", F.array_distinct(F.filter("cuts", lambda _, i: (i + 1) % every == 0)).alias("bounds"))
    sliced = known.join(F.broadcast(bounds), "key", "left")  # at most SLICES rows, with at most twice as many bounds in all
    number = F.coalesce(F.size(F.filter("bounds", lambda b: b < F.unix_micros("fetched_at"))), F.lit(0))
    sliced = sliced.withColumn("slice", F.when(F.col("bounds").isNull(), 0).otherwise(number))

    earlier = Window.partitionBy("key", "slice").orderBy("fetched_at", F.desc("kind"), "record_id").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.max_by("response", F.struct("fetched_at", "record_id"))
    ends = sliced.where(F.col("bounds").isNotNull() & F.col("response").isNotNull()).groupBy("key", "slice").agg(latest.alias("last"))
    slices = bounds.select("key", F.explode(F.sequence(F.lit(0), F.size("bounds"))).alias("slice")).join(ends, ["key", "slice"], "left")
    before = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select("key", "slice", F.last("last", ignorenulls=True).over(before).alias("carried"))  # one row for each slice

    found = sliced.withColumn("near", F.last("response", ignorenulls=True).over(earlier)).where("kind = 'revisit'")
    found = found.join(F.broadcast(carried), ["key", "slice"], "left").withColumn("full", F.coalesce("near", "carried"))
    found = found.select(*aside.columns).union(aside.where("kind = 'revisit'"))
    differs = F.coalesce(F.col("payload_digest") != F.col("full.payload_digest"), F.lit(False))
    for name in VALIDATORS:
        sent = F.get(F.map_values(F.map_filter("headers", lambda k, _: k == name)), F.lit(0))
        differs |= F.coalesce(_strong(sent) != _strong(F.col("full.headers")[name]), F.lit(False))
    outcome = F.when(F.col("full").isNull(), "missing").when(differs, "changed").otherwise("resolved")
    updates = F.map_filter("headers", lambda k, _: k.isin(*PERMITTED))
    kept = F.map_filter("full.headers", lambda k, _: ~F.array_contains(F.map_keys(updates), k))
    return found.select(
        "record_id", "url", "fetched_at", F.col("full.record_id").alias("response_id"), outcome.alias("outcome"),
        F.col("full.payload_digest").alias("payload_digest"), F.when(outcome == "resolved", F.map_concat(kept, updates)).alias("headers"),
    )
