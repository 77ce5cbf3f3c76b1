"""Mixing overlapping sources to target sizes by min-cost flow.

A document can belong to several sources.  Documents with the same set of
sources are one pattern.  The flow sends the words of each pattern to the
targets of its sources; a pattern's words cost more the more often they have
been taken, so nothing is repeated while unused words could serve instead.
Documents are then drawn in a seeded order until each pattern's share is
filled.  Only totals per pattern reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import fresh

#: A copy of a pattern is priced in this many steps, so that repetition spreads evenly over patterns.
STEPS = 4
#: Documents of all patterns that are looked at one by one where a pattern's share ends.
INSPECTED = 200_000
#: Documents among which the best ones are chosen to end a share near its goal.
CHOSEN = 24
MOST_PATTERNS = 20_000


def word_count(text: Column) -> Column:
    """Number of words (anything between spaces, tabs and line ends); 0 for null."""
    marks = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")
    return F.coalesce(F.length(F.regexp_replace(marks, r"[\x20\x09-\x0D]+", "")), F.lit(0)).cast("long")


def weighted_targets(sizes: Mapping, weights: Mapping, repeats: int = 3) -> dict:
    """Shares the sum of all sizes by weight; no source gets over ``repeats`` times its size.

    What a source can't take goes to the others by weight, until none is above its limit.
    """
    left, open_, targets = float(sum(sizes.values())), set(sizes), {}
    while open_:
        unit = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > repeats * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        for s in full:
            targets[s] = float(repeats * sizes[s])
            left -= targets[s]
        open_ -= full
    return targets


def route(sizes: Mapping[frozenset, int], targets: Mapping, repeats: int = 3) -> dict[frozenset, int]:
    """Words to take of every pattern: the cheapest largest flow from patterns to their sources' targets.

    Costs lie only on the arcs into the patterns and grow with each step of a
    copy.  The cheapest path is then any path from a pattern whose next step is
    the cheapest one left, so the steps are opened one after the other, and each
    is filled by shortest augmenting paths.
    """
    room = {s: round(t) for s, t in targets.items()}
    flow = {p: dict.fromkeys(p & room.keys(), 0) for p in sizes}
    users: dict = {s: [p for p in flow if s in flow[p]] for s in room}
    taken = dict.fromkeys(sizes, 0)
    for step in range(1, repeats * STEPS + 1):
        while path := _path({p for p in sizes if taken[p] < sizes[p] * step // STEPS}, flow, users, room):
            start, last = path[0], path[-1]
            moved = [flow[path[i + 1]][path[i]] for i in range(1, len(path) - 1, 2)]
            amount = min([sizes[start] * step // STEPS - taken[start], room[last], *moved])
            for i in range(0, len(path), 2):
                flow[path[i]][path[i + 1]] += amount
                if i:
                    flow[path[i]][path[i - 1]] -= amount
            taken[start] += amount
            room[last] -= amount
    return taken


def _path(starts: set, flow: dict, users: dict, room: dict) -> list:
    """The shortest way from a pattern in ``starts`` to a source with room: pattern, source, pattern, ... source."""
    came = {("pattern", p): None for p in sorted(starts, key=_order)}
    queue = deque(came)
    while queue:
        node = kind, name = queue.popleft()
        if kind == "source" and room[name] > 0:
            path = []
            while node:
                path.append(node[1])
                node = came[node]
            return path[::-1]
        ahead = [("source", s) for s in flow[name]] if kind == "pattern" else [("pattern", p) for p in users[name] if flow[p][name] > 0]
        for after in ahead:
            if after not in came:
                came[after] = node
                queue.append(after)
    return []


def _order(pattern: frozenset) -> list:
    return sorted((s is None, s or "") for s in pattern)


def nearest_sum(sizes: list[int], goal: int) -> list[int]:
    """Which of the sizes add up most nearly to ``goal`` (to about 1 in 200,000 of their sum)."""
    unit = max(1, sum(sizes) // 200_000)
    reached = [1]  # bit n: some of the sizes so far add up to n
    for size in sizes:
        reached.append(reached[-1] | reached[-1] << size // unit)
    want = max(goal, 0) // unit
    below = (reached[-1] & ((2 << want) - 1)).bit_length() - 1
    above = reached[-1] >> want
    over = (above & -above).bit_length() - 1 if above else want + 1
    at, chosen = (want + over if over < want - below else below), []
    for i in range(len(sizes), 0, -1):
        if not reached[i - 1] >> at & 1:
            chosen.append(i - 1)
            at -= sizes[i - 1] // unit
    return chosen[::-1]


def _fill(rows: pd.DataFrame) -> pd.DataFrame:
    """Which documents of one pattern's last bucket are taken: all up to a key, and single ones that fill the rest."""
    rows = rows.sort_values("key", ignore_index=True)
    keys, sizes, rest = rows["key"].tolist(), rows["size"].tolist(), int(rows["rest"].iloc[0])
    fits = max(0, int((rows["size"].cumsum() <= rest).sum()) - CHOSEN // 2)
    single = nearest_sum(sizes[fits : fits + CHOSEN], rest - sum(sizes[:fits]))
    last = pd.Series([keys[fits - 1] if fits else None], dtype="Int64")
    return pd.DataFrame({"number": rows["number"].iloc[:1], "last": last, "single": [[keys[fits + i] for i in single]]})


def mix_documents(documents: DataFrame, targets: Mapping, repeats: int = 3, seed: int = 0) -> DataFrame:
    """``documents`` with the number of ``copies`` of each that the mixture holds (0 to ``repeats``).

    ``documents`` has doc_id, sources (an array of names; null is a name too) and
    size; ``targets`` says how much of every source to take, in the unit of size.
    All documents of a pattern are taken equally often, give or take one.  The
    same seed and rows give the same mixture.  Documents of no source, of size 0
    or null are left out or not as their pattern goes; rows that repeat an id and
    size are taken together.  More than 20,000 patterns raise an error: a mixture is for named sources.
    """
    spark = documents.sparkSession
    pattern, key, bucket, plan_ = (fresh(documents, n) for n in ("_pattern", "_key", "_bucket", "_plan"))
    size = F.coalesce(F.col("size"), F.lit(0)).cast("long")
    sources = F.array_sort(F.array_distinct(F.coalesce(F.col("sources"), F.array().cast("array<string>"))))
    keyed = documents.withColumn(pattern, sources).withColumn(key, F.xxhash64(F.lit(seed), "doc_id", "size"))

    found = keyed.groupBy(pattern).agg(F.sum(size).alias("words"), F.count(F.lit(1)).alias("rows")).limit(MOST_PATTERNS + 1).collect()
    if len(found) > MOST_PATTERNS:
        raise ValueError(f"over {MOST_PATTERNS} different sets of sources; merge small sources first")
    sizes = {frozenset(r[pattern]): r["words"] for r in sorted(found, key=lambda r: _order(frozenset(r[pattern])))}
    taken = route(sizes, targets, repeats)
    buckets = max(1, sum(r["rows"] for r in found) * len(found) // INSPECTED)
    shares = [(n, list(p), *divmod(taken[p], max(words, 1))) for n, (p, words) in enumerate(sizes.items())]
    shares = spark.createDataFrame(shares, "number int, names array<string>, whole int, rest long")
    shares = shares.withColumn("names", F.array_sort("names"))

    placed = keyed.select(F.col(pattern).alias("names"), F.col(key).alias("key"), size.alias("size")).join(F.broadcast(shares.where("rest > 0")), "names")
    placed = placed.withColumn("bucket", F.pmod("key", F.lit(buckets)))
    filled = placed.groupBy("number", "rest", "bucket").agg(F.sum("size").alias("words"))
    before = F.expr("sum(words) over (partition by number order by bucket) - words")
    ends = filled.withColumn("before", before).where("before <= rest and before + words > rest").select("number", F.col("bucket").alias("end"), "before")
    last = placed.join(F.broadcast(ends), "number").where("bucket = end")
    last = last.groupBy("number", (F.col("rest") - F.col("before")).alias("rest"), "key").agg(F.sum("size").alias("size"))
    picked = last.groupBy("number").applyInPandas(_fill, "number int, last long, single array<long>")
    plan = shares.join(ends, "number", "left").join(picked, "number", "left")  # a row for each pattern
    plan = plan.select(F.col("names").alias(pattern), F.struct("whole", "end", "last", "single").alias(plan_))

    p = F.col(plan_)
    inside = (F.col(bucket) == p["end"]) & (F.coalesce(F.col(key) <= p["last"], F.lit(False)) | F.array_contains(p["single"], F.col(key)))
    extra = F.coalesce((F.col(bucket) < p["end"]) | inside, F.lit(False)).cast("int")
    mixed = keyed.withColumn(bucket, F.pmod(key, F.lit(buckets))).join(F.broadcast(plan), pattern, "left")
    return mixed.withColumn("copies", p["whole"] + extra).drop(pattern, key, bucket, plan_)


def repeated(mixed: DataFrame) -> DataFrame:
    """The mixture itself: every document as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).drop("copies")
