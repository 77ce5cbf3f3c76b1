"""Approximate nearest neighbours by collision counting over sorted random projections.

Every block of vectors keeps one sorted array for each of many random
directions.  A search opens a window around the query in all arrays and widens
it step by step (virtual rehashing: no bucket is ever rebuilt).  A vector that
lies in the windows of enough directions is compared exactly.  The search ends
when a vector as near as the worst neighbour found so far would almost surely
have been met.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DIRECTIONS = 128
THRESHOLD = 0.6
SURE = 1.8
WIDTHS = 0.05 * 1.2 ** np.arange(24)
BLOCK, QUERIES = 20_000, 1_000
FOUND = "query_id long, vec_id long, score double"


def search(vectors: np.ndarray, queries: np.ndarray, wanted: int) -> list[np.ndarray]:
    """For each query the row numbers of candidates that hold its ``wanted`` nearest vectors by angle."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    asked = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    directions = np.random.default_rng(7).standard_normal((vectors.shape[1], DIRECTIONS))
    projected, centre = unit @ directions, asked @ directions
    order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32)
    edges = np.empty((2, len(queries), len(WIDTHS), DIRECTIONS), np.int32)
    for d in range(DIRECTIONS):
        line = projected[order[d], d]
        edges[0, :, :, d] = np.searchsorted(line, centre[:, d, None] - WIDTHS)
        edges[1, :, :, d] = np.searchsorted(line, centre[:, d, None] + WIDTHS, "right")
    result = []
    for q, query in enumerate(asked):
        hits, seen = np.zeros(len(unit), np.int64), np.zeros(len(unit), bool)
        rows, scores = np.zeros(0, np.int64), np.zeros(0)
        left = right = edges[0, q, 0]
        for k, width in enumerate(WIDTHS):
            low, high = edges[0, q, k], edges[1, q, k]
            added = [order[d, low[d] : left[d]] for d in range(DIRECTIONS)] + [order[d, right[d] : high[d]] for d in range(DIRECTIONS)]
            hits += np.bincount(np.concatenate(added), minlength=len(unit))
            left, right = low, high
            fresh = np.flatnonzero((hits >= THRESHOLD * DIRECTIONS) & ~seen)
            seen[fresh] = True
            rows, scores = np.concatenate([rows, fresh]), np.concatenate([scores, unit[fresh] @ query])
            if len(rows) >= min(wanted, len(unit)):
                worst = np.sort(scores)[-min(wanted, len(unit))]
                distance = math.sqrt(max(2 - 2 * worst, 1e-12))
                chance = math.erf(width / distance / math.sqrt(2))
                if chance - SURE * math.sqrt(chance * (1 - chance) / DIRECTIONS) >= THRESHOLD or len(rows) == len(unit):
                    break
        else:
            rows = np.arange(len(unit))  # too few lie near: compare with all of the block
            scores = unit @ query
        last = np.sort(scores)[-min(2 * wanted, len(scores))]
        result.append(rows[scores >= last - 1e-9])  # all that tie with the last, for ids to decide
    return result


def usable(embedding) -> F.Column:
    """Whether a vector has only finite components, and not only zeros."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embedding.isNotNull() & finite & F.exists(embedding, lambda x: x != 0)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, wanted: int = 5) -> DataFrame:
    """The ``wanted`` vectors of largest cosine for every query vector, itself left out.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score (the cosine in double precision); ties go to the smaller
    vec_id.  Null, zero and non-finite vectors take no part, and only vectors
    of the same length are compared.  Equal vectors are searched as one.
    """
    valid = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & usable(F.col("embedding"))
    )
    asked = queries.select(F.col("vec_id").cast("long").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("query_id").isNotNull() & usable(F.col("embedding"))
    )
    same = Window.partitionBy("embedding").orderBy("vec_id")
    few = valid.withColumn("place", F.row_number().over(same)).where(F.col("place") <= wanted + 1)  # more copies can't be among the nearest
    index = few.groupBy("embedding").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    blocks, parts = max(1, -(-valid.count() // BLOCK)), max(1, -(-asked.count() // QUERIES))
    size = F.size("embedding").alias("size")
    left = index.select(size, F.pmod(F.xxhash64("embedding"), F.lit(blocks)).alias("block"), F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"), "ids", "embedding")
    right = asked.select(size, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), F.pmod(F.xxhash64("query_id"), F.lit(parts)).cast("int").alias("part"), "query_id", "embedding")

    def compare(rows: pd.DataFrame, asked_rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(rows) and len(asked_rows):
            stored, wanted_vectors = np.stack(rows["embedding"]), np.stack(asked_rows["embedding"])
            for query_id, query, near in zip(asked_rows["query_id"], wanted_vectors, search(stored, wanted_vectors, wanted + 1)):
                near = near.astype(np.int64)
                dots = (stored[near] * query).sum(axis=1)
                scores = dots / (np.sqrt((stored[near] ** 2).sum(axis=1)) * math.sqrt((query**2).sum()))
                pairs = sorted((-s, i) for row, s in zip(near, scores) for i in rows["ids"].iloc[row] if i != query_id)
                found += [(query_id, i, -s) for s, i in pairs[:wanted]]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    keys = ["size", "block", "part"]
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, FOUND).distinct()
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= wanted)
    return ranked.select("query_id", "rank", "vec_id", "score")
