"""Days on which the level of donations shifted."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import trimmed
from donorlens.operators.trends import TOTAL_LABEL

#: Counts of the shortest stretch that has a level of its own.
SHORTEST = 28
#: What each further stretch costs, in variances of the noise times the logarithm of the series' length.
PENALTY = 3.0


def level_starts(counts: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Where a series is best cut into stretches of constant level; 0 is the first start.

    The best cut has the least sum of squared differences from the stretches'
    means plus the price of each stretch after the first.  It is found exactly:
    the best cut of the first n counts extends the best cut of fewer counts.  At
    equal cost fewer stretches win.  The noise is measured between neighbouring
    counts, so shifts don't add to it.
    """
    n = len(counts)
    if n < 2 * shortest or (counts == counts[0]).all():
        return [0]
    price = penalty * (np.diff(counts) ** 2).mean() / 2 * np.log(n)
    centred = counts - counts.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(c))) for c in (centred, centred**2))
    equal = 1e-10 * squares[-1]
    cost, pieces, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    cost[0] = -price
    starts, until = np.empty(0, np.int64), np.empty(0, np.int64)  # possible starts, and up to which end
    for end in range(shortest, n + 1):
        useful = until >= end
        starts, until = np.append(starts[useful], end - shortest), np.append(until[useful], n)
        total = cost[starts] + squares[end] - squares[starts] - (sums[end] - sums[starts]) ** 2 / (end - starts)
        least = np.flatnonzero(total <= total.min() + equal)
        best = least[pieces[starts[least]].argmin()]
        cost[end], pieces[end], cut[end] = total[best] + price, pieces[starts[best]] + 1, starts[best]
        # Where a cut at ``end`` would have been cheaper, it stays so as soon as the rest is long enough.
        worse = total > cost[end] + equal
        until[worse] = np.minimum(until[worse], end + shortest - 1)
    found, at = [], n
    while at:
        at = int(cut[at])
        found.append(at)
    return found[::-1]


def _breaks(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("date", ignore_index=True)
    counts = days["count"].to_numpy(np.float64)
    starts = level_starts(counts)
    means = [counts[a:b].mean() for a, b in zip(starts, [*starts[1:], len(counts)])]
    found = days.loc[starts[1:], ["level", "place", "date"]]
    return found.assign(mean_before=means[:-1], mean_after=means[1:])


def count_breaks(state_counts: DataFrame, facility_counts: DataFrame, national: str = TOTAL_LABEL) -> DataFrame:
    """The days from which a state, a facility or the nation had another level of donations for at least 28 counts.

    A day counts if all rows for it that hold a number agree; other days are
    skipped.  Each series is searched on its own, and its length is bounded by the
    calendar, so the work spreads over all places.
    """
    place = trimmed(F.col("state"))
    states = state_counts.select(F.when(place == national, "national").otherwise("state").alias("level"), place.alias("place"), "date", "daily")
    facilities = facility_counts.select(F.lit("facility").alias("level"), trimmed(F.col("hospital")).alias("place"), "date", "daily")
    agreed = (
        states.union(facilities)
        .groupBy("level", "place", "date")
        .agg(F.min("daily").alias("count"), F.max("daily").alias("most"))
        .where(F.col("count") == F.col("most"))
    )
    # The rows are few but take long; a fixed number of partitions keeps them from being merged into one task.
    tasks = int(agreed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shifts = agreed.drop("most").repartition(tasks, "level", "place").groupBy("level", "place")
    return shifts.applyInPandas(_breaks, "level string, place string, date date, mean_before double, mean_after double")
