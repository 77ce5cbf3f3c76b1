"""Forecasts of donations by state and blood group that add up to the national figures."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import trimmed
from donorlens.operators.trends import TOTAL_LABEL

GROUPS = ("a", "b", "o", "ab")
DAYS = 28
#: A forecast is the mean of two weekday means: one over the last weeks, one over the last year.
RECENT_DAYS, YEAR_DAYS = 56, 365


def group_counts(state_counts: DataFrame) -> DataFrame:
    """Counts by place, blood group and date; the group ``all`` is the sum of the four where all are known.

    A count is the one number that a place's rows give for a day; where they
    differ there is none.
    """
    agreed = [F.when(F.min(f"blood_{g}") == F.max(f"blood_{g}"), F.min(f"blood_{g}")).alias(g) for g in GROUPS]
    days = state_counts.groupBy(trimmed(F.col("state")).alias("place"), "date").agg(*agreed)
    total = sum((F.col(g) for g in GROUPS[1:]), F.col(GROUPS[0]))
    each = [F.struct(F.lit(g).alias("blood_group"), F.col(g).alias("count")) for g in GROUPS]
    listed = F.array(*each, F.struct(F.lit("all").alias("blood_group"), total.alias("count")))
    return days.select("place", "date", F.inline(listed)).where("count is not null and place is not null")


def reconciled(base: np.ndarray, noise: np.ndarray, parts: np.ndarray) -> np.ndarray:
    """Forecasts that add up and differ least from the ``base`` forecasts, in squares weighted by 1 / ``noise``.

    ``base`` has a row for each series and a column for each day, ``parts`` a row
    for each series that marks the smallest series it is the sum of.  Series
    without a base forecast (NaN) follow from the others.  Nothing gets below 0.
    """
    known = ~np.isnan(base[:, 0])
    weight = 1 / np.sqrt(noise[known])
    smallest = np.linalg.lstsq(parts[known] * weight[:, None], base[known] * weight[:, None], rcond=None)[0]
    return parts @ np.maximum(smallest, 0)


def _expected(as_of: datetime.date, past: pd.DataFrame, national: str) -> pd.DataFrame:
    """The forecasts of all places and groups made on one day."""
    age = (pd.Timestamp(as_of) - pd.to_datetime(past["date"])).dt.days
    states = sorted(set(past.loc[(age < DAYS) & (past["place"] != national), "place"]))
    series = [(place, group) for place in [national, *states] for group in ("all", *GROUPS)]
    cells = [(place, group) for place in states or [national] for group in GROUPS]
    parts = np.array([[p in (place, national) and g in (group, "all") for place, group in cells] for p, g in series], float)
    ahead = pd.date_range(pd.Timestamp(as_of) + pd.Timedelta(days=1), periods=DAYS)
    weekday = pd.to_datetime(past["date"]).dt.weekday
    keys = ["place", "blood_group"]
    means = []
    for days in (RECENT_DAYS, YEAR_DAYS):
        rows = past[age < days]
        by_weekday = rows.groupby([*keys, weekday[age < days]])["count"].mean().unstack().reindex(columns=range(7))
        overall = rows.groupby(keys)["count"].mean()
        means.append(by_weekday.apply(lambda column: column.fillna(overall)).reindex(pd.MultiIndex.from_tuples(series)).to_numpy(float))
    weekly = np.where(np.isnan(means[0]), means[1], (means[0] + means[1]) / 2)
    spread = past[age < YEAR_DAYS].groupby(keys)["count"].var().reindex(pd.MultiIndex.from_tuples(series)).fillna(0).to_numpy(float)
    expected = reconciled(weekly[:, ahead.weekday], spread + 1, parts)
    place, group = zip(*series)
    return pd.DataFrame(
        {
            "as_of": as_of,
            "place": np.repeat(place, DAYS),
            "blood_group": np.repeat(group, DAYS),
            "date": np.tile(ahead.date, len(series)),
            "expected": expected.reshape(-1),
        }
    )


def reconciled_forecast(state_counts: DataFrame, national: str = TOTAL_LABEL) -> DataFrame:
    """Expected donations by place and blood group for 28 days, from the latest date and from 28 days before it.

    Each series is first forecast alone.  Least squares then moves the forecasts as
    little as possible, noisy ones more than steady ones, until blood groups add
    up to ``all`` and states to the nation.  States without a count in the last 28
    days are left out.  ``actual`` is the published count, if any.  The series of a
    country fit one task; the table of counts is read and reduced by all.
    """
    latest = state_counts.agg(F.max("date").alias("latest")).where("latest is not null")
    starts = latest.select(F.explode(F.array(F.date_sub("latest", DAYS), "latest")).alias("as_of"))
    counts = group_counts(state_counts)
    past = counts.join(F.broadcast(starts), (F.col("date") <= F.col("as_of")) & (F.col("date") > F.date_sub("as_of", YEAR_DAYS)))  # two rows

    def forecast(key, rows, start):
        return _expected(start["made_on"].iloc[0], rows, national)

    schema = "as_of date, place string, blood_group string, date date, expected double"
    expected = past.groupBy("as_of").cogroup(starts.select(F.col("as_of").alias("made_on")).groupBy("made_on")).applyInPandas(forecast, schema)
    return expected.join(counts, ["place", "blood_group", "date"], "left").select(
        "as_of", "place", "blood_group", "date", "expected", F.col("count").alias("actual")
    )
