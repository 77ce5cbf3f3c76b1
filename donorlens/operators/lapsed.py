"""Lapsed donors: donors whose last visit lies at least ``days`` before the log's latest date.

The latest date L is the greatest visit date over all rows, rows without a
donor id included.  It is a one-row scalar subquery, evaluated once and
inlined into the filter.  A donor is lapsed when its last visit is on or
before L minus ``days`` days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import percent
from donorlens.operators.lifecycle import known_donors
from donorlens.session import stored


#: Above any birth year.
BIRTH_YEARS = 1 << 32


def latest_visit_date(visits: DataFrame) -> Column:
    """The log's latest visit date as a scalar column."""
    return visits.select(F.max("visit_date")).scalar()


def lapse_cutoff(visits: DataFrame, days: int) -> Column:
    """Latest visit date minus ``days`` days: last visits on or before it are lapsed."""
    return F.date_sub(latest_visit_date(visits), days)


def lapsed_donors(visits: DataFrame, days: int = 365) -> DataFrame:
    """One row per lapsed donor with ``last_donation``, its last visit date."""
    last = known_donors(visits).groupBy("donor_id").agg(F.max("visit_date").alias("last_donation"))
    return last.where(F.col("last_donation") <= lapse_cutoff(visits, days))


def lapsed_history(visits: DataFrame, days: int = 365) -> DataFrame:
    """Every visit row of the lapsed donors, repeats kept, columns unchanged.

    A semi-join of the visit rows with the lapsed donors, who are first
    stored below the checkpoint folder.  Adaptive
    execution broadcasts the lapsed set when its measured size allows;
    otherwise it sort-merge joins and splits the partition of a hot donor id
    over several tasks (skew join).
    """
    keys = stored(lapsed_donors(visits, days).select("donor_id"), "lapsed-donors")
    return known_donors(visits).join(keys, "donor_id", "left_semi").select("donor_id", "visit_date", "birth_date")


def lapsed_last_visit(visits: DataFrame, days: int = 365) -> DataFrame:
    """The most recent visit row of each lapsed donor.

    Among rows on the same last day, the one with the greatest birth year is
    returned.  Day and birth year are ordered as one number, which keeps the
    aggregation hash-based.
    """
    day = F.unix_date("visit_date").cast("bigint") * BIRTH_YEARS
    order = day + F.coalesce(F.col("birth_date"), F.lit(-1))
    latest = known_donors(visits).groupBy("donor_id").agg(
        F.max("visit_date").alias("visit_date"), F.max_by("birth_date", order).alias("birth_date")
    )
    return latest.where(F.col("visit_date") <= lapse_cutoff(visits, days))


def lapsed_share_by_first_year(visits: DataFrame, days: int = 365) -> DataFrame:
    """Per starting year: donors starting then, how many have lapsed, and the share."""
    spans = known_donors(visits).groupBy("donor_id").agg(
        F.min("visit_date").alias("first_date"), F.max("visit_date").alias("last_date")
    )
    cutoff = lapse_cutoff(visits, days)
    return (
        spans.groupBy(F.year("first_date").alias("first_year"))
        .agg(F.count(F.lit(1)).alias("donors"), F.count_if(F.col("last_date") <= cutoff).alias("lapsed"))
        .withColumn("pct", percent(F.col("lapsed"), F.col("donors")))
    )
