"""Estimates of what comes next: donors who will return, and donations per facility and day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import trimmed
from donorlens.operators.curation import PLACEHOLDER_DONOR

HORIZON = 365
# Donors that a cell of the rate table borrows from all donors, so that small cells stay moderate.
PRIOR_DONORS = 5

FORECAST_DAYS = 28
HISTORY_DAYS = 84


def _donor_cell() -> list[Column]:
    """What a donor's history says about coming back: time since the last visit, recent and earlier visits."""
    since = F.datediff("as_of", "last_visit")
    return [
        F.when(since < 56, F.floor(since / 14)).otherwise(F.least(F.lit(4) + F.floor((since - 56) / 60), F.lit(30))).alias("pause"),
        F.least(F.col("recent"), F.lit(8)).alias("recent_visits"),
        F.least(F.floor(F.log2(F.col("visits"))), F.lit(4)).alias("all_visits"),
    ]


def donor_return_score(visits: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """How likely each donor is to donate within 365 days, as of the log's latest date and 365 days before it.

    Donors are grouped by the time since their last visit and their recent and
    total number of visits.  A score is the share of such donors who came back in
    the year before ``as_of``, so it never uses later visits.  ``returned`` says
    whether the donor did come back; it is null where that year isn't over.
    """
    latest = visits.select(F.max("visit_date")).scalar()
    dates = F.array(*[F.date_sub(latest, HORIZON * back) for back in (2, 1, 0)])
    real = visits.where(F.col("donor_id") != placeholder).select("donor_id", "visit_date", F.explode(dates).alias("as_of"))
    day, as_of = F.col("visit_date"), F.col("as_of")
    donors = (
        real.where(day <= F.date_add(as_of, HORIZON))
        .groupBy("donor_id", "as_of")
        .agg(
            F.max(F.when(day <= as_of, day)).alias("last_visit"),
            F.count_if(day <= as_of).alias("visits"),
            F.count_if((day <= as_of) & (day > F.date_sub(as_of, HORIZON))).alias("recent"),
            F.max(day > as_of).alias("came_back"),
        )
        .where(F.col("last_visit").isNotNull())
        .select("donor_id", "as_of", "came_back", *_donor_cell())
    )
    cell = ["pause", "recent_visits", "all_visits"]
    known = donors.where(as_of < latest).withColumn("as_of", F.date_add("as_of", HORIZON))
    cells = known.groupBy("as_of", *cell).agg(F.count(F.lit(1)).alias("n"), F.count_if("came_back").alias("back"))
    overall = cells.groupBy("as_of").agg((F.sum("back") / F.sum("n")).alias("mean"))
    rates = cells.join(F.broadcast(overall), "as_of")  # two rows
    rates = rates.select("as_of", *cell, ((F.col("back") + PRIOR_DONORS * F.col("mean")) / (F.col("n") + PRIOR_DONORS)).alias("rate"))
    scored = (
        donors.where(as_of > F.date_sub(latest, 2 * HORIZON))
        .join(F.broadcast(rates), ["as_of", *cell], "left")  # at most 2 * 31 * 9 * 5 rows
        .join(F.broadcast(overall), "as_of", "left")
    )
    return scored.select(
        "donor_id",
        "as_of",
        F.coalesce("rate", "mean", F.lit(0.5)).alias("score"),
        F.when(as_of < latest, F.col("came_back")).alias("returned"),
    )


def facility_forecast(facility_counts: DataFrame) -> DataFrame:
    """Expected donations per facility for 28 days, from the latest date and from 28 days before it.

    The forecast of a day is the mean count of the same weekday over the last
    twelve weeks, or of all days where that weekday has none.  Facilities without
    a count in the last 28 days are left out.  ``actual`` is the count that was
    published for the day, if any.
    """
    latest = facility_counts.select(F.max("date")).scalar()
    counts = (
        facility_counts.groupBy(trimmed(F.col("hospital")).alias("facility"), "date")
        .agg(F.min("daily").alias("count"), F.max("daily").alias("most"))
        .where(F.col("count") == F.col("most"))
    )
    as_of, day = F.col("as_of"), F.col("date")
    starts = F.array(F.date_sub(latest, FORECAST_DAYS), latest)
    near = counts.select("facility", "date", "count", F.explode(starts).alias("as_of")).where(
        (day > F.date_sub(as_of, HISTORY_DAYS)) & (day <= F.date_add(as_of, FORECAST_DAYS))
    )
    facilities = near.groupBy("facility", "as_of").agg(F.collect_list(F.struct("date", "count")).alias("days"))
    past = facilities.withColumn("past", F.filter("days", lambda d: d["date"] <= as_of)).where(
        F.exists("past", lambda d: d["date"] > F.date_sub(as_of, FORECAST_DAYS))
    )
    ahead = past.withColumn("date", F.explode(F.sequence(F.date_add(as_of, 1), F.date_add(as_of, FORECAST_DAYS))))
    same = F.filter("past", lambda d: F.weekday(d["date"]) == F.weekday(day))
    actual = F.get(F.filter("days", lambda d: d["date"] == day), F.lit(0))["count"]
    expected = F.greatest(F.coalesce(_mean_count(same), _mean_count(F.col("past"))), F.lit(0.0))
    return ahead.select("as_of", "facility", "date", expected.alias("expected"), actual.alias("actual"))


def _mean_count(days: Column) -> Column:
    total = F.aggregate(days, F.lit(0.0), lambda sum_, d: sum_ + d["count"])
    return F.try_divide(total, F.size(days))
