"""Estimates for logs too large for exact distinct counts or sorts.

* Distinct donors use HyperLogLog++ sketches (``approx_count_distinct``),
  merged map-side; relative standard deviation 1%.
* Quantiles of visits per donor use ``percentile_approx`` with a rank error
  of at most 1/``accuracy``.
* Quantiles of days between visits are exact: a gap is a number of days, so
  the values per year fit a histogram bounded by the calendar.  The
  histogram is built from same-day runs (repeats weighted, never expanded)
  and read by a running sum, which costs less than a sketch over every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import month_start
from donorlens.operators.lifecycle import known_donors, run_gap_weights, same_day_runs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def approx_donors_per_year(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct donors per year."""
    return (
        known_donors(visits)
        .groupBy(F.year("visit_date").alias("year"))
        .agg(F.approx_count_distinct("donor_id", rsd).cast("double").alias("donors_estimate"))
    )


def approx_donors_by_month(visits: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct donors per calendar month (first day of the month)."""
    return (
        known_donors(visits)
        .groupBy(month_start("visit_date").alias("month"))
        .agg(F.approx_count_distinct("donor_id", rsd).cast("double").alias("donors_estimate"))
    )


def gap_histogram(visits: DataFrame) -> DataFrame:
    """Per year of the later visit: how many returning visits have each gap in days.

    Returning visits are those after the donor's first year; a same-day
    repeat is a gap of 0.
    """
    runs = run_gap_weights(same_day_runs(visits)).where(F.year("visit_date") > F.year("first_date"))
    both = F.array(
        F.struct(F.col("lead_gap").alias("gap"), F.lit(1).cast("bigint").alias("weight")),
        F.struct(F.lit(0).alias("gap"), F.col("zero_gaps").alias("weight")),
    )
    return (
        runs.select(F.year("visit_date").alias("year"), F.explode(both).alias("g"))
        .where(F.col("g.weight") > 0)
        .groupBy("year", F.col("g.gap").alias("gap"))
        .agg(F.sum("g.weight").alias("weight"))
    )


def approx_gap_quantiles(visits: DataFrame, quantiles: Sequence[float] = (0.5, 0.9)) -> DataFrame:
    """Median and 90th percentile of days between visits per year, over returning visits.

    The value for q is the smallest gap v with at least q * n of the year's n
    gaps at or below v.
    """
    hist = gap_histogram(visits)
    by_year = Window.partitionBy("year")
    running = hist.withColumns(
        {
            "cum": F.sum("weight").over(by_year.orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)),
            "n": F.sum("weight").over(by_year),
        }
    )
    names = {0.5: "p50_days", 0.9: "p90_days"}
    picks = [
        F.min(F.when(F.col("cum") >= F.lit(q) * F.col("n"), F.col("gap"))).cast("int").alias(names.get(q, f"p{int(q * 100)}_days"))
        for q in quantiles
    ]
    return running.groupBy("year").agg(F.max("n").cast("bigint").alias("n"), *picks)


def approx_visit_quantiles(visits: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Donor count, p50/p90/p99 of visit rows per donor, and the exact maximum."""
    per_donor = known_donors(visits).groupBy("donor_id").agg(F.count(F.lit(1)).alias("visits"))
    q = F.percentile_approx("visits", [0.5, 0.9, 0.99], accuracy)
    return per_donor.agg(
        F.count(F.lit(1)).alias("donors"), q.alias("q"), F.max("visits").alias("max_visits")
    ).select(
        "donors",
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
        F.col("max_visits").cast("bigint").alias("max_visits"),
    )
