"""Trends over the published daily counts.

The state tables carry a published national row beside the states, labelled
with the country name.  National figures read only rows whose state equals
that label exactly; state figures leave it out.  The national row is never
recomputed from the states.  Null counts sum as 0 and repeated or re-sent
rows all count, as published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import in_years, month_start
from donorlens.functions.numbers import lenient_count, percent, share_label, zero_if_null

TOTAL_LABEL = "Veloria"


def national_rows(counts: DataFrame, total: str = TOTAL_LABEL) -> DataFrame:
    """Rows of the published national total."""
    return counts.where(F.col("state") == F.lit(total))


def state_rows(counts: DataFrame, total: str = TOTAL_LABEL) -> DataFrame:
    """Rows of individual states: the national row and rows with no state are left out."""
    return counts.where(F.col("state").isNotNull() & ~F.col("state").eqNullSafe(F.lit(total)))


def _sum0(c: str):
    return zero_if_null(F.sum(c)).cast("bigint")


def latest_summary(daily: DataFrame, year: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """One row: the latest national date, its count, and the national total of ``year``.

    ``year`` is a parameter, never the wall clock.  The last, partly
    published day has no national row and is therefore not the latest date.
    """
    per_day = national_rows(daily, total).groupBy("date").agg(F.sum("daily").alias("day_total"))
    return per_day.agg(
        F.lit(year).alias("year"),
        F.max("date").alias("as_of"),
        zero_if_null(F.max_by("day_total", "date")).cast("bigint").alias("latest_count"),
        zero_if_null(F.sum(F.when(F.year("date") == year, F.col("day_total")))).cast("bigint").alias("year_total"),
    )


def summary_message(summary: DataFrame) -> DataFrame:
    """The latest summary as one short text message."""
    text = F.format_string(
        "Donations on %s : +%d , total for %d so far : %d",
        F.date_format("as_of", "yyyy-MM-dd"),
        F.col("latest_count"),
        F.col("year"),
        F.col("year_total"),
    )
    none = F.lit("No national donation data is available")
    return summary.select(F.when(F.col("as_of").isNotNull(), text).otherwise(none).alias("message"))


def new_donors_by_year(newdonors: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Yearly sum of the published national new-donor counts, skipping unreadable counts.

    ``as_of`` is the latest national date over all years, taken before the
    year filter, and is the same on every row.
    """
    per_year = (
        national_rows(newdonors, total)
        .groupBy(F.year("date").alias("year"))
        .agg(
            zero_if_null(F.sum(lenient_count("total"))).cast("bigint").alias("new_donors"),
            F.max("date").alias("last_date"),
        )
    )
    # One row per year: the latest date over all years is a window over a
    # table bounded by the calendar.
    return (
        per_year.withColumn("as_of", F.max("last_date").over(Window.partitionBy()))
        .where(F.col("year").between(lo, hi))
        .select("year", "new_donors", "as_of")
    )


def monthly_trend(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Monthly national donations over years ``lo``..``hi``, with the latest month marked.

    Months without national rows are absent, not zero.
    """
    monthly = (
        national_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy(month_start("date").alias("month"))
        .agg(_sum0("daily").alias("total_donations"))
    )
    return monthly.select(
        "month",
        F.date_format("month", "MMM yyyy").alias("month_label"),
        "total_donations",
        (F.col("month") == F.max("month").over(Window.partitionBy())).alias("is_latest"),
    )


def monthly_by_year(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """National donations per month of the year, one series per year."""
    return (
        national_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(_sum0("daily").alias("total_donations"), F.min("date").alias("_any_day"))
        .select("year", "month", F.date_format("_any_day", "MMM").alias("month_label"), "total_donations")
    )


def state_year_totals(daily: DataFrame, lo: int, hi: int, total: str = TOTAL_LABEL) -> DataFrame:
    """Long form: one row per (state, year) with rows in ``lo``..``hi``, ``total_donations``."""
    return (
        state_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy("state", F.year("date").alias("year"))
        .agg(_sum0("daily").alias("total_donations"))
    )


def state_year_matrix(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """States by years: one row per state with rows in ``lo``..``hi``, one column per year.

    Every year from ``lo`` to ``hi`` is a column, named by its digits; cells
    without rows are 0.  State text is exact, so a trailing-space variant is
    its own row.
    """
    long = state_year_totals(daily, lo, hi, total)
    cells = [
        zero_if_null(F.sum(F.when(F.col("year") == y, F.col("total_donations")))).cast("bigint").alias(str(y))
        for y in range(lo, hi + 1)
    ]
    return long.groupBy("state").agg(*cells)


def state_share(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Each state's donations over ``lo``..``hi`` and its share of the sum over states.

    Ordered by total ascending, then state; ``label`` reads like ``1,234 (5.6%)``.
    """
    totals = (
        state_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy("state")
        .agg(_sum0("daily").alias("total_donations"))
    )
    share = percent(F.col("total_donations"), F.sum("total_donations").over(Window.partitionBy()))
    return (
        totals.withColumn("share_pct", share)
        .withColumn("label", share_label(F.col("total_donations"), F.col("share_pct")))
        .orderBy("total_donations", "state")
    )


def new_donors_state_year(newdonors: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Published first-time donors per state and year, every year ``lo``..``hi`` for every state seen.

    Unreadable counts are skipped; a state-year without readable counts is 0.
    """
    parsed = state_rows(newdonors, total).where(in_years("date", lo, hi)).withColumn("_n", lenient_count("total"))
    year = F.year("date")
    per_state = parsed.groupBy("state").agg(
        *[zero_if_null(F.sum(F.when(year == y, F.col("_n")))).cast("bigint").alias(str(y)) for y in range(lo, hi + 1)]
    )
    cells = F.array(*[F.struct(F.lit(y).alias("year"), F.col(f"`{y}`").alias("new_donors")) for y in range(lo, hi + 1)])
    return per_state.select("state", F.explode(cells).alias("c")).select("state", "c.year", "c.new_donors")


def monthly_trend_by_state(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Monthly donations per state, national row excluded; months without rows are absent."""
    return (
        state_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy("state", month_start("date").alias("month"))
        .agg(_sum0("daily").alias("total_donations"))
    )


def facility_year_totals(donations: DataFrame, newdonors: DataFrame) -> DataFrame:
    """Donations and new donors per facility and year, with the new-donor share.

    A (facility, year) appears when either table has a row for it; sums
    over no rows are 0.  Facility text is exact.
    """
    given = donations.groupBy("hospital", F.year("date").alias("year")).agg(F.sum("daily").alias("donations"))
    new = newdonors.groupBy("hospital", F.year("date").alias("year")).agg(F.sum("total").alias("new_donors"))
    both = given.join(new, ["hospital", "year"], "full_outer")
    return both.select(
        "hospital",
        "year",
        zero_if_null(F.col("donations")).cast("bigint").alias("donations"),
        zero_if_null(F.col("new_donors")).cast("bigint").alias("new_donors"),
    ).withColumn("new_share_pct", percent(F.col("new_donors"), F.col("donations")))


# Blood-group columns of the state table and the group each one counts.
BLOOD_GROUPS = (("blood_a", "A"), ("blood_b", "B"), ("blood_o", "O"), ("blood_ab", "AB"))


def blood_group_mix(daily_groups: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """National donations per year and blood group over ``lo``..``hi``, with each group's share of the year.

    Reads the national rows' blood-group columns; null counts sum as 0.
    The share is of the sum over the four groups, null when that is 0.
    """
    per_year = (
        national_rows(daily_groups, total)
        .where(in_years("date", lo, hi))
        .groupBy(F.year("date").alias("year"))
        .agg(*[_sum0(c).alias(c) for c, _ in BLOOD_GROUPS])
    )
    long = per_year.select(
        "year",
        F.explode(F.array(*[F.struct(F.lit(g).alias("blood_group"), F.col(c).alias("donations")) for c, g in BLOOD_GROUPS])).alias("g"),
    ).select("year", "g.blood_group", "g.donations")
    year_total = F.sum("donations").over(Window.partitionBy("year"))
    return long.withColumn("share_pct", percent(F.col("donations"), year_total))


def facility_activity(donations: DataFrame) -> DataFrame:
    """Per facility: first and last reporting day, days reported, total and mean daily donations.

    Facility text is exact.  Repeated and re-sent rows all count towards the
    total; a day counts once towards ``report_days``.
    """
    return (
        donations.groupBy("hospital")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count_distinct("date").alias("report_days"),
            _sum0("daily").alias("total_donations"),
        )
        .withColumn("mean_daily", F.try_divide(F.col("total_donations").cast("double"), F.col("report_days")))
    )


def seasonal_profile(daily: DataFrame, lo: int = 2019, hi: int = 2024, total: str = TOTAL_LABEL) -> DataFrame:
    """Mean national donations per day, by weekday and by month of the year, over ``lo``..``hi``.

    Each published national day (its rows summed, nulls as 0) counts once in
    its weekday (``bucket`` 1 = Monday .. 7 = Sunday) and once in its month
    (1 .. 12).  ``days`` is the number of such days, ``mean_daily`` their
    mean.  One pass: every day is tagged with both buckets by one explode.
    """
    per_day = (
        national_rows(daily, total)
        .where(in_years("date", lo, hi))
        .groupBy("date")
        .agg(_sum0("daily").alias("day_total"))
    )
    tags = F.array(
        F.struct(
            F.lit("weekday").alias("dimension"),
            (F.weekday("date") + 1).alias("bucket"),
            F.date_format("date", "EEE").alias("label"),
        ),
        F.struct(F.lit("month").alias("dimension"), F.month("date").alias("bucket"), F.date_format("date", "MMM").alias("label")),
    )
    return (
        per_day.select(F.explode(tags).alias("t"), "day_total")
        .groupBy("t.dimension", "t.bucket", "t.label")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("day_total").alias("mean_daily"))
    )
