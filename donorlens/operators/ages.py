"""Age analyses: age at each visit, bands, and band-level donor measures.

Bands come from ``donorlens.functions.bands``.  The list of bands of a
preset is a small dimension table (at most 15 rows) that is broadcast to
fill bands without data; the per-band aggregates are computed over the whole
log with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from donorlens.functions.bands import age_at_visit, age_group, band_labels
from donorlens.functions.dates import in_year, in_years
from donorlens.functions.numbers import percent
from donorlens.operators.lifecycle import known_donors, run_gap_weights, same_day_runs


def band_table(spark: SparkSession, preset: str) -> DataFrame:
    """The labels of a preset, one row each, in a column ``age_group`` (built JVM-side from literals)."""
    labels = F.array(*[F.lit(label) for label in band_labels(preset)])
    return spark.range(1).select(F.explode(labels).alias("age_group"))


def age_bands(visits: DataFrame, preset: str = "seven") -> DataFrame:
    """Every visit row with ``age_at_visit`` and its ``age_group`` under ``preset``.

    All rows are kept, repeats and rows without a donor id included; the band
    is null outside the preset's bands or when the birth year is missing.
    """
    age = age_at_visit()
    return visits.select(
        "donor_id", "visit_date", "birth_date", age.alias("age_at_visit"), age_group(age, preset).alias("age_group")
    )


def donors_by_age_year(visits: DataFrame, lo: int = 2019, hi: int = 2024, dense: bool = False) -> DataFrame:
    """Distinct donors per seven-band age group and year, over years ``lo``..``hi``.

    Sparse by default: one row per observed (band, year); a pair whose rows
    all lack a donor id shows 0.  With ``dense`` every band appears for every
    year, 0 where empty.  A donor whose birth year differs between visits can
    count in two bands.
    """
    banded = visits.where(in_years("visit_date", lo, hi)).select(
        "donor_id", F.year("visit_date").alias("year"), age_group(age_at_visit(), "seven").alias("age_group")
    )
    counts = (
        banded.where(F.col("age_group").isNotNull())
        .groupBy("age_group", "year")
        .agg(F.count_distinct("donor_id").alias("donors"))
    )
    if not dense:
        return counts
    grid = band_table(visits.sparkSession, "seven").withColumn(
        "year", F.explode(F.sequence(F.lit(lo), F.lit(hi)))
    )
    return (
        F.broadcast(grid)
        .join(counts, ["age_group", "year"], "left")
        .select("age_group", "year", F.coalesce("donors", F.lit(0)).cast("bigint").alias("donors"))
    )


def retention_span_by_age(visits: DataFrame) -> DataFrame:
    """Mean days between a donor's first and last visit within each fifteen-band age group.

    A donor is measured separately in every band it has visits in; one
    visit gives a span of 0.  Every band is listed, null where no donor.
    """
    banded = known_donors(visits).select("donor_id", "visit_date", age_group(age_at_visit(), "fifteen").alias("age_group"))
    spans = (
        banded.where(F.col("age_group").isNotNull())
        .groupBy("age_group", "donor_id")
        .agg(F.datediff(F.max("visit_date"), F.min("visit_date")).alias("span"))
        .groupBy("age_group")
        .agg(F.avg("span").alias("avg_retention_days"))
    )
    return band_table(visits.sparkSession, "fifteen").join(F.broadcast(spans), "age_group", "left")


def age_distribution(visits: DataFrame, year: int = 2023) -> DataFrame:
    """Visit rows dated in ``year`` per fifteen-band age group, largest first.

    Counts rows, not people: repeats and rows without a donor id count.
    Every band appears, 0 when it has no visits.
    """
    counts = (
        visits.where(in_year("visit_date", year))
        .select(age_group(age_at_visit(), "fifteen").alias("age_group"))
        .where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(F.count(F.lit(1)).alias("visits"))
    )
    return (
        band_table(visits.sparkSession, "fifteen")
        .join(F.broadcast(counts), "age_group", "left")
        .select("age_group", F.coalesce("visits", F.lit(0)).cast("bigint").alias("visits"))
        .orderBy(F.desc("visits"), "age_group")
    )


def mean_gap_by_age_band(visits: DataFrame) -> DataFrame:
    """Average days between consecutive visits, by fifteen-band age group at the later visit.

    Same-day repeats are gaps of 0.  Computed on same-day runs, so repeats
    are weighted without expanding them.  Every band appears; ``avg_days``
    is null where a band has no gaps.
    """
    runs = run_gap_weights(same_day_runs(visits)).withColumn("age_group", age_group(age_at_visit(), "fifteen"))
    lead_counts = F.col("lead_gap").isNotNull().cast("bigint")
    per_band = (
        runs.where(F.col("age_group").isNotNull())
        .groupBy("age_group")
        .agg(
            F.sum(lead_counts + F.col("zero_gaps")).alias("gaps"),
            F.sum(F.coalesce(F.col("lead_gap"), F.lit(0))).alias("days"),
        )
    )
    return (
        band_table(visits.sparkSession, "fifteen")
        .join(F.broadcast(per_band), "age_group", "left")
        .select(
            "age_group",
            F.coalesce("gaps", F.lit(0)).cast("bigint").alias("gaps"),
            F.try_divide(F.col("days").cast("double"), F.col("gaps")).alias("avg_days"),
        )
    )


def new_vs_returning_by_age(visits: DataFrame, lo: int = 2019, hi: int = 2024) -> DataFrame:
    """Distinct new and returning donors per year and seven-band age group, over ``lo``..``hi``.

    A visit is New in the donor's first year over the whole log, else
    Returning.  One row per observed (year, band).
    """
    by_donor = Window.partitionBy("donor_id")
    donor_year_births = (
        known_donors(visits)
        .select("donor_id", F.year("visit_date").alias("year"), "birth_date")
        .distinct()
        .withColumn("first_year", F.min("year").over(by_donor))
        .where(F.col("year").between(lo, hi))
        .withColumn("age_group", age_group((F.col("year") - F.col("birth_date")).cast("int"), "seven"))
        .where(F.col("age_group").isNotNull())
    )
    distinct = donor_year_births.select(
        "year", "age_group", "donor_id", (F.col("year") == F.col("first_year")).alias("is_new")
    ).distinct()
    return distinct.groupBy("year", "age_group").agg(
        F.count_if(F.col("is_new")).alias("new_donors"), F.count_if(~F.col("is_new")).alias("returning_donors")
    )


def reactivation_by_age(visits: DataFrame, lo: int = 2019, hi: int = 2024) -> DataFrame:
    """Per year ``lo``..``hi`` and seven-band age group: donors, and those back after a gap year.

    A donor is reactivated in year Y when its latest earlier visit year is
    Y - 2 or before.  The band is Y minus the birth year recorded on that
    year's visits; a donor with several recorded birth years counts in each
    of their bands.  Works on distinct (donor, year, birth year) rows, whose
    number per donor is bounded by the calendar; the previous year comes
    from a range window that looks only at strictly earlier years.
    """
    by_year = Window.partitionBy("donor_id").orderBy("year").rangeBetween(Window.unboundedPreceding, -1)
    rows = (
        known_donors(visits)
        .select("donor_id", F.year("visit_date").alias("year"), "birth_date")
        .distinct()
        .withColumn("previous_year", F.max("year").over(by_year))
        .where(F.col("year").between(lo, hi))
        .withColumn("age_group", age_group((F.col("year") - F.col("birth_date")).cast("int"), "seven"))
        .where(F.col("age_group").isNotNull())
    )
    back = F.col("year") - F.col("previous_year") >= 2
    return (
        rows.select("year", "age_group", "donor_id", back.alias("reactivated"))
        .distinct()
        .groupBy("year", "age_group")
        .agg(F.count_if(F.col("reactivated")).alias("reactivated"), F.count(F.lit(1)).alias("donors"))
        .withColumn("pct", percent(F.col("reactivated"), F.col("donors")))
    )
