"""How soon donors come back, and how certain retention rates are."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.operators.curation import PLACEHOLDER_DONOR

#: Random samples of all donors behind each range; more make its limits steadier.
DRAWS = 10_000
LIMITS = (0.025, 0.975)
ANSWERS = ("was", "was_back", "is_in", "is_back")


def donor_return_curve(visits: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """The chance that a donor has come back by each day after a visit, for first and for later visits.

    Every visit day starts a wait for the donor's next one.  Waits that are
    unfinished when the log ends count as long as they last: they belong to
    ``at_risk`` up to that day and then drop out, which keeps recent donors from
    looking like lost ones.  ``chance`` is the Kaplan-Meier estimate.  There is a
    row for each day up to the longest wait.

    A donor's rows are reduced to different days before they are shuffled, and
    the waits to a histogram whose size is bounded by the calendar.
    """
    latest = visits.select(F.max("visit_date")).scalar()
    donors = visits.where(F.col("donor_id") != placeholder).groupBy("donor_id").agg(F.sort_array(F.collect_set("visit_date")).alias("days"))
    following = F.slice("days", F.lit(2), F.size("days"))
    waits = donors.select(F.posexplode(F.arrays_zip(F.col("days").alias("start"), following.alias("next"))).alias("place", "wait"))
    counts = (
        waits.groupBy((F.col("place") == 0).alias("after_first"), F.datediff(F.coalesce("wait.next", latest), "wait.start").alias("days"))
        .agg(F.count(F.lit(1)).alias("ended"), F.count("wait.next").alias("returned"))
        .where("days > 0")
    )
    cells = F.map_from_entries(F.collect_list(F.struct("days", F.struct("ended", "returned"))))
    filled = (
        counts.groupBy("after_first")
        .agg(cells.alias("cells"), F.max("days").alias("longest"))
        .select("after_first", "cells", F.explode(F.sequence(F.lit(1), "longest")).alias("days"))
        .withColumn("cell", F.try_element_at("cells", F.col("days")))
        .select("after_first", "days", *[F.coalesce(f"cell.{c}", F.lit(0).cast("long")).alias(c) for c in ("ended", "returned")])
    )
    kind = Window.partitionBy("after_first")  # two kinds, a row for each day
    at_risk = F.sum("ended").over(kind.orderBy(F.desc("days")))
    risks = filled.select("after_first", "days", at_risk.alias("at_risk"), "returned")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(kind.orderBy("days"))
    return risks.withColumn("chance", 1 - still_away)


def _limits(cells: pd.DataFrame, draws: int) -> pd.DataFrame:
    """Rate and change of one cohort and year with the limits that drawing the donors anew gives them.

    A row of ``cells`` counts the donors with the same four answers: in the cohort
    before (``was``) and back after as many years (``was_back``), in this one
    (``is_in``) and back (``is_back``).
    """
    n, donors = cells["n"].to_numpy(), int(cells["donors"].iloc[0])
    sums = [cells[list(c)].all(axis=1).to_numpy() for c in (["is_in"], ["is_in", "is_back"], ["was"], ["was", "was_back"])]
    first = cells.iloc[0]
    draw = np.random.default_rng([int(first["cohort_year"]), int(first["years_since"])])
    drawn = draw.multinomial(donors, [*(n / donors), max(0.0, 1 - n.sum() / donors)], size=draws)[:, :-1]

    def rates(counts):
        size, back, size_before, back_before = (counts @ s for s in sums)
        with np.errstate(invalid="ignore"):
            rate = 100 * back / size
            return rate, rate - 100 * back_before / size_before

    values = dict(zip(("rate", "change"), (float(v[0]) for v in rates(n[None]))))
    for name, sample in zip(("rate", "change"), rates(drawn)):
        sample = sample[~np.isnan(sample)]  # draws without a donor of the cohort have no rate
        known = len(sample) and not np.isnan(values[name])
        limits = np.quantile(sample, LIMITS, method="inverted_cdf") if known else (None, None)
        values |= {f"{name}_low": limits[0], f"{name}_high": limits[1]}
    row = {"cohort_year": first["cohort_year"], "years_since": first["years_since"]} | values
    return pd.DataFrame([row]).astype(dict.fromkeys(values, "float64"))


def retention_intervals(visits: DataFrame, placeholder: str = PLACEHOLDER_DONOR, draws: int = DRAWS) -> DataFrame:
    """Retention rates, their change from the cohort before, and the range in which 95% of both lie by chance alone.

    Cohort Y is every donor with a visit in Y; the rate is the percentage with a
    visit N years later.  The ranges are those of a bootstrap: as many donors as
    there are, drawn at random with replacement, each with all visits.  Donors
    who are equal for a rate needn't be drawn one by one.  They are counted in one
    pass over the log, and only those counts, at most 16 for a rate, are drawn.
    ``change`` is null where the cohort before is empty.
    """
    latest = visits.select(F.year(F.max("visit_date"))).scalar()
    donors = visits.where(F.col("donor_id") != placeholder).groupBy("donor_id").agg(F.sort_array(F.collect_set(F.year("visit_date"))).alias("years"))
    kinds = donors.groupBy("years").agg(F.count(F.lit(1)).alias("n"))
    total = kinds.select(F.sum("n")).scalar()
    year, later = F.col("cohort_year"), F.col("cohort_year") + F.col("years_since")
    cohorts = F.array_distinct(F.concat("years", F.transform("years", lambda y: y + 1)))
    cells = (
        kinds.select("years", "n", F.explode(cohorts).alias("cohort_year"))
        .where(year < latest)
        .withColumn("years_since", F.explode(F.sequence(F.lit(1), latest - year)))
        .select("cohort_year", "years_since", "n", *[F.array_contains("years", y).alias(c) for c, y in zip(ANSWERS, (year - 1, later - 1, year, later))])
        .groupBy("cohort_year", "years_since", *ANSWERS)
        .agg(F.sum("n").alias("n"))
        .withColumn("donors", total)
    )
    filled = Window.partitionBy("cohort_year", "years_since")
    cells = cells.withColumn("filled", F.max("is_in").over(filled)).where("filled").drop("filled")
    names = ["rate", "rate_low", "rate_high", "change", "change_low", "change_high"]
    schema = "cohort_year int, years_since int, " + ", ".join(f"{name} double" for name in names)
    columns = ["cohort_year", "years_since", *names]
    # Each cell takes long for its few rows; a fixed number of partitions keeps them from being merged into one task.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = cells.repartition(tasks, "cohort_year", "years_since").groupBy("cohort_year", "years_since")
    found = spread.applyInPandas(lambda rows: _limits(rows, draws)[columns], schema)
    return found.select("cohort_year", "years_since", *[F.nanvl(name, F.lit(None)).alias(name) for name in names])
