"""Cohort retention.

Cohort Y at threshold k is every donor with at least k visit rows in year Y;
a donor can belong to many cohorts.  A member is retained at offset N when
it has any visit in year Y + N, whatever k, and skipped years are allowed.

Plan: reduce the log to donor-years (map-side partial aggregation), attach
each donor's set of active years with a window over its donor-years (the
set is bounded by the number of years in the log, so a hot donor id costs
nothing extra), explode the active years not earlier than the cohort year
and count.  The counts are aggregated map-side right after the explode, so
the shuffle carries at most one row per (cohort, offset) per task.  The
result is left-joined onto the triangular grid of (Y, N) with
Ymin <= Y, Y + N <= Ymax.  The counts, at most one row per grid cell, are
broadcast to it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.bands import age_group, band_labels
from donorlens.functions.numbers import rounded_percent
from donorlens.operators.lifecycle import by_donor, donor_year_counts, donor_years_with_first

RETENTION_COLUMNS = ["cohort_year", "years_since", "cohort_size", "retained", "pct"]


def year_bounds(visits: DataFrame) -> DataFrame:
    """One row with ``ymin`` and ``ymax``, the least and greatest visit years over all rows."""
    return visits.agg(F.year(F.min("visit_date")).alias("ymin"), F.year(F.max("visit_date")).alias("ymax"))


def retention_grid(visits: DataFrame) -> DataFrame:
    """Every (cohort_year, years_since) with Ymin <= cohort_year and cohort_year + years_since <= Ymax.

    Gap years are included.  An empty log gives no rows.
    """
    years = year_bounds(visits).where(F.col("ymin").isNotNull())
    return years.select(F.explode(F.sequence("ymin", "ymax")).alias("cohort_year"), "ymax").select(
        "cohort_year", F.explode(F.sequence(F.lit(0), F.col("ymax") - F.col("cohort_year"))).alias("years_since")
    )


def _later_years(active: Column, year: Column) -> Column:
    return F.filter(active, lambda y: y >= year)


def _finish(counts: DataFrame, grid: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join retained counts onto the grid, spread cohort sizes and round."""
    cohort = Window.partitionBy(*keys, "cohort_year")
    return (
        grid.join(F.broadcast(counts), [*keys, "cohort_year", "years_since"], "left")
        .withColumn("retained", F.coalesce("retained", F.lit(0)).cast("bigint"))
        .withColumn(
            "cohort_size",
            F.coalesce(F.max(F.when(F.col("years_since") == 0, F.col("retained"))).over(cohort), F.lit(0)).cast("bigint"),
        )
        .withColumn("pct", rounded_percent(F.col("retained"), F.col("cohort_size")))
        .select(*keys, *RETENTION_COLUMNS)
    )


def cohort_retention_sweep(visits: DataFrame, thresholds: Sequence[int] = (1, 3, 6)) -> DataFrame:
    """The retention triangle for several visit thresholds at once, with ``min_visits``.

    One pass: every donor-year is tested against every threshold.
    """
    active = donor_year_counts(visits).withColumn("active_years", F.collect_set("year").over(by_donor()))
    members = active.withColumn("min_visits", F.explode(F.array(*[F.lit(int(k)) for k in thresholds]))).where(
        F.col("donation_count") >= F.col("min_visits")
    )
    counts = (
        members.select(
            "min_visits",
            F.col("year").alias("cohort_year"),
            F.explode(_later_years(F.col("active_years"), F.col("year"))).alias("visit_year"),
        )
        .groupBy("min_visits", "cohort_year", (F.col("visit_year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = retention_grid(visits).withColumn(
        "min_visits", F.explode(F.array(*[F.lit(int(k)) for k in thresholds]))
    )
    return _finish(counts, grid, ["min_visits"])


def cohort_retention(visits: DataFrame, min_visits: int = 1) -> DataFrame:
    """Of donors with at least ``min_visits`` visits in year Y, the percentage who visit in Y + N.

    One row per (cohort_year, years_since) of the triangle, zeros included.
    ``pct`` is retained / cohort_size * 100 rounded half to even, 0 for an
    empty cohort.
    """
    return cohort_retention_sweep(visits, [min_visits]).drop("min_visits")


def first_year_cohort_retention(visits: DataFrame) -> DataFrame:
    """Intake retention: of donors whose first visit was in year Y, the percentage who visit in Y + N.

    Each donor is in exactly one cohort, its first year over the whole log.
    """
    donor_years = donor_years_with_first(visits)
    counts = donor_years.groupBy(
        F.col("first_year").alias("cohort_year"), (F.col("year") - F.col("first_year")).alias("years_since")
    ).agg(F.count(F.lit(1)).alias("retained"))
    return _finish(counts, retention_grid(visits), [])


def cohort_retention_by_age(visits: DataFrame, min_visits: int = 1) -> DataFrame:
    """The retention triangle split by the donor's seven-band age group in the cohort year.

    The donor's age in year Y is Y minus its smallest recorded birth year
    among that year's visits.  Donors without a band that year are left out
    of that cohort.  Every band has its full triangle, zeros included.
    """
    donor_years = (
        visits.where(F.col("donor_id").isNotNull())
        .groupBy("donor_id", F.year("visit_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("donation_count"), F.min("birth_date").alias("birth_year"))
        .withColumn("active_years", F.collect_set("year").over(by_donor()))
        .withColumn("age_group", age_group((F.col("year") - F.col("birth_year")).cast("int"), "seven"))
    )
    counts = (
        donor_years.where((F.col("donation_count") >= min_visits) & F.col("age_group").isNotNull())
        .select(
            "age_group",
            F.col("year").alias("cohort_year"),
            F.explode(_later_years(F.col("active_years"), F.col("year"))).alias("visit_year"),
        )
        .groupBy("age_group", "cohort_year", (F.col("visit_year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    grid = retention_grid(visits).withColumn("age_group", F.explode(F.array(*[F.lit(b) for b in band_labels("seven")])))
    return _finish(counts, grid, ["age_group"])


def retention_by_frequency(visits: DataFrame) -> DataFrame:
    """The retention triangle split by the number of visits in the cohort year.

    ``visits_band`` is 1, 2-3, 4-5 or 6+ visit rows.  Every band has its full
    triangle, zeros included.  Over the bands, sizes and retained donors add up
    to those of ``cohort_retention``.
    """
    count = F.col("donation_count")
    band = F.when(count >= 6, "6+").when(count >= 4, "4-5").when(count >= 2, "2-3").otherwise("1")
    active = donor_year_counts(visits).withColumn("active_years", F.collect_set("year").over(by_donor()))
    counts = (
        active.select(
            band.alias("visits_band"),
            F.col("year").alias("cohort_year"),
            F.explode(_later_years(F.col("active_years"), F.col("year"))).alias("visit_year"),
        )
        .groupBy("visits_band", "cohort_year", (F.col("visit_year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("retained"))
    )
    bands = F.array(*[F.lit(b) for b in ("1", "2-3", "4-5", "6+")])
    triangles = _finish(counts, retention_grid(visits).withColumn("visits_band", F.explode(bands)), ["visits_band"])
    return triangles.select("cohort_year", "visits_band", *RETENTION_COLUMNS[1:])


def retention_by_state(visit_sites: DataFrame, sites: DataFrame) -> DataFrame:
    """Retention of the donors who gave blood in a state: anywhere, and in that state.

    Cohort (state, year) is every donor with a visit there in that year.  Visits
    without a known state form no cohort, but count as later visits.  Each
    non-empty cohort has a row for every year up to the log's last, zeros
    included.  A donor's rows are first reduced to years and states, so a hot
    donor id costs nothing extra.
    """
    latest = visit_sites.select(F.year(F.max("visit_date"))).scalar()
    years = (
        visit_sites.where(F.col("donor_id").isNotNull())
        .select("donor_id", F.year("visit_date").alias("year"), "site_id")
        .distinct()
        .join(sites.where(F.col("state").isNotNull()).select("site_id", "state"), "site_id", "left")
        .select("donor_id", "year", "state")
        .distinct()
        .withColumn("active_years", F.collect_set("year").over(by_donor()))
        .withColumn("state_years", F.collect_set("year").over(Window.partitionBy("donor_id", "state")))
    )
    later = F.explode(_later_years(F.col("active_years"), F.col("year"))).alias("visit_year")
    counts = (
        years.where(F.col("state").isNotNull())
        .select("state", F.col("year").alias("cohort_year"), "state_years", later)
        .groupBy("state", "cohort_year", (F.col("visit_year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count(F.lit(1)).alias("retained"), F.count_if(F.array_contains("state_years", F.col("visit_year"))).alias("retained_in_state"))
    )
    cells = F.map_from_entries(F.collect_list(F.struct("years_since", F.struct("retained", "retained_in_state"))))
    triangle = (
        counts.groupBy("state", "cohort_year")
        .agg(F.max(F.when(F.col("years_since") == 0, F.col("retained"))).alias("cohort_size"), cells.alias("cells"))
        .withColumn("years_since", F.explode(F.sequence(F.lit(0), latest - F.col("cohort_year"))))
        .withColumn("cell", F.try_element_at("cells", F.col("years_since")))
    )
    retained = F.coalesce("cell.retained", F.lit(0).cast("bigint"))
    return triangle.select(
        "state",
        "cohort_year",
        "years_since",
        "cohort_size",
        retained.alias("retained"),
        F.coalesce("cell.retained_in_state", F.lit(0).cast("bigint")).alias("retained_in_state"),
        rounded_percent(retained, F.col("cohort_size")).alias("pct"),
    )


def cohort_matrix(retention: DataFrame, span: int, blank_zero: bool = False) -> DataFrame:
    """The triangle as a square table: one row per cohort year, columns ``n0`` .. ``n<span>``.

    ``span`` is Ymax - Ymin.  Cells beyond the last year are 0; with
    ``blank_zero`` every 0 cell is null instead.
    """
    cells = []
    for n in range(span + 1):
        value = F.coalesce(F.max(F.when(F.col("years_since") == n, F.col("pct"))), F.lit(0))
        if blank_zero:
            value = F.nullif(value, F.lit(0))
        cells.append(value.cast("int").alias(f"n{n}"))
    return retention.groupBy("cohort_year").agg(*cells)


def retention_span(visits: DataFrame) -> int:
    """Ymax - Ymin of the log (0 for an empty log); a one-row action, used to size the matrix."""
    row = year_bounds(visits).first()
    if row is None or row["ymin"] is None:
        return 0
    return int(row["ymax"]) - int(row["ymin"])


def cohort_interpretation(
    retention: DataFrame, year: int = 2023, n: int = 1, min_visits: int = 1
) -> DataFrame:
    """One retention cell as a sentence, or a not-available text outside the triangle."""
    ask = _asked_cells(retention.sparkSession, year, n, [min_visits])
    cell = retention.select("cohort_year", "years_since", "pct")
    return _sentences(ask.join(cell, ["cohort_year", "years_since"], "left"))


def sweep_interpretations(sweep: DataFrame, year: int, n: int, thresholds: Sequence[int]) -> DataFrame:
    """The cell (year, n) of every threshold of a retention sweep as a sentence, one row per threshold."""
    ask = _asked_cells(sweep.sparkSession, year, n, thresholds)
    cells = sweep.select("min_visits", "cohort_year", "years_since", "pct")
    return _sentences(ask.join(cells, ["min_visits", "cohort_year", "years_since"], "left"))


def _asked_cells(spark, year: int, n: int, thresholds: Sequence[int]) -> DataFrame:
    """One row per threshold asking for the cell (year, n)."""
    return spark.range(1).select(
        F.lit(year).cast("int").alias("cohort_year"),
        F.lit(n).cast("int").alias("years_since"),
        F.explode(F.array(*[F.lit(int(k)) for k in thresholds])).alias("min_visits"),
    )


def _sentences(joined: DataFrame) -> DataFrame:
    sentence = F.format_string(
        "%d%% of donors who gave at least %d times in %d came back in %d",
        F.col("pct"),
        F.col("min_visits"),
        F.col("cohort_year"),
        F.col("cohort_year") + F.col("years_since"),
    )
    missing = F.format_string(
        "Interpretation not available for cohort %d after %d years", F.col("cohort_year"), F.col("years_since")
    )
    return joined.select(
        "cohort_year",
        "years_since",
        "min_visits",
        F.col("pct").cast("int").alias("pct"),
        F.when(F.col("pct").isNotNull(), sentence).otherwise(missing).alias("message"),
    )
