"""Donor lifecycle over the visit log.

Skew: one placeholder donor id, typed when the card is missing, may hold a
large share of all rows, and identical repeated rows may pile up on one day.
No window here runs over a donor's raw rows.  The log is first reduced, with
map-side partial aggregation, to

* ``donor_year_counts``: one row per (donor, year);
* ``donor_active_years``: one row per donor with its set of years, gathered
  map-side so the log is shuffled once, by donor;
* ``same_day_runs``: one row per (donor, date, birth year) with the number of
  identical copies,

whose size per donor is bounded by the calendar (days or years in the log),
not by how many rows a donor has.  Windows run on these reduced tables.
Row-level outputs are rebuilt from the runs by ``expand_runs``, which spreads
long runs over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorlens.session import stored
from donorlens.functions.dates import in_year
from donorlens.functions.numbers import percent


def by_donor() -> Window:
    """Window over one donor's rows of an already reduced table."""
    return Window.partitionBy("donor_id")


# Runs longer than this many identical rows are split into chunks of this
# size, and the chunks are hashed over all tasks before being expanded.
RUN_CHUNK = 4096


def known_donors(visits: DataFrame) -> DataFrame:
    """Visit rows that carry a donor id (the placeholder id is an ordinary donor)."""
    return visits.where(F.col("donor_id").isNotNull())


def donor_year_counts(visits: DataFrame) -> DataFrame:
    """One row per (donor_id, year) with ``donation_count``, the number of visit rows.

    Repeated same-day rows each count.  This is the shared base of the yearly
    analyses; it aggregates map-side before the shuffle, so a hot donor id
    costs one partial row per task and year.
    """
    return (
        known_donors(visits)
        .groupBy("donor_id", F.year("visit_date").alias("year"))
        .agg(F.count(F.lit(1)).alias("donation_count"))
    )


def with_first_year(donor_years: DataFrame) -> DataFrame:
    """Add ``first_year``, the donor's earliest year, to a donor-year table."""
    return donor_years.withColumn("first_year", F.min("year").over(by_donor()))


def same_day_runs(visits: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Reduce the log to runs of identical rows, with each donor's visit order.

    One row per (donor_id, visit_date, birth_date) with:

    * ``copies``: how many identical rows the log holds;
    * ``first_date`` and ``last_date``: the donor's earliest and latest visit;
    * ``lead_previous_date``: the visit date before the run's first copy, in
      the donor's visits ordered by date (ties on one day ordered by birth
      year, nulls first).  The run's other copies follow that first copy, so
      their previous visit is the same day.

    Rows without a donor id are left out unless ``keep_unknown``; kept, they
    form runs of their own whose visit-order columns are null.
    """
    ordered = by_donor().orderBy("visit_date", F.col("birth_date").asc_nulls_first())
    known = F.col("donor_id").isNotNull()
    source = visits if keep_unknown else known_donors(visits)
    return (
        source
        .groupBy("donor_id", "visit_date", "birth_date")
        .agg(F.count(F.lit(1)).alias("copies"))
        .withColumns(
            {
                "lead_previous_date": F.when(known, F.lag("visit_date").over(ordered)),
                "first_date": F.when(known, F.min("visit_date").over(by_donor())),
                "last_date": F.when(known, F.max("visit_date").over(by_donor())),
            }
        )
    )


def expand_runs(
    runs: DataFrame,
    copies: str = "copies",
    chunk: int = RUN_CHUNK,
    spread_by: Sequence[str] = ("donor_id", "visit_date", "birth_date"),
) -> DataFrame:
    """Turn each run back into ``copies`` rows, adding ``copy_index`` (1 for the run's first copy).

    A run is cut into chunks of at most ``chunk`` rows and the chunks are
    hash-partitioned before they are expanded, so a run holding a large
    share of the log is expanded by many tasks instead of one.  The chunk
    rows are tiny, so the shuffle gets an explicit partition count
    (``spark.sql.shuffle.partitions``): adaptive execution would otherwise
    coalesce it into a few partitions and put the expansion back on one task.
    """
    spark = runs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n = F.col(copies)
    start = F.col("_chunk") * F.lit(chunk) + F.lit(1)
    end = F.least(F.col("_chunk") * F.lit(chunk) + F.lit(chunk), n)
    return (
        runs.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((n - 1) / chunk))))
        .repartition(partitions, *spread_by, "_chunk")
        .withColumn("copy_index", F.explode(F.sequence(start, end)))
        .drop("_chunk")
    )


def donor_lifespan(visits: DataFrame) -> DataFrame:
    """First and last visit of every donor and the calendar years between them.

    ``years_active`` is last year minus first year, so 0 for a donor seen in
    one year only and 1 for a visit on 31 December followed by 1 January.
    """
    spans = known_donors(visits).groupBy("donor_id").agg(
        F.min("visit_date").alias("first_donation"), F.max("visit_date").alias("last_donation")
    )
    return spans.withColumns(
        {"first_year": F.year("first_donation"), "last_year": F.year("last_donation")}
    ).withColumn("years_active", F.col("last_year") - F.col("first_year"))


def donor_active_years(visits: DataFrame) -> DataFrame:
    """One row per donor with ``years``, the sorted calendar years it visited in.

    ``collect_set`` is aggregated map-side, so each task ships one small set
    per donor and the log is shuffled once, by donor; a set holds at most
    the number of years in the log.
    """
    return known_donors(visits).groupBy("donor_id").agg(
        F.array_sort(F.collect_set(F.year("visit_date"))).alias("years")
    )


def donor_years_with_first(visits: DataFrame) -> DataFrame:
    """(donor_id, year, first_year) for every year a donor visited in."""
    return donor_active_years(visits).select(
        "donor_id", F.explode("years").alias("year"), F.element_at("years", 1).alias("first_year")
    )


def first_time_donors(visits: DataFrame) -> DataFrame:
    """Number of donors whose earliest visit in the log falls in each year."""
    first = known_donors(visits).groupBy("donor_id").agg(F.year(F.min("visit_date")).alias("year"))
    return first.groupBy("year").agg(F.count(F.lit(1)).alias("new_donors"))


def donors_per_year(visits: DataFrame) -> DataFrame:
    """Number of distinct donors who visited in each year."""
    return donor_year_counts(visits).groupBy("year").agg(F.count(F.lit(1)).alias("donors"))


def returning_donors_per_year(visits: DataFrame) -> DataFrame:
    """Distinct returning donors per year: donors whose first year is earlier.

    Years without a returning donor, the log's first year among them, are absent.
    """
    return (
        donor_years_with_first(visits)
        .where(F.col("year") > F.col("first_year"))
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("donors"))
    )


def _count_new_and_returning(tagged: DataFrame) -> DataFrame:
    return tagged.groupBy("year").agg(
        F.count_if(F.col("year") == F.col("first_year")).alias("new_donors"),
        F.count_if(F.col("year") > F.col("first_year")).alias("returning_donors"),
    )


def new_vs_returning_from_donor_years(donor_years: DataFrame) -> DataFrame:
    """Distinct new and returning donors per year from a (donor_id, year) table."""
    return _count_new_and_returning(with_first_year(donor_years.select("donor_id", "year")))


def new_vs_returning_from_repeats(donor_years: DataFrame) -> DataFrame:
    """Distinct new and returning donors per year from a table whose (donor_id, year) pairs may repeat.

    The table is shuffled once, by donor.  Both the distinct pairs and the
    first years are hash aggregates of that shuffle, so nothing is sorted;
    a year's returning donors are its donors less its new ones.
    """
    pairs = donor_years.where(F.col("year").isNotNull()).select("donor_id", "year").repartition("donor_id")
    new = pairs.groupBy("donor_id").agg(F.min("year").alias("year")).select("year", F.lit(1).alias("new"))
    seen = pairs.distinct().select("year", F.lit(0).alias("new"))
    return seen.unionAll(new).groupBy("year").agg(
        F.sum("new").alias("new_donors"), (F.count_if(F.col("new") == 0) - F.sum("new")).alias("returning_donors")
    )


def new_vs_returning(visits: DataFrame) -> DataFrame:
    """Distinct new and returning donors per year, both always present and zero-filled.

    A donor is new in the year of its first visit over the whole log and
    returning in every later year, so new + returning = donors that year.
    """
    return _count_new_and_returning(donor_years_with_first(visits))


def donor_status(visits: DataFrame) -> DataFrame:
    """Tag every visit with a donor id ``New`` or ``Returning``.

    Every visit in the donor's first calendar year is New, later ones are
    Returning; the first year is found over the whole log.  One row per visit
    row, repeats kept.

    The first year is a per-donor aggregate (partial aggregation collapses a
    hot donor id map-side), stored below the checkpoint folder and joined back
    to the visit rows on ``donor_id``.  Adaptive execution broadcasts the
    per-donor side when its size allows; otherwise it sort-merge joins and
    splits the partition of a hot donor id over several tasks (skew join).
    """
    known = known_donors(visits)
    first = known.groupBy("donor_id").agg(F.year(F.min("visit_date")).alias("first_donation_year"))
    year = F.year("visit_date")
    return known.join(stored(first, "first-years"), "donor_id").select(
        "donor_id",
        "visit_date",
        "birth_date",
        year.alias("donation_year"),
        "first_donation_year",
        F.when(year == F.col("first_donation_year"), F.lit("New")).otherwise(F.lit("Returning")).alias("donor_status"),
    )


def _previous_date() -> Column:
    """Previous visit date of an expanded run row: the lead copy's, else the same day."""
    return F.when(F.col("copy_index") == 1, F.col("lead_previous_date")).otherwise(F.col("visit_date"))


def visit_gaps(visits: DataFrame, drop_first: bool = False) -> DataFrame:
    """For every visit, the donor's previous visit and the gap since it.

    Within a donor, visits are ordered by date whatever the file order; a
    same-day repeat follows its twin, so it gets the same date and a gap of 0.
    ``days_between_visits`` is in days, ``years_between_visits`` in calendar
    years.  Rows without a donor id are kept with nulls in the four columns;
    ``drop_first`` leaves out rows that have no previous visit.  The log is
    scanned once: rows without a donor id travel through the same runs.
    """
    rows = expand_runs(same_day_runs(visits, keep_unknown=not drop_first).drop("first_date", "last_date"))
    prev = F.when(F.col("donor_id").isNotNull(), _previous_date())
    gapped = rows.select(
        "donor_id",
        "visit_date",
        "birth_date",
        prev.alias("previous_visit_date"),
        F.datediff("visit_date", prev).alias("days_between_visits"),
        F.year(prev).alias("previous_visit_year"),
        (F.year("visit_date") - F.year(prev)).alias("years_between_visits"),
    )
    if drop_first:
        return gapped.where(F.col("previous_visit_date").isNotNull())
    return gapped


def run_gap_weights(runs: DataFrame) -> DataFrame:
    """Per run, the gap of its lead copy and how many zero gaps its other copies add.

    ``lead_gap`` is null on a donor's very first visit.  ``zero_gaps`` is
    ``copies - 1``.  Aggregates over visit gaps can use these two columns
    without expanding the runs.
    """
    return runs.withColumns(
        {
            "lead_gap": F.datediff("visit_date", "lead_previous_date"),
            "zero_gaps": F.col("copies") - F.lit(1),
        }
    )


def return_rate(visits: DataFrame, horizons: Sequence[int] = (1, 2)) -> DataFrame:
    """Returning visits made within h years of the donor's previous visit, per distinct donor.

    For each horizon h: ``return_visits`` counts Returning visit rows (year
    after the donor's first year) whose gap since the previous visit is at
    most 365 * h days; ``donors`` is the number of distinct donors in the log;
    ``rate`` = return_visits / donors, which can exceed 1.
    """
    runs = run_gap_weights(same_day_runs(visits))
    returning = F.year("visit_date") > F.year("first_date")
    sums = []
    for h in horizons:
        lead = F.when(returning & (F.col("lead_gap") <= 365 * h), F.lit(1)).otherwise(F.lit(0))
        rest = F.when(returning, F.col("zero_gaps")).otherwise(F.lit(0))
        sums.append(F.coalesce(F.sum(lead + rest), F.lit(0)).cast("bigint").alias(f"h{h}"))
    totals = runs.agg(F.count_distinct("donor_id").alias("donors"), *sums)
    per_h = F.explode(
        F.array(*[F.struct(F.lit(h).alias("horizon_years"), F.col(f"h{h}").alias("return_visits")) for h in horizons])
    )
    return (
        totals.select(per_h.alias("r"), "donors")
        .select("r.horizon_years", "r.return_visits", "donors")
        .withColumn("rate", F.try_divide(F.col("return_visits"), F.col("donors")))
    )


def first_return_share(visits: DataFrame, horizons: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Share of donors who came back within h years of their first visit.

    A donor returned within h when it has a visit on a later day than its
    first visit F and no later than F + 365 * h days; a second row on F
    itself does not count.  Each donor's set of visit days (bounded by the
    calendar) is gathered map-side, so the log is shuffled once.
    """
    days = known_donors(visits).groupBy("donor_id").agg(F.array_sort(F.collect_set("visit_date")).alias("days"))
    per_donor = days.select(
        F.element_at("days", 1).alias("first_date"), F.get("days", 1).alias("second_date")
    )
    counts = per_donor.agg(
        F.count(F.lit(1)).alias("donors"),
        *[
            F.count_if(F.col("second_date") <= F.date_add("first_date", 365 * h)).alias(f"h{h}")
            for h in horizons
        ],
    )
    per_h = F.explode(
        F.array(*[F.struct(F.lit(h).alias("horizon_years"), F.col(f"h{h}").alias("returned")) for h in horizons])
    )
    return (
        counts.select(per_h.alias("r"), "donors")
        .select("r.horizon_years", "r.returned", "donors")
        .withColumn("pct", percent(F.col("returned"), F.col("donors")))
    )


def visit_days_per_donor(visits: DataFrame) -> DataFrame:
    """Number of distinct days on which each donor visited; same-day repeats count once."""
    return (
        known_donors(visits)
        .groupBy("donor_id")
        .agg(F.size(F.collect_set("visit_date")).cast("bigint").alias("visit_days"))
    )


def visit_count_distribution(visits: DataFrame) -> DataFrame:
    """How many donors visited on one day, two days, and so on."""
    return visit_days_per_donor(visits).groupBy("visit_days").agg(F.count(F.lit(1)).alias("donors"))


def frequent_donors(visits: DataFrame, min_visits: int = 6, year: int | None = None) -> DataFrame:
    """Donor-years with at least ``min_visits`` visit rows, optionally for one year only."""
    if year is not None:
        visits = visits.where(in_year("visit_date", year))
    return donor_year_counts(visits).where(F.col("donation_count") >= min_visits)


def frequent_donors_per_year(visits: DataFrame, min_visits: int = 6) -> DataFrame:
    """Per year: donors with at least ``min_visits`` visit rows, all donors, and the share."""
    return (
        donor_year_counts(visits)
        .groupBy("year")
        .agg(
            F.count_if(F.col("donation_count") >= min_visits).alias("frequent"),
            F.count(F.lit(1)).alias("donors"),
        )
        .withColumn("pct", percent(F.col("frequent"), F.col("donors")))
    )


def donor_reactivation(visits: DataFrame) -> DataFrame:
    """Per year, donors who came back after skipping at least one whole calendar year.

    A donor is reactivated in year Y when it visits in Y, has visited
    before, and its previous visit year is Y - 2 or earlier.  Every year
    with a donor appears, with 0 when nobody was reactivated; ``pct`` is the
    share of that year's donors.
    """
    years = donor_year_counts(visits).select("donor_id", "year")
    previous = F.lag("year").over(by_donor().orderBy("year"))
    flagged = years.withColumn("reactivated", (F.col("year") - previous) >= 2)
    return (
        flagged.groupBy("year")
        .agg(F.count_if(F.col("reactivated")).alias("reactivated"), F.count(F.lit(1)).alias("donors"))
        .withColumn("pct", percent(F.col("reactivated"), F.col("donors")))
    )
