"""Laws that tie the analyses together, and estimates checked against exact brute-force values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from donorlens.operators import approx, cohorts, lapsed, lifecycle, trends
from donorlens.sources.tables import read_table


@pytest.fixture(scope="module")
def visits(spark, sf001):
    return read_table(spark, sf001, "visits")


def by_year(df, col):
    return {r.year: r[col] for r in df.collect()}


def test_new_and_returning_add_up(visits):
    nvr = {r.year: (r.new_donors, r.returning_donors) for r in lifecycle.new_vs_returning(visits).collect()}
    donors = by_year(lifecycle.donors_per_year(visits), "donors")
    assert {y: n + r for y, (n, r) in nvr.items()} == donors
    assert {y: n for y, (n, _) in nvr.items() if n} == by_year(lifecycle.first_time_donors(visits), "new_donors")
    assert {y: r for y, (_, r) in nvr.items() if r} == by_year(lifecycle.returning_donors_per_year(visits), "donors")


def test_cohort_laws(visits):
    sweep = cohorts.cohort_retention_sweep(visits, (1, 3, 6)).collect()
    cells = {(r.min_visits, r.cohort_year, r.years_since): r for r in sweep}
    donors = by_year(lifecycle.donors_per_year(visits), "donors")
    for (k, y, n), r in cells.items():
        if k == 1 and n == 0:
            assert r.retained == donors.get(y, 0)
        if n == 0:
            assert r.retained == r.cohort_size
        if k > 1:
            lower = cells[(1 if k == 3 else 3, y, n)]
            assert r.cohort_size <= lower.cohort_size
    first = {(r.cohort_year, r.years_since): r for r in cohorts.first_year_cohort_retention(visits).collect()}
    starts = by_year(lifecycle.first_time_donors(visits), "new_donors")
    for (y, n), r in first.items():
        if n == 0:
            assert r.cohort_size == starts.get(y, 0)
            assert r.pct == (100 if r.cohort_size else 0)


def test_shares_and_distributions(spark, sf001, visits):
    share = trends.state_share(read_table(spark, sf001, "donations_state")).collect()
    assert math.isclose(sum(r.share_pct for r in share), 100.0)
    assert [r.total_donations for r in share] == sorted(r.total_donations for r in share)
    dist = lifecycle.visit_count_distribution(visits).agg(F.sum("donors")).first()[0]
    assert dist == visits.where("donor_id is not null").select("donor_id").distinct().count()
    assert lapsed.lapsed_last_visit(visits).count() == lapsed.lapsed_donors(visits).count()
    pcts = [r.pct for r in lifecycle.first_return_share(visits).orderBy("horizon_years").collect()]
    assert pcts == sorted(pcts)


def test_distinct_estimates_within_five_percent(visits):
    exact = by_year(lifecycle.donors_per_year(visits), "donors")
    estimate = by_year(approx.approx_donors_per_year(visits), "donors_estimate")
    assert set(exact) == set(estimate)
    assert all(abs(estimate[y] - exact[y]) <= 0.05 * exact[y] for y in exact)
    month = F.trunc("visit_date", "month")
    exact_m = {
        r.month: r.n
        for r in visits.where("donor_id is not null").groupBy(month.alias("month")).agg(F.count_distinct("donor_id").alias("n")).collect()
    }
    estimate_m = {r.month: r.donors_estimate for r in approx.approx_donors_by_month(visits).collect()}
    assert set(exact_m) == set(estimate_m)
    assert all(abs(estimate_m[m] - exact_m[m]) <= 0.05 * exact_m[m] for m in exact_m)


def _lower_quantile(values, q):
    values = sorted(values)
    need = q * len(values)
    for i, v in enumerate(values, start=1):
        if i >= need:
            return v
    return None


def test_gap_quantiles_are_exact(visits):
    gaps = lifecycle.visit_gaps(visits).where("days_between_visits is not null")
    returning = lifecycle.donor_status(visits).groupBy("donor_id").agg(F.min("first_donation_year").alias("first_year"))
    rows = gaps.join(returning, "donor_id").where(F.year("visit_date") > F.col("first_year"))
    per_year: dict[int, list[int]] = {}
    for r in rows.select(F.year("visit_date").alias("y"), "days_between_visits").collect():
        per_year.setdefault(r.y, []).append(r.days_between_visits)
    got = {r.year: (r.n, r.p50_days, r.p90_days) for r in approx.approx_gap_quantiles(visits).collect()}
    assert got == {y: (len(v), _lower_quantile(v, 0.5), _lower_quantile(v, 0.9)) for y, v in per_year.items()}


def test_visit_quantiles_within_rank_tolerance(visits):
    counts = sorted(r[1] for r in visits.where("donor_id is not null").groupBy("donor_id").count().collect())
    got = approx.approx_visit_quantiles(visits).first()
    assert got.donors == len(counts) and got.max_visits == counts[-1]
    tolerance = 0.01 * len(counts)
    for q, value in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        exact_rank = next(i for i, v in enumerate(counts, start=1) if i >= q * len(counts))
        ranks = [i for i, v in enumerate(counts, start=1) if v == value]
        assert ranks and min(abs(r - exact_rank) for r in ranks) <= tolerance
