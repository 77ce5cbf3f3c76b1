"""Age bands and cohort retention on the hand-made visit log."""

from __future__ import annotations

import pytest

from donorlens.functions.bands import band_labels
from donorlens.operators import ages, cohorts
from tests.fixtures import edge_visits


@pytest.fixture(scope="module")
def visits(spark):
    return edge_visits(spark)


def test_band_labels():
    assert band_labels("seven") == ["17-24", "25-29", "30-34", "35-39", "40-44", "45-49", "50-54"]
    labels = band_labels("fifteen")
    assert len(labels) == 15 and labels[-1] == "90+" and labels[-2] == "85-89"
    assert labels == sorted(labels)


def test_age_bands_edges(visits):
    rows = {(r.donor_id, r.visit_date.year): (r.age_at_visit, r.age_group) for r in ages.age_bands(visits, "fifteen").collect()}
    assert rows[("B", 2019)] == (17, "17-24")
    assert rows[("C", 2019)] == (16, None)
    assert rows[("D", 2019)] == (54, "50-54")
    assert rows[("E", 2019)] == (55, "55-59")
    assert rows[("F", 2019)] == (99, "90+")
    assert rows[("G", 2019)] == (100, None)
    assert rows[("H", 2019)] == (None, None)
    assert rows[("A", 2020)] == (25, "25-29")
    assert ages.age_bands(visits, "seven").where("donor_id = 'E'").first().age_group is None


def test_donors_by_age_year(visits):
    sparse = ages.donors_by_age_year(visits, 2019, 2022)
    assert sparse.count() == 12
    got = {r.age_group: r.donors for r in sparse.where("year = 2019").collect()}
    assert got == {"17-24": 2, "50-54": 1}
    dense = ages.donors_by_age_year(visits, 2019, 2022, dense=True)
    assert dense.count() == 7 * 4
    assert dense.where("donors = 0").count() == 28 - 12


def test_retention_span_by_age(visits):
    got = {r.age_group: r.avg_retention_days for r in ages.retention_span_by_age(visits).collect()}
    assert got["17-24"] == 177.5 and got["25-29"] == 790 and got["30-34"] == 365
    assert got["35-39"] == 730 and got["40-44"] == 366 and got["45-49"] == 731
    assert got["50-54"] == 0 and got["55-59"] == 0 and got["90+"] == 0
    assert got["60-64"] is None and len(got) == 15


def test_age_distribution(visits):
    rows = ages.age_distribution(visits, 2019).collect()
    got = {r.age_group: r.visits for r in rows}
    assert got["17-24"] == 5 and got["50-54"] == 1 and got["55-59"] == 1 and got["90+"] == 1
    assert sum(got.values()) == 8 and len(got) == 15
    assert rows[0].age_group == "17-24"


def test_mean_gap_by_age_band(visits):
    got = {r.age_group: (r.gaps, r.avg_days) for r in ages.mean_gap_by_age_band(visits).collect()}
    assert got["17-24"] == (3, (151 + 204 + 0) / 3)
    assert got["25-29"] == (2, (1 + 790) / 2)
    assert got["60-64"] == (0, None)


def test_new_vs_returning_by_age(visits):
    got = {(r.year, r.age_group): (r.new_donors, r.returning_donors) for r in ages.new_vs_returning_by_age(visits, 2019, 2022).collect()}
    assert got[(2019, "17-24")] == (2, 0)
    assert got[(2020, "25-29")] == (0, 1)


def retention(df):
    return {(r.cohort_year, r.years_since): (r.cohort_size, r.retained, r.pct) for r in df.collect()}


def test_cohort_retention_k1(visits):
    got = retention(cohorts.cohort_retention(visits, 1))
    assert len(got) == 10
    assert [got[(2019, n)][2] for n in range(4)] == [100, 12, 0, 38]
    assert [got[(2020, n)][2] for n in range(3)] == [100, 40, 60]
    assert [got[(2021, n)][2] for n in range(2)] == [100, 0]
    assert got[(2022, 0)] == (5, 5, 100)
    assert got[(2019, 0)][0] == 8


def test_cohort_retention_k3_and_k6(visits):
    k3 = retention(cohorts.cohort_retention(visits, 3))
    assert [k3[(2019, n)][2] for n in range(4)] == [100, 100, 0, 100]
    assert all(v[2] == 0 for (y, n), v in k3.items() if y != 2019)
    k6 = retention(cohorts.cohort_retention(visits, 6))
    assert len(k6) == 10 and all(v == (0, 0, 0) for v in k6.values())


def test_gap_year_cohort_is_all_zero(spark):
    no_2021 = edge_visits(spark, keep=lambda r: r[1].year != 2021)
    got = retention(cohorts.cohort_retention(no_2021, 1))
    assert got[(2021, 0)] == (0, 0, 0) and got[(2021, 1)] == (0, 0, 0)


def test_sweep_matches_single_thresholds(visits):
    sweep = cohorts.cohort_retention_sweep(visits, (1, 3, 6))
    for k in (1, 3, 6):
        part = retention(sweep.where(f"min_visits = {k}"))
        assert part == retention(cohorts.cohort_retention(visits, k))


def test_cohort_matrix_and_interpretation(visits):
    k1 = cohorts.cohort_retention(visits, 1)
    matrix = {r.cohort_year: r for r in cohorts.cohort_matrix(k1, cohorts.retention_span(visits)).collect()}
    assert [matrix[2019][f"n{i}"] for i in range(4)] == [100, 12, 0, 38]
    assert [matrix[2022][f"n{i}"] for i in range(4)] == [100, 0, 0, 0]
    blank = {r.cohort_year: r for r in cohorts.cohort_matrix(k1, 3, blank_zero=True).collect()}
    assert blank[2019].n2 is None and blank[2022].n1 is None
    note = cohorts.cohort_interpretation(k1, 2019, 1, 1).first()
    assert note.pct == 12 and "12%" in note.message and "2019" in note.message and "2020" in note.message
    outside = cohorts.cohort_interpretation(k1, 2022, 1, 1).first()
    assert outside.pct is None and "not available" in outside.message


def test_first_year_cohort_retention(visits):
    got = retention(cohorts.first_year_cohort_retention(visits))
    assert got[(2019, 0)] == (8, 8, 100)
    assert got[(2019, 1)] == (8, 1, 12)
    assert got[(2020, 1)] == (4, 2, 50)
    assert got[(2021, 0)] == (0, 0, 0)


def test_cohort_retention_by_age_sums_to_banded_members(visits):
    by_age = cohorts.cohort_retention_by_age(visits, 1)
    sizes = {r.age_group: r.cohort_size for r in by_age.where("cohort_year = 2019 and years_since = 0").collect()}
    assert sizes["17-24"] == 2 and sizes["50-54"] == 1 and sum(sizes.values()) == 3


def test_reactivation_by_age(visits):
    got = {(r.year, r.age_group): (r.reactivated, r.donors) for r in ages.reactivation_by_age(visits, 2019, 2022).collect()}
    assert got[(2022, "25-29")] == (1, 1) and got[(2022, "35-39")] == (1, 1) and got[(2022, "45-49")] == (1, 1)
    assert got[(2020, "25-29")] == (0, 1)
    assert not any(year == 2022 and band == "50-54" for year, band in got)
