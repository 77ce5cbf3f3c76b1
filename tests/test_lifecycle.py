"""Donor lifecycle analyses on the hand-made visit log."""

from __future__ import annotations

import datetime

import pytest

from donorlens.operators import lapsed, lifecycle
from tests.fixtures import D, edge_visits
from tests.plans import explain_text


@pytest.fixture(scope="module")
def visits(spark):
    return edge_visits(spark)


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_donor_year_counts_counts_repeats(visits):
    got = {(r.donor_id, r.year): r.donation_count for r in lifecycle.donor_year_counts(visits).collect()}
    assert got[("A", 2019)] == 3
    assert got[("B", 2019)] == 2
    assert None not in {k[0] for k in got}


def test_years_active(visits):
    got = as_dict(lifecycle.donor_lifespan(visits), "donor_id", "years_active")
    assert got == {"A": 3, "D": 3, "H": 3, "K": 2, "L": 2, "I": 1, "J": 1, "B": 0, "C": 0, "E": 0, "F": 0, "G": 0}


def test_visit_gaps_order_by_date_and_keep_every_row(visits):
    rows = lifecycle.visit_gaps(visits).collect()
    assert len(rows) == 24
    gaps = sorted(
        ((r.donor_id, r.visit_date, r.days_between_visits) for r in rows if r.days_between_visits is not None),
        key=lambda t: (t[0], t[1], t[2]),
    )
    assert gaps == [
        ("A", D("2019-06-10"), 151),
        ("A", D("2019-12-31"), 204),
        ("A", D("2020-01-01"), 1),
        ("A", D("2022-03-01"), 790),
        ("B", D("2019-03-01"), 0),
        ("D", D("2022-12-31"), 1429),
        ("H", D("2022-01-01"), 814),
        ("I", D("2021-12-31"), 365),
        ("J", D("2021-01-15"), 366),
        ("K", D("2022-06-01"), 730),
        ("L", D("2022-06-02"), 731),
    ]
    a_2020 = [r for r in rows if r.donor_id == "A" and r.visit_date == D("2020-01-01")][0]
    assert a_2020.previous_visit_year == 2019 and a_2020.years_between_visits == 1
    null_donor = [r for r in rows if r.donor_id is None]
    assert len(null_donor) == 1 and null_donor[0].previous_visit_date is None


def test_visit_gaps_drop_first(visits):
    assert lifecycle.visit_gaps(visits, drop_first=True).count() == 11


def test_new_vs_returning(visits):
    got = {r.year: (r.new_donors, r.returning_donors) for r in lifecycle.new_vs_returning(visits).collect()}
    assert got == {2019: (8, 0), 2020: (4, 1), 2021: (0, 2), 2022: (0, 5)}


def test_new_vs_returning_one_year_still_has_returning(spark):
    only_2019 = edge_visits(spark, keep=lambda r: r[1].year == 2019)
    rows = lifecycle.new_vs_returning(only_2019).collect()
    assert [(r.year, r.new_donors, r.returning_donors) for r in rows] == [(2019, 8, 0)]


def test_donor_status_every_first_year_visit_is_new(visits):
    rows = lifecycle.donor_status(visits).collect()
    assert len(rows) == 23
    a = sorted((r.visit_date, r.donor_status) for r in rows if r.donor_id == "A")
    assert [s for _, s in a] == ["New", "New", "New", "Returning", "Returning"]


def test_return_rate(visits):
    got = {r.horizon_years: (r.return_visits, r.donors, round(r.rate, 2)) for r in lifecycle.return_rate(visits).collect()}
    assert got == {1: (2, 12, 0.17), 2: (4, 12, 0.33)}


def test_first_return_share(visits):
    got = {r.horizon_years: (r.returned, r.donors) for r in lifecycle.first_return_share(visits).collect()}
    assert got == {1: (2, 12), 2: (4, 12), 3: (6, 12)}


def test_visit_days_per_donor(visits):
    got = as_dict(lifecycle.visit_days_per_donor(visits), "donor_id", "visit_days")
    assert got["A"] == 5 and got["B"] == 1
    assert all(got[d] == 2 for d in "DHIJKL")
    dist = as_dict(lifecycle.visit_count_distribution(visits), "visit_days", "donors")
    assert dist == {1: 5, 2: 6, 5: 1}


def test_lapsed(visits):
    donors = lapsed.lapsed_donors(visits)
    assert sorted(r.donor_id for r in donors.collect()) == list("BCEFGIJ")
    assert lapsed.lapsed_history(visits).count() == 10
    last = {r.donor_id: r.visit_date for r in lapsed.lapsed_last_visit(visits).collect()}
    assert last["I"] == D("2021-12-31") and len(last) == 7
    share = {r.first_year: (r.donors, r.lapsed) for r in lapsed.lapsed_share_by_first_year(visits).collect()}
    assert share == {2019: (8, 5), 2020: (4, 2)}


def test_frequent_donors(visits):
    assert lifecycle.frequent_donors(visits, min_visits=3).collect()[0].donor_id == "A"
    assert lifecycle.frequent_donors(visits, min_visits=2, year=2019).count() == 2
    per_year = {r.year: (r.frequent, r.donors) for r in lifecycle.frequent_donors_per_year(visits, 2).collect()}
    assert per_year[2019] == (2, 8) and per_year[2022] == (0, 5)


def test_first_time_donors_and_per_year(visits):
    assert as_dict(lifecycle.first_time_donors(visits), "year", "new_donors") == {2019: 8, 2020: 4}
    assert as_dict(lifecycle.donors_per_year(visits), "year", "donors") == {2019: 8, 2020: 5, 2021: 2, 2022: 5}
    assert as_dict(lifecycle.returning_donors_per_year(visits), "year", "donors") == {2020: 1, 2021: 2, 2022: 5}


def test_expand_runs_splits_long_runs(spark):
    many = spark.createDataFrame([("P", datetime.date(2020, 1, 1), None, 10_001)], "donor_id string, visit_date date, birth_date int, copies bigint")
    rows = lifecycle.expand_runs(many, chunk=1000)
    assert rows.count() == 10_001
    assert rows.where("copy_index = 1").count() == 1
    assert rows.select("copy_index").distinct().count() == 10_001


def test_donor_reactivation(visits):
    got = {r.year: (r.reactivated, r.donors) for r in lifecycle.donor_reactivation(visits).collect()}
    assert got == {2019: (0, 8), 2020: (0, 5), 2021: (0, 2), 2022: (5, 5)}


def test_new_vs_returning_of_repeated_pairs_shuffles_donors_once(spark):
    rows = [("A", 2019), ("A", 2019), ("A", 2021), ("B", 2021), ("B", 2020), ("B", 2021), ("C", None)]
    got = lifecycle.new_vs_returning_from_repeats(spark.createDataFrame(rows, "donor_id string, year int"))
    assert {r.year: (r.new_donors, r.returning_donors) for r in got.collect()} == {2019: (1, 0), 2020: (1, 0), 2021: (0, 2)}
    final_plan = explain_text(got, "simple").split("== Initial Plan ==")[0]
    assert final_plan.count("+- Exchange hashpartitioning(donor_id") == 1 and "ReusedExchange" in final_plan
    assert "Sort" not in final_plan and "Window" not in final_plan
