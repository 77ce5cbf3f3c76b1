"""Trends and data-quality checks on the hand-made daily counts."""

from __future__ import annotations


import pytest
from pyspark.sql import functions as F

from donorlens.functions.numbers import lenient_count
from donorlens.operators import profile, trends
from donorlens.sources.schemas import NEWDONORS_STATE
from tests.fixtures import D, edge_daily, edge_visits


@pytest.fixture(scope="module")
def daily(spark):
    return edge_daily(spark)


def test_reconcile_totals(daily):
    got = {r.date: (r.parts_sum, r.reported_total, r.matches) for r in profile.reconcile_totals(daily, "ALL").collect()}
    assert [d for d, v in got.items() if not v[2]] == [D("2023-01-31")]
    assert got[D("2023-01-31")] == (6, 7, False)
    assert got[D("2023-03-01")] == (2, 2, True)
    one = profile.reconcile_totals(daily, "ALL", date=D("2023-01-01")).collect()
    assert len(one) == 1 and one[0].matches


def test_latest_summary_and_message(daily):
    row = trends.latest_summary(daily, 2023, "ALL").first()
    assert (row.year, row.as_of, row.latest_count, row.year_total) == (2023, D("2023-03-01"), 2, 19)
    assert trends.latest_summary(daily, 2024, "ALL").first().year_total == 0
    message = trends.summary_message(trends.latest_summary(daily, 2023, "ALL")).first().message
    tokens = message.split()
    assert "+2" in tokens and "2023" in tokens and "19" in tokens and "2023-03-01" in tokens


def test_summary_message_without_national_rows(daily):
    message = trends.summary_message(trends.latest_summary(daily, 2023, "NONE")).first().message
    assert "no" in message.lower()


def test_monthly_trend(daily):
    rows = trends.monthly_trend(daily, 2022, 2023, "ALL").orderBy("month").collect()
    assert [(r.month_label, r.total_donations, r.is_latest) for r in rows] == [
        ("Dec 2022", 15, False),
        ("Jan 2023", 17, False),
        ("Mar 2023", 2, True),
    ]


def test_monthly_by_year(daily):
    rows = trends.monthly_by_year(daily, 2022, 2023, "ALL").orderBy("year", "month").collect()
    assert [(r.year, r.month, r.month_label, r.total_donations) for r in rows] == [
        (2022, 12, "Dec", 15),
        (2023, 1, "Jan", 17),
        (2023, 3, "Mar", 2),
    ]


def test_state_year_matrix(daily):
    got = {r.state: (r["2022"], r["2023"]) for r in trends.state_year_matrix(daily, 2022, 2023, "ALL").collect()}
    assert got == {"East": (0, 2), "South": (5, 3), "North": (10, 12)}


def test_state_share(daily):
    rows = trends.state_share(daily, 2022, 2023, "ALL").collect()
    assert [(r.state, r.label) for r in rows] == [("East", "2 (6.2%)"), ("South", "8 (25.0%)"), ("North", "22 (68.8%)")]
    assert abs(sum(r.share_pct for r in rows) - 100) < 1e-9


def test_monthly_trend_by_state(daily):
    got = {(r.state, r.month): r.total_donations for r in trends.monthly_trend_by_state(daily, 2022, 2023, "ALL").collect()}
    assert got[("North", D("2023-01-01"))] == 11 and got[("South", D("2023-03-01"))] == 0
    assert all(state is not None and state != "ALL" for state, _ in got)


def test_lenient_count_and_new_donors(spark):
    # Made-up hand-edited counts.
    rows = [
        (D("2023-01-01"), "ALL", " 45 "),
        (D("2023-01-02"), "ALL", "n/a"),
        (D("2023-01-03"), "ALL", "-"),
        (D("2023-01-04"), "ALL", ""),
        (D("2023-01-05"), "ALL", None),
        (D("2023-01-06"), "ALL", "5"),
        (D("2024-02-01"), "ALL", "junk"),
        (D("2023-01-06"), "North", "3"),
    ]
    newdonors = spark.createDataFrame(rows, NEWDONORS_STATE)
    got = {r.year: (r.new_donors, r.as_of) for r in trends.new_donors_by_year(newdonors, 2023, 2024, "ALL").collect()}
    assert got == {2023: (50, D("2024-02-01")), 2024: (0, D("2024-02-01"))}
    assert [r.n for r in newdonors.select(lenient_count("total").alias("n")).collect()] == [45, None, None, None, None, 5, None, 3]
    check = {r.date: (r.parts_sum, r.reported_total, r.unreadable) for r in profile.reconcile_newdonor_totals(newdonors, "ALL").collect()}
    assert check[D("2023-01-06")] == (3, 5, 0) and check[D("2023-01-02")] == (0, 0, 1)
    per_state = trends.new_donors_state_year(newdonors, 2023, 2024, "ALL").collect()
    assert sorted((r.state, r.year, r.new_donors) for r in per_state) == [("North", 2023, 3), ("North", 2024, 0)]


def test_profiles(spark, daily):
    nulls = {r.column_name: r.null_count for r in profile.null_profile(daily).collect()}
    assert nulls == {"date": 0, "state": 1, "daily": 1}
    types = {r.column_name: r.data_type for r in profile.schema_profile(daily).collect()}
    assert types == {"date": "date", "state": "string", "daily": "bigint"}
    empty = daily.limit(0)
    assert {r.null_count for r in profile.null_profile(empty).collect()} == {0}
    both = profile.table_profile({"daily": daily, "visits": edge_visits(spark)})
    assert both.count() == 6
    assert both.where("table_name = 'visits' and column_name = 'donor_id'").first().null_count == 1


def test_distinct_values(daily):
    values = {r.value for r in profile.distinct_values(daily, "state").collect()}
    assert values == {"North", "South", "East", "ALL", None}
    with pytest.raises(ValueError):
        profile.distinct_values(daily, "no_such_column")


def test_distinct_values_keep_trailing_spaces(spark):
    # Made-up state names; one carries a trailing space.
    df = spark.createDataFrame([("Fernhill",), ("Fernhill ",), ("Sélune Valley",)], "state string")
    assert profile.distinct_values(df).count() == 3


def test_missing_report_days(daily):
    got = sorted((r.entity, r.date) for r in profile.missing_report_days(daily, "state").collect())
    north = [d for e, d in got if e == "North"]
    assert D("2023-01-02") in north and D("2022-12-31") not in north and D("2023-03-02") not in north
    assert len(north) == (D("2023-03-02") - D("2022-12-31")).days + 1 - 5
    assert [d for e, d in got if e == "East"] == []


def test_facility_year_totals(spark):
    # Made-up facility counts.
    given = spark.createDataFrame(
        [(D("2023-01-01"), "Unit A", 10), (D("2023-01-02"), "Unit A", None), (D("2023-01-01"), "Unit B", 0)],
        "date date, hospital string, daily bigint",
    )
    new = spark.createDataFrame([(D("2023-01-01"), "Unit A", 4), (D("2024-01-01"), "Unit C", 2)], "date date, hospital string, total bigint")
    got = {(r.hospital, r.year): (r.donations, r.new_donors, r.new_share_pct) for r in trends.facility_year_totals(given, new).collect()}
    assert got == {("Unit A", 2023): (10, 4, 40.0), ("Unit B", 2023): (0, 0, None), ("Unit C", 2024): (0, 2, None)}


def test_volume_and_new_donor_reconciliation(spark, daily):
    visits = edge_visits(spark)
    volume = {r.year: (r.published, r.logged) for r in profile.donation_volume_reconciliation(daily, visits, 2019, 2023, "ALL").collect()}
    assert volume[2019] == (0, 11) and volume[2022] == (15, 5) and volume[2023] == (19, 0)
    newdonors = daily.select("date", "state", F.col("daily").cast("string").alias("total"))
    check = {r.year: (r.published, r.from_log) for r in profile.new_donor_reconciliation(newdonors, visits, 2019, 2023, "ALL").collect()}
    assert check[2019] == (0, 8) and check[2020] == (0, 4) and check[2023] == (19, 0)


def test_empty_inputs_keep_schema(spark, daily):
    empty_daily = daily.limit(0)
    empty_visits = edge_visits(spark).limit(0)
    assert trends.monthly_trend(empty_daily, 2019, 2024).count() == 0
    summary = trends.latest_summary(empty_daily, 2024).first()
    assert summary.as_of is None and summary.year_total == 0
    from donorlens.operators import cohorts, lifecycle

    assert cohorts.cohort_retention(empty_visits).count() == 0
    assert lifecycle.visit_gaps(empty_visits).columns[-1] == "years_between_visits"
    assert lifecycle.return_rate(empty_visits).collect()[0].rate is None


def test_blood_group_mix(spark):
    # Made-up national rows split by blood group.
    rows = [
        (D("2023-01-01"), "ALL", 10, 4, 3, 2, 1),
        (D("2023-01-02"), "ALL", 6, 1, 1, None, 4),
        (D("2023-01-02"), "North", 6, 1, 1, 2, 2),
        (D("2024-01-01"), "ALL", 0, 0, 0, 0, 0),
    ]
    from donorlens.sources.schemas import DONATIONS_STATE_GROUPS

    df = spark.createDataFrame(rows, DONATIONS_STATE_GROUPS)
    got = {(r.year, r.blood_group): (r.donations, r.share_pct) for r in trends.blood_group_mix(df, 2023, 2024, "ALL").collect()}
    assert got[(2023, "A")] == (5, 31.25) and got[(2023, "O")] == (2, 12.5) and got[(2023, "AB")] == (5, 31.25)
    assert got[(2024, "B")] == (0, None) and len(got) == 8


def test_facility_activity(spark):
    # Made-up facility rows, one day sent twice.
    df = spark.createDataFrame(
        [(D("2023-01-01"), "Unit A", 4), (D("2023-01-01"), "Unit A", 2), (D("2023-01-05"), "Unit A", None), (D("2023-02-01"), "Unit B", 0)],
        "date date, hospital string, daily bigint",
    )
    got = {r.hospital: (r.first_date, r.last_date, r.report_days, r.total_donations, r.mean_daily) for r in trends.facility_activity(df).collect()}
    assert got == {"Unit A": (D("2023-01-01"), D("2023-01-05"), 2, 6, 3.0), "Unit B": (D("2023-02-01"), D("2023-02-01"), 1, 0, 0.0)}


def test_seasonal_profile(daily):
    got = {(r.dimension, r.bucket): (r.label, r.days, r.mean_daily) for r in trends.seasonal_profile(daily, 2022, 2023, "ALL").collect()}
    assert got[("weekday", 6)] == ("Sat", 1, 15.0) and got[("weekday", 7)] == ("Sun", 1, 10.0)
    assert got[("weekday", 2)] == ("Tue", 1, 7.0) and got[("weekday", 3)] == ("Wed", 1, 2.0)
    assert got[("month", 1)] == ("Jan", 2, 8.5) and got[("month", 12)] == ("Dec", 1, 15.0)
    assert len(got) == 7
