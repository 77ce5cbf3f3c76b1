"""Curated tables with their set-aside rows, and the estimates, on small tables made up for the tests."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import functions as F

from donorlens.operators import curation, forecasts
from donorlens.sources.schemas import DONATIONS_FACILITY, DONATIONS_STATE, NEWDONORS_STATE, VISITS
from donorlens.sources.tables import read_table
from donorlens.streaming.versions import publication_changes

D = datetime.date.fromisoformat
DAY = D("2024-01-01")


def test_visit_log_is_split_without_loss(spark):
    rows = [("a", DAY, 1990), ("a", DAY, 1991), ("a", D("2024-02-01"), None), (None, DAY, 1), (None, DAY, 1), ("0" * 16, DAY, None), ("b", DAY, None)]
    visits = spark.createDataFrame(rows, VISITS)
    kept = {(r.donor_id, str(r.visit_date)): (r.birth_year, r.visit_rows) for r in curation.clean_visit_log(visits).collect()}
    assert kept == {("a", "2024-01-01"): (1990, 2), ("a", "2024-02-01"): (1990, 1), ("b", "2024-01-01"): (None, 1)}
    out = sorted(r.reason for r in curation.left_out_visits(visits).collect())
    assert out == ["no donor id", "no donor id", "placeholder donor id"]


def test_doubtful_counts_are_set_aside_unchanged(spark):
    daily = spark.createDataFrame([(DAY, "North ", 5), (DAY, "North", 5), (DAY, "East", 1), (DAY, "East", 2), (DAY, "East", None)], DONATIONS_STATE)
    new = spark.createDataFrame([(DAY, "North", " 7 "), (DAY, "East", "n/a"), (DAY, "East", None)], NEWDONORS_STATE)
    published = curation.published_counts({"donations_state": daily, "newdonors_state": new})
    got = {r.place: (r.level, r.donations, r.new_donors) for r in curation.clean_daily_counts(published).collect()}
    assert got == {"North": ("state", 5, 7), "East": ("state", None, None)}
    aside = {(r.source, r.state, r.daily, r.total, r.reason) for r in curation.doubtful_counts(published).collect()}
    assert aside == {
        ("donations_state", "East", 1, None, "differing counts"),
        ("donations_state", "East", 2, None, "differing counts"),
        ("newdonors_state", "East", None, "n/a", "unreadable count"),
    }


def test_publication_changes_compare_neighbouring_versions(spark):
    rows = [("1", "N", DAY, 1), ("1", "S", DAY, None), ("2", "N", DAY, 1), ("2", "N", DAY, 1), ("3", "N", DAY, 1), ("3", "N", DAY, 1), ("3", "E", DAY, 4)]
    versions = spark.createDataFrame(rows, "version string, state string, date date, daily long")
    got = sorted((r.version, r.state, r.change, r.old_total, r.new_total) for r in publication_changes(versions).collect())
    assert got == [("2", "N", "revised", 1, 2), ("2", "S", "removed", 0, None), ("3", "E", "added", None, 4)]


def test_scores_use_no_later_visits_and_beat_the_mean(spark, sf001):
    visits = read_table(spark, sf001, "visits")
    latest = visits.agg(F.max("visit_date")).first()[0]
    cut = latest - datetime.timedelta(days=365)
    scores = forecasts.donor_return_score(visits)
    early = scores.where(F.col("as_of") == F.lit(cut)).cache()
    back = F.col("returned").cast("int")
    gain = early.agg(F.avg((F.col("score") - back) ** 2) / F.var_pop(back)).first()[0]
    assert gain <= 0.75
    without = visits.where((F.col("visit_date") <= F.lit(cut)) | (F.col("visit_date") == F.lit(latest)))
    again = forecasts.donor_return_score(without).where(F.col("as_of") == F.lit(cut))
    changed = early.alias("x").join(again.alias("y"), "donor_id").where("abs(x.score - y.score) > 1e-12")
    assert changed.count() == 0 and early.count() == again.count()


def test_forecast_repeats_the_weekday_pattern(spark):
    days = [DAY + datetime.timedelta(days=i) for i in range(120)]
    rows = [(d, "Site A", 10 + d.weekday()) for d in days] + [(days[0], "Closed", 3), (days[-1], "Site A ", 10 + days[-1].weekday())]
    got = forecasts.facility_forecast(spark.createDataFrame(rows, DONATIONS_FACILITY)).collect()
    assert len(got) == 56 and all(r.facility == "Site A" and r.expected == 10 + r.date.weekday() for r in got)
    assert [r.actual is None for r in got].count(True) == 28
