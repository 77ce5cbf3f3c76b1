"""Return curves, retention ranges and blood stock forecasts against direct computations, on rows made up for the tests."""

from __future__ import annotations

import datetime
import random

import numpy as np
import pytest

from donorlens.operators import blood_stocks, returns
from donorlens.sources.schemas import DONATIONS_STATE_GROUPS, VISITS

DAY = datetime.date(2024, 1, 1)
PLACEHOLDER = "0" * 16


def log_of(spark, rows):
    return spark.createDataFrame([(donor, DAY + datetime.timedelta(days=n), None) for donor, n in rows], VISITS)


def test_return_curve_counts_unfinished_waits(spark):
    draw = random.Random(3)
    rows = [(draw.choice("abcdefgh"), draw.randint(0, 40)) for _ in range(40)]
    rows += rows[:5] + [(PLACEHOLDER, n) for n in range(50)] + [(None, 3), ("late", 49)]
    waits = {True: [], False: []}
    for donor in {d for d, _ in rows} - {None, PLACEHOLDER}:
        days = sorted({n for d, n in rows if d == donor})
        for i, n in enumerate(days):
            waits[i == 0].append((days[i + 1] - n, True) if i + 1 < len(days) else (49 - n, False))
    got = {(r.after_first, r.days): (r.at_risk, r.returned, r.chance) for r in returns.donor_return_curve(log_of(spark, rows)).collect()}
    for kind, found in waits.items():
        away = 1.0
        for day in range(1, max(w for w, _ in found) + 1):
            at_risk, back = sum(w >= day for w, _ in found), sum(w == day and ended for w, ended in found)
            away *= 1 - back / at_risk
            assert got.pop((kind, day)) == (at_risk, back, pytest.approx(1 - away))
    assert not got


def retention(visited):
    """Rate and change by first of two cohorts and one year later, from a donor-by-year table of 0 and 1."""
    with np.errstate(invalid="ignore"):
        rates = [100 * (visited[:, y] & visited[:, y + 1]).sum() / visited[:, y].sum() for y in (0, 1)]
    return rates[1], rates[1] - rates[0]


def test_retention_ranges_equal_those_of_drawing_donors_one_by_one(spark):
    draw = np.random.default_rng(8)
    visited = (draw.random((400, 3)) < (0.3, 0.25, 0.4)).astype(int)
    visited = visited[visited.any(axis=1)]
    rows = [(f"donor {i}", 366 * y) for i, years in enumerate(visited) for y in range(3) if years[y] for _ in range(1 + i % 2)]
    got = {(r.cohort_year, r.years_since): r for r in returns.retention_intervals(log_of(spark, [*rows, (PLACEHOLDER, 0)])).collect()}
    assert set(got) == {(2024, 1), (2024, 2), (2025, 1)}
    r = got[2025, 1]
    assert (r.rate, r.change) == pytest.approx(retention(visited))
    drawn = np.array([retention(visited[draw.integers(len(visited), size=len(visited))]) for _ in range(20_000)])
    for name, column in zip(("rate", "change"), drawn.T):
        low, high = np.quantile(column, (0.025, 0.975))
        assert abs(r[f"{name}_low"] - low) < 0.1 * (high - low) and abs(r[f"{name}_high"] - high) < 0.1 * (high - low)
    assert (got[2024, 1].change, got[2024, 1].change_low, got[2024, 1].change_high) == (None, None, None)


def test_ranges_of_tiny_and_gappy_logs(spark):
    got = returns.retention_intervals(log_of(spark, [("a", 0), ("a", 1100), ("b", 1100)])).collect()
    assert [tuple(r)[:5] for r in sorted(got)] == [(2024, 1, 0, 0, 0), (2024, 2, 0, 0, 0), (2024, 3, 100, 100, 100)]
    assert all(r.change is None for r in got)


def test_reconciled_forecasts_are_the_nearest_that_add_up():
    draw = np.random.default_rng(2)
    parts = np.array([[1, 1], [1, 0], [0, 1]], float)
    base, noise = np.array([[12.0], [5.0], [4.0]]), np.array([1.0, 2.0, 4.0])
    best = blood_stocks.reconciled(base, noise, parts)
    assert best[0] == pytest.approx(best[1] + best[2])
    off = lambda x: (((x - base)[:, 0] ** 2) / noise).sum()
    assert all(off(best) <= off(parts @ (best[1:] + draw.normal(size=(2, 1)))) for _ in range(200))
    missing = blood_stocks.reconciled(np.array([[12.0], [np.nan], [4.0]]), noise, parts)
    assert missing[:, 0] == pytest.approx([12, 8, 4])


def test_stock_forecast_follows_weekdays_and_adds_up(spark):
    rows = []
    for n in range(200):
        day = DAY + datetime.timedelta(days=n)
        north, south = [10 + day.weekday(), 2, 30, 1], [5, 5, 5 + day.weekday(), 0]
        rows += [(day, "North ", None, *north), (day, "South", None, *south), (day, "Veloria", None, *(a + b for a, b in zip(north, south)))]
    rows += [(DAY, "Closed", None, 9, 9, 9, 9), (rows[-1][0], "North", None, 99, None, None, None)]
    got = blood_stocks.reconciled_forecast(spark.createDataFrame(rows, DONATIONS_STATE_GROUPS)).collect()
    assert len(got) == 2 * 3 * 5 * 28 and {r.place for r in got} == {"North", "South", "Veloria"}
    for r in got:
        if r.actual is not None:
            assert r.expected == pytest.approx(r.actual, abs=0.5)
    assert sum(r.actual is None for r in got) == 3 * 5 * 28 + 2  # the future, and the day with two counts and its sum
    young = blood_stocks.reconciled_forecast(spark.createDataFrame(rows[:1], DONATIONS_STATE_GROUPS)).collect()
    assert {(r.place, r.as_of == DAY) for r in young} == {("North", True), ("Veloria", True), ("Veloria", False)}
    assert all(r.expected is not None and r.expected >= 0 for r in young)
