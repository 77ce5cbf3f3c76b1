"""Level shifts, donor overlap and movement between facilities, on small tables made up for the tests."""

from __future__ import annotations

import datetime
import itertools
import random

import numpy as np
import pytest

from donorlens.operators import breaks, facilities
from donorlens.sources.schemas import DONATIONS_FACILITY, DONATIONS_STATE, SITES, VISIT_SITES

DAY = datetime.date(2024, 1, 1)


def test_cut_is_the_best_of_all():
    draw = random.Random(4)
    for _ in range(150):
        n = draw.randint(4, 11)
        counts = np.array([draw.randint(0, 3) + draw.choice([0, 0, 6]) * (i > n // 2) for i in range(n)], float)
        price = 3 * (np.diff(counts) ** 2).mean() / 2 * np.log(n)

        def cost(starts):
            parts = [counts[a:b] for a, b in zip(starts, [*starts[1:], n])]
            return round(sum(((p - p.mean()) ** 2).sum() for p in parts) + price * (len(parts) - 1), 9), len(parts)

        cuts = [[0, *c] for k in range(n) for c in itertools.combinations(range(1, n), k)]
        cuts = [c for c in cuts if all(b - a >= 2 for a, b in zip(c, [*c[1:], n]))]
        assert cost(breaks.level_starts(counts, shortest=2)) == min(map(cost, cuts))


def test_planted_shifts_are_found_and_steady_series_have_none(spark):
    draw = np.random.default_rng(0)
    days = [DAY + datetime.timedelta(days=i) for i in range(400)]
    noise = draw.integers(-5, 6, 400)
    rows = [(d, " Clinic" if i % 2 else "Clinic ", int(50 + 20 * (i >= 150) - 35 * (i >= 300) + noise[i])) for i, d in enumerate(days)]
    rows += [(days[0], "Clinic", rows[0][2]), (days[7], "Clinic", 9_999), (days[8], "Clinic", None)]  # a repeat, a doubtful day, a null
    rows += [(d, "Short", i) for i, d in enumerate(days[:55])]
    states = [(d, "Veloria", 100 + int(noise[i])) for i, d in enumerate(days)] + [(d, "North", 7) for d in days]
    found = breaks.count_breaks(spark.createDataFrame(states, DONATIONS_STATE), spark.createDataFrame(rows, DONATIONS_FACILITY)).collect()
    assert sorted((r.level, r.place, r.date) for r in found) == [("facility", "Clinic", days[150]), ("facility", "Clinic", days[300])]
    assert [abs(r.mean_after - r.mean_before - shift) < 2 for r, shift in zip(sorted(found), (20, -35))] == [True, True]


def visits_at(spark, rows):
    """Rows of donor, day number and site."""
    return spark.createDataFrame([(donor, DAY + datetime.timedelta(days=day), site) for donor, day, site in rows], VISIT_SITES)


def site_table(spark, count):
    return spark.createDataFrame([(n, f"Site {n}", None) for n in range(1, count + 1)], SITES)


def test_overlap_of_any_months_comes_from_the_stored_sketches(spark, tmp_path):
    draw = random.Random(2)
    homes = {1: range(0, 3000), 2: range(2000, 5000), 3: range(9000, 9100)}
    rows = [(f"{d:016x}", draw.choice([0, 40]) if site == 1 else 40, site) for site, donors in homes.items() for d in donors for _ in range(2)]
    rows += [(None, 0, 4), ("0" * 16, 0, 4), ("f", 0, 99), ("f", 0, None)]
    rows = [r for r in rows if r[0] != "0" * 16 or r[2] == 4]
    path = str(tmp_path / "donors")
    facilities.site_month_donors(visits_at(spark, rows), site_table(spark, 4)).write.parquet(path)
    month_donors = spark.read.parquet(path)
    for first, last, days in ((None, None, (0, 40)), (DAY, DAY, (0,)), (datetime.date(2024, 2, 1), None, (40,))):
        inside = {}
        for donor, day, site in rows:
            if day in days and site in homes and donor:
                inside.setdefault(site, set()).add(donor)
        got = {(r.site_a, r.site_b): r for r in facilities.site_overlap(month_donors, first, last).collect()}
        assert set(got) == set(itertools.combinations(sorted(inside), 2))
        for (a, b), r in got.items():
            assert abs(r.donors_a - len(inside[a])) <= 0.05 * len(inside[a]) and abs(r.donors_b - len(inside[b])) <= 0.05 * len(inside[b])
            assert abs(r.shared - len(inside[a] & inside[b])) <= 0.05 * len(inside[a] | inside[b])


def average_walk(start, moves):
    """The start's average over 2^40 steps: the sum of the first 2n steps is that of n, and again n steps later."""
    total, ahead, n = np.eye(len(moves)), moves, 1
    for _ in range(40):
        total, ahead = (total + ahead @ total) / 2, ahead @ ahead
        ahead /= ahead.sum(axis=1, keepdims=True)
        n *= 2
    return start @ total


@pytest.mark.parametrize("block", [3, 512])
def test_long_run_equals_a_dense_solution(spark, block):
    """Two groups with a rare one-way move between them, two facilities that only swap donors, and one nobody leaves."""
    steps = {(1, 1): 500, (1, 2): 40, (2, 1): 10, (2, 2): 300, (2, 3): 1, (3, 4): 7, (4, 3): 9, (4, 4): 90, (5, 6): 3, (6, 5): 3}
    latest = {1: 50, 2: 30, 3: 1, 5: 10, 6: 2, 7: 7}
    rows = [(*pair, n) for pair, n in steps.items()] + [(site, None, n) for site, n in latest.items()]
    got = facilities.long_run_shares(spark.createDataFrame(rows, "site_id long, next_site_id long, steps long"), block)
    moves, start = np.zeros((7, 7)), np.array([latest.get(n, 0) for n in range(1, 8)]) / 100
    for (a, b), n in steps.items():
        moves[a - 1, b - 1] = n
    moves[6, 6] = 1
    expected = average_walk(start, moves / moves.sum(axis=1, keepdims=True))
    shares = {r.site_id: r.long_run_share for r in got.collect()}
    assert np.allclose([shares.get(n, 0) for n in range(1, 8)], expected, rtol=1e-6, atol=1e-9)


def test_steps_and_movement(spark):
    rows = [("a", 0, 1), ("a", 0, 1), ("a", 5, 2), ("a", 9, 2), ("b", 3, 2), ("b", 4, 1), ("b", 4, 2), ("b", 6, 3), ("c", 1, 3)]
    rows += [("c", 2, 9), ("c", 3, None), (None, 1, 1), ("0" * 16, 1, 1), ("0" * 16, 2, 2)]
    steps = facilities.site_steps(visits_at(spark, rows), site_table(spark, 4))
    assert {tuple(r) for r in steps.collect()} == {(1, 2, 1), (2, 2, 1), (2, 3, 1), (2, None, 1), (3, None, 2)}
    got = {r.site_id: tuple(r)[1:5] for r in facilities.site_movement(steps).collect()}
    assert got == {1: (0, 0, 1, 0), 2: (1, 1, 1, 1), 3: (2, 0, 0, 1)}
    assert abs(facilities.site_movement(steps).agg({"long_run_share": "sum"}).first()[0] - 1) < 1e-9
