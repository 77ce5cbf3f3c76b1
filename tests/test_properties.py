"""Random small visit logs checked against brute-force Python versions of the analyses."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from donorlens.operators import cohorts, lapsed, lifecycle
from donorlens.sources.schemas import VISITS

START = datetime.date(2019, 1, 1)
# Made-up donor ids; the first is the card-missing placeholder, which the
# strategy favours so that one id holds many rows.
DONORS = ["0000000000000000", "a1", "b2", "c3", "d4", None]
row = st.tuples(
    st.sampled_from(DONORS + ["0000000000000000"] * 4),
    st.integers(min_value=0, max_value=4 * 365).map(lambda d: START + datetime.timedelta(days=d)),
    st.sampled_from([1970, 1985, 2001, None]),
)
logs = st.lists(row, min_size=0, max_size=40).flatmap(
    lambda rows: st.lists(st.sampled_from(rows), max_size=15).map(lambda extra: rows + extra) if rows else st.just(rows)
)


def brute_cohorts(rows, k):
    years = [d.year for _, d, _ in rows]
    if not years:
        return {}
    per = Counter((donor, d.year) for donor, d, _ in rows if donor is not None)
    active = {key for key in per}
    out = {}
    for y in range(min(years), max(years) + 1):
        cohort = {donor for (donor, yy), c in per.items() if yy == y and c >= k}
        for n in range(0, max(years) - y + 1):
            kept = sum(1 for donor in cohort if (donor, y + n) in active)
            pct = round(kept / len(cohort) * 100) if cohort else 0
            out[(y, n)] = (len(cohort), kept, pct)
    return out


def brute_gaps(rows):
    by_donor = defaultdict(list)
    for donor, d, b in rows:
        if donor is not None:
            by_donor[donor].append((d, b))
    out = []
    for donor, visits in by_donor.items():
        visits.sort(key=lambda v: (v[0], v[1] is not None, v[1] or 0))
        prev = None
        for d, b in visits:
            out.append((donor, d, b, prev, None if prev is None else (d - prev).days))
            prev = d
    return sorted(out, key=str)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=logs)
def test_against_brute_force(spark, rows):
    visits = spark.createDataFrame(rows, VISITS)

    got_dy = {(r.donor_id, r.year): r.donation_count for r in lifecycle.donor_year_counts(visits).collect()}
    assert got_dy == dict(Counter((donor, d.year) for donor, d, _ in rows if donor is not None))

    for k in (1, 2):
        got = {(r.cohort_year, r.years_since): (r.cohort_size, r.retained, r.pct) for r in cohorts.cohort_retention(visits, k).collect()}
        assert got == brute_cohorts(rows, k)

    gaps = lifecycle.visit_gaps(visits).where("donor_id is not null").collect()
    assert sorted(((r.donor_id, r.visit_date, r.birth_date, r.previous_visit_date, r.days_between_visits) for r in gaps), key=str) == brute_gaps(rows)

    first = {}
    for donor, d, _ in rows:
        if donor is not None:
            first[donor] = min(first.get(donor, d), d)
    seen = {(donor, d.year) for donor, d, _ in rows if donor is not None}
    expected = Counter()
    for donor, y in seen:
        expected[(y, first[donor].year == y)] += 1
    got_nvr = {r.year: (r.new_donors, r.returning_donors) for r in lifecycle.new_vs_returning(visits).collect()}
    assert got_nvr == {y: (expected[(y, True)], expected[(y, False)]) for y in {y for _, y in seen}}

    gap_rows = brute_gaps(rows)
    for h in (1, 2):
        rate = {r.horizon_years: r.return_visits for r in lifecycle.return_rate(visits, (h,)).collect()}
        want = sum(1 for donor, d, _, _, gap in gap_rows if gap is not None and d.year > first[donor].year and gap <= 365 * h)
        assert rate[h] == want

    if rows:
        latest = max(d for _, d, _ in rows)
        last = {}
        for donor, d, _ in rows:
            if donor is not None:
                last[donor] = max(last.get(donor, d), d)
        want_lapsed = {donor for donor, d in last.items() if d <= latest - datetime.timedelta(days=365)}
        assert {r.donor_id for r in lapsed.lapsed_donors(visits).collect()} == want_lapsed
