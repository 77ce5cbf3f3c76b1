"""The history of published versions, on small versions made up for the tests."""

from __future__ import annotations

import datetime
import random
from collections import Counter

from donorlens.sources.schemas import DONATIONS_STATE
from donorlens.streaming.history import add_versions, extended_history, known_at, read_history

DAY = datetime.date(2024, 1, 1)
STAMPS = [f"2024010{n}T060000Z" for n in range(1, 8)]


def made_up_versions(seed):
    draw = random.Random(seed)
    pool = [(DAY, "North", 1), (DAY, "North", None), (DAY, None, 1), (None, None, None), (DAY, "South", 5)]
    held = {stamp: [row for row in pool for _ in range(draw.choice([0, 1, 1, 2]))] for stamp in STAMPS}
    held[STAMPS[3]] = []  # a version without rows
    held[STAMPS[5]] = held[STAMPS[4]]  # one that changes nothing
    return held


def as_table(spark, held, stamps):
    rows = [(*row, stamp) for stamp in stamps for row in held[stamp]]
    return spark.createDataFrame(rows, "date date, state string, daily long, version string")


def test_every_version_can_be_rebuilt(spark):
    held = made_up_versions(1)
    history = extended_history(None, as_table(spark, held, STAMPS), STAMPS).cache()
    assert history.columns == ["date", "state", "daily", "copies", "valid_from", "valid_to"]
    for stamp in STAMPS:
        assert Counter(map(tuple, known_at(history, stamp).collect())) == Counter(held[stamp])
    assert known_at(history, "2023").count() == 0
    assert Counter(map(tuple, known_at(history, datetime.date(2024, 1, 2)).collect())) == Counter(held[STAMPS[1]])
    keys = [tuple(r)[:3] + (r.valid_from,) for r in history.collect()]
    assert len(keys) == len(set(keys))


def test_one_by_one_gives_the_same_as_all_at_once(spark, tmp_path):
    held = made_up_versions(2)
    expected = Counter(map(tuple, extended_history(None, as_table(spark, held, STAMPS), STAMPS).collect()))
    store = str(tmp_path / "store")
    assert read_history(spark, store, DONATIONS_STATE).count() == 0
    for upto in (1, 2, 4, 4, 7):  # one of them is repeated
        stored = add_versions(spark, store, as_table(spark, held, STAMPS[:upto]), DONATIONS_STATE, STAMPS[:upto])
    assert Counter(map(tuple, stored.collect())) == expected
    assert Counter(map(tuple, add_versions(spark, store, as_table(spark, held, []), DONATIONS_STATE).collect())) == expected
