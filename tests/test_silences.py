"""Alerts for silent facilities while files arrive in any order, on rows made up for the tests."""

from __future__ import annotations

import datetime
import random

from donorlens.sources.schemas import DONATIONS_FACILITY
from donorlens.streaming.silences import silent_facility_alerts

DAY = datetime.date(2024, 1, 1)


def day(n):
    return DAY + datetime.timedelta(days=n)


def arrive(spark, source, number, rows):
    table = spark.createDataFrame([(day(n), name, count) for name, n, count in rows], DONATIONS_FACILITY)
    table.coalesce(1).write.parquet(f"{source}/piece={number}")


def test_each_silence_is_raised_once_and_corrected_by_late_rows(spark, tmp_path):
    source, rest = str(tmp_path / "source"), [str(tmp_path / "checkpoint"), str(tmp_path / "table")]

    def run():
        return {tuple(r) for r in silent_facility_alerts(spark, source, *rest, snapshot_every=2).collect()}

    def told(batch):
        rows = spark.read.parquet(f"{rest[1]}/messages/batch_id={batch}").collect()
        return {(r.message, r.facility, (r.last_report - DAY).days) for r in rows}

    arrive(spark, source, 0, [("A", 0, 5), ("A ", 1, None), ("B", 0, 1), ("B", 1, 1)])
    assert run() == set() and told(0) == set()
    arrive(spark, source, 1, [("B", 2, 1), ("B", 3, 1), ("B", 8, 1)])  # nothing from A
    assert run() == {("A", day(1), None, 7), ("B", day(3), day(8), 4)}
    assert told(1) == {("raised", "A", 1), ("raised", "B", 3)}
    arrive(spark, source, 2, [("B", 9, 1)])
    assert run() == {("A", day(1), None, 8), ("B", day(3), day(8), 4)} and told(2) == set()
    arrive(spark, source, 3, [("A", 9, 0), ("B", 5, 0), ("B", 5, 0)])  # A is back; a late row leaves B silent for a day and for two
    assert run() == {("A", day(1), day(9), 7), ("B", day(5), day(8), 2)}
    assert told(3) == {("ended", "A", 1), ("withdrawn", "B", 3), ("raised", "B", 5)}
    arrive(spark, source, 4, [("A", 4, 0)])
    assert run() == {("A", day(1), day(4), 2), ("A", day(4), day(9), 4), ("B", day(5), day(8), 2)}
    assert told(4) == {("corrected", "A", 1), ("raised", "A", 4)}
    assert len(run()) == 3  # a restart without new files changes nothing


def test_order_of_arrival_does_not_matter(spark, tmp_path):
    draw = random.Random(7)
    rows = [(name, n, 1) for name in ("A", "B", "C") for n in range(60) if draw.random() < 0.4]
    results = []
    for turn in range(2):
        draw.shuffle(rows)
        source = str(tmp_path / f"source{turn}")
        for piece in range(3):
            arrive(spark, source, piece, rows[piece::3])
        found = silent_facility_alerts(spark, source, str(tmp_path / f"c{turn}"), str(tmp_path / f"t{turn}"), files_per_batch=1)
        results.append(sorted(map(tuple, found.collect()), key=str))
    assert results[0] == results[1] and results[0]
