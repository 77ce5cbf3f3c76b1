"""Input that can't be read raises or is counted right; nothing is lost without an error."""

from __future__ import annotations

import datetime

import pytest

from donorlens.functions.numbers import lenient_count
from donorlens.operators import lapsed, profile, trends
from donorlens.sources.csv import files_by_header, read_csv_by_name
from donorlens.sources.schemas import DONATIONS_STATE, NEWDONORS_STATE, VISITS
from donorlens.streaming.ingest import ingest_batch, ingest_new_files
from donorlens.streaming.versions import read_versions
from pyspark.sql import functions as F

HEADER = "date,state,daily,blood_a,blood_b,blood_o,blood_ab\n"


@pytest.mark.parametrize("row", ["01/02/2024,North,1,1,0,0,0", "2024-01-02,North,12 units,1,0,0,0"])
def test_fields_that_do_not_parse_raise(spark, tmp_path, row):
    path = tmp_path / "counts.csv"
    path.write_text(HEADER + row + "\n")
    with pytest.raises(Exception, match="can't be read as"):
        read_csv_by_name(spark, str(path), DONATIONS_STATE).collect()


def test_counts_are_read_as_numbers(spark):
    texts = ["1.5", "1.5", "45d", "0x1p3", " 7 ", "-", "n/a", "", None, " 4. ", "NaN", "Infinity"]
    rows = spark.createDataFrame([(t,) for t in texts], "total string")
    assert rows.agg(F.sum(lenient_count("total")).cast("bigint")).first()[0] == 14
    assert rows.where(lenient_count("total").isNull()).count() == 8


@pytest.mark.parametrize("space", ["\u3000", "\u2003", "\u00a0", "\u0085 ", "\t", "\u2028"])
def test_counts_are_read_after_any_white_space(spark, space):
    day = datetime.date(2024, 3, 1)
    rows = [(day, "North", f"{space}45{space}"), (day, "Veloria", f"{space}45")]
    newdonors = spark.createDataFrame(rows, NEWDONORS_STATE)
    assert {r.year: r.new_donors for r in trends.new_donors_by_year(newdonors).collect()}[2024] == 45
    assert {r.year: r.new_donors for r in trends.new_donors_state_year(newdonors).collect()}[2024] == 45
    checked = profile.reconcile_newdonor_totals(newdonors).first()
    assert checked.matches and checked.parts_sum == 45
    yearly = profile.new_donor_reconciliation(newdonors, spark.createDataFrame([], VISITS))
    assert {r.year: r.published for r in yearly.collect()}[2024] == 45


def land(root, version, name, *rows):
    folder = root / version
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(HEADER + "".join(f"2024-01-0{i},North,{i},,,,\n" for i in rows))


def test_a_later_file_does_not_bring_old_rows_back(spark, tmp_path):
    landing, rest = tmp_path / "landing", (str(tmp_path / "checkpoint"), str(tmp_path / "store"))
    land(landing, "version=20240101T000000Z", "a.csv", 1, 2)
    assert ingest_new_files(spark, str(landing), *rest).count() == 2
    land(landing, "version=20240101T000000Z", "b.csv", 3)
    assert [r.daily for r in ingest_new_files(spark, str(landing), *rest).collect()] == [3]
    land(landing, "version=yesterday", "c.csv", 4)
    with pytest.raises(Exception, match="no folder version="):
        ingest_new_files(spark, str(landing), *rest)


def test_jobs_do_not_grow_with_the_number_of_files(spark, tmp_path):
    """Made-up counts in many files of two headers and two versions; one file name needs escaping."""

    def jobs_of(group, files):
        for i in range(files):
            order = ["date", "state", "daily"] if i % 3 else ["state", "date", "daily"]
            values = {"date": "2024-01-02", "state": '"North, upper"', "daily": str(i)}
            folder = tmp_path / group / f"version=2024010{1 + i % 2}T000000Z"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"part {i}%20é.csv").write_text("\n" + ",".join(order) + "\n" + ",".join(values[c] for c in order) + "\n")
        listed = [(str(p), p.parent.name[8:]) for p in sorted((tmp_path / group).rglob("*.csv"))]
        batch = spark.createDataFrame(listed, "path string, version string")
        spark.sparkContext.setJobGroup(group, group)
        store = str(tmp_path / f"{group}-store")
        ingest_batch(spark, batch, 0, store, DONATIONS_STATE)
        count = len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))
        spark.sparkContext.setJobGroup("other", "other")
        rows = read_versions(spark, store, DONATIONS_STATE).collect()
        assert sorted((r.daily, r.version[7], r.state) for r in rows) == [(i, str(1 + i % 2), "North, upper") for i in range(files)]
        return count

    assert jobs_of("few", 4) == jobs_of("many", 30)


def test_a_csv_file_without_header_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER)
    (tmp_path / "b.csv").write_text("\n")
    with pytest.raises(ValueError, match="without a header"):
        files_by_header(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])


def test_latest_rows_need_no_sort(spark):
    visits = spark.createDataFrame([], VISITS)
    plan = lapsed.lapsed_last_visit(visits)._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
