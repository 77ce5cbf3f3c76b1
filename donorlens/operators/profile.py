"""Data-quality checks: column profiles, domains, reconciliations and reporting gaps."""

from __future__ import annotations

from collections.abc import Mapping
import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import lenient_count, percent, zero_if_null
from donorlens.operators.lifecycle import first_time_donors
from donorlens.operators.trends import TOTAL_LABEL, national_rows, new_donors_by_year


def null_profile(df: DataFrame) -> DataFrame:
    """Number of null values per column, in one scan.

    Empty strings and texts such as ``n/a`` are values, not nulls.  An empty
    table gives 0 for every column.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], [f"`{c}`" for c in df.columns], "column_name", "null_count").select(
        "column_name", F.col("null_count").cast("bigint").alias("null_count")
    )


def schema_profile(df: DataFrame) -> DataFrame:
    """Each column with its Spark type in simple form (``date``, ``string``, ``bigint``, ``int``).

    Read from the table's schema; no data is scanned.
    """
    rows = [(field.name, field.dataType.simpleString()) for field in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string")


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type and null count of every column of every table, one scan per table."""
    parts = []
    for name, df in tables.items():
        parts.append(
            schema_profile(df)
            .join(F.broadcast(null_profile(df)), "column_name")
            .select(F.lit(name).alias("table_name"), "column_name", "data_type", "null_count")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def distinct_values(df: DataFrame, column: str = "state") -> DataFrame:
    """The domain of one column, null included once if present.

    Text is compared exactly, so case, trailing spaces and accents make
    values distinct.  A column that does not exist raises.
    """
    if column not in df.columns:
        raise ValueError(f"no column {column!r}; the table has {df.columns}")
    return df.select(F.col(f"`{column}`").cast("string").alias("value")).distinct()


def reconcile_totals(
    daily: DataFrame, total: str = TOTAL_LABEL, date: datetime.date | None = None, value: str = "daily"
) -> DataFrame:
    """Per date: the sum of the parts, the published national total and whether they match.

    Parts are all rows whose state is not exactly the label, a null state
    and trailing-space variants included.
    """
    if date is not None:
        daily = daily.where(F.col("date") == F.lit(date))
    is_total = F.col("state").eqNullSafe(F.lit(total))
    return (
        daily.groupBy("date")
        .agg(
            zero_if_null(F.sum(F.when(~is_total, F.col(value)))).cast("bigint").alias("parts_sum"),
            zero_if_null(F.sum(F.when(is_total, F.col(value)))).cast("bigint").alias("reported_total"),
        )
        .withColumn("matches", F.col("parts_sum") == F.col("reported_total"))
    )


def reconcile_newdonor_totals(newdonors: DataFrame, total: str = TOTAL_LABEL) -> DataFrame:
    """Per date: national new-donor row against the sum of the states, counting unreadable values.

    A value that does not read as a number counts as 0 and is counted in
    ``unreadable``.
    """
    parsed = newdonors.withColumn("_n", lenient_count("total"))
    is_total = F.col("state").eqNullSafe(F.lit(total))
    return (
        parsed.groupBy("date")
        .agg(
            zero_if_null(F.sum(F.when(~is_total, F.col("_n")))).cast("bigint").alias("parts_sum"),
            zero_if_null(F.sum(F.when(is_total, F.col("_n")))).cast("bigint").alias("reported_total"),
            F.count_if(F.col("_n").isNull()).alias("unreadable"),
        )
        .withColumn("matches", F.col("parts_sum") == F.col("reported_total"))
    )


def missing_report_days(counts: DataFrame, entity: str = "state") -> DataFrame:
    """Days on which an entity (state or facility) sent no row, within its own first..last dates.

    Each entity's set of reporting days is gathered with map-side partial
    aggregation (a set holds at most one entry per calendar day, however
    many rows the entity sent), then the days of its own calendar that are
    not in the set are listed with a hash-based ``array_except``.  One scan,
    one shuffle.  A row with a null count still counts as sent.
    """
    sent = (
        counts.where(F.col(entity).isNotNull())
        .groupBy(F.col(entity).alias("entity"))
        .agg(F.collect_set("date").alias("days"))
    )
    calendar = F.sequence(F.array_min("days"), F.array_max("days"))
    return sent.select("entity", F.explode(F.array_except(calendar, F.col("days"))).alias("date"))


def _year_grid(df: DataFrame, lo: int, hi: int) -> DataFrame:
    return df.sparkSession.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))


def donation_volume_reconciliation(
    daily: DataFrame, visits: DataFrame, lo: int = 2012, hi: int = 2024, total: str = TOTAL_LABEL
) -> DataFrame:
    """Per year: published national donations against visit rows in the log, and the coverage."""
    published = (
        national_rows(daily, total)
        .groupBy(F.year("date").alias("year"))
        .agg(F.sum("daily").alias("published"))
    )
    logged = visits.groupBy(F.year("visit_date").alias("year")).agg(F.count(F.lit(1)).alias("logged"))
    joined = (
        _year_grid(daily, lo, hi)
        .join(F.broadcast(published), "year", "left")
        .join(F.broadcast(logged), "year", "left")
        .select(
            "year",
            zero_if_null(F.col("published")).cast("bigint").alias("published"),
            zero_if_null(F.col("logged")).cast("bigint").alias("logged"),
        )
    )
    return joined.withColumns(
        {
            "difference": F.col("published") - F.col("logged"),
            "coverage_pct": percent(F.col("logged"), F.col("published")),
        }
    )


def new_donor_reconciliation(
    newdonors: DataFrame, visits: DataFrame, lo: int = 2012, hi: int = 2024, total: str = TOTAL_LABEL
) -> DataFrame:
    """Per year: published national new donors against first-time donors found in the log."""
    published = new_donors_by_year(newdonors, lo, hi, total).select("year", F.col("new_donors").alias("published"))
    from_log = first_time_donors(visits).select("year", F.col("new_donors").alias("from_log"))
    joined = (
        _year_grid(newdonors, lo, hi)
        .join(F.broadcast(published), "year", "left")
        .join(F.broadcast(from_log), "year", "left")
        .select(
            "year",
            zero_if_null(F.col("published")).cast("bigint").alias("published"),
            zero_if_null(F.col("from_log")).cast("bigint").alias("from_log"),
        )
    )
    return joined.withColumn("difference", F.col("published") - F.col("from_log"))
