"""Tables kept up to date as new files of a log arrive.

The sink of each maintained table is an upsert log: the changed rows of
micro-batch B are written to ``<table>/log/batch_id=B/`` (a replay rewrites
the same folder).  Writes cost only what changed.  Every ``snapshot_every``
batches the current table is written whole to ``<table>/snapshot/upto=B/``;
a reader takes the latest snapshot plus the log batches after it (both
pruned by partition) and merges the rows of each key, so reads do not grow
with the age of the stream.  Late rows count fully: there is no watermark,
because a visit months late still changes its day's or donor's totals.

There are two kinds of log:

* Tables with a key per day are Structured Streaming aggregations in update
  mode.  The state store keeps the running value per key, and a key's latest
  row is its current one.
* Tables with a key per donor and year would need a state as large as the
  donor base, held in executor memory.  Their micro-batches write what they
  add to each key instead, and a key's value is the sum of its rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.operators.lifecycle import new_vs_returning_from_repeats
from donorlens.sources.schemas import DONATIONS_STATE, VISITS


SNAPSHOT_EVERY = 50


def upsert_batch(
    changed: DataFrame,
    table: str,
    batch_id: int,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot_every: int = SNAPSHOT_EVERY,
    additive: bool = False,
) -> None:
    """Write one micro-batch's changed rows, and a snapshot every ``snapshot_every`` batches.

    With ``additive``, the rows hold what the batch adds to each key, not the
    key's new value.  A replay of the batch rewrites the same folders with the
    same rows.
    """
    root = table.rstrip("/")
    changed.select(*keys, *values).write.mode("overwrite").parquet(f"{root}/log/batch_id={int(batch_id)}")
    if (int(batch_id) + 1) % snapshot_every == 0:
        spark = changed.sparkSession
        current_rows(spark, root, keys, values, int(batch_id), additive).write.mode("overwrite").parquet(
            f"{root}/snapshot/upto={int(batch_id)}"
        )


def _latest_snapshot(spark: SparkSession, root: str, upto: int | None) -> tuple[DataFrame | None, int]:
    try:
        snapshots = spark.read.parquet(f"{root}/snapshot")
        if upto is not None:
            snapshots = snapshots.where(F.col("upto") < upto)
        newest = snapshots.agg(F.max("upto")).first()[0]
    except AnalysisException:
        return None, -1
    if newest is None:
        return None, -1
    return snapshots.where(F.col("upto") == newest).drop("upto"), int(newest)


def _unmerged_rows(
    spark: SparkSession, table: str, keys: Sequence[str], values: Sequence[str], upto: int | None
) -> DataFrame:
    """The latest snapshot and the later log rows, with their ``batch_id``: one or more rows for each key."""
    root = table.rstrip("/")
    snapshot, since = _latest_snapshot(spark, root, upto)
    log = spark.read.parquet(f"{root}/log").where(F.col("batch_id") > since)
    if upto is not None:
        log = log.where(F.col("batch_id") <= upto)
    log = log.select(*keys, *values, F.col("batch_id").cast("bigint").alias("batch_id"))
    if snapshot is not None:
        log = log.unionByName(snapshot.select(*keys, *values, F.lit(since).cast("bigint").alias("batch_id")))
    return log


def current_rows(
    spark: SparkSession,
    table: str,
    keys: Sequence[str],
    values: Sequence[str],
    upto: int | None = None,
    additive: bool = False,
) -> DataFrame:
    """The current value of every key: its latest row, or the sum of its rows in an ``additive`` table.

    With ``upto``, the table as it stood after micro-batch ``upto``.
    """
    merged = [(F.sum(c) if additive else F.max_by(c, "batch_id")).alias(c) for c in values]
    return _unmerged_rows(spark, table, keys, values, upto).groupBy(*keys).agg(*merged).select(*keys, *values)


def _run(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    (
        stream.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )


def _file_stream(spark: SparkSession, source: str, schema: StructType, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def visits_per_day_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep the number of visit rows per visit date as visit files arrive in ``source``."""
    counts = _file_stream(spark, source, VISITS, files_per_batch).groupBy("visit_date").agg(
        F.count(F.lit(1)).alias("visits")
    )
    keys, values = ["visit_date"], ["visits"]
    _run(counts, lambda batch, batch_id: upsert_batch(batch, table, batch_id, keys, values, snapshot_every), checkpoint)
    return current_rows(spark, table, keys, values)


DONOR_YEAR_KEYS, DONOR_YEAR_VALUES = ["donor_id", "year"], ["donation_count"]


def _donor_years(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    """Donor and year of each arriving visit row; rows without a donor id are left out."""
    visits = _file_stream(spark, source, VISITS, files_per_batch).where(F.col("donor_id").isNotNull())
    return visits.select("donor_id", F.year("visit_date").alias("year"))


def _add_donor_years(batch: DataFrame, table: str, batch_id: int, snapshot_every: int) -> None:
    """Add one micro-batch's visit rows to the maintained donor-year counts."""
    counts = batch.groupBy(*DONOR_YEAR_KEYS).agg(F.count(F.lit(1)).alias("donation_count"))
    upsert_batch(counts, table, batch_id, DONOR_YEAR_KEYS, DONOR_YEAR_VALUES, snapshot_every, additive=True)


def donor_year_counts_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep visit rows per (donor, year) as visit files arrive; rows without a donor id are left out."""
    _run(
        _donor_years(spark, source, files_per_batch),
        lambda batch, batch_id: _add_donor_years(batch, table, batch_id, snapshot_every),
        checkpoint,
    )
    return current_rows(spark, table, DONOR_YEAR_KEYS, DONOR_YEAR_VALUES, additive=True)


def new_vs_returning_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep distinct new and returning donors per year as visit files arrive.

    The donor-year counts are maintained as in ``donor_year_counts_stream``;
    after every micro-batch the yearly table is rebuilt from them and
    replaced, so a late visit that moves a donor's first year earlier
    revises every year it affects.
    """
    donor_years_table = f"{table.rstrip('/')}/donor_years"
    yearly_table = f"{table.rstrip('/')}/yearly"
    yearly_values = ["new_donors", "returning_donors"]

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        _add_donor_years(batch, donor_years_table, batch_id, snapshot_every)
        donor_years = _unmerged_rows(spark, donor_years_table, DONOR_YEAR_KEYS, DONOR_YEAR_VALUES, upto=batch_id)
        yearly = new_vs_returning_from_repeats(donor_years)
        upsert_batch(yearly, yearly_table, batch_id, ["year"], yearly_values, snapshot_every)

    _run(_donor_years(spark, source, files_per_batch), on_batch, checkpoint)
    return current_rows(spark, yearly_table, ["year"], yearly_values).where(
        F.col("new_donors") + F.col("returning_donors") > 0
    )


def reconcile_totals_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    total: str = "Veloria",
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Keep each day's national row checked against its states as count files arrive.

    Re-sent rows arriving later change their day's sums.
    """
    is_total = F.col("state").eqNullSafe(F.lit(total))
    sums = (
        _file_stream(spark, source, DONATIONS_STATE, files_per_batch)
        .groupBy("date")
        .agg(
            F.sum(F.when(~is_total, F.col("daily"))).alias("parts_sum"),
            F.sum(F.when(is_total, F.col("daily"))).alias("reported_total"),
        )
    )
    keys, values = ["date"], ["parts_sum", "reported_total"]
    _run(sums, lambda batch, batch_id: upsert_batch(batch, table, batch_id, keys, values, snapshot_every), checkpoint)
    current = current_rows(spark, table, keys, values)
    return current.select(
        "date",
        F.coalesce("parts_sum", F.lit(0)).cast("bigint").alias("parts_sum"),
        F.coalesce("reported_total", F.lit(0)).cast("bigint").alias("reported_total"),
    ).withColumn("matches", F.col("parts_sum") == F.col("reported_total"))


__all__ = [
    "current_rows",
    "donor_year_counts_stream",
    "new_vs_returning_stream",
    "reconcile_totals_stream",
    "upsert_batch",
    "visits_per_day_stream",
]
