"""Alerts for facilities that stop reporting, kept up to date as count files arrive.

The stream's state holds the days reported by each facility.  A micro-batch
writes only the facilities it changed.  Whether a facility is silent now depends
on the latest date of all of them, so the alerts are read from that small table:
a facility needn't send anything for its alert to appear.  Beside the alerts there
is a log of messages.  It says once for each silence that it was raised, and later
that it ended, was corrected or was withdrawn because late rows filled it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.functions.numbers import trimmed
from donorlens.sources.schemas import DONATIONS_FACILITY
from donorlens.streaming.ingest import run_available
from donorlens.streaming.maintained import SNAPSHOT_EVERY, current_rows, upsert_batch

MIN_DAYS = 2
ALERT = ["facility", "last_report", "next_report", "silent_days"]
VALUES = ["latest", "gaps"]


def silences(facilities: DataFrame, min_days: int = MIN_DAYS) -> DataFrame:
    """Every silence of at least ``min_days`` days, from each facility's latest date and gaps between reports."""
    newest = facilities.select(F.max("latest")).scalar()
    now = F.struct(F.col("latest").alias("last_report"), F.lit(None).cast("date").alias("next_report"))
    gaps = facilities.where("facility is not null").select("facility", F.inline(F.concat("gaps", F.array(now))))
    days = F.datediff(F.coalesce(F.date_sub("next_report", 1), newest), "last_report")
    return gaps.withColumn("silent_days", days).where(F.col("silent_days") >= min_days)


def messages(before: DataFrame, after: DataFrame) -> DataFrame:
    """What to tell about the alerts of a micro-batch: those raised, ended, corrected or withdrawn by it.

    An ongoing silence that only got longer gives no message.
    """
    old = before.select("facility", "last_report", F.struct("next_report", "silent_days").alias("old"))
    new = after.select("facility", "last_report", F.struct("next_report", "silent_days").alias("new"))
    was, is_ = F.col("old.next_report"), F.col("new.next_report")
    kind = F.when(F.col("old").isNull(), "raised").when(F.col("new").isNull(), "withdrawn").when(was.isNull(), "ended").otherwise("corrected")
    changed = new.join(old, ["facility", "last_report"], "full").where(F.col("old").isNull() | F.col("new").isNull() | ~was.eqNullSafe(is_))
    return changed.select(kind.alias("message"), "facility", "last_report", F.inline(F.array(F.coalesce("new", "old"))))


def silent_facility_alerts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    table: str,
    min_days: int = MIN_DAYS,
    files_per_batch: int | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> DataFrame:
    """Processes all new facility count files and returns the alerts: facility, last_report, next_report, silent_days.

    ``next_report`` is null while the silence lasts.  Any row is a report, also
    one without a count.  The messages of each micro-batch are in
    ``<table>/messages/batch_id=B``; a replay after a failure rewrites the same
    ones, so no silence is raised twice.
    """
    facilities = f"{table.rstrip('/')}/facilities"
    reader = spark.readStream.schema(DONATIONS_FACILITY)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    reported = reader.parquet(source).groupBy(trimmed(F.col("hospital")).alias("facility")).agg(F.sort_array(F.collect_set("date")).alias("days"))

    def alerts(upto: int | None = None) -> DataFrame:
        return silences(current_rows(spark, facilities, ["facility"], VALUES, upto), min_days)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        following = F.slice("days", F.lit(2), F.size("days"))
        waits = F.arrays_zip(F.col("days").alias("last_report"), following.alias("next_report"))
        gaps = F.filter(waits, lambda w: F.datediff(w["next_report"], w["last_report"]) > 1)
        changed = batch.where(F.size("days") > 0).select("facility", F.array_max("days").alias("latest"), gaps.alias("gaps"))
        upsert_batch(changed, facilities, batch_id, ["facility"], VALUES, snapshot_every)
        after = alerts(batch_id)
        told = messages(alerts(batch_id - 1) if batch_id else after.limit(0), after)
        told.write.mode("overwrite").parquet(f"{table.rstrip('/')}/messages/batch_id={int(batch_id)}")

    run_available(spark, reported, on_batch, checkpoint, output_mode="update")
    return alerts().select(*ALERT)
