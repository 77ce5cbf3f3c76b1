"""Versioned storage of republished tables.

A version stamp is the UTC time of publication, ``yyyyMMddTHHmmssZ``; stamps
compare correctly as text.  Ingested rows are kept under
``<store>/version=<stamp>/batch=<micro-batch id>/``: a replayed micro-batch
rewrites only its own folder, so a version split over several micro-batches
is never clobbered and a replay never doubles rows.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

VERSION_IN_PATH = r"version=([0-9]{8}T[0-9]{6}Z)"


def version_of_path(path_col: str = "path"):
    """The version stamp found in a file path, or empty text when there is none."""
    return F.regexp_extract(F.col(path_col), VERSION_IN_PATH, 1)


def write_version_batch(rows: DataFrame, store: str, batch_id: int) -> None:
    """Write rows that carry a ``version`` column for one micro-batch; a replay replaces them."""
    (
        rows.withColumn("batch", F.lit(int(batch_id)))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", "batch")
        .parquet(store)
    )


def read_versions(spark: SparkSession, store: str, schema: StructType, batches: list[int] | None = None) -> DataFrame:
    """All ingested rows of a store with their ``version`` stamp, or those of some micro-batches."""
    full = StructType([*schema.fields, StructField("version", StringType()), StructField("batch", LongType())])
    rows = spark.read.schema(full).option("basePath", store).parquet(store)
    if batches is not None:
        rows = rows.where(F.col("batch").isin(batches))
    return rows.select(*schema.fieldNames(), "version")


def current_snapshot(versions: DataFrame, as_of: datetime.date | None = None) -> DataFrame:
    """The rows of the newest version only, without the ``version`` column.

    Rows of older versions never appear, even for keys the newest version
    dropped.  With ``as_of``, rows are returned only if the newest stamp's
    UTC calendar date is ``as_of``.  The newest stamp is a scalar subquery, so
    a store partitioned by version is pruned to one version at run time.
    """
    newest = versions.select(F.max("version")).scalar()
    current = versions.where(F.col("version") == newest)
    if as_of is not None:
        current = current.where(F.to_date(F.substring(newest, 1, 8), "yyyyMMdd") == F.lit(as_of))
    return current.drop("version")


def publication_changes(versions: DataFrame) -> DataFrame:
    """What each version of the daily counts added, removed or revised against the version before it.

    ``versions`` has version, state, date and daily.  Returns one row per version,
    state and date whose counts differ, in any order and with repeats and nulls:
    ``change`` and the sums of both versions, null where a version has no row.
    The first version gives no rows.  Every row is counted for its own version
    and, with the opposite sign, for the next one, so no version is joined to
    another.
    """
    order = Window.orderBy("version")  # a row for each version
    stamps = versions.select("version").distinct()
    stamps = stamps.select("version", F.lag("version").over(order).alias("before"), F.lead("version").over(order).alias("after"))
    own = F.when(F.col("before").isNotNull(), F.col("version"))
    sides = F.array(F.struct(own.alias("version"), F.lit(True).alias("new")), F.struct(F.col("after").alias("version"), F.lit(False).alias("new")))
    seen = (
        versions.join(F.broadcast(stamps), "version")
        .select("state", "date", "daily", F.explode(sides).alias("side"))
        .select("side.*", "state", "date", "daily")
        .where(F.col("version").isNotNull())
    )
    values = seen.groupBy("version", "state", "date", "daily").agg(F.count_if("new").alias("new"), F.count_if(~F.col("new")).alias("old"))
    days = values.groupBy("version", "state", "date").agg(
        F.sum("old").alias("old_rows"),
        F.sum("new").alias("new_rows"),
        F.coalesce(F.sum(F.col("daily") * F.col("old")), F.lit(0)).alias("old_sum"),
        F.coalesce(F.sum(F.col("daily") * F.col("new")), F.lit(0)).alias("new_sum"),
        F.max(F.col("old") != F.col("new")).alias("differs"),
    )
    change = F.when(F.col("old_rows") == 0, "added").when(F.col("new_rows") == 0, "removed").otherwise("revised")
    return days.where("differs").select(
        "version",
        "state",
        "date",
        change.alias("change"),
        F.when(F.col("old_rows") > 0, F.col("old_sum")).alias("old_total"),
        F.when(F.col("new_rows") > 0, F.col("new_sum")).alias("new_total"),
    )
