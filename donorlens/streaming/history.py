"""All published versions of a table in one history that stores each row once for as long as it stayed.

A history row has the published values, ``copies`` (how often they occur),
``valid_from`` (the first version that holds them so often) and ``valid_to`` (the
first later version that doesn't; null while they are current).  New versions are
only compared with the current rows, so adding one costs as much on a long
history as on a short one.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

SPAN = [StructField("copies", LongType()), StructField("valid_from", StringType()), StructField("valid_to", StringType())]


def extended_history(current: DataFrame | None, versions: DataFrame, stamps: Sequence[str] | None = None) -> DataFrame:
    """The history of ``versions``, going on from the ``current`` rows (``valid_to`` null) of an earlier history.

    ``versions`` holds rows of any number of later versions with their stamp in
    ``version``.  A version without rows is only seen if ``stamps`` lists all of
    them.  Values are compared exactly, and null equals null.
    """
    values = [c for c in versions.columns if c != "version"]
    spark, order = versions.sparkSession, Window.orderBy("version")  # a row for each version
    listed = versions.select("version").distinct() if stamps is None else spark.createDataFrame([(s,) for s in stamps], "version string")
    numbered = listed.select("version", F.row_number().over(order).alias("number"), F.lead("version").over(order).alias("next"))
    seen = versions.groupBy("version", *values).agg(F.count(F.lit(1)).alias("copies")).join(F.broadcast(numbered), "version")
    seen = seen.select(*values, "copies", "number", F.col("version").alias("valid_from"), "next")
    if current is not None:
        first = listed.select(F.min("version")).scalar()
        seen = seen.unionByName(current.select(*values, "copies", F.lit(0).alias("number"), "valid_from", first.alias("next")))
    same = Window.partitionBy(*values, "copies").orderBy("number")  # at most a row for each version
    unbroken = seen.withColumn("run", F.col("number") - F.row_number().over(same))
    ends = [F.min_by("valid_from", "number").alias("valid_from"), F.max("number").alias("number"), F.max(F.struct("number", "next"))["next"].alias("valid_to")]
    return unbroken.groupBy(*values, "copies", "run").agg(*ends).select(*values, "copies", "valid_from", "valid_to")


def read_history(spark: SparkSession, store: str, schema: StructType) -> DataFrame:
    """The stored history of a table with the given ``schema``; empty before the first version."""
    rows = _stored_rows(spark, store, schema)
    columns = [*schema.fieldNames(), *(f.name for f in SPAN)]
    if rows is None:
        return spark.createDataFrame([], StructType([*schema.fields, *SPAN]))
    newest = rows.select(F.max("upto")).scalar()
    return rows.where(~F.col("current") | (F.col("upto") == newest)).select(*columns)


def _stored_rows(spark: SparkSession, store: str, schema: StructType) -> DataFrame | None:
    folders = [StructField("upto", StringType()), StructField("current", BooleanType())]
    try:
        return spark.read.schema(StructType([*schema.fields, *SPAN, *folders])).parquet(store)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in (error.getCondition() or ""):
            raise
        return None


def add_versions(spark: SparkSession, store: str, versions: DataFrame, schema: StructType, stamps: Sequence[str] | None = None) -> DataFrame:
    """Adds newly published versions to the stored history and returns it.

    Each update writes the rows that ended and the rows that are current, in one
    job.  Readers take all ended rows and the newest current ones.  Versions that
    the history already has are skipped, so an update can be repeated.
    """
    rows, current = _stored_rows(spark, store, schema), None
    versions = versions.select(*schema.fieldNames(), "version")
    if rows is not None:
        newest = rows.agg(F.max("upto")).first()[0]
        current = rows.where(F.col("current") & (F.col("upto") == newest))
        versions = versions.where(F.col("version") > newest)
        stamps = None if stamps is None else [s for s in stamps if s > newest]
    last = versions.agg(F.max("version")).first()[0] if stamps is None else max(stamps, default=None)
    if last is not None:
        found = extended_history(current, versions, stamps)
        parts = found.withColumn("upto", F.lit(last)).withColumn("current", F.col("valid_to").isNull())
        parts.write.mode("append").partitionBy("upto", "current").parquet(store)
    return read_history(spark, store, schema)


def known_at(history: DataFrame, moment: str | datetime.date) -> DataFrame:
    """The rows as they were published at a moment: a version stamp, or the end of a day (UTC)."""
    stamp = moment if isinstance(moment, str) else f"{moment:%Y%m%d}T235959Z"
    valid = (F.col("valid_from") <= stamp) & (F.col("valid_to").isNull() | (F.col("valid_to") > stamp))
    rows = history.where(valid).withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return rows.drop("copies", "valid_from", "valid_to")
