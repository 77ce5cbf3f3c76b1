"""Session-level settings the jobs read instead of hard-coding paths."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster (``spark.checkpoint.dir``).

    Jobs put streaming checkpoints and materialised intermediates below it, so
    they survive the loss of any executor.  Raises when the session has none.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example on HDFS or an object store) before running this job"
        )
    return found.rstrip("/")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """A table written below the checkpoint folder and read back; the table itself if the session has no such folder.

    Spark splits a hot key over several tasks only where both sides of a join
    are plain shuffles, not where one side was aggregated by the same key just
    before.
    """
    try:
        path = f"{checkpoint_root(df.sparkSession)}/stored/{purpose}-{uuid.uuid4().hex}"
    except RuntimeError:
        return df
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def warehouse_root(spark: SparkSession) -> str:
    """The session's table warehouse, where named report outputs are kept."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
