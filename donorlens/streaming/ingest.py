"""Ingest each newly published version of a table exactly once.

The landing folder is watched by a Structured Streaming ``binaryFile``
source that lists only file paths (file contents are never loaded into
rows).  The new files of a micro-batch are read together as CSV, with columns
bound by each file's own header, so files with extra columns or another column
order load correctly, even within one version.  The number of Spark jobs grows
with the number of different headers, not of files.  Other file types are
skipped by the path filter.  The streaming checkpoint records which files were taken, so a
rerun takes only new versions and a stopped run resumes without loss or
repeats.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from donorlens.sources.csv import read_csv_files_by_name
from donorlens.sources.schemas import DONATIONS_STATE
from donorlens.streaming.versions import read_versions, version_of_path, write_version_batch


# The fixed schema of Spark's binaryFile source; only ``path`` is ever read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def landed_files(spark: SparkSession, landing: str, glob: str = "*.csv") -> DataFrame:
    """A stream of the paths of files landing anywhere below ``landing`` that match ``glob``."""
    return (
        spark.readStream.format("binaryFile")
        .schema(BINARY_FILE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(landing)
        .select("path", version_of_path("path").alias("version"))
    )


def read_landed(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read landed files with the ``version`` of their folder: CSV bound by header name, or Parquet selected by name."""
    version = version_of_path("_metadata.file_path").alias("version")
    csv = [p for p in paths if p.endswith(".csv")]
    parquet = [p for p in paths if not p.endswith(".csv")]
    parts = []
    if csv:
        parts.append(read_csv_files_by_name(spark, csv, schema, [version]))
    if parquet:
        raw = spark.read.parquet(*parquet)
        parts.append(raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields], version))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def ingest_batch(
    spark: SparkSession, batch: DataFrame, batch_id: int, store: str, schema: StructType
) -> list[str]:
    """Write one micro-batch of landed files into the versioned store; returns the versions seen.

    Only the file list (metadata, one row per file) reaches the driver.
    """
    files = batch.select("version", "path").distinct().collect()
    if astray := sorted(row["path"] for row in files if not row["version"]):
        raise ValueError(f"no folder version=<yyyyMMddTHHmmssZ> holds {astray[0]}")
    if not files:
        return []
    write_version_batch(read_landed(spark, sorted(row["path"] for row in files), schema), store, batch_id)
    return sorted({row["version"] for row in files})


def run_available(
    spark: SparkSession,
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    name: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process everything available now through ``on_batch`` and stop; progress goes to ``checkpoint``."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(on_batch).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    writer.start().awaitTermination()


def ingest_new_files(
    spark: SparkSession,
    landing: str,
    checkpoint: str,
    store: str,
    schema: StructType = DONATIONS_STATE,
) -> DataFrame:
    """Ingest every version not yet recorded in ``checkpoint``; return the rows ingested by this run.

    Rows keep their text exactly as written, with empty fields as null, and
    carry the ``version`` stamp of their folder.  They are also kept in
    ``store`` as Parquet partitioned by version.
    """
    taken: list[int] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        if ingest_batch(spark, batch, batch_id, store, schema):
            taken.append(batch_id)

    run_available(spark, landed_files(spark, landing), on_batch, checkpoint)
    columns = ["version", *schema.fieldNames()]
    if not taken:
        return _empty(spark, schema)
    return read_versions(spark, store, schema, batches=taken).select(*columns)


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], StructType([StructField("version", StringType()), *schema.fields]))
