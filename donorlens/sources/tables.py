"""Parquet scans of the input tables.

``read_table`` gives the declared schema (selected by name, cast), which is
what the analyses take.  ``read_stored`` gives the table exactly as stored,
for profiling.  Both are lazy: Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from donorlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of one table inside a data folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns by name and cast them; extra columns are dropped."""
    return df.select(
        [F.col(f"`{field.name}`").cast(field.dataType).alias(field.name) for field in schema.fields]
    )


def read_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table with every column as stored."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table in its declared schema."""
    return conform(read_stored(spark, data_dir, name), SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, names=None) -> dict[str, DataFrame]:
    """Several tables in their declared schemas, keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in (names or SCHEMAS)}


def load_visit_log(spark: SparkSession, source: str, copy_path: str) -> DataFrame:
    """Read the published visit log, give it the declared schema and keep a Parquet copy.

    The source is a Parquet file or folder; it may have no file extension and
    may hold extra columns.  Nothing is cleaned: repeated rows, null keys and
    odd birth years are kept.  The copy is replaced on each run and the
    returned frame reads the copy back, so later jobs see exactly what was
    stored.
    """
    log = conform(spark.read.parquet(source), SCHEMAS["visits"])
    log.write.mode("overwrite").parquet(copy_path)
    return spark.read.parquet(copy_path)
