"""Helpers shared by the corpus operators: table access, saved intermediates, column names."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from donorlens.session import checkpoint_root


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder, as stored."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets a temporary folder."""
    if spark.sparkContext.master.startswith("local[") or spark.sparkContext.master == "local":
        try:
            return checkpoint_root(spark)
        except RuntimeError:
            spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    return checkpoint_root(spark)


def sparing(batches: Iterable) -> Iterator:
    """The batches of a Python task; after each one, Arrow gives back the memory that it would keep for later use."""
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


class Scratch:
    """Intermediate tables written below the shared checkpoint folder.

    ``save`` writes a table as Parquet and returns the copy that is read back.
    Later steps then depend on files every executor can reach, so a lost
    executor costs one task and not the work that led to the table.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = f"{shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"
        self.made: dict[str, str] = {}

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write one table and read it back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self.made[name] = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote and no later step reads."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.made.pop(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def fresh(df: DataFrame, name: str) -> str:
    """``name``, or a variant of it that no column of ``df`` has (letter case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
