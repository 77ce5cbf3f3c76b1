"""CSV scans that bind columns by header name.

Spark's CSV reader binds a given schema by position.  These helpers read
every header column as text and then select and cast by name, so a file with
extra columns or another column order loads correctly.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def read_csv_by_name(
    spark: SparkSession, paths: str | Iterable[str], schema: StructType, also: Sequence[Column] = ()
) -> DataFrame:
    """Read header CSV files, then select ``schema``'s columns by name and cast them.

    Files passed together must share one header line; use
    ``read_csv_files_by_name`` for files whose headers may differ.  Empty
    fields read as null.  A field that does not parse as the declared type, and
    a declared column that is missing from the header, raise.  ``also`` adds
    columns made from the file's ``_metadata``.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.option("header", True).option("inferSchema", False).csv(list(paths))
    return raw.select([_parsed(field).alias(field.name) for field in schema.fields] + list(also))


def _parsed(field: StructField) -> Column:
    """A text column as the declared type; text that isn't blank must parse."""
    text = F.col(f"`{field.name}`")
    value = text.try_cast(field.dataType)
    unread = value.isNull() & (F.trim(text) != "")
    message = F.concat(F.lit(f"column {field.name} can't be read as {field.dataType.simpleString()}: "), text)
    return F.when(unread, F.raise_error(message).cast(field.dataType)).otherwise(value)


def files_by_header(spark: SparkSession, paths: Iterable[str]) -> list[list[str]]:
    """CSV files grouped by their header line, which one Spark job finds for all files.

    Only the first block of each file is read.  One task reads it in order, so
    its first line that isn't blank is the header.
    """
    paths = list(paths)
    lines = spark.read.text(paths).select("value", "_metadata.file_path", "_metadata.file_block_start")
    first = lines.where((F.col("file_block_start") == 0) & (F.trim("value") != "")).groupBy("file_path").agg(F.first("value").alias("header"))
    groups = first.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files")).orderBy("header").collect()
    found = [[unquote(path) for path in row["files"]] for row in groups]
    if sum(map(len, found)) < len(set(paths)):
        raise ValueError(f"CSV files without a header line among {sorted(paths)[0]} and {len(paths) - 1} more")
    return found


def read_csv_files_by_name(
    spark: SparkSession, paths: Iterable[str], schema: StructType, also: Sequence[Column] = ()
) -> DataFrame:
    """Read header CSV files whose column order or extra columns may differ from file to file.

    Files are grouped by their header and each group is read on its own, so every
    file binds its columns by its own header; the groups are then unioned.
    """
    parts = [read_csv_by_name(spark, files, schema, also) for files in files_by_header(spark, paths)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def csv_files(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the ``*.csv`` files directly inside ``folder`` (listed by Spark; file metadata only)."""
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.csv")
        .load(folder)
        .select("path")
    )
    return sorted(row["path"] for row in listing.collect())


def read_csv_tables(spark: SparkSession, folder: str, schemas: dict[str, StructType]) -> dict[str, DataFrame]:
    """Every ``<name>.csv`` file of a folder as a lazy table keyed by ``name``.

    Files whose name has a declared schema are selected by name and cast;
    other files are read with every header column as text.
    """
    tables: dict[str, DataFrame] = {}
    for path in csv_files(spark, folder):
        name = path.rstrip("/").rsplit("/", 1)[-1][: -len(".csv")]
        if name in schemas:
            tables[name] = read_csv_by_name(spark, path, schemas[name])
        else:
            tables[name] = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return tables
