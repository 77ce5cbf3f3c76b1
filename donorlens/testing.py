"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from donorlens.sources.schemas import SCHEMAS

SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "date": "DATE",
    "boolean": "BOOLEAN",
}


def duck_connection(data_dir: str, names=tuple(SCHEMAS)) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table of ``data_dir``."""
    con = duckdb.connect()
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir.rstrip('/')}/{name}.parquet')")
    return con


def _normalise(frame: pd.DataFrame) -> list[tuple]:
    def cell(v):
        if v is None or (isinstance(v, float) and math.isnan(v)):
            return None
        if v is pd.NaT:
            return None
        if isinstance(v, float):
            return round(v, 9)
        if hasattr(v, "date") and not isinstance(v, str) and type(v).__name__ in ("Timestamp", "datetime"):
            return v.date()
        return v

    rows = [tuple(cell(v) for v in row) for row in frame.astype(object).itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark result and the SQL result: schema, row count and rows."""
    problems = []
    duck = con.execute(sql)
    duck_cols = [d[0] for d in duck.description]
    duck_types = [str(d[1]) for d in duck.description]
    duck_rows = duck.fetchall()
    spark_cols = spark_df.columns
    spark_types = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in spark_df.schema.fields]
    if spark_cols != duck_cols:
        problems.append(f"columns differ: spark {spark_cols} sql {duck_cols}")
    if spark_types != duck_types:
        problems.append(f"types differ: spark {spark_types} sql {duck_types}")
    left = _normalise(spark_df.toPandas())
    right = _normalise(pd.DataFrame(duck_rows, columns=duck_cols))
    if len(left) != len(right):
        problems.append(f"row count differs: spark {len(left)} sql {len(right)}")
    elif left != right:
        diffs = [(a, b) for a, b in zip(left, right) if a != b][:3]
        problems.append(f"rows differ, e.g. {diffs}")
    return problems
