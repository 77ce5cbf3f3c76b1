"""Writers for named report outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_output(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> str:
    """Write one named output below ``root``, replacing the previous run's copy.

    ``fmt`` is ``parquet`` or ``csv`` (CSV gets a header row and keeps
    leading and trailing spaces of text).  Returns the path.
    """
    path = f"{root.rstrip('/')}/{name}"
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        (
            writer.option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .csv(path)
        )
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported output format: {fmt}")
    return path
