"""DuckDB SQL that states what an analysis returns, for checking the Spark plans.

Each ``sql/<name>.sql`` file computes the analysis of the same name, with
its default parameters, over views named after the input tables.  The SQL is
written in a different shape from the Spark plan (self-joins, windows over
raw rows) so that the two agree only when both are right.
"""

from __future__ import annotations

from importlib import resources


def check_sql(name: str) -> str:
    """The check SQL of one analysis."""
    return resources.files("donorlens.operators").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def check_names() -> list[str]:
    """Names of the analyses that have check SQL."""
    folder = resources.files("donorlens.operators").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
