"""Helpers that read Spark physical plans."""

from __future__ import annotations

from pyspark.sql import DataFrame

AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")


def explain_text(df: DataFrame, mode: str = "formatted") -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def windows_over_raw_scans(df: DataFrame) -> list[str]:
    """Window operators that reach a file scan without an aggregate in between."""
    found = []

    def reaches_scan_unaggregated(node) -> bool:
        name = node.nodeName()
        if any(name.startswith(a) for a in AGGREGATES):
            return False
        if "Scan" in name and "LocalTableScan" not in name and "RDD" not in name:
            return True
        return any(reaches_scan_unaggregated(c) for c in _children(node))

    def walk(node):
        if node.nodeName() == "Window" and any(reaches_scan_unaggregated(c) for c in _children(node)):
            found.append(node.simpleString(200))
        for c in _children(node):
            walk(c)

    walk(df._jdf.queryExecution().sparkPlan())
    return found
