"""Curated tables: the raw visit log and the published counts, cleaned, with doubtful rows set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.functions.numbers import trimmed
from donorlens.operators.trends import TOTAL_LABEL

# Typed at the desk when a donor's card is missing; it is no person.
PLACEHOLDER_DONOR = "0000000000000000"

PLACE_DATE = ["level", "place", "date"]


def clean_visit_log(visits: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """One row per real donor and day: donor_id, visit_date, birth_year and visit_rows.

    ``visit_rows`` is the number of log rows the row stands for.  ``birth_year``
    is the donor's most frequent one over all its rows (the smallest of several;
    null if none is known), so it is the same on all days of a donor.
    """
    real = visits.where(F.col("donor_id") != placeholder)
    days = real.groupBy("donor_id", "visit_date").agg(F.count(F.lit(1)).alias("visit_rows"))
    births = real.groupBy("donor_id").agg(F.mode("birth_date", True).alias("birth_year"))
    return days.join(births, "donor_id").select("donor_id", "visit_date", "birth_year", "visit_rows")


def left_out_visits(visits: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """The rows that ``clean_visit_log`` leaves out, unchanged, each with its ``reason``."""
    donor = F.col("donor_id")
    reason = F.when(donor.isNull(), "no donor id").when(donor == placeholder, "placeholder donor id")
    return visits.withColumn("reason", reason).where(F.col("reason").isNotNull())


def whole_number(text: Column) -> Column:
    """A published count as a number if it consists of digits only; null otherwise."""
    bare = trimmed(text.cast("string"))
    return F.when(bare.rlike("^[0-9]+$"), bare.try_cast("bigint"))


def published_counts(tables: dict[str, DataFrame], national: str = TOTAL_LABEL) -> DataFrame:
    """All rows of the four count tables as stored, under their ``source``, with level, place and the values read.

    ``tables`` holds donations_state, newdonors_state, donations_facility and
    newdonors_facility.  Columns that a table lacks are null.
    """
    parts = []
    for source, table in tables.items():
        entity = "state" if source.endswith("_state") else "hospital"
        place = trimmed(F.col(entity))
        level = F.when(place == national, "national").otherwise("state") if entity == "state" else F.lit("facility")
        if "total" in table.columns:
            text = table.schema["total"].dataType.simpleString() == "string"
            value = whole_number(F.col("total")) if text else F.col("total").cast("bigint")
            rows = table.select("*", F.lit(None).cast("bigint").alias("_donations"), value.alias("_new_donors"))
            rows = rows.withColumn("total", F.col("total").cast("string"))
        else:
            value = F.col("daily").cast("bigint")
            rows = table.select("*", value.alias("_donations"), F.lit(None).cast("bigint").alias("_new_donors"))
        parts.append(rows.select(F.lit(source).alias("source"), level.alias("level"), place.alias("place"), "*"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part, allowMissingColumns=True)
    return out


def _agreed(measure: str) -> Column:
    """The one value given for a group; null if there is none or if they differ."""
    return F.when(F.min(measure) == F.max(measure), F.min(measure))


def clean_daily_counts(published: DataFrame) -> DataFrame:
    """One row per level, place and date with the agreed ``donations`` and ``new_donors``.

    ``published`` comes from ``published_counts``.  A count is null where none was
    published, or where differing ones were: nothing tells which is newer.
    """
    return published.groupBy(*PLACE_DATE).agg(
        _agreed("_donations").alias("donations"), _agreed("_new_donors").alias("new_donors")
    )


def doubtful_counts(published: DataFrame) -> DataFrame:
    """The published rows behind no value, unchanged, with ``source`` and ``reason``.

    These are rows whose count can't be read, and all rows that hold one of
    several differing counts for a place and date.
    """
    differing = published.groupBy(*PLACE_DATE).agg(
        (F.min("_donations") < F.max("_donations")).alias("_donations_differ"),
        (F.min("_new_donors") < F.max("_new_donors")).alias("_new_donors_differ"),
    )
    differing = differing.where("_donations_differ or _new_donors_differ")
    unread = F.col("total").isNotNull() & F.col("_new_donors").isNull()
    differs = (F.col("_donations_differ") & F.col("_donations").isNotNull()) | (
        F.col("_new_donors_differ") & F.col("_new_donors").isNotNull()
    )
    rows = published.join(differing, PLACE_DATE, "left")
    rows = rows.withColumn("reason", F.when(unread, "unreadable count").when(differs, "differing counts"))
    made = ["level", "place", "_donations", "_new_donors", "_donations_differ", "_new_donors_differ"]
    return rows.where(F.col("reason").isNotNull()).drop(*made)
