"""Declared schemas of the input tables.

Only the columns the analyses use are declared.  Loaders select these columns
by name and cast them, so files with extra columns, or columns in another
order, load the same way.
"""

from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

DONATIONS_STATE = StructType(
    [
        StructField("date", DateType()),
        StructField("state", StringType()),
        StructField("daily", LongType()),
    ]
)

# The same table with its donations split by blood group, for the blood
# group analyses only.
DONATIONS_STATE_GROUPS = StructType(
    [
        *DONATIONS_STATE.fields,
        StructField("blood_a", LongType()),
        StructField("blood_b", LongType()),
        StructField("blood_o", LongType()),
        StructField("blood_ab", LongType()),
    ]
)

# The published new-donor count per state is hand-edited text; it is parsed
# leniently where it is used, never at load.
NEWDONORS_STATE = StructType(
    [
        StructField("date", DateType()),
        StructField("state", StringType()),
        StructField("total", StringType()),
    ]
)

DONATIONS_FACILITY = StructType(
    [
        StructField("date", DateType()),
        StructField("hospital", StringType()),
        StructField("daily", LongType()),
    ]
)

NEWDONORS_FACILITY = StructType(
    [
        StructField("date", DateType()),
        StructField("hospital", StringType()),
        StructField("total", LongType()),
    ]
)

# birth_date holds the donor's birth year, not a date.
VISITS = StructType(
    [
        StructField("donor_id", StringType()),
        StructField("visit_date", DateType()),
        StructField("birth_date", IntegerType()),
    ]
)

SITES = StructType(
    [
        StructField("site_id", LongType()),
        StructField("hospital", StringType()),
        StructField("state", StringType()),
    ]
)

VISIT_SITES = StructType(
    [
        StructField("donor_id", StringType()),
        StructField("visit_date", DateType()),
        StructField("site_id", LongType()),
    ]
)

SCHEMAS = {
    "donations_state": DONATIONS_STATE,
    "newdonors_state": NEWDONORS_STATE,
    "donations_facility": DONATIONS_FACILITY,
    "newdonors_facility": NEWDONORS_FACILITY,
    "visits": VISITS,
    "sites": SITES,
    "visit_sites": VISIT_SITES,
}

# The published counts and the visit log, which every data folder has.
TABLE_NAMES = ("donations_state", "newdonors_state", "donations_facility", "newdonors_facility", "visits")
