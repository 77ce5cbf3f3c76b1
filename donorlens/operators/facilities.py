"""Which facilities share donors, and where donors go when they change facility."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.functions.dates import month_start
from donorlens.operators.curation import PLACEHOLDER_DONOR
from donorlens.session import checkpoint_root, stored

#: Base-2 logarithm of the entries of a sketch; 16,384 entries give a standard error of 0.8%.
SKETCH_SIZE = 14
#: Facilities are dealt over so many groups, and each pair of groups is compared on its own.
GROUPS = 16
#: Facilities along one side of a block of the transition table.
BLOCK = 512
SETTLED = 1e-12
SQUARINGS = 60


def _known_visits(visit_sites: DataFrame, sites: DataFrame, placeholder: str) -> DataFrame:
    real = visit_sites.where(F.col("donor_id") != placeholder)
    return real.join(sites.select("site_id"), "site_id", "left_semi")


def site_month_donors(visit_sites: DataFrame, sites: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """A theta sketch of the donors of each facility and month: site_id, month and donors.

    Sketches of several months can be united and those of two facilities
    intersected, so this small table answers later questions without the log.
    """
    known = _known_visits(visit_sites, sites, placeholder)
    return known.groupBy("site_id", month_start("visit_date").alias("month")).agg(F.theta_sketch_agg("donor_id", SKETCH_SIZE).alias("donors"))


def site_overlap(
    month_donors: DataFrame, first_month: datetime.date | None = None, last_month: datetime.date | None = None
) -> DataFrame:
    """Estimated donors of each pair of facilities, and how many people are donors of both, in a range of months.

    ``month_donors`` comes from ``site_month_donors``; both months are inclusive
    and open if left out.  Every pair of facilities with a donor in these months
    has a row, so the result grows with the square of their number.  Pairs are
    made per pair of facility groups, which spreads them over all tasks.
    """
    chosen = month_donors
    if first_month:
        chosen = chosen.where(F.col("month") >= F.lit(first_month.replace(day=1)))
    if last_month:
        chosen = chosen.where(F.col("month") <= F.lit(last_month))
    donors = chosen.groupBy("site_id").agg(F.theta_union_agg("donors", SKETCH_SIZE).alias("donors"))
    group, each = F.pmod(F.hash("site_id"), F.lit(GROUPS)), F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1)))
    one = donors.select(F.col("site_id").alias("site_a"), F.col("donors").alias("a"), group.alias("i"), each.alias("j"))
    other = donors.select(F.col("site_id").alias("site_b"), F.col("donors").alias("b"), each.alias("i"), group.alias("j"))
    estimate = lambda sketch: F.theta_sketch_estimate(sketch).cast("double")
    return (
        one.join(other, ["i", "j"])
        .where("site_a < site_b")
        .select(
            "site_a",
            "site_b",
            estimate("a").alias("donors_a"),
            estimate("b").alias("donors_b"),
            estimate(F.theta_intersection("a", "b")).alias("shared"),
        )
    )


def site_steps(visit_sites: DataFrame, sites: DataFrame, placeholder: str = PLACEHOLDER_DONOR) -> DataFrame:
    """How often donors went from one facility to another, or stayed, at their next visit day.

    Days on which a donor was at several facilities are left out.  Returns
    site_id, next_site_id and steps; a null next_site_id counts the donors whose
    latest day was there.
    """
    days = (
        _known_visits(visit_sites, sites, placeholder)
        .groupBy("donor_id", "visit_date")
        .agg(F.min("site_id").alias("site_id"), F.max("site_id").alias("other"))
        .where("site_id = other")
    )
    donors = days.groupBy("donor_id").agg(F.sort_array(F.collect_list(F.struct("visit_date", "site_id")))["site_id"].alias("path"))
    following = F.slice("path", F.lit(2), F.size("path"))
    steps = donors.select(F.inline(F.arrays_zip(F.col("path").alias("site_id"), following.alias("next_site_id"))))
    return steps.groupBy("site_id", "next_site_id").agg(F.count(F.lit(1)).alias("steps"))


def _squared(cells: np.ndarray) -> np.ndarray:
    """Two walks one after the other; rows are kept at a sum of 1 against rounding."""
    out = cells @ cells
    return out / out.sum(axis=1, keepdims=True)


def _block(rows: pd.DataFrame, block: int) -> np.ndarray:
    cells = np.zeros((block, block))
    cells[rows["r"], rows["c"]] = rows["value"]
    return cells


def _long_walk(cells: np.ndarray) -> np.ndarray:
    for _ in range(SQUARINGS):
        longer = _squared(cells)
        settled = np.abs(longer - cells).max() <= SETTLED
        cells = longer
        if settled:
            break
    return cells


def long_run_shares(steps: DataFrame, block: int = BLOCK) -> DataFrame:
    """The share of donors at each facility in the long run: site_id and long_run_share.

    All donors start at their latest facility and walk on by the proportions of
    the steps; from a facility without steps nobody leaves.  The table of
    transitions is squared until it no longer changes, so n rounds stand for 2^n
    visits and rare moves between groups of facilities count fully.  In each step
    half of the walkers pause, which leaves the long-run average as it is and
    keeps walkers from swinging to and fro for ever.

    The table is cut into blocks of ``block`` facilities a side.  One block is
    squared where it lies; several are multiplied in pairs by all tasks.
    """
    by_site = Window.orderBy("site_id")  # a row for each facility
    places = steps.groupBy("site_id").agg(
        F.sum(F.when(F.col("next_site_id").isNotNull(), F.col("steps"))).alias("left"),
        F.coalesce(F.sum(F.when(F.col("next_site_id").isNull(), F.col("steps"))), F.lit(0)).alias("donors"),
    )
    places = stored(places.withColumn("n", F.row_number().over(by_site) - 1), "places")
    count, people = places.agg(F.count(F.lit(1)), F.sum("donors")).first()
    blocks = -(-count // block)
    start = places.select("site_id", "n", (F.col("donors") / F.lit(people or 1)).alias("share"))

    moves = steps.where("next_site_id is not null").join(places.select("site_id", "n", "left"), "site_id")
    moves = moves.join(places.select(F.col("site_id").alias("next_site_id"), F.col("n").alias("m")), "next_site_id")
    pauses = places.select("n", F.col("n").alias("m"), F.when(F.col("left") > 0, 0.5).otherwise(1.0).alias("value"))
    cells = moves.select("n", "m", (F.col("steps") / F.col("left") / 2).alias("value")).union(pauses)
    cells = cells.groupBy("n", "m").agg(F.sum("value").alias("value"))
    if blocks <= 1:
        cells = cells.groupBy(F.lit(0).alias("one")).applyInPandas(lambda rows: _one_block(rows, count), "n int, m int, value double")
    else:
        cells = _walk_of_blocks(cells, block, blocks)
    return (
        start.join(cells, "n")
        .groupBy("m")
        .agg(F.sum(F.col("share") * F.col("value")).alias("long_run_share"))
        .join(places.select(F.col("n").alias("m"), "site_id"), "m")
        .select("site_id", "long_run_share")
    )


def _one_block(rows: pd.DataFrame, size: int) -> pd.DataFrame:
    walk = _long_walk(_block(rows.rename(columns={"n": "r", "m": "c"}), size))
    n, m = np.nonzero(walk)
    return pd.DataFrame({"n": n, "m": m, "value": walk[n, m]})


def _walk_of_blocks(cells: DataFrame, block: int, blocks: int) -> DataFrame:
    """The long walk over a table of several blocks.  Each squaring is written, so a lost executor costs little."""
    checkpoint_root(cells.sparkSession)  # without one, each squaring would repeat all before it
    place = [F.floor(F.col("n") / block).cast("int").alias("i"), F.floor(F.col("m") / block).cast("int").alias("j")]
    walk = stored(cells.select(*place, (F.col("n") % block).alias("r"), (F.col("m") % block).alias("c"), "value"), "walk")
    each = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    def multiplied(key, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        """One block of the product: a row of blocks times a column of blocks."""
        columns = dict(iter(right.groupby("k")))
        product = np.zeros((block, block))
        for k, part in left.groupby("k"):
            if k in columns:
                product += _block(part, block) @ _block(columns[k], block)
        r, c = np.nonzero(product)
        return pd.DataFrame({"i": key[0], "j": key[1], "r": r, "c": c, "value": product[r, c]})

    keys = ["i", "j", "r", "c"]
    for _ in range(SQUARINGS):
        rows = walk.select("i", F.col("j").alias("k"), each.alias("j"), "r", "c", "value").groupBy("i", "j")
        columns = walk.select(each.alias("i"), F.col("i").alias("k"), "j", "r", "c", "value").groupBy("i", "j")
        longer = stored(rows.cogroup(columns).applyInPandas(multiplied, "i int, j int, r int, c int, value double"), "walk")
        total = longer.groupBy("i", "r").agg(F.sum("value").alias("total"))
        longer = stored(longer.join(total, ["i", "r"]).select(*keys, (F.col("value") / F.col("total")).alias("value")), "walk")
        change = F.abs(F.coalesce("new", F.lit(0.0)) - F.coalesce("value", F.lit(0.0)))
        settled = longer.withColumnRenamed("value", "new").join(walk, keys, "full").agg(F.max(change)).first()[0] <= SETTLED
        walk = longer
        if settled:
            break
    return walk.select((F.col("i") * block + F.col("r")).alias("n"), (F.col("j") * block + F.col("c")).alias("m"), "value")


def site_movement(steps: DataFrame) -> DataFrame:
    """Per facility: its donors, the steps that stay, leave and arrive, and its share of donors in the long run.

    ``steps`` comes from ``site_steps``.
    """
    site, other, n = F.col("site_id"), F.col("next_site_id"), F.col("steps")
    zero = F.lit(0).cast("long")
    moved = F.array(F.struct(site.alias("site"), F.lit(True).alias("own")), F.struct(other.alias("site"), F.lit(False).alias("own")))
    ends = steps.select(other.isNull().alias("latest"), (site == other).alias("stayed"), "steps", F.inline(moved)).where("site is not null")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, n)), zero)

    own, latest, stayed = F.col("own"), F.col("latest"), F.col("stayed")
    counts = ends.groupBy(F.col("site").alias("site_id")).agg(
        total(own & latest).alias("donors"),
        total(own & stayed).alias("stays"),
        total(own & ~stayed).alias("leaves"),
        total(~own & ~stayed).alias("arrivals"),
    )
    return counts.join(long_run_shares(steps), "site_id")
