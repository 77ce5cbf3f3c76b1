"""Compression of vectors to short codes, trained with norm-of-sum bounds.

Vectors are cut into equal parts.  Each part position has a codebook, and a
part's code is the number of its nearest entry.  Codebooks are trained in
rounds of assigning and averaging.  A part isn't compared with all entries
again while a bound shows that its entry is still the nearest: the distance to
the second nearest one, as it was in the round that the bound's stamp names,
less the way the entries have moved since.  All earlier codebooks are kept, so
that way is the straight line between then and now and not the sum of all steps.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch

PARTS, ENTRIES, ROUNDS = 8, 16, 6
#: Components become whole numbers of this fraction, so that all sums and distances are exact.
SCALE = 4096
LARGEST = 2.0**15
STATE = (
    "vec_id long, label string, vector array<double>, code array<tinyint>, bound array<double>, stamp array<tinyint>, error long, sums array<long>"
)


def whole_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts: an array by vector, part and place."""
    if np.abs(vectors).max(initial=0) >= LARGEST:
        raise ValueError(f"vector components must be below {LARGEST:.0f}; scale the vectors first")
    return np.floor(SCALE * vectors).astype(np.int64).reshape(len(vectors), parts, -1)


def assign(parts: np.ndarray, history: list[np.ndarray], code: np.ndarray, bound: np.ndarray, stamp: np.ndarray) -> np.ndarray:
    """Moves every part to its nearest entry of the last codebook in ``history``; returns the squared distances.

    ``code``, ``bound`` and ``stamp`` (by vector and part) are updated in place.
    A stamp of -1 means that there is no bound yet.  Ties go to the lower entry.
    """
    books, now = history[-1], len(history) - 1
    moved = np.array([np.sqrt(((books - old) ** 2).sum(axis=2)) for old in history])  # by round, part and entry
    squares = np.empty(code.shape, np.int64)
    for p in range(parts.shape[1]):
        part, own = parts[:, p], code[:, p]
        squares[:, p] = ((part - books[p][own]) ** 2).sum(axis=1)
        others = np.array([[np.delete(m[p], e).max(initial=0) for e in range(len(books[p]))] for m in moved])
        sure = bound[:, p] - others[stamp[:, p], own]
        open_ = (stamp[:, p] < 0) | (np.sqrt(squares[:, p]) * (1 + 1e-9) >= sure * (1 - 1e-9))
        if not open_.any():
            continue
        exact = ((part[open_, None] - books[p]) ** 2).sum(axis=2)
        nearest = exact.argmin(axis=1)
        rows = np.arange(len(nearest))
        squares[open_, p] = exact[rows, nearest]
        code[open_, p], stamp[open_, p] = nearest, now
        exact[rows, nearest] = np.iinfo(np.int64).max
        bound[open_, p] = np.sqrt(exact.min(axis=1))
    return squares


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A two-dimensional array as a column of lists."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1), kind))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).copy()


def _round(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    """One assignment of all vectors.  Each task adds a row that holds only the sums and counts of its parts by entry."""
    parts, entries, width = history[0].shape

    def run(batches):
        sums = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            vectors = _matrix(batch.column("vector"), parts * width)
            cut = whole_parts(vectors, parts)
            code, stamp = (_matrix(batch.column(c), parts).astype(np.int64) for c in ("code", "stamp"))
            bound = _matrix(batch.column("bound"), parts)
            squares = assign(cut, history, code, bound, stamp)
            for p in range(parts):
                np.add.at(sums[p, :, :width], code[:, p], cut[:, p])
                sums[p, :, width] += np.bincount(code[:, p], minlength=entries)
            made = [_lists(code, pa.int8()), _lists(bound, pa.float64()), _lists(stamp, pa.int8()), pa.array(squares.sum(axis=1))]
            arrays = [*(batch.column(c) for c in ("vec_id", "label", "vector")), *made, pa.nulls(batch.num_rows, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(arrays, names=batch.schema.names)
        if sums[:, :, width].any():
            kinds = [pa.int64(), pa.string(), pa.list_(pa.float64()), pa.list_(pa.int8()), pa.list_(pa.float64()), pa.list_(pa.int8()), pa.int64()]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, k) for k in kinds), _lists(sums.reshape(1, -1), pa.int64())], names=[c.split()[0] for c in STATE.split(", ")])

    return state.where("vector is not null").mapInArrow(run, STATE)


def _averaged(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """The next codebooks: each entry becomes the mean of its parts, rounded down; unused entries stay."""
    parts, entries, width = books.shape
    rows = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col").alias("total")).collect()
    sums = np.zeros(parts * entries * (width + 1), np.int64)
    for row in rows:
        sums[row["pos"]] = row["total"]
    sums = sums.reshape(parts, entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def encode_vectors(
    vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Trains codebooks on all vectors and encodes them.

    ``vectors`` has vec_id, label and embedding.  Returns one row per vector with
    vec_id, label (as text), code (an entry number per part) and error (squared
    distance to the coded vector, in units of 1/4096), and the codebooks by part,
    entry and place.  Codebooks start as the parts of the vectors with the
    smallest ids.  Vectors that are null, empty or hold null or non-finite
    components are left out; repeated rows count and are coded each.  All others
    must have the same length, a multiple of ``parts``, or the job fails.
    """
    finite = F.forall("embedding", lambda x: F.abs(x) < F.lit(float("inf")))
    kept = vectors.where(finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("vector")
    )
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "vector").select("vector").limit(entries).collect()
    if not first:
        return kept.selectExpr("vec_id", "label", "cast(null as array<tinyint>) code", "cast(null as long) error"), np.zeros((parts, 0, 0), np.int64)
    history = [whole_parts(np.array([r["vector"] for r in first]), parts).transpose(1, 0, 2)]

    scratch = Scratch(vectors.sparkSession, "vector-codes")
    none = {"code": "tinyint", "bound": "double", "stamp": "tinyint"}
    start = {c: F.array_repeat(F.lit(-1 if c == "stamp" else 0).cast(kind), parts) for c, kind in none.items()}
    state = kept.select("*", *[c.alias(name) for name, c in start.items()], F.lit(0).cast("long").alias("error"), F.lit(None).cast("array<long>").alias("sums"))
    for number in range(rounds + 1):
        state = scratch.save(_round(state, history), f"round{number}")
        if number:
            scratch.drop(f"round{number - 1}")
        if number < rounds:
            history.append(_averaged(state, history[-1]))
    return state.where("vector is not null").select("vec_id", "label", "code", "error"), history[-1]
