"""Best-fit packing of tokenised documents into fixed-length training sequences.

A grouping genetic algorithm works on whole sequences (bins).  Its first
solutions take the documents in random order.  A crossover injects the
well-filled bins of one solution into another, drops the bins that now hold a
document twice, and places their displaced documents, with those of some other
bins, where they fit best.  The search ends where fewer bins are impossible.  The
pieces are dealt over islands of bounded size that evolve in parallel.  Between two epochs each island passes its best bin patterns (which
lengths fill a sequence exactly) to its neighbour.  At the end the emptiest
bins of neighbouring islands are packed anew together, level by level, so that
the cut into islands costs next to nothing.
"""

from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch, sparing
from donorlens.llm.tokens import ID_BYTES, Encoder

SEQUENCE = 2048
ISLAND = 20_000
MERGED = 64
OPEN_BINS = 4
PATTERNS = 200
POPULATION = 4
#: The search places about so many documents before it gives up, but runs LEAST_GENERATIONS at least.
EFFORT, LEAST_GENERATIONS = 400_000, 10
#: The first solutions take the documents in so many random portions.
PORTIONS = 32
#: Shares of the emptiest, and of the other bins, that a crossover packs anew.
RENEWED = (0, 0.02, 0.1, 0.3)
#: Up to so many displaced documents are first offered to SWAPPED bins in exchange for others.
FEW, SWAPPED = 200, 100
END = (0).to_bytes(ID_BYTES, "little")
PACKED = "doc_id long, piece int, start long, length long, ids_crc32 long, island long, bin long, offset long, is_open boolean"


def token_pieces(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE) -> DataFrame:
    """The token pieces of every document: doc_id, piece, start, length, ids_crc32.

    Each document ends with id 0.  Only documents longer than a sequence are
    cut.  A null or empty text is the end id alone.
    """

    def run(batches):
        encoder = Encoder(tokenizer)
        size = sequence * ID_BYTES
        for batch in sparing(batches):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encoder.encode(text.as_py()) + END
                for piece, at in enumerate(range(0, len(ids), size)):
                    part = ids[at : at + size]
                    rows.append((doc_id, piece, at // ID_BYTES, len(part) // ID_BYTES, zlib.crc32(part)))
            columns = list(zip(*rows)) or [()] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_fit(items, lengths: list[int], bins: list[list[int]], sequence: int = SEQUENCE) -> list[list[int]]:
    """Adds items, longest first, each to the bin it fills best; opens new bins where none has room."""
    room: dict[int, list[int]] = {}
    mask = 0  # bit r: some bin has r places left
    for b, inside in enumerate(bins):
        rest = sequence - sum(lengths[i] for i in inside)
        room.setdefault(rest, []).append(b)
        mask |= 1 << rest
    for i in sorted(items, key=lambda i: -lengths[i]):
        length = lengths[i]
        fitting = mask >> length
        if fitting:
            rest = length + (fitting & -fitting).bit_length() - 1
            b = room[rest].pop()
            if not room[rest]:
                mask ^= 1 << rest
            bins[b].append(i)
            rest -= length
        else:
            b, rest = len(bins), sequence - length
            bins.append([i])
        room.setdefault(rest, []).append(b)
        mask |= 1 << rest
    return bins


def _fitness(bins: list[list[int]], lengths: list[int]) -> tuple[int, int]:
    """Fewer bins first, then fuller ones."""
    return -len(bins), sum(sum(lengths[i] for i in b) ** 2 for b in bins)


def exchange(displaced: list[int], lengths: list[int], bins: list[list[int]], draw: random.Random, sequence: int) -> list[int]:
    """Fills some bins better by giving them one or two displaced documents for one or two of theirs; returns who is displaced then."""
    for b in draw.sample(range(len(bins)), min(SWAPPED, len(bins))):
        room = sequence - sum(lengths[i] for i in bins[b])
        displaced = sorted(displaced, key=lengths.__getitem__)
        sizes = [lengths[i] for i in displaced]
        gain, swap = 0, None
        for out in [(i,) for i in bins[b]] + list(combinations(bins[b][:12], 2)):
            given = sum(lengths[i] for i in out)
            for one in range(bisect_right(sizes, given + room)):
                other = bisect_right(sizes, given + room - sizes[one], 0, one) - 1  # the longest that fits beside it
                taken = (one, other) if other >= 0 else (one,)
                if (more := sum(sizes[k] for k in taken) - given) > gain:
                    gain, swap = more, (out, taken)
            if gain == room:
                break
        if swap:
            out, taken = swap
            bins[b] = [i for i in bins[b] if i not in out] + [displaced[k] for k in taken]
            displaced = [i for k, i in enumerate(displaced) if k not in taken] + list(out)
    return displaced


def crossover(one: list[list[int]], other: list[list[int]], lengths: list[int], draw: random.Random, sequence: int = SEQUENCE):
    """``one`` with a random half of the nearly full bins of ``other``."""
    injected = [list(b) for b in other if sum(lengths[i] for i in b) >= 0.99 * sequence and draw.random() < 0.5]
    inside = {i for b in injected for i in b}
    kept, displaced = [], []
    for b in one:
        if inside.isdisjoint(b):
            kept.append(list(b))
        else:
            displaced += [i for i in b if i not in inside]
    renewed = int(len(kept) * draw.choice(RENEWED))
    kept.sort(key=lambda b: -sum(lengths[i] for i in b))
    emptiest = [kept.pop() for _ in range(min(len(kept), 2 + renewed))]
    draw.shuffle(kept)
    others = [kept.pop() for _ in range(min(len(kept), draw.randint(0, 2) + renewed))]
    displaced += [i for b in emptiest + others for i in b]
    if len(displaced) <= FEW:
        displaced = exchange(displaced, lengths, kept, draw, sequence)
    return best_fit(displaced, lengths, injected + kept, sequence)


def fewest(lengths: list[int], sequence: int = SEQUENCE) -> int:
    """So many bins are needed at least: for all tokens, and for the documents of which no two share a bin."""
    return max(-(-sum(lengths) // sequence), sum(2 * n > sequence for n in lengths))


def evolve(lengths: list[int], seed: int, patterns=(), sequence: int = SEQUENCE, known: list[list[int]] | None = None) -> list[list[int]]:
    """Bins of item numbers for one island.

    ``patterns`` are length lists that filled bins elsewhere; ``known`` is an
    earlier solution, which the search goes on from.
    """
    draw = random.Random(seed)
    least = fewest(lengths, sequence)
    if known and len(known) <= least:
        return known
    people = [known] if known else []
    if patterns:
        stock: dict[int, list[int]] = {}
        for i, length in enumerate(lengths):
            stock.setdefault(length, []).append(i)
        settled = []
        for pattern in patterns:
            taken = [stock[n].pop() for n in pattern if stock.get(n)]
            if len(taken) == len(pattern):
                settled.append(taken)
            else:
                for i in taken:
                    stock[lengths[i]].append(i)
        people.append(best_fit([i for left in stock.values() for i in left], lengths, settled, sequence))
    while len(people) < POPULATION:
        order = draw.sample(range(len(lengths)), len(lengths))
        bins: list[list[int]] = []
        for portion in range(PORTIONS):
            best_fit(order[portion::PORTIONS], lengths, bins, sequence)
        people.append(bins)
    for _ in range(max(LEAST_GENERATIONS, EFFORT // max(1, len(lengths)))):
        people.sort(key=lambda p: _fitness(p, lengths), reverse=True)
        if len(people[0]) <= least:
            break
        one, other = draw.sample(people, 2)
        people[-1] = crossover(one, other, lengths, draw, sequence)
    return max(people, key=lambda p: _fitness(p, lengths))


def _settle(rows: pd.DataFrame, patterns, sequence: int, again: bool = False) -> pd.DataFrame:
    """One island's rows with their bin, offset and whether the bin may be packed anew with the neighbours'.

    With ``again``, the search goes on from the bins that the rows have.
    """
    rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
    lengths = rows["length"].tolist()
    known = [list(b) for b in rows.groupby("bin").indices.values()] if again else None
    bins = evolve(lengths, int(rows["island"].iloc[0]), patterns, sequence, known)
    emptiest = set(sorted(range(len(bins)), key=lambda b: sum(lengths[i] for i in bins[b]))[:OPEN_BINS])
    number, offset, is_open = (np.zeros(len(rows), kind) for kind in ("int64", "int64", "bool"))
    for b, inside in enumerate(bins):
        at = 0
        for i in inside:
            number[i], offset[i], is_open[i] = b, at, b in emptiest
            at += lengths[i]
    return rows.assign(bin=number, offset=offset, is_open=is_open)


def pack_documents(documents: DataFrame, tokenizer: str, sequence: int = SEQUENCE, island: int = ISLAND) -> DataFrame:
    """Packs all documents into few sequences of at most ``sequence`` tokens.

    Returns per piece doc_id, piece, start (tokens of its document before it),
    length, ids_crc32, sequence_id and offset (place in the sequence; gapless
    from 0).  Null and empty texts are packed as their end id.  Repeated rows are
    packed once each.  An empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "packing")
    pieces = scratch.save(token_pieces(documents, tokenizer, sequence), "pieces")
    islands = max(1, -(-pieces.count() // island))
    columns = [c.split()[0] for c in PACKED.split(", ")]

    first = scratch.save(
        pieces.withColumn("island", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(islands)))  # repeated rows part, too
        .groupBy("island")
        .applyInPandas(lambda rows: _settle(rows, (), sequence)[columns], PACKED),
        "first",
    )
    bins = first.groupBy("island", "bin").agg(F.sum("length").alias("filled"), F.sort_array(F.collect_list("length")).alias("pattern"))
    best = Window.partitionBy("island").orderBy(F.desc("filled"), F.desc(F.size("pattern")), "bin")
    elite = (
        bins.where((F.col("filled") == sequence) & (F.size("pattern") > 1))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= PATTERNS)
        .select(F.pmod(F.col("island") + 1, F.lit(islands)).alias("island"), "pattern")
    )

    def migrate(rows, guests):
        if rows.empty:
            return pd.DataFrame({c: rows.get(c, pd.Series(dtype="int64")) for c in columns})
        return _settle(rows, [list(p) for p in guests["pattern"]], sequence, again=True)[columns]

    second = first.groupBy("island").cogroup(elite.groupBy("island")).applyInPandas(migrate, PACKED)
    level, parts, groups = scratch.save(second, "second"), [], islands
    step = 0
    while groups > 1:
        parts.append(level.where(~F.col("is_open")).withColumn("step", F.lit(step)))
        groups, step = -(-groups // MERGED), step + 1
        merged = level.where("is_open").withColumn("island", F.floor(F.col("island") / MERGED))
        level = scratch.save(
            merged.groupBy("island").applyInPandas(lambda rows: _settle(rows, (), sequence)[columns], PACKED), f"merged{step}"
        )
    result = level.withColumn("step", F.lit(step))
    for part in parts:
        result = result.union(part)
    number = ((F.col("step") * (islands + 1) + F.col("island")) * (island * MERGED) + F.col("bin")).cast("long")
    return result.select("doc_id", "piece", "start", "length", "ids_crc32", number.alias("sequence_id"), "offset")
