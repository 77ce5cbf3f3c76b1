"""Compressed files of token ids: an adaptive context-mixing range coder in independent, checksummed blocks.

Three predictions are mixed for every id: what followed the last two ids
before (order 2), what followed the last one (order 1), and how frequent each
id has been (order 0).  An order weighs as much as it has been right so far in
its block, given how often in a row the guesses were right where they come
from.  The mixture drives a range coder.  Blocks start from nothing, so each
can be read alone.  A block is cut into many lanes that NumPy codes side by
side; they share one model, so its tables stay small and learn from all lanes.

A file is a Parquet table with a row for each block: its payload, checksum and
the documents (in ascending doc_id order) whose ids it holds.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorlens.llm.tokens import ID_BYTES, Encoder

#: Ids of a block, its most lanes and the fewest ids of one of several lanes.
BLOCK, LANES, LANE = 1 << 21, 2048, 1024
CONTEXTS = 1 << 17
GAIN = 32
#: The shares of all ids in order 0, and the weights of a whole mixture.
SHARES, TOTAL = 1 << 20, 1 << 28
#: A range is a whole number from LEAST up to FULL; payloads are made of 16-bit words.
LEAST, FULL, WORD = 2.0**32, 2.0**48, 2.0**16
BLOCKS = (
    "part int, block int, n_ids int, crc32 long, payload binary,"
    " documents array<struct<doc_id:long,row:long,piece:int,n_ids:int>>"
)


class Model:
    """The adaptive predictions for the lanes of a block; encoder and decoder keep the same.

    All lanes take and give experience at once.  The summed weights of a mixture are ``TOTAL``.
    """

    def __init__(self, lanes: int, ids: int):
        self.counts = np.ones(ids, np.int64)
        self.guess = np.zeros(ids, np.int64), np.zeros(CONTEXTS, np.int64)  # 4 times the id after a context, plus its hits in a row
        self.last, self.older = np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)
        self.outcomes = np.ones((4, 32), np.int64)  # neither guess right, the first, the second, both; in each situation
        self.recent: list[tuple[np.ndarray, np.ndarray]] = []
        self.steps, self.refresh = 0, 1
        self._weigh()

    def _weigh(self) -> None:
        """Shares of order 0 and weights of the orders, from what was counted so far."""
        widths = 1 + self.counts * (SHARES - len(self.counts)) // self.counts.sum()
        widths[0] += SHARES - widths.sum()
        self.widths, self.starts = widths.astype(np.int32), (np.cumsum(widths) - widths).astype(np.int32)
        self.owner = None
        neither, first, second, both = self.outcomes
        rest = 1 + (TOTAL // SHARES - 2) * neither // self.outcomes.sum(axis=0)
        guesses = TOTAL - rest * SHARES
        one = guesses * (2 * first + both) // (2 * (first + second + both))
        self.weights = rest.astype(np.int32), one.astype(np.int32), (guesses - one).astype(np.int32)

    def mix(self) -> None:
        """The guesses for the next id of every lane and the weights of all orders."""
        self.at = self.last, (self.older * 40_503 + self.last) & (CONTEXTS - 1)
        first, second = self.found = self.guess[0].take(self.at[0], mode="clip"), self.guess[1].take(self.at[1], mode="clip")
        self.one, self.two = first >> 2, second >> 2
        self.case = ((first & 3) << 2) + (second & 3) + ((self.one == self.two) << 4)
        self.rest, self.first, self.second = (w.take(self.case, mode="clip") for w in self.weights)

    def span(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the mixture puts each lane's id: start and width."""
        self.hits = self.one == ids, self.two == ids
        start = self.starts.take(ids, mode="clip") * self.rest + (self.one < ids) * self.first + (self.two < ids) * self.second
        return start, self.widths.take(ids, mode="clip") * self.rest + self.hits[0] * self.first + self.hits[1] * self.second

    def find(self, value: np.ndarray) -> np.ndarray:
        """The id whose span holds each lane's value."""
        if self.owner is None:
            self.owner = np.repeat(np.arange(len(self.widths), dtype=np.int32), self.widths)
        swap = self.one > self.two
        low, high = np.minimum(self.one, self.two), np.maximum(self.one, self.two)
        weight = np.where(swap, self.second, self.first)
        for guess, w in ((low, weight), (high, self.first + self.second - weight)):  # takes the guesses' weights out of the value
            value = value - np.minimum(np.maximum(value - self.starts.take(guess, mode="clip") * self.rest, 0), w)
        return self.owner.take((value / self.rest).astype(np.int64), mode="clip").astype(np.int64)

    def learn(self, ids: np.ndarray) -> None:
        for guess, at, found, hit in zip(self.guess, self.at, self.found, self.hits):
            guess[at] = (ids << 2) + hit * np.minimum((found & 3) + 1, 3)
        self.recent.append((ids, self.case + (self.hits[0] << 5) + (self.hits[1] << 6)))
        self.older, self.last = self.last, ids
        self.steps += 1
        if self.steps == self.refresh:
            past, cases = (np.concatenate(x) for x in zip(*self.recent))
            self.counts += GAIN * np.bincount(past, minlength=len(self.counts))
            self.outcomes += np.bincount(cases, minlength=128).reshape(4, 32)
            self._weigh()
            self.recent, self.refresh = [], 2 * self.refresh


def _lanes(n: int) -> int:
    """How many lanes share a block of ``n`` ids."""
    return min(LANES, max(1, n // LANE))


def _compress(block: np.ndarray, ids: int) -> bytes:
    lanes = _lanes(len(block))
    steps = -(-len(block) // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[: len(block)] = block
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(lanes, ids)
    low, width = np.zeros(lanes), np.full(lanes, FULL)
    words, end = [], []
    for now in table:
        model.mix()
        start, share = model.span(now)
        unit = np.floor(width / TOTAL)
        low += unit * start
        width = unit * share
        short = np.flatnonzero(width < LEAST)
        while len(short):
            a = low[short]
            word = np.floor(a / LEAST)
            words.append(word)
            end.append(short)
            low[short] = (a - word * LEAST) * WORD
            width[short] = w = width[short] * WORD
            short = short[w < LEAST]
        model.learn(now)
    for _ in range(3):
        word = np.floor(low / LEAST)
        words.append(word)
        end.append(np.arange(lanes))
        low = (low - word * LEAST) * WORD
    lane, word = np.concatenate(end), np.concatenate(words).astype(np.int64)
    order = np.argsort(lane.astype(np.uint16), kind="stable")  # the words of each lane, in turn
    word = word[order]
    while (carry := word >> 16).any():
        word &= 0xFFFF
        word[:-1] += carry[1:]
    # A reader is three words ahead: it starts with three of each lane, and takes the next where one was written.
    first = np.searchsorted(lane[order], np.arange(lanes))
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    return np.concatenate([word[first + k] for k in range(3)] + [word[place[: len(place) - 3 * lanes] + 3]]).astype("<u2").tobytes()


def _expand(payload: bytes, n: int, ids: int) -> np.ndarray:
    lanes = _lanes(n)
    words, at = np.frombuffer(payload, "<u2").astype(float), 3 * lanes
    if len(words) < at:
        raise ValueError("a payload ends too early")
    model = Model(lanes, ids)
    value, width = (words[:lanes] * WORD + words[lanes : 2 * lanes]) * WORD + words[2 * lanes : at], np.full(lanes, FULL)
    found = np.empty((-(-n // lanes), lanes), np.int64)
    for t in range(len(found)):
        model.mix()
        unit = np.floor(width / TOTAL)
        found[t] = now = model.find((value / unit).astype(np.int32))
        start, share = model.span(now)
        value -= unit * start
        width = unit * share
        short = np.flatnonzero(width < LEAST)
        while len(short):
            at += len(short)
            if len(words) < at:
                raise ValueError("a payload ends too early")
            value[short] = value[short] * WORD + words[at - len(short) : at]
            width[short] = w = width[short] * WORD
            short = short[w < LEAST]
        model.learn(now)
    return found.T.reshape(-1)[:n]


def compress(blocks: list[np.ndarray], ids: int) -> list[bytes]:
    """The payload of each block of ids below ``ids``."""
    return [_compress(block, ids) for block in blocks]


def expand(payloads: list[bytes], sizes: list[int], ids: int) -> list[np.ndarray]:
    """The ids of each block, from its payload and their number."""
    return [_expand(payload, n, ids) for payload, n in zip(payloads, sizes)]


def _block_row(part: int, block: int, stream: np.ndarray, documents: list, ids: int) -> pa.RecordBatch:
    """The row of a block of ids; ``documents`` holds (doc_id, row, piece, ids in this block)."""
    names = ("doc_id", "row", "piece", "n_ids")
    kind = pa.list_(pa.struct([("doc_id", pa.int64()), ("row", pa.int64()), ("piece", pa.int32()), ("n_ids", pa.int32())]))
    columns = [
        pa.array([part], pa.int32()),
        pa.array([block], pa.int32()),
        pa.array([len(stream)], pa.int32()),
        pa.array([zlib.crc32(stream.astype("<u4").tobytes())], pa.int64()),
        pa.array(compress([stream], ids), pa.binary()),
        pa.array([[dict(zip(names, d)) for d in documents]], kind),
    ]
    return pa.RecordBatch.from_arrays(columns, names=["part", "block", "n_ids", "crc32", "payload", "documents"])


def write_token_file(documents: DataFrame, tokenizer: str, path: str, ids: int = 1 << 16) -> None:
    """Encodes all texts in ascending doc_id order and writes their ids, each document closed by id 0.

    Null and empty texts are id 0 alone.  ``ids`` is above the largest id.
    """
    partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def run(batches):
        encoder, part = Encoder(tokenizer), TaskContext.get().partitionId()
        parts, waiting, size, row, block = [], [], 0, 0, 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                left = np.frombuffer(encoder.encode(text.as_py()) + bytes(ID_BYTES), "<u4")
                piece = 0
                while len(left):  # a document that doesn't fit goes on in the next block
                    taken, left = left[: BLOCK - size], left[BLOCK - size :]
                    parts.append(taken)
                    waiting.append((doc_id, row, piece, len(taken)))
                    size += len(taken)
                    piece += 1
                    if size == BLOCK:
                        yield _block_row(part, block, np.concatenate(parts), waiting, ids)
                        parts, waiting, size, block = [], [], 0, block + 1
                row += 1
        if parts:
            yield _block_row(part, block, np.concatenate(parts), waiting, ids)

    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = docs.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, BLOCKS).write.option("compression", "uncompressed").parquet(path)


def read_token_pieces(blocks: DataFrame, ids: int = 1 << 16) -> DataFrame:
    """Reads blocks back: part, doc_id, row, piece and the ids (little-endian unsigned 32-bit) of every stretch of a document.

    A block whose ids don't match its checksum raises an error.
    """

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                (r,) = batch.slice(at, 1).to_pylist()
                (block,) = expand([r["payload"]], [r["n_ids"]], ids)
                data, start, pieces = block.astype("<u4").tobytes(), 0, []
                if zlib.crc32(data) != r["crc32"]:
                    raise ValueError(f"block {r['block']} of part {r['part']} is damaged")
                for d in r["documents"]:
                    end = start + d["n_ids"] * ID_BYTES
                    pieces.append((r["part"], d["doc_id"], d["row"], d["piece"], data[start:end]))
                    start = end
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
                columns = [pa.array(c, k) for c, k in zip(zip(*pieces), kinds)]
                yield pa.RecordBatch.from_arrays(columns, names=["part", "doc_id", "row", "piece", "ids"])

    return blocks.mapInArrow(run, "part int, doc_id long, row long, piece int, ids binary")


def joined_checksum(first: int, second: int, n: int) -> int:
    """The crc32 of two joined byte strings, from their own and the length of the second."""
    zeros = bytes(n)
    return zlib.crc32(zeros, first) ^ zlib.crc32(zeros) ^ second


def token_index(blocks: DataFrame, ids: int = 1 << 16) -> DataFrame:
    """What a token file holds: doc_id, start (ids of all documents before it), n_tokens and ids_crc32."""
    pieces = read_token_pieces(blocks, ids).select(
        "part", "doc_id", "row", F.struct("piece", (F.length("ids") / ID_BYTES).cast("long").alias("n"), F.crc32("ids").alias("crc")).alias("p")
    )
    documents = pieces.groupBy("part", "row", "doc_id").agg(F.array_sort(F.collect_list("p")).alias("p"))

    @F.pandas_udf("long")
    def checksum(parts: pd.Series) -> pd.Series:
        found = []
        for stretch in parts:
            total = stretch[0]["crc"]
            for p in stretch[1:]:
                total = joined_checksum(total, p["crc"], p["n"] * ID_BYTES)
            found.append(total)
        return pd.Series(found, dtype="int64")

    counted = documents.select(
        "part", "row", "doc_id", F.aggregate("p", F.lit(0).cast("long"), lambda n, p: n + p["n"]).alias("n_tokens"), checksum("p").alias("ids_crc32")
    )
    sizes = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # a row for each part of the file
    before = sizes.withColumn("before", F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    inside = Window.partitionBy("part").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)) + F.col("before")
    return counted.join(before, "part").select("doc_id", start.alias("start"), "n_tokens", "ids_crc32")
