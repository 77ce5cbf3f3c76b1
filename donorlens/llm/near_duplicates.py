"""Near-duplicate documents: probability min-hashing of weighted word shingles, banding and exact verification.

A document's shingles are its runs of five words.  Each shingle sends points at
random times to random places of the signature, the faster the higher its
weight; a place keeps the shingle that came first.  Shingles whose next point
comes too late for any place stop early.  Two signatures then agree in a place
with the probability Jaccard similarity of the documents.

Documents that agree in a whole band of places become candidates.  In each
bucket every document is compared with a few leaders, those with the most
company over all buckets, so that no bucket is expanded into all its pairs.
Where that leaves members of different classes that were never compared, their
rarest common shingles lead to every pair that can still be similar enough.
Comparisons use the exact share of common shingles.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch, fresh, sparing

WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
LEADERS = 8
#: Texts whose signatures are drawn in one step.
TOGETHER = 100
CACHED_WORDS = 100_000
#: The bitmap that chooses texts has 2^26 places, in parts of Spark's bitmap size.
FILTER_PARTS, PART_BYTES = 2048, 4096
GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Well-scattered 64-bit hashes of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words; remembers a bounded number of them."""

    def __missing__(self, word: str) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found

    def of(self, text: str | None) -> np.ndarray:
        """The hashes of a text's words, in order."""
        found = WORD.findall((text or "").lower())
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def shingles(words: np.ndarray) -> np.ndarray:
    """One hash for each run of five words; a shorter text is one run."""
    n = max(len(words) - SHINGLE + 1, min(len(words), 1))
    total = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        total = mix(total + words[k : k + n] + GOLDEN)
    return total


def signatures(elements: np.ndarray, weights: np.ndarray, owner: np.ndarray, texts: int, places: int = BANDS * ROWS) -> np.ndarray:
    """For each text (row) the element that arrives first at each place.

    ``owner`` is the text of each element.  Points are sent at random times, in
    proportion to the weights.
    """
    first = np.full(texts * places, np.inf)
    winner = np.zeros(texts * places, np.uint64)
    size = np.bincount(owner, minlength=texts)[owner]
    time, drawn = np.zeros(len(elements)), np.zeros(len(elements), np.uint64)
    many = size * 4 < places  # texts of few shingles draw many points for each at a time
    while len(elements):
        for chosen, each in ((np.flatnonzero(many), 64), (np.flatnonzero(~many), 2)):
            if not len(chosen):
                continue
            steps = (drawn[chosen, None] + np.arange(1, each + 1, dtype=np.uint64)) * GOLDEN
            drawn[chosen] += np.uint64(each)
            bits = mix(elements[chosen, None] + steps)
            gaps = -np.log(((bits >> np.uint64(11)) + 0.5) * 2.0**-53) / weights[chosen, None]
            times = time[chosen, None] + np.cumsum(gaps, axis=1)
            spots = owner[chosen, None] * places + (((bits & np.uint64(2047)) * np.uint64(places)) >> np.uint64(11)).astype(np.int64)
            near = np.flatnonzero(times < first[spots])
            flat, place = times.ravel()[near], spots.ravel()[near]
            order = np.argsort(-flat, kind="stable")  # the earliest is written last
            first[place[order]] = flat[order]
            winner[place[order]] = elements[chosen[near[order] // each]]
            time[chosen] = times[:, -1]
        going = time < first.reshape(texts, places).max(axis=1)[owner]
        elements, weights, owner, time, drawn, many = (x[going] for x in (elements, weights, owner, time, drawn, many))
    return winner.reshape(texts, places)


def band_keys(texts: list[np.ndarray]) -> np.ndarray:
    """The band hashes (row) of each text, from its shingles; a shingle's weight grows with the logarithm of its count."""
    found = [np.unique(t, return_counts=True) for t in texts]
    elements, counts = (np.concatenate(x) for x in zip(*found))
    owner = np.repeat(np.arange(len(texts)), [len(e) for e, _ in found])
    rows = signatures(elements, 1.0 + np.log(counts), owner, len(texts)).reshape(len(texts), BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for k in range(ROWS):
        key = mix(key * GOLDEN + rows[:, :, k])
    return key.view(np.int64)


def _fingerprints(batches):
    """doc_id, digest of the word sequence (null without words) and band hashes."""
    hashes = WordHashes()
    for batch in sparing(batches):
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            words = [hashes.of(text.as_py()) for text in part.column("text")]
            digests = [xxhash.xxh3_128_digest(w.tobytes()) if len(w) else None for w in words]
            bands: list = [None] * len(words)
            filled = [i for i, w in enumerate(words) if len(w)]
            if filled:
                for i, keys in zip(filled, band_keys([shingles(words[i]) for i in filled])):
                    bands[i] = keys
            columns = [part.column("doc_id"), pa.array(digests, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "digest", "bands"])


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size that marks the places of all ``doc_id`` values, and of a few others by chance."""
    place = _place() + 1
    parts = ids.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros((FILTER_PARTS, PART_BYTES), np.uint8)
    for row in parts.collect():
        bitmap[row["part"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)


def _place() -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_PARTS * PART_BYTES * 8))


def shingle_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """doc_id and shingles of the ``wanted`` documents and a few others.

    Texts are chosen by a bitmap of the wanted ids, where they are read: joining
    them with the ids would first send all texts over the network.
    """
    bitmap = id_filter(wanted)

    def run(batches):
        for batch in sparing(batches):
            place = batch.column("place").to_numpy()
            yield from _shingle_sets([batch.filter(pa.array((bitmap[place >> 3] >> (place & 7) & 1).astype(bool)))])

    return docs.select("doc_id", "text", _place().alias("place")).mapInArrow(run, "doc_id long, shingles array<int>")


def _shingle_sets(batches):
    hashes = WordHashes()
    for batch in sparing(batches):
        for at in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(at, TOGETHER)
            sets = [np.unique(shingles(hashes.of(t.as_py())).astype(np.uint32)).view(np.int32) for t in part.column("text")]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sets, pa.list_(pa.int32()))], names=["doc_id", "shingles"])


def connected(links: DataFrame, scratch: Scratch) -> DataFrame:
    """The smallest id that each linked id (a, b) is connected to: id, label."""
    both = scratch.save(links.union(links.select("b", "a")).distinct(), "edges")
    labels = scratch.save(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("label")), "labels0")
    total, step = None, 0
    while (now := labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]) != total:
        total, step = now, step + 1
        near = both.join(labels, both["b"] == labels["id"]).select(F.col("a").alias("id"), "label")
        own = labels.groupBy("id", "label").count().select("id", "label")
        far = own.join(labels.select(F.col("id").alias("via"), F.col("label").alias("next")), F.col("label") == F.col("via"))
        spread = near.union(far.select("id", "next")).groupBy("id").agg(F.min("label").alias("label"))
        labels = scratch.save(spread, f"labels{step}")
    return labels


def linked(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose share of common shingles is at least ``similarity``."""
    one = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    other = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    common = F.size(F.array_intersect("x", "y"))
    return pairs.join(one, "a").join(other, "b").where(common >= similarity * (F.size("x") + F.size("y") - common)).select("a", "b").distinct()


def pairs_without_leader(crowded: DataFrame, ahead: DataFrame, labels: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """All pairs (a, b) of different classes that can be similar, among texts that share a bucket none of them leads.

    Shingles are ordered by how many of these texts have them.  Similar texts
    have so many in common that the rarest common one has enough others after
    it in both, so only pairs that meet at such a shingle are returned.
    """
    behind = crowded.where("count > 2").join(ahead.withColumnRenamed("leader", "doc_id"), ["key", "doc_id"], "left_anti")
    behind = behind.join(labels, F.col("doc_id") == F.col("id"), "left").select("key", "doc_id", F.coalesce("label", "doc_id").alias("label"))
    mixed = behind.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("key")
    texts = scratch.save(behind.join(mixed, "key", "left_semi").select("doc_id", "label").distinct(), "behind")

    rows = texts.join(sets, "doc_id").select("doc_id", "label", F.size("shingles").alias("size"), F.explode("shingles").alias("shingle"))
    shared = rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
    shared = shared.where("low < high").select("shingle", "n")  # others can't link two classes
    lists = rows.join(shared, "shingle").groupBy("doc_id", "label", "size").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("common"))
    places = lists.select("doc_id", "label", "size", F.size("common").alias("all"), F.posexplode("common").alias("at", "common"))
    places = places.select("doc_id", "label", "size", (F.col("all") - F.col("at")).alias("rest"), F.col("common.shingle").alias("shingle"))
    least = similarity / (1 + similarity) - 1e-9  # the common part of the summed sizes
    places = scratch.save(places.where(F.col("rest") >= (similarity - 1e-9) * F.col("size")), "places")

    short = places.where(F.col("rest") >= 2 * least * F.col("size")).alias("s")
    met = short.join(places.alias("l"), "shingle").where("s.size <= l.size and s.label != l.label")
    met = met.where(F.least("s.rest", "l.rest") >= least * (F.col("s.size") + F.col("l.size")))
    return met.select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct()


def near_duplicate_classes(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Classes of documents linked by a share of common shingles of at least ``similarity``.

    Returns doc_id and class_id (the smallest doc_id of the class), a row for
    each input row.  Letter case, punctuation and white space don't matter.
    Null texts and texts without words are alone in their class.  Rows without
    doc_id are left out.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    prints = scratch.save(docs.mapInArrow(_fingerprints, "doc_id long, digest binary, bands array<long>"), "fingerprints")

    copies = prints.where(F.col("digest").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    copies = scratch.save(copies.where("n > 1").select("digest", "first"), "copies")
    members = prints.join(copies, "digest", "left").withColumn("first", F.coalesce("first", "doc_id"))

    bands = members.where(F.col("doc_id") == F.col("first")).select("doc_id", F.explode("bands").alias("key"))
    crowds = scratch.save(bands.groupBy("key").count().where(F.col("count") > 1), "crowds")
    crowded = scratch.save(bands.join(crowds, "key").distinct(), "crowded")
    company = crowded.groupBy("doc_id").agg(F.sum("count").alias("company"))
    part = F.pmod(F.xxhash64("doc_id", "key"), F.lit(LEADERS))
    leaders = (
        crowded.join(company, "doc_id")
        .groupBy("key", part.alias("part"))
        .agg(F.max(F.struct("company", -F.col("doc_id"))).alias("top"))
        .select("key", (-F.col("top")["col2"]).alias("leader"))
    )
    ahead = scratch.save(leaders, "leaders")
    pairs = crowded.join(ahead, "key").where(F.col("doc_id") != F.col("leader"))
    pairs = scratch.save(pairs.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b")).distinct(), "pairs")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = scratch.save(shingle_sets(docs, wanted), "shingles")
    labels = connected(linked(pairs, sets, similarity), scratch)
    rest = scratch.save(pairs_without_leader(crowded, ahead, labels, sets, similarity, scratch), "rest")
    classes = linked(rest, sets, similarity)
    for side in ("a", "b"):
        classes = classes.join(labels.select("id", "label").toDF(side, f"{side}_label"), side, "left").withColumn(side, F.coalesce(f"{side}_label", side)).drop(f"{side}_label")
    merged = connected(classes.select("a", "b"), Scratch(scratch.spark, "near-duplicate-classes")).toDF("first", "merged")
    found = members.select("doc_id", "first").join(labels, F.col("first") == F.col("id"), "left")
    found = found.select("doc_id", F.coalesce("label", "first").alias("first")).join(merged, "first", "left")
    return found.select("doc_id", F.coalesce("merged", "first").alias("class_id"))


def keep_one_of_each(documents: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row of each near-duplicate class, the one with the smallest id, with all columns.

    Repeated ids and rows without id are told apart; an id goes before none.
    Such rows need a key of their own, for which all documents are written once
    more.  Documents with one id each are judged by it.
    """
    scratch = Scratch(documents.sparkSession, "unique-documents")
    ids = documents.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull())
    if ids.isEmpty():
        classes = near_duplicate_classes(documents, similarity)
        others = scratch.save(classes.where("doc_id != class_id").select("doc_id"), "others")  # saved, so that Spark knows its size
        return documents.join(others, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])

    key = fresh(documents, "row_key")
    rows = scratch.save(documents.withColumn(key, F.monotonically_increasing_id()), "rows")
    classes = near_duplicate_classes(rows.select(F.col(key).alias("doc_id"), "text"), similarity).toDF(key, "class_id")
    order = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    first = rows.select("doc_id", key).join(classes, key).groupBy("class_id").agg(F.min(order).alias("first"))
    return rows.join(first.select(F.col("first.key").alias(key)), key, "left_semi").select(*[F.col(f"`{c}`") for c in documents.columns])
