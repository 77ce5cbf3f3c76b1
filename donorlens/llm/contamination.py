"""Benchmark decontamination: find test-set passages in training documents and remove them.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case.  A benchmark item gives one *gram* for each window of 13 words; an item
of fewer words gives one gram of all its words.  The grams form a hash set that
travels with the tasks.  Each document is read once: its words are scanned for
*anchors* (the longest word of every gram), the windows around an anchor are
looked up in the hash set, and hits are verified by comparing the words
themselves.  Only built-in Spark expressions run, and no document text is
shuffled.

Benchmarks may be large: their items are dealt into blocks of a bounded number
of grams, and the documents are scanned once for each block.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch, fresh

WINDOW = 13
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text, padded by an empty one where it starts or ends with a separator."""
    return F.split(F.translate(text, UPPER, LOWER), SEPARATORS)


def folded(text: Column) -> Column:
    """The same words with every letter in lower case: cheap to compute, and equal wherever ``words`` are."""
    return F.split(F.lower(text), SEPARATORS)


def n_words(found: Column) -> Column:
    """How many of the ``words`` aren't padding; 0 for a null or empty text."""
    padding = (F.element_at(found, 1) == "").cast("long") + (F.element_at(found, -1) == "").cast("long")
    return F.coalesce(F.greatest(F.size(found) - padding, F.lit(0)), F.lit(0)).cast("long")


def _gram(found: Column, start: Column, length) -> Column:
    return F.array_join(F.slice(found, start, length), " ")


def benchmark_grams(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every gram of every item: item_id, gram, length, anchor (its longest word)."""
    found = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), F.filter(words(F.col("text")), lambda w: w != "").alias("w")
    ).where((F.size("w") > 0) & F.col("item_id").isNotNull())
    length = F.least(F.size("w"), F.lit(window))
    starts = found.select("item_id", "w", length.alias("length"), F.explode(F.sequence(F.lit(1), F.size("w") - length + 1)).alias("s"))
    gram = starts.select("item_id", "length", F.slice("w", F.col("s"), F.col("length")).alias("g"))
    longest = F.lower(F.array_max(F.transform("g", lambda w: F.struct(F.length(w), w.alias("word"))))["word"])
    return gram.select("item_id", F.array_join("g", " ").alias("gram"), "length", longest.alias("anchor")).distinct()


def _candidates(grams: DataFrame) -> Column:
    """Starts and lengths of the windows of the ``folded`` words ``w`` that are in the hash set of ``grams``."""
    sets = grams.groupBy("length").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.xxhash64(F.lower("gram"))).alias("hashes")
    )
    found = [F.array().cast("array<struct<start:int,length:int>>")]
    for length, anchors, hashes in sets.collect():
        near = F.filter(F.transform("w", lambda w, i: F.when(w.isin(anchors), i + 1)), lambda i: i.isNotNull())
        starts = F.array_distinct(
            F.flatten(F.transform(near, lambda i: F.sequence(F.greatest(i - length + 1, F.lit(1)), i)))
        )
        hit = F.filter(starts, lambda s: F.xxhash64(_gram(F.col("w"), s, length)).isin(hashes))
        found.append(F.transform(hit, lambda s: F.struct(s.alias("start"), F.lit(length).alias("length"))))
    return F.concat(*found)


def _covered(windows: Column) -> Column:
    """Words covered by windows (start, length), overlaps counted once."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))

    def step(acc, w):
        start, end = w["start"].cast("long"), (w["start"] + w["length"]).cast("long")
        return F.struct(
            (acc["n"] + F.greatest(end - F.greatest(start, acc["end"]), F.lit(0))).alias("n"),
            F.greatest(end, acc["end"]).alias("end"),
        )

    return F.aggregate(F.array_sort(windows), zero, step, lambda acc: acc["n"])


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_grams: int = 200_000) -> DataFrame:
    """How much of each document is benchmark text.

    Returns doc_id, n_words, n_hit (words inside a benchmark gram), items (the
    sorted ids, as text, of items with a gram in the document), windows (start
    word and length of each occurrence) and contaminated: whether at least one
    word, and at least a twentieth of all words, is hit.

    Null and empty texts have no words and are clean.  Rows that repeat a
    doc_id give one row; items without words or id match nothing.  ``block_grams``
    bounds the grams that travel with the tasks in one scan of the documents.
    """
    grams = benchmark_grams(benchmark, window)
    blocks = max(1, -(-grams.count() // block_grams))
    docs = documents.select("doc_id", "text", folded(F.col("text")).alias("w"))
    parts = []
    for block in range(blocks):
        own = grams.where(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block) if blocks > 1 else grams
        parts.append(docs.select("doc_id", "text", n_words(F.col("w")).alias("n_words"), _candidates(own).alias("hits")))
    exact = F.when(F.size("hits") > 0, words(F.col("text")))
    scanned = (
        reduce(DataFrame.union, parts)
        .select("doc_id", "n_words", "hits", exact.alias("w"))
        .select("doc_id", "n_words", F.transform("hits", lambda h: F.struct(h["start"], h["length"], _gram(F.col("w"), h["start"], h["length"]).alias("gram"))).alias("hits"))
        .select("doc_id", "n_words", F.explode_outer("hits").alias("h"))
        .select("doc_id", "n_words", "h.*")
    )
    verified = scanned.join(grams.groupBy("gram").agg(F.collect_set("item_id").alias("ids")), "gram", "left")
    place = F.when(F.col("ids").isNotNull(), F.struct("start", "length"))
    found = verified.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(place).alias("windows"), F.collect_set("ids").alias("ids")
    )
    n_hit = _covered(F.col("windows"))
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("ids"))).alias("items"), F.array_sort("windows").alias("windows")
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_grams: int = 200_000) -> DataFrame:
    """The documents that aren't contaminated, as ``find_contamination`` says, with all their columns.

    Each row is judged by its own text, known by its digest, so repeated and
    missing ids don't matter.  The digests of contaminated texts are saved first:
    Spark then knows their size, and shuffles the documents only if they are too
    many to travel with the tasks.
    """
    digest, text = fresh(documents, "text_digest"), documents.select(F.md5("text").alias("doc_id"), "text")
    bad = find_contamination(text, benchmark, window, block_grams).where("contaminated").select(F.col("doc_id").alias(digest))
    bad = Scratch(documents.sparkSession, "decontamination").save(bad, "contaminated")
    return documents.join(bad, F.md5(documents["text"]) == bad[digest], "left_anti")
