"""The corpus operators applied to the whole tables of a data folder, with production settings.

Each job takes (spark, data_dir).  Those that need a tokenizer read its file
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorlens.llm.common import Scratch, read_table, shared_folder
from donorlens.llm.contamination import find_contamination
from donorlens.llm.mixing import mix_documents, weighted_targets, word_count
from donorlens.llm.near_duplicates import near_duplicate_classes
from donorlens.llm.neighbours import nearest_neighbours
from donorlens.llm.packing import pack_documents
from donorlens.llm.private_data import find_private_data
from donorlens.llm.token_files import token_index, write_token_file
from donorlens.llm.toxicity import learn_lexicon, score_toxicity
from donorlens.llm.vector_codes import encode_vectors
from donorlens.llm.word_runs import find_word_runs

#: Ids of the vocabulary byte_bpe_50k.json.
BYTE_BPE_IDS = 50_257


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that aren't held out."""
    documents = read_table(spark, data_dir, "documents")
    return score_toxicity(documents, learn_lexicon(documents, read_table(spark, data_dir, "labels")))


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the spans found by form, and all spans."""
    found = find_private_data(read_table(spark, data_dir, "documents"))
    return found.withColumn("base_sha256", F.sha2("base", 256)).drop("base")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is text of benchmark items, and of which ones."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token piece of every document lies in sequences of 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of all documents to a compressed file and lists what it holds."""
    path = f"{shared_folder(spark)}/token-file-{uuid.uuid4().hex}"
    write_token_file(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), path, BYTE_BPE_IDS)
    return token_index(spark.read.parquet(path), BYTE_BPE_IDS)


def source_mixture(spark: SparkSession, data_dir: str, repeats: int = 3) -> DataFrame:
    """How many words of every document go into a mixture whose sources weigh 1, 2, 3, 1, 2, 3, ... by name."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    documents = Scratch(spark, "mixture").save(documents, "sizes")
    sizes = {r["source"]: r["size"] for r in documents.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()}
    weights = {source: 1 + n % 3 for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    targets = weighted_targets(sizes, weights, repeats)
    known = spark.createDataFrame([([s], sizes[s], targets[s]) for s in sizes], "sources array<string>, source_size long, target double")
    mixed = mix_documents(documents, targets, repeats).join(F.broadcast(known), "sources")  # a row for each source
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def word_runs(documents: DataFrame) -> DataFrame:
    """Number, longest one and digest of every document's periodic runs, and a digest of the text without repetitions."""
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("first"), (-r["period"]).alias("least")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = find_word_runs(documents).withColumn("longest", F.array_max(ranked))
    length, period = F.col("longest.length"), -F.col("longest.least")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.first")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(F.try_divide(1000 * length, period)).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A short code for every vector, its error and that of all vectors with its label, and a digest of the codebooks."""
    coded, books = encode_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    scratch = Scratch(spark, "label-errors")
    errors = scratch.save(coded.groupBy("label").agg(F.sum("error").alias("label_error")), "errors").withColumnRenamed("label", "of")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(F.transform("code", lambda c: F.lower(F.lpad(F.hex(c.cast("long")), 2, "0"))), "").alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
