"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read back as the next stage's ``docs``.  All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from donorlens.llm.common import Scratch, read_table
from donorlens.llm.contamination import remove_contaminated
from donorlens.llm.jobs import tokenizer_file
from donorlens.llm.near_duplicates import keep_one_of_each
from donorlens.llm.packing import pack_documents
from donorlens.llm.private_data import remove_private_data
from donorlens.llm.toxicity import learn_lexicon, remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a lexicon learned from the labels doesn't reject."""
    return remove_toxic(docs, learn_lexicon(docs, read_table(spark, data_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that aren't made of benchmark text."""
    return remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def clean_private_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The same documents without personal data."""
    return remove_private_data(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every token piece in the training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", clean_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents table of a data folder."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
