"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is stored
before the next one starts, so a run that stops loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import exact_dedup, mixing, packing, simhash, toxicity
from aerolake.llm.queries import END_ID, SEQUENCE_TOKENS, learnable
from aerolake.llm.tokens import tokenizer_file
from aerolake.session import new_store
from aerolake.sources.tables import read_input


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    return toxicity.without_toxic(docs, toxicity.train(docs, learnable(read_input(spark, sf_dir, "labels"))))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of all with the same text, with a row number for the next stage, which is stored with it."""
    return simhash.numbered(exact_dedup.without_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near fingerprints."""
    return simhash.without_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in the training sequences."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents below ``sf_dir``."""
    docs, path = read_input(spark, sf_dir, "documents"), new_store(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
