"""The operators of this package applied to the tables of an input folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import chat, collocations, divergence, embedding_dedup, exact_dedup, html_text, mixing, packing, quality, secrets, simhash, token_file, toxicity
from aerolake.llm.tokens import tokenizer_file
from aerolake.session import new_store
from aerolake.sources.tables import read_input

END_ID = 1
SEQUENCE_TOKENS = 4096


def stored_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as a token file set, read it back and give each document's place and checksum."""
    path = new_store(spark, "tokens")
    token_file.write_token_files(read_input(spark, data_dir, "documents"), path, tokenizer_file(), END_ID)
    return token_file.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens and give each piece's place and checksum."""
    pieces = packing.cut_documents(read_input(spark, data_dir, "documents"), tokenizer_file(), END_ID, SEQUENCE_TOKENS)
    packed = packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint all documents and group those within two bits of each other."""
    return simhash.near_duplicates(read_input(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, beside its source's size and target."""
    docs = read_input(spark, data_dir, "documents")
    sizes = docs.select("doc_id", "source", mixing.word_count("text").alias("size")).checkpoint()
    taken = mixing.with_copies(sizes, mixing.source_cuts(sizes))
    return taken.select("doc.doc_id", "doc.size", "cut.source_size", "cut.target", (F.col("copies") * F.col("doc.size")).alias("taken"))


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents with the same text and say which one stays."""
    return exact_dedup.exact_duplicates(read_input(spark, data_dir, "documents"))


def learnable(labels: DataFrame) -> DataFrame:
    """Labels that models may learn from: a third of all documents, by a checksum of doc_id, is held out."""
    return labels.where(~held_out("doc_id"))


def held_out(doc_id: str) -> Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity with a model trained on the labels that aren't held out."""
    docs = read_input(spark, data_dir, "documents")
    model = toxicity.train(docs, learnable(read_input(spark, data_dir, "labels")))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.CUTOFF).cast("int").alias("predicted"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format logged conversations, read them back and give the digests of their turns and of what the loss sees."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for x in frame.itertuples():
                turns, learned = chat.read(x.formatted), chat.learned_text(x.formatted, x.loss_spans)
                digest = hashlib.sha256("".join(f"{role}\n{text}\n" for role, text in turns).encode()).hexdigest()
                out.append((x.conv_id, len(turns), digest, len(learned), hashlib.sha256(learned.encode()).hexdigest(), len(x.formatted)))
            yield pd.DataFrame(out, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return chat.format_conversations(events).select("conv_id", "formatted", "loss_spans").mapInPandas(run, schema)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract(read_input(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the secrets of known formats in all documents, and list them and the random strings."""
    found = secrets.scan(read_input(spark, data_dir, "documents"))
    known = F.filter("spans", lambda s: s["kind"] < 3)
    kinds = F.transform("spans", lambda s: s["kind"])
    count = [(F.size("spans") - F.size(F.array_remove(kinds, k))).cast("bigint").alias(f"n_{name}") for k, name in enumerate(secrets.KINDS[:3])]
    return found.select("doc_id", *count, F.sha2(secrets.described(known), 256).alias("base_sha256"), secrets.described(F.col("spans")).alias("spans"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near-duplicates and say which one of a group stays."""
    found = embedding_dedup.near_duplicates(read_input(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ, and the terms that set each one apart."""
    return divergence.audit(read_input(spark, data_dir, "documents"))


QUALITY_CUTOFF = 0.3


def held_out_quality(doc_id: str) -> Column:
    """Documents whose quality labels no model may learn from: a fifth, by a checksum of doc_id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality with a model trained on the labels that aren't held out."""
    docs = read_input(spark, data_dir, "documents")
    model = quality.train(docs, read_input(spark, data_dir, "labels").where(~held_out_quality("doc_id")))
    scored = quality.score(docs, model)
    return scored.select("doc_id", F.coalesce(held_out_quality("doc_id"), F.lit(False)).alias("held_out"), "score", (F.col("score") >= QUALITY_CUTOFF).cast("int").alias("predicted"))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of two or three words that occur together most tellingly in each language."""
    return collocations.collocations(read_input(spark, data_dir, "documents"))
