"""The corpus operators applied to the tables of a folder, one function ``(spark, folder)`` each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import (context_tree, decontamination, exact_copies, filter_audit, language, near_copies, packing, quality,
                         repeated_passages, token_store, toxicity)
from opslake.llm.samples import fold
from opslake.llm.tokens import read_tokenizer


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A tokenizer of the folder that the environment variable TOKENIZER_DIR names."""
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum in grammar-compressed token files."""
    docs = _table(spark, folder, "documents")
    return token_store.read_tokens(token_store.write_tokens(docs, tokenizer_file("byte_bpe_50k.json")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of all documents in training sequences of at most 4096 ids."""
    return packing.list_pieces(packing.pack(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")))


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays and the size of its group of equal texts."""
    return exact_copies.mark_copies(_table(spark, folder, "documents"))


def language_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a fifth of the documents is kept out of learning."""
    docs = _table(spark, folder, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = language.fit_languages(docs.where(~held_out))
    return language.predict_languages(docs, model).withColumn("held_out", held_out)


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of the labels is kept out of learning."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 5) == 0
    model = quality.fit_quality(docs, _table(spark, folder, "labels").where(~held_out))
    return quality.with_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= quality.GOOD_FROM).cast("int").alias("predicted"))


def toxicity_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document; a quarter of the documents is kept out of learning."""
    docs, held_out = _table(spark, folder, "documents"), fold(F.col("doc_id"), 4) == 2
    model = toxicity.fit_toxicity(docs.where(~held_out), _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the size of its shingle set and its group of near duplicates."""
    return near_copies.near_copy_groups(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, also re-parameterised ones, with the items."""
    return decontamination.find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when strings of 200 bytes that occur elsewhere are removed."""
    cut = repeated_passages.remove_repeated(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove, alone and in every order, per source."""
    return filter_audit.audit_filters(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; a fifth of the documents is kept out of learning."""
    scores = context_tree.score_texts(_table(spark, folder, "documents"), fold(F.col("doc_id"), 5) != 1)
    return scores.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
