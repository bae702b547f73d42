"""From raw documents to packed training sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns of ``docs``.  ``folder`` holds the tables ``documents``,
``labels`` and ``benchmark``.  ``run`` writes each stage's result as Parquet below
the shared checkpoint folder and hands it on as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.llm import decontamination, exact_copies, near_copies, packing, quality
from opslake.llm.queries import tokenizer_file
from opslake.llm.staging import small_batches, stage


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality rules reject."""
    model = quality.fit_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of equal texts."""
    return exact_copies.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_copies.drop_near_copies(docs)


def without_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold benchmark items."""
    return decontamination.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the remaining documents into sequences; one row per piece of a document."""
    return packing.list_pieces(packing.pack(docs, tokenizer_file("word_bpe_49k.json"), text_bytes=1 << 20))


STAGES = [
    ("quality", good_documents),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark leaks", without_leaks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    with small_batches(spark):
        for name, step in STAGES:
            docs = stage(step(spark, docs, folder), name.replace(" ", "-"))
    return docs
