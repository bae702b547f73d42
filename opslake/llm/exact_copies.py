"""Exact duplicates by two-pass Bloom filtering.

Texts are equal when they are identical after each run of ASCII white space has
become one space.  The first pass builds a Bloom filter of the text hashes that
occur more than once; in the second, only rows that the filter lets through are
shuffled and compared by SHA-256, and the rest pass straight through.  A group
of copies is aggregated before the shuffle, so its size does not matter.

Defined results: a null text counts as empty, so null and empty texts are copies
of each other.  Of equal texts the smallest ``doc_id`` stays, a null ``doc_id``
only where there is no other.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.repeats import RepeatFilter, repeat_filter
from opslake.llm.staging import free_name, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with white space normalised, as lowercase hex."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " "), 256)


def _might_repeat(df: DataFrame, digest: Column, found: RepeatFilter) -> Column:
    shared = df.sparkSession.sparkContext.broadcast(found)

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(shared.value.might_repeat(keys.to_numpy(np.int64).view(np.uint64)))

    return test(F.xxhash64(digest))


def _filter_of(digests: DataFrame, digest: str) -> RepeatFilter:
    def keys_of(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        yield batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)

    return repeat_filter(digests.select(F.xxhash64(digest).alias("key")), keys_of, digests.count())


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    digests = stage(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    marked = digests.withColumn("maybe", _might_repeat(digests, F.col("text_sha256"), _filter_of(digests, "text_sha256")))
    single = marked.where(~F.col("maybe")).select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "text_sha256")
    maybe = marked.where("maybe").select("doc_id", "text_sha256")
    # As a written table, so that the join can split the rows of one large group over several tasks.
    groups = stage(maybe.groupBy("text_sha256").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                   "copy-groups")
    return single.unionByName(maybe.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents with one row of each group of equal texts, all columns unchanged."""
    digest, row = free_name(docs, "text_digest"), free_name(docs, "staying_row")
    hashed = docs.withColumn(digest, text_digest(F.col("text")))
    maybe = _might_repeat(docs, F.col(digest), _filter_of(hashed.select(digest), digest))
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("text"))
    staying = (hashed.where(maybe).groupBy(digest)
               .agg(F.min_by(F.struct(*[F.col(f"`{c}`") for c in docs.columns]), order).alias(row))
               .select(f"{row}.*"))
    return hashed.where(~maybe).drop(digest).unionByName(staying)
