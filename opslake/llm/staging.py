"""Written intermediate tables and names that do not clash with a caller's columns."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from opslake.session import new_work_dir

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor
    costs a re-read and not a recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name in any case."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Hand Python workers few texts at once, which bounds what they and the executor hold beside its heap."""
    before = spark.conf.get(BATCH_BYTES)
    spark.conf.set(BATCH_BYTES, "4m")
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES, before)
