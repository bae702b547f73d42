"""Named Parquet tables in a folder, and conforming a table to the contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from .contract import ContractField


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(table_path(folder, name))


def conform(df: DataFrame, fields: list[ContractField]) -> DataFrame:
    """The contract columns in contract order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.sql_type).alias(f.name) for f in fields])


def local_rows(spark: SparkSession, rows: list[tuple], schema: T.StructType) -> DataFrame:
    """A few rows of the driver as one partition, so that writing them takes one task and one file."""
    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
