"""Contract-typed CSV: files on storage, or the physical lines of landed files.

Cells bind to the contract by position; missing trailing cells are NULL, extra
cells are dropped, an empty cell is NULL, strings are kept verbatim and any
other unreadable cell becomes NULL while its record is kept.  Types are never
inferred.  Splitting is Spark's own CSV parser (double quote as quote and
escape); typing is ``functions.cells``.  Both run in the JVM, partition-parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from ..functions.batch_ids import batch_id_of
from ..functions.cells import typed_cell
from .contract import ContractField

CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE", "header": "false"}

_RAW_PREFIX = "__raw_"


def _raw_schema(fields: list[ContractField]) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in fields])


def _type_raw_cells(df: DataFrame, fields: list[ContractField], keep: list[str],
                    keep_raw: bool = False) -> DataFrame:
    cols = [F.col(c) for c in keep]
    cols += [typed_cell(F.col(_RAW_PREFIX + f.name), f.sql_type).alias(f.name) for f in fields]
    if keep_raw:
        cols += [F.col(_RAW_PREFIX + f.name) for f in fields]
    return df.select(*cols)


def split_lines(lines: DataFrame, fields: list[ContractField], line_col: str = "line") -> DataFrame:
    """Split CSV text lines into raw string cells named ``__raw_<field>``."""
    schema = _raw_schema(fields).simpleString()
    parsed = F.from_csv(F.col(line_col), schema, CSV_OPTIONS)
    other = [c for c in lines.columns if c != line_col]
    return lines.select(*other, *[parsed[f.name].alias(_RAW_PREFIX + f.name) for f in fields])


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines of landed files minus each file's header (line 0) and blank lines."""
    return lines.where((F.col("line_no") > 0) & ~F.col("line").rlike(r"\A\s*\z"))


def parse_batch_lines(lines: DataFrame, fields: list[ContractField], keep_raw: bool = False) -> DataFrame:
    """Typed records from a table of landed-file lines ``(file_name, line_no, line)``.

    Returns ``batch_id, line_no`` and the contract columns (plus the raw
    ``__raw_<field>`` cells when ``keep_raw``).  Repeated lines stay repeated.
    """
    body = data_lines(lines).select(batch_id_of("file_name").alias("batch_id"), "line_no", "line")
    raw = split_lines(body, fields)
    return _type_raw_cells(raw, fields, ["batch_id", "line_no"], keep_raw=keep_raw)


def parse_failures(lines: DataFrame, fields: list[ContractField]) -> DataFrame:
    """One row per non-empty cell that could not be read as its declared type.

    ``batch_id, line_no, field_name, raw_value`` (the cell after unquoting).
    String fields never fail; missing and dropped extra cells are not reported.
    """
    typed = parse_batch_lines(lines, fields, keep_raw=True)
    checked = [f for f in fields if f.sql_type != "string"]
    if not checked:
        return typed.select("batch_id", "line_no", F.lit(None).cast("string").alias("field_name"),
                            F.lit(None).cast("string").alias("raw_value")).limit(0)
    failed = F.array(*[
        F.when(F.col(_RAW_PREFIX + f.name).isNotNull() & F.col(f.name).isNull(),
               F.struct(F.lit(f.name).alias("field_name"),
                        F.col(_RAW_PREFIX + f.name).alias("raw_value")))
        for f in checked
    ])
    return (typed.select("batch_id", "line_no", F.explode(F.array_compact(failed)).alias("f"))
            .select("batch_id", F.col("line_no").cast("int").alias("line_no"), "f.field_name", "f.raw_value"))


def read_contract_csv(spark: SparkSession, paths, fields: list[ContractField],
                      with_batch_id: bool = True, check_header: bool = False) -> DataFrame:
    """Read header CSV files typed by the contract, never inferring types.

    Every cell is read as text by Spark's CSV source and typed by the same
    strict rules as ``parse_batch_lines``; ``batch_id`` is the file name
    without '.csv'.  Cells bind by position; ``check_header`` makes Spark fail
    a file whose header names differ from the contract instead.
    """
    reader = (spark.read.schema(_raw_schema(fields)).option("header", "true").option("quote", '"')
              .option("escape", '"').option("mode", "PERMISSIVE")
              .option("enforceSchema", "false" if check_header else "true"))
    df = reader.csv(paths)
    df = df.select(*[F.col(f.name).alias(_RAW_PREFIX + f.name) for f in fields], "_metadata")
    keep = []
    if with_batch_id:
        df = df.withColumn("batch_id", batch_id_of(F.col("_metadata.file_name")))
        keep = ["batch_id"]
    return _type_raw_cells(df, fields, keep)
