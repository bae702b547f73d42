"""The declared contract as an ordered Spark schema.

Only name, type and nullability are read.  Nullability is a declaration: a CSV
read makes every field nullable, and nothing here enforces it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

# Contract type names and the Spark SQL type each maps to.
CONTRACT_TYPES = {
    "string": "string",
    "integer": "int",
    "long": "bigint",
    "double": "double",
    "boolean": "boolean",
    "timestamp": "timestamp",
}

_SPARK_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "timestamp": T.TimestampType(),
}


@dataclass(frozen=True)
class ContractField:
    name: str
    field_type: str
    nullable: bool = True
    allowed: tuple[str, ...] | None = None
    position: int = 0

    @property
    def sql_type(self) -> str:
        try:
            return CONTRACT_TYPES[self.field_type]
        except KeyError:
            raise ValueError(f"unsupported contract type {self.field_type!r} for field {self.name!r}") from None


def fields_from_rows(rows) -> list[ContractField]:
    out = []
    for i, r in enumerate(rows):
        d = r.asDict() if hasattr(r, "asDict") else (dict(r) if isinstance(r, dict) else None)
        if d is None:  # (name, type, nullable) tuples
            name, ftype, nullable = r
            d = {"field_name": name, "field_type": ftype, "nullable": nullable, "position": i + 1}
        allowed = d.get("allowed")
        out.append(ContractField(d["field_name"], d["field_type"], bool(d.get("nullable", True)),
                                 tuple(allowed) if allowed is not None else None,
                                 d.get("position") or i + 1))
    out.sort(key=lambda f: f.position)
    for f in out:
        f.sql_type  # raises on an unknown type
    return out


def fields_from_table(contract_df: DataFrame) -> list[ContractField]:
    """Load a contract table (a small configuration table) onto the driver."""
    return fields_from_rows(contract_df.orderBy("position").collect())


def contract_schema(fields: list[ContractField]) -> T.StructType:
    """StructType in contract order; every field nullable, as a CSV read makes it."""
    return T.StructType([T.StructField(f.name, _SPARK_TYPES[f.sql_type], True) for f in fields])


def contract_struct(contract_df: DataFrame) -> DataFrame:
    """position, field_name, column_type, nullable - one row per declared field.

    Fails (returns nothing) when any field has a type outside the contract's types.
    """
    mapping = F.create_map(*[x for k, v in CONTRACT_TYPES.items() for x in (F.lit(k), F.lit(v))])
    typed = contract_df.select(
        F.col("position").cast("int").alias("position"),
        F.col("field_name"),
        F.try_element_at(mapping, F.col("field_type")).alias("column_type"),
        F.col("field_type"),
        F.col("nullable").cast("boolean").alias("nullable"),
    )
    bad = typed.where(F.col("column_type").isNull()).select("field_name", "field_type").limit(5).collect()
    if bad:
        raise ValueError("unsupported contract types: " + ", ".join(f"{r[0]}={r[1]!r}" for r in bad))
    return typed.drop("field_type").orderBy("position")
