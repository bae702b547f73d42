"""Access to the pipeline's input tables in one folder, with the small
configuration tables (rules, contract) loaded once per call."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ..functions.rules import QualityRule, rules_from_table
from ..operators.silver import silver_enrich
from ..operators.tagging import tag_violations, valid_rows
from ..session import pin_utc
from ..sources.contract import ContractField, fields_from_table
from ..sources.tables import conform, read_table


class Inputs:
    """Tables of one folder: ``incident_extract``, ``bronze_current``, ``batch_lines`` ..."""

    def __init__(self, spark: SparkSession, folder: str):
        pin_utc(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def rules(self) -> list[QualityRule]:
        return rules_from_table(self.table("quality_rules"))

    @cached_property
    def fields(self) -> list[ContractField]:
        return fields_from_table(self.table("contract_fields"))

    def rules_of_kind(self, kind: str) -> list[QualityRule]:
        return [r for r in self.rules if r.check_kind == kind]

    # Layers of a full load of the raw extract --------------------------------

    def extract(self) -> DataFrame:
        """The raw extract typed by the declared contract."""
        return conform(self.table("incident_extract"), self.fields)

    def tagged_extract(self) -> DataFrame:
        return tag_violations(self.extract(), self.rules)

    def valid_silver(self) -> DataFrame:
        """Silver of the valid rows of a full load."""
        return silver_enrich(valid_rows(self.tagged_extract()))

    def unvalidated_silver(self) -> DataFrame:
        """Silver of every extract row, without validation (repeats kept)."""
        return silver_enrich(self.table("incident_extract"))

    def bronze(self) -> DataFrame:
        return self.table("bronze_current")
