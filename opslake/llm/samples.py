"""Which documents a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``; a null id is in fold 1."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(1))


def _drawn() -> Column:
    """A number from 0 to 1 that depends on the document's id alone."""
    return F.pmod(F.xxhash64("doc_id", F.lit(7)), F.lit(1 << 20)) / (1 << 20)


def bounded_rows(df: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows, or all where there are fewer; the same ones on every run."""
    return df.where(_drawn() < rows / max(1, df.count()))


def bounded_sample(df: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of every value of ``label``, chosen by a hash of the id.

    Labels with fewer rows keep all.  The same rows are chosen on every run.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    chance = F.lit(0.0)
    for value, n in counts.items():
        chance = F.when(F.col(label).eqNullSafe(F.lit(value)), min(1.0, rows_per_label / n)).otherwise(chance)
    return df.where(_drawn() < chance)
