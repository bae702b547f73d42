"""Batch ids of landed files and the check that keeps them safe as folder names."""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F

# A batch id: an ASCII letter or digit, then letters, digits, '_' or '-'; for Java
# regular expressions, where '$' would also accept a trailing line break.
_SAFE_JAVA = r"\A[A-Za-z0-9][A-Za-z0-9_-]*\z"
# Landed batch files carry this suffix; the batch id is the name without it.
BATCH_FILE_SUFFIX = ".csv"

_SAFE = re.compile(r"[A-Za-z0-9][A-Za-z0-9_-]*")


def batch_id_of(file_name) -> Column:
    """File name without its final '.csv' (names without the suffix stay whole)."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_replace(c, r"\.csv\z", "")


def is_safe_batch_id(batch_id) -> Column:
    """TRUE when the whole id matches the safe pattern (ASCII only)."""
    c = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.coalesce(c.rlike(_SAFE_JAVA), F.lit(False))


def is_safe_id(batch_id) -> bool:
    """Driver-side form of ``is_safe_batch_id``."""
    return isinstance(batch_id, str) and _SAFE.fullmatch(batch_id) is not None


def check_batch_id(batch_id: str) -> str:
    """Driver-side check before a batch id is used in a folder name."""
    if not is_safe_id(batch_id):
        raise ValueError(f"unsafe batch id: {batch_id!r}")
    return batch_id


def batch_id_from_name(file_name: str) -> str:
    return file_name[: -len(BATCH_FILE_SUFFIX)] if file_name.endswith(BATCH_FILE_SUFFIX) else file_name
