"""Thin helpers over the Hadoop FileSystem of the session (any Spark-supported store)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (a failed candidate)."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move a folder this process wrote to its final name; False if ``dst`` exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    if fs.exists(d):
        return False
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int, str]]:
    """``(name, modification_ms, length, full_path)`` of the plain files in ``path``."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for s in fs.listStatus(p):
        if s.isFile():
            out.append((s.getPath().getName(), int(s.getModificationTime()), int(s.getLen()),
                        s.getPath().toString()))
    return out
