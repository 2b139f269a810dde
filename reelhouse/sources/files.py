"""Small file-system helpers over Hadoop's FileSystem API.

They work on any URI the cluster can reach (HDFS, object stores, local disk), which
``os.path`` would not.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def size(spark: SparkSession, path: str) -> int:
    """Bytes of all files under ``path``."""
    fs, hpath = _fs_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, whose name is all that it tells."""
    fs, hpath = _fs_path(spark, path)
    fs.create(hpath).close()


def remove_tree(spark: SparkSession, path: str) -> None:
    """Delete a folder.  Callers only pass folders they created in the same run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)
