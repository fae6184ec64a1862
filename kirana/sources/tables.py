"""Sinks and table helpers: appends, snapshots and load-if-empty.

Tables are Parquet folders. A snapshot is written once to a new folder and never
rewritten, so readers of an older snapshot are never disturbed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder exists at ``path`` (any Hadoop file system)."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``, from the file system's own records."""
    fs, p = _hadoop_path(spark, path)
    return fs.getContentSummary(p).getLength()


def read_parquet_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing readable is there."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def holds_rows(spark: SparkSession, path: str) -> bool:
    """True if ``path`` holds a Parquet dataset with at least one row."""
    df = read_parquet_or_none(spark, path)
    return df is not None and not df.isEmpty()


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new snapshot folder; fails if the folder exists."""
    df.write.mode("errorifexists").parquet(path)
    return path


def load_if_empty(df: DataFrame, path: str) -> bool:
    """Write ``df`` to ``path`` only if the target is absent or holds no rows; True if written.

    Unlike ``mode("ignore")``, a target that exists but is empty is loaded too.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.mode("errorifexists").parquet(path)
        return True
    if holds_rows(spark, path):
        return False
    df.write.mode("append").parquet(path)
    return True
