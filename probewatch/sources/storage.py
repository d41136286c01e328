"""Small helpers for tables kept as folders on the cluster's shared file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the (possibly distributed) file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


# Characters that Spark writes as %XX in the folder names of partitions.
ESCAPED_IN_FOLDERS = set("\"#%'*/:=?\\{[]^\x7f") | {chr(n) for n in range(1, 32)}


def partition_folder(column: str, value: str) -> str:
    """The folder name of a partition, as Spark writes and reads it."""
    return f"{column}=" + "".join(f"%{ord(c):02X}" if c in ESCAPED_IN_FOLDERS else c for c in value)
