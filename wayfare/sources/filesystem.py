"""File-system metadata through the session's Hadoop file system.

These are driver-side metadata calls (existence, size, listing) on whatever
storage the paths name (local, HDFS, object stores); they read no file
content and start no Spark job.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def status(spark: SparkSession, path: str) -> tuple[bool, bool, int | None]:
    """(exists, is a regular file, size in bytes for a file)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False, False, None
    st = fs.getFileStatus(p)
    return True, bool(st.isFile()), int(st.getLen()) if st.isFile() else None


def tree_size(spark: SparkSession, path: str) -> int:
    fs, p = _fs(spark, path)
    return int(fs.getContentSummary(p).getLength())


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(path, size, modification time) of every file under ``path``, recursively."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        out.append((str(st.getPath().toString()), int(st.getLen()), int(st.getModificationTime())))
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create (or replace) a small text file, e.g. a completion marker."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p) if st.isDirectory())
