"""Small file-system helpers through Hadoop's FileSystem API, so the same code
works on local disk, HDFS and object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in the place of one that is there."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def parent_and_name(path: str) -> tuple[str, str]:
    head, _, tail = path.rstrip("/").rpartition("/")
    return head, tail


def signature(spark: SparkSession, path: str) -> tuple:
    """(files, bytes, newest modification time) under ``path``: changes whenever its data changes."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return (0, 0, 0)
    files, size, newest = 0, 0, 0
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        files += 1
        size += st.getLen()
        newest = max(newest, st.getModificationTime())
    return (files, size, newest)
