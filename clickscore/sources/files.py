"""File-system helpers that work on any Hadoop file system (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_path(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = hadoop_path(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; a directory rename is atomic on HDFS-like stores."""
    fs, jsrc = hadoop_path(spark, src)
    _, jdst = hadoop_path(spark, dst)
    return bool(fs.rename(jsrc, jdst))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of a folder (no data is read)."""
    fs, jpath = hadoop_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files directly in a folder (or of the one file at ``path``), as Spark's readers see them."""
    fs, jpath = hadoop_path(spark, path)
    found = [s.getPath() for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(str(p.toString()) for p in found if not p.getName().startswith(("_", ".")))


def first_line(spark: SparkSession, file: str) -> str:
    """The first line of a text file, which may be compressed; empty for an empty file."""
    jvm = spark.sparkContext._jvm
    fs, jpath = hadoop_path(spark, file)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
    stream = fs.open(jpath)
    try:
        unpacked = codec.createInputStream(stream) if codec else stream
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(unpacked, "UTF-8")).readLine()
    finally:
        stream.close()
    return (line or "").removeprefix("\ufeff")


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str):
    return spark.read.parquet(table_path(tables_dir, name))


def latest_revision(spark: SparkSession, root: str) -> str | None:
    """The newest complete ``rev=NNNNNN`` folder under ``root`` (one with ``_SUCCESS``), or None."""
    revisions = sorted(
        (int(n[4:]), n) for n in list_names(spark, root) if n.startswith("rev=") and n[4:].isdigit()
    )
    for _, name in reversed(revisions):
        if path_exists(spark, f"{root}/{name}/_SUCCESS"):
            return f"{root}/{name}"
    return None


def next_revision(spark: SparkSession, root: str) -> str:
    """A new ``rev=NNNNNN`` folder path under ``root``, after every existing one.

    Saving to a new revision instead of overwriting means nothing is ever
    deleted: readers take the latest complete revision, and earlier ones stay
    until an operator removes them.
    """
    numbers = [int(n[4:]) for n in list_names(spark, root) if n.startswith("rev=") and n[4:].isdigit()]
    return f"{root}/rev={max(numbers, default=0) + 1:06d}"
