"""File-system helpers through Spark's Hadoop client, so they work on any store Spark reads."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isDirectory())


def list_files(spark: SparkSession, root: str, suffix: str = "") -> list[str]:
    """Paths of the files under ``root`` (recursive) ending in ``suffix``, relative to ``root``."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    base = fs.makeQualified(p).toString().rstrip("/")
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        s = it.next().getPath().toString()
        if s.endswith(suffix):
            out.append(s[len(base) + 1 :])
    return out


def folders(spark: SparkSession, root: str) -> list[str]:
    """Names of the folders directly under ``root``."""
    fs, p = _fs(spark, root)
    return [x.getPath().getName() for x in fs.listStatus(p) if x.isDirectory()] if fs.exists(p) else []


def move_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` unless ``dst`` exists; never overwrites."""
    fs, s = _fs(spark, src)
    d = spark._jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file unless ``path`` exists. It appears whole, or not at all."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    part = f"{path}.{uuid.uuid4().hex}"
    _, q = _fs(spark, part)
    out = fs.create(q, False)
    out.write(bytearray(text.encode()))
    out.close()
    # Unlike FileSystem.rename, this never replaces a file, whatever the store.
    jvm = spark._jvm
    options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    try:
        jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark._jsc.hadoopConfiguration()).rename(q, p, options)
        return True
    except Py4JJavaError as e:
        fs.delete(q, False)
        if "FileAlreadyExistsException" in e.java_exception.getClass().getName():
            return False
        raise


def read_text(spark: SparkSession, path: str) -> str | None:
    """Text of a small file, or None if there is none."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def modified(spark: SparkSession, path: str) -> float:
    """Modification time in seconds since 1970."""
    fs, p = _fs(spark, path)
    return fs.getFileStatus(p).getModificationTime() / 1000


def set_modified(spark: SparkSession, path: str, epoch_millis: int) -> None:
    fs, p = _fs(spark, path)
    fs.setTimes(p, int(epoch_millis), -1)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def landing_files(spark: SparkSession, root: str, path_regex: str = ".*"):
    """The files under ``root`` as a DataFrame of path, modification time and length.

    Listed by Spark's binaryFile source with the content column pruned, so the
    bytes are not read; ``path_regex`` is matched against the whole path.
    """
    from pyspark.sql import functions as F

    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return df.select("path", "modificationTime", "length").where(F.col("path").rlike(path_regex))
