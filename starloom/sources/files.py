"""Small files on any file system that Spark reaches."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """A path and the file system it lies on."""
    named = spark._jvm.org.apache.hadoop.fs.Path(path)
    return named, named.getFileSystem(spark._jsc.hadoopConfiguration())


def write_new(spark: SparkSession, path: str, text: str) -> bool:
    """Writes a small file unless there is one of that name; whether it did."""
    named, files = hadoop_path(spark, path)
    try:
        out = files.create(named, False)
    except Py4JJavaError as error:
        if files.exists(named):
            return False
        raise error
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    named, files = hadoop_path(spark, path)
    stream = files.open(named)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
