"""File operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can read.
"""

from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def file_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of the file at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getFileStatus(hadoop_path).getLen()


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a normalized, fully qualified URI."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def encoded_uri(spark: SparkSession, path: str) -> str:
    """Return the percent-encoded :func:`full_uri`, as required by non-Hadoop libraries."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def has_non_spark_files(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains anything other than Spark output files."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return False
    spark_files = fs.globStatus(hadoop_path.suffix("/{part-,_,.}*")) or []
    return len(fs.listStatus(hadoop_path)) > len(spark_files)


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{folder}/{pattern}")
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def make_temporary_folder(spark: SparkSession, path: str) -> str:
    """Create a new directory that is deleted on application exit, and return its full URI."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
