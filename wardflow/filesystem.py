"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can write to."""

from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def get_filesystem_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, independent of the working directory."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """List the file names that match a glob pattern, in descending order."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return (
        status.getPath().getName()
        for status in reversed(fs.globStatus(hadoop_path) or [])
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = get_filesystem_and_path(
        spark, f"{hadoop_path.getParent().toString()}/.{uuid4().hex}"
    )
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    if not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
