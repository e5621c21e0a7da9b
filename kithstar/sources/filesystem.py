"""Hadoop file system utilities for operations that Spark's readers and writers do not provide."""

from collections.abc import Sequence
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def create_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file without exposing partial writes. Fails if it already exists.

    HDFS resolves races between concurrent writers atomically; other file systems rely only on the
    existence check before the rename.
    """
    fs, hadoop_path = resolve(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}")


def validate_no_path_overlap(
    spark: SparkSession, inputs: Sequence[str | DataFrame], outputs: Sequence[str]
) -> None:
    """Raise `ValueError` if overwriting an output would delete an input or another output.

    Each input is either a path or a DataFrame, in which case its input files are checked.
    """
    paths = [*outputs, *(source for source in inputs if isinstance(source, str))]
    uris = [resolve(spark, path)[1].toString() for path in paths]
    for df in (source for source in inputs if not isinstance(source, str)):
        uris += [unquote(file).replace(":///", ":/", 1) for file in df.inputFiles()]
    for output_index, output in enumerate(outputs):
        for uri_index, uri in enumerate(uris):
            if uri_index != output_index and f"{uri}/".startswith(
                uris[output_index].rstrip("/") + "/"
            ):
                raise ValueError(f"Writing to {output} would replace {uri}")
