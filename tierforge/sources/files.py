"""Directory listing and small-file I/O on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that every reader resolves it the same way."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_relative_paths(spark: SparkSession, folder: str, depth: int = 1) -> list[str]:
    """Return the sorted relative paths ``depth`` levels below ``folder``; empty if it is absent."""
    fs, paths = _get_fs_and_path(spark, folder)
    if not fs.exists(paths):
        return []
    for _ in range(depth):
        statuses = fs.listStatus(paths)
        paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    listing = (
        _get_jvm_class(spark, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in listing.split("\0") if path
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file using ``create_file_atomically``."""
    create_file_atomically(spark, path, text.encode())


def create_file_atomically(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically, raising ``FileExistsError`` if it already exists.

    Concurrent writes are reliably detected only where rename does not overwrite, as on HDFS.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was created by another writer")
