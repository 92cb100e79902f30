"""Small-file utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def join(base_path: str, *segments: str) -> str:
    """Append path segments to a local path or a URI."""
    return "/".join([str(base_path).rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Return whether ``directory`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, join(directory, "_SUCCESS"))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains anything other than a complete or partial Spark write."""
    if is_committed(spark, path):
        return
    unexpected = [
        name
        for name in list_names(spark, path)
        if not name.startswith(("part-", "_", "."))
    ]
    if unexpected:
        raise FileExistsError(
            f"Refusing to replace {path}, which holds {unexpected[0]}"
        )


def size_in_bytes(spark: SparkSession, directory: str) -> int:
    """Return the total size in bytes of the files under ``directory``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    return fs.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def make_transient_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted on application exit. Raise if ``path`` already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


@contextmanager
def temporary_dir(spark: SparkSession, path: str) -> Iterator[str]:
    """Create a directory that is deleted on block exit. Raise if ``path`` already exists."""
    make_transient_dir(spark, path)
    try:
        yield path
    finally:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )
