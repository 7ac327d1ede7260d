"""File system operations that Spark's readers and writers do not provide, for any Hadoop file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def join_path(folder: str, *parts: str) -> str:
    """Append path components to `folder`, which may be a URI."""
    return "/".join([str(folder).rstrip("/"), *parts])


def table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which resolves to the same location in any session."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def to_uri(spark: SparkSession, path: str) -> str:
    """Resolve a path to a fully qualified URI, for code that runs outside the JVM."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return exists(spark, table_path(data_dir, name))


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise FileNotFoundError if the folder does not exist."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"Folder not found: {folder}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM, so the listing takes one Py4J call instead of three per file.
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.scala.Predef.genericWrapArray(entries).mkString("\0")
    return sorted(entry.rpartition("/")[2] for entry in listing.split("\0") if entry)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. Fails if the path already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically. Fails if the path already exists."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder. Fails if the destination already exists."""
    fs, destination_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(destination_path.getParent())
    if fs.exists(destination_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], destination_path
    ):
        raise OSError(f"Cannot move {source} to {destination}")


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Recursively delete a scratch folder. Use only on folders that this application named and created."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.delete(hadoop_path, True)


def remove_folder_at_exit(spark: SparkSession, folder: str) -> None:
    """Like `remove_folder`, but deferred until the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
