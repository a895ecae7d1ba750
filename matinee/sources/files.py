"""File utilities that work on any Hadoop-compatible file system available to Spark."""

import os
import posixpath
import uuid
from contextlib import closing, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def uri_of(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """List a table's files with ``path``, ``length`` and ``modified``, without reading them."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.selectExpr(
        "path", "length", "unix_micros(modificationTime) AS modified"
    )


def create_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Atomically create a marker file. All but one of any concurrent writers get FileExistsError.

    The text is written to a temporary file first, so a crash leaves at most that file behind.
    """
    temp_path = f"{posixpath.dirname(path)}/_draft-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))
    try:
        _atomic_rename(spark, temp_path, path)
    finally:
        fs.delete(hadoop_path, False)


def read_marker(spark: SparkSession, path: str) -> str:
    """Return the contents of a marker file as text."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def rename_path(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_hadoop_path(spark, path), _resolve_hadoop_path(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"{path} could not be moved to {new_path}.")


def delete_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch folder created by this run for deletion when the application exits."""
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)


def _atomic_rename(spark: SparkSession, draft: str, path: str) -> None:
    """Atomically rename or hard-link ``draft`` to ``path``; raise FileExistsError if it exists."""
    (fs, source), (_, target) = _resolve_hadoop_path(
        spark, draft
    ), _resolve_hadoop_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Prefer a hard link, since a local rename would overwrite the target. Some mounts don't
        # support links, so fall back to a rename.
        with suppress(OSError):
            os.link(*(fs.makeQualified(p).toUri().getPath() for p in (source, target)))
            return
    try:
        rename_path(spark, draft, path)
    except (OSError, Py4JJavaError) as error:
        if fs.exists(target):
            raise FileExistsError(path) from error
        raise


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
