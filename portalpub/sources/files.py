"""Access to files by the path Spark would use, from the driver and from tasks."""

from __future__ import annotations

from pyarrow import fs as pafs
from pyspark.sql import SparkSession


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` as a full URI; without a scheme it lies on the session's default file system."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(target).toString()


def open_filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    """File system and inner path of a URI as Spark writes it (``s3a://``, ``file:/``, ``hdfs://``...).

    A path without a scheme is local here; pass it through :func:`qualified` first.
    """
    scheme, colon, rest = path.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        local = rest if colon and scheme == "file" else path
        return pafs.LocalFileSystem(), "/" + local.lstrip("/") if local.startswith("/") else local
    if scheme in ("s3a", "s3n"):
        path = f"s3:{rest}"
    return pafs.FileSystem.from_uri(path)


def is_complete(folder: str) -> bool:
    """Whether Spark has finished writing a table to ``folder``."""
    filesystem, inner = open_filesystem(folder)
    return filesystem.get_file_info(f"{inner.rstrip('/')}/_SUCCESS").type == pafs.FileType.File


def exists(path: str) -> bool:
    """Whether a file or folder lies at ``path``."""
    filesystem, inner = open_filesystem(path)
    return filesystem.get_file_info(inner).type != pafs.FileType.NotFound
