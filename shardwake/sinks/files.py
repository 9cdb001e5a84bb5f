"""File format options and file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

# The default JSON timestamp format truncates to milliseconds.
FORMAT_OPTIONS = {
    "parquet": {},
    "text": {},
    "json": {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"},
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark treats the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """Return the paths under ``folder`` that match a glob pattern, each as a list of relative path components."""
    file_system, path = _resolve_hadoop_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    return sorted(
        status.getPath().toString().split("/")[-depth:]
        for status in file_system.globStatus(path) or []
    )


def create_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file without starting a Spark job. Fails if the file already exists."""
    file_system, path = _resolve_hadoop_path(spark, location)
    output = file_system.create(path, False)
    try:
        output.write(text.encode())
    finally:
        output.close()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location (scheme and absolute path) as Spark resolves it."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def stored_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
