"""File helpers built on the Hadoop FileSystem API, so they work with any URI scheme that Spark can read."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Spark's default codec, Snappy, barely compresses the random device and order keys that make up most of a log.
COMPRESSION = "zstd"


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def children(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_file_sizes(spark: SparkSession, path: str) -> list[int]:
    """Return the sizes of the data files directly under `path`, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.listStatus(hadoop_path)
    return [
        status.getLen()
        for status in statuses
        if not status.getPath().getName().startswith(("_", "."))
    ]


def list_subfolders_containing(
    spark: SparkSession, path: str, pattern: str
) -> set[str]:
    """Return the names of the immediate subdirectories of `path` with an entry matching the glob `pattern`."""
    fs, glob_path = _resolve_hadoop_path(spark, f"{path}/*/{pattern}")
    return {
        status.getPath().getParent().getName()
        for status in fs.globStatus(glob_path) or ()
    }


def has_no_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether a directory is missing or contains only the marker and hidden files that Spark ignores."""
    return all(name.startswith(("_", ".")) for name in children(spark, path))


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file with `content`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path)) as file:
        file.write(content)


def write_json(spark: SparkSession, path: str, data: dict) -> None:
    """Write `data` to a small JSON file."""
    write_bytes(spark, path, json.dumps(data).encode())


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a file written by `write_json`. Return None if it is missing or was only partially written."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as file:
        content = file.readAllBytes()
    try:
        return json.loads(content)
    except json.JSONDecodeError:
        return None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


@contextmanager
def working_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a unique directory under `parent`. It is deleted if the block succeeds and kept if it fails."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)


@contextmanager
def staged(rows: DataFrame, path: str) -> Iterator[None]:
    """Write `rows` to a staging table at `path`, and delete it if the block succeeds."""
    rows.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    yield
    fs, hadoop_path = _resolve_hadoop_path(rows.sparkSession, path)
    fs.delete(hadoop_path, True)
