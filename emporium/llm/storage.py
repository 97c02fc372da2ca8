"""Stored intermediate tables and binary files in the folder that the whole cluster shares.

A task may run twice when an executor is lost, so tasks write binary files
under names nobody else uses and return those names as rows. Only names that
Spark's own table commit recorded are ever read; files of lost tasks are not.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import DataFrame

from emporium.session import new_work_dir


#: Spark then removes the shuffle files of a finished write, which otherwise stay until the driver collects garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and return the stored table. Its shuffle files go at once."""
    return _write(df, f"{new_work_dir(df.sparkSession, purpose)}/table")


@contextmanager
def briefly_stored(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``stored`` for a large table that is no longer needed after the with block, which removes it."""
    path = f"{new_work_dir(df.sparkSession, purpose)}/table"
    yield _write(df, path)
    system, folder = open_folder(path)
    system.delete_dir(folder)


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder given as path or URI (file, hdfs, s3, s3a, gs)."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_new_file(folder: str, suffix: str, *parts: bytes) -> str:
    """Write a file under a fresh name and return the name."""
    system, path = open_folder(folder)
    system.create_dir(path, recursive=True)
    name = f"{uuid.uuid4().hex}{suffix}"
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def read_file(folder: str, name: str) -> bytes:
    system, path = open_folder(folder)
    with system.open_input_file(f"{path}/{name}") as file:
        return file.read()
