"""Intermediate results in the folder that the whole cluster shares."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from ablift.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """URI of a folder below ``spark.checkpoint.dir`` that no other run uses."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps start from the written files, so a lost executor never
    makes them repeat the work, and several readers share one computation.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def make_folder(uri: str) -> None:
    system, path = fs.FileSystem.from_uri(uri)
    system.create_dir(path, recursive=True)


def write_bytes(uri: str, *parts: bytes) -> None:
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_output_stream(path, compression=None) as out:
        for part in parts:
            out.write(part)


def read_bytes(uri: str, offset: int = 0, length: int | None = None) -> bytes:
    system, path = fs.FileSystem.from_uri(uri)
    with system.open_input_file(path) as source:
        return source.read_at(source.size() - offset if length is None else length, offset)
