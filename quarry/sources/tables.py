"""Reading the stored tables, as batches or as streams."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quarry.sources.schemas import SCHEMAS
from quarry.sources.storage import is_single_file


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Batch read of ``<root>/<name>.parquet`` with its declared schema, when it has one."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def stream_table(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Streaming read of a stored table: new Parquet files become new micro-batches.

    A table stored as a folder of part files is watched as that folder.  A table
    stored as one file is watched through its parent folder, filtered to that
    file name, since the file source needs a folder.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_single_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)
