"""Readers for the ingestion tables, always with their declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from folderflow import schemas
from folderflow.session import use_utc


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` under ``tables_dir`` (one Parquet dataset each)."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one ingestion table with its fixed schema."""
    use_utc(spark)
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one ingestion table as a file stream with its fixed schema.

    The path may be a single Parquet file or a folder of them; files that
    appear later are picked up by later micro-batches.
    """
    use_utc(spark)
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isdir(path):
        return reader.parquet(path)
    # A single file: stream it through a glob so the source lists its folder.
    return reader.option("basePath", tables_dir).parquet(
        os.path.join(tables_dir, f"{name}.parquet*"))
