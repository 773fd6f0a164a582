"""Table sinks whose reruns are safe.

Jobs can be retried and executors lost at any time, so every write either
replaces a partition keyed by its batch (written by an earlier attempt of
the same batch), skips rows already present, or creates a new table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from folderflow.session import materialize


def overwrite_partition(df: DataFrame, path: str, column: str, value: str) -> None:
    """Write ``df`` as partition ``column=value`` of the Parquet table at ``path``.

    Only that partition is replaced, so rerunning the same batch leaves the
    table as it was after the first run.
    """
    (df.withColumn(column, F.lit(value))
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(column)
     .parquet(path))


def replace_rows(df: DataFrame, path: str, keys: list[str], column: str, value: str) -> None:
    """Write ``df`` into partition ``column=value``, replacing rows with the same ``keys``.

    Other rows of the partition stay. A rerun that no longer sees a session,
    because the first run archived its folder, keeps what was recorded of it.
    """
    with_batch = StructType(df.schema.fields + [StructField(column, StringType())])
    recorded = read_if_exists(df.sparkSession, path, with_batch).filter(F.col(column) == value).drop(column)
    kept = recorded.join(df.select(*keys).distinct(), keys, "left_anti")
    # Materialise before writing: the partition being replaced is also read.
    overwrite_partition(materialize(df.unionByName(kept)), path, column, value)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` when absent."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(df: DataFrame, path: str, keys: list[str], batch_column: str,
               batch_value: str) -> DataFrame:
    """Append the rows of ``df`` whose ``keys`` the table at ``path`` lacks.

    The new rows land in partition ``batch_column=batch_value`` and replace
    those with the same keys there, so a retried batch cannot write twice.
    Returns the rows of that partition.
    """
    spark = df.sparkSession
    with_batch = StructType(df.schema.fields + [StructField(batch_column, StringType())])
    existing = (read_if_exists(spark, path, with_batch)
                .filter(F.col(batch_column) != batch_value))
    # Materialise before writing: the table being appended to is also read.
    fresh = materialize(df.join(existing.select(*keys).distinct(), keys, "left_anti"))
    replace_rows(fresh, path, keys, batch_column, batch_value)
    return (spark.read.schema(with_batch).parquet(path)
            .filter(F.col(batch_column) == batch_value).drop(batch_column))


def write_quarantine(rows: DataFrame, path: str) -> None:
    """Write the quarantined rows (each with a reason) as a new table at ``path``."""
    write_table(rows, path)


def write_table(df: DataFrame, path: str) -> None:
    """Write ``df`` as a new Parquet table at ``path`` in one write.

    The folder must not exist yet: a table that is already there is never
    replaced, so a job can be pointed at any folder without risk to its
    contents. Jobs default to a fresh folder of the shared checkpoint folder.
    """
    df.write.mode("errorifexists").parquet(path)
