"""Idempotent output writers. Each output is stored in its own subdirectory of the job's output directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

# Standard CSV: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def literal_path(path: str) -> str:
    """Escape glob characters in ``path``. Spark treats paths as literals on write but as globs on read."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_output(
    spark: SparkSession, output: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read the Parquet table ``name`` from the ``output`` directory."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(literal_path(f"{output}/{name}"))


def write_table(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table ``name`` with ``df`` and read it back."""
    path = f"{output}/{name}"
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *partition_by
    ).parquet(path)
    return read_output(df.sparkSession, output, name, df.schema).select(*df.columns)


def write_once(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``df`` to the table ``name`` unless a previous run completed it, and return the stored table."""
    if name in list_completed_folders(df.sparkSession, output):
        return read_output(df.sparkSession, output, name, df.schema)
    return write_table(df, output, name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str, multi_line: bool = False
) -> DataFrame:
    """Read CSV files with a header, mapping columns to ``schema`` by position. Empty fields become null.

    ``multi_line`` allows line breaks in quoted fields, but limits parallelism to one task per file.
    """
    return (
        spark.read.schema(schema)
        .options(**CSV_DIALECT, multiLine=multi_line, mode="FAILFAST")
        .csv(path)
    )


def export_csv(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> str:
    """Overwrite the CSV export ``name`` with ``df`` and return its path.

    If ``df`` is sorted, the sort order is preserved across part files.
    """
    path = f"{output}/{name}"
    writer = (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_by)
    )
    writer.options(
        **CSV_DIALECT, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    ).csv(path)
    return path


def write_csv(df: DataFrame, output: str, name: str) -> DataFrame:
    """Write ``df`` with ``export_csv`` and read it back."""
    return read_csv(
        df.sparkSession,
        literal_path(export_csv(df, output, name)),
        df.schema,
        multi_line=True,
    )


def write_snapshot(df: DataFrame, output: str, name: str, run_date: date) -> DataFrame:
    """Write ``df`` to the ``run_date`` partition of the table ``name`` and return that snapshot.

    Only this partition is overwritten, even if ``df`` is empty; other partitions are untouched. Spark
    writes the new files to a staging directory and moves them into place on commit, so a failed rerun
    leaves the previous snapshot intact.
    """
    table_path = f"{output}/{name}"
    partition = f"run_date={run_date.isoformat()}"
    if df.isEmpty():
        write_table(df.limit(0), table_path, partition)
    else:
        writer = df.withColumn("run_date", lit(run_date)).write.mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            table_path, partitionBy="run_date"
        )
    return read_output(df.sparkSession, table_path, partition, df.schema).withColumn(
        "run_date", lit(run_date)
    )


def read_snapshots(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read all snapshots of the table ``name``, with their ``run_date`` partition column."""
    return read_output(spark, output, name).withColumn(
        "run_date", col("run_date").cast("date")
    )


def hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` that Spark would use for ``path``."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[list[str]]:
    """Return the paths matching the glob ``pattern``, each as a list of components relative to ``parent``."""
    file_system, path = hadoop_path(spark, f"{literal_path(parent)}/{pattern}")
    depth = pattern.count("/") + 1
    return [
        status.getPath().toString().split("/")[-depth:]
        for status in file_system.globStatus(path) or ()
    ]


def total_size_bytes(spark: SparkSession, folders: Sequence[str]) -> int:
    """Return the total size in bytes of all files under ``folders``."""
    paths = (hadoop_path(spark, folder) for folder in folders)
    return sum(
        file_system.getContentSummary(path).getLength() for file_system, path in paths
    )


def list_completed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the subdirectories of ``parent`` that contain a ``_SUCCESS`` marker."""
    return [folder for folder, _ in glob_paths(spark, parent, "*/_SUCCESS")]
