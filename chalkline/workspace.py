"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import math
import operator
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.sources.sinks import hadoop_path, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Maximum number of weeks, folds or models processed concurrently. The default covers every week of a season.
CONCURRENCY_SETTING = "spark.chalkline.concurrentJobs"
DEFAULT_CONCURRENCY = 18
# Enough cached rows to saturate one core. Caching more at once would only cause evictions.
CACHED_ROWS_PER_CORE = 1_000_000

Item = TypeVar("Item")
Result = TypeVar("Result")

_own_tables: ContextVar[list[str] | None] = ContextVar("own_tables", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="chalkline-"))
    return sc.getCheckpointDir()


def output_folder(spark: SparkSession, output: str | None) -> str:
    """Return the job's output directory: ``output`` if given, otherwise a unique path in the shared directory."""
    return (
        output.rstrip("/")
        if output
        else f"{shared_folder(spark)}/output-{uuid.uuid4().hex}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_table(df: DataFrame) -> DataFrame:
    """Like ``materialize``, but write a Parquet table so that Spark has accurate size statistics.

    A checkpoint inherits its plan's size estimate. That prevents small tables from being
    broadcast, and in iterative joins the estimates multiply until query planning alone takes hours.
    """
    folder = shared_folder(df.sparkSession)
    name = f"table-{uuid.uuid4().hex}"
    if (table_paths := _own_tables.get()) is not None:
        table_paths.append(f"{folder}/{name}")
    return write_table(df, folder, name)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Track the tables created by ``materialize_table`` in this context and delete only those on exit.

    Yields a variant of ``materialize_table`` for results that must outlive the context.
    """
    materialize_in_outer_context = partial(copy_context().run, materialize_table)
    token = _own_tables.set(table_paths := [])
    try:
        yield materialize_in_outer_context
    finally:
        _own_tables.reset(token)
        for table_path in table_paths:
            file_system, path = hadoop_path(spark, table_path)
            file_system.delete(path, True)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    rows_each: int = 0,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that the resulting Spark jobs run concurrently.

    Threads inherit the caller's job group, tags, scheduler pool and ``scratch`` context. Results are returned
    in input order. ``rows_each`` is the number of rows ``func`` caches per item; larger values reduce concurrency.
    """
    tasks = [
        partial(copy_context().run, inheritable_thread_target(spark)(func), item)
        for item in items
    ]
    max_workers = int(spark.conf.get(CONCURRENCY_SETTING, str(DEFAULT_CONCURRENCY)))
    if rows_each:
        max_workers = min(
            max_workers,
            math.ceil(
                spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE / rows_each
            ),
        )
    with ThreadPoolExecutor(max_workers) as pool:
        return list(pool.map(operator.call, tasks))
