"""Helpers for applying vectorized functions to corpus text in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.types import StructType

from chalkline.llm.arrays import lengths_to_offsets
from chalkline.workspace import materialize_table

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 1 << 17

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Built = TypeVar("Built")


def clean_text(text: Column | str) -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_clean_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the cleaned ``text``."""
    return docs.select(col("doc_id").cast("long"), clean_text("text").alias("text"))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` in ``column``. An oversized value gets its own slice."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch[column]).to_numpy())
        start = 0
        while start < batch.num_rows:
            end = max(
                start + 1,
                np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
            )
            yield batch.slice(start, end - start)
            start = end


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[Any]],
    columns_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to slices of texts, returning ``doc_id`` and the ``columns_ddl`` columns for each input row.

    Requires no shuffle. Task memory scales with ``slice_bytes`` or the longest text, whichever is larger.
    """
    schema = StructType.fromDDL(f"doc_id long, {columns_ddl}")

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", slice_bytes):
            yield pa.record_batch([batch["doc_id"], *func(batch["text"])], schema.names)

    return select_clean_texts(docs).mapInArrow(process_partition, schema)


def materialize_and_clean_shuffles(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory and have Spark delete its shuffle files immediately.

    The files would otherwise stay on executor disks until the application's next garbage collection.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_table(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


class WorkerSingleton(Generic[Built]):
    """An object built lazily once per Python worker from a broadcast ``argument`` and reused across tasks.

    The object may cache results, but its output must not depend on earlier inputs.
    """

    def __init__(
        self, spark: SparkSession, factory: Callable[[Any], Built], argument: Any
    ):
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"argument": argument})

    def get(self) -> Built:
        cache = self._slot.value
        if "built" not in cache:
            cache["built"] = self._build(cache["argument"])
        return cache["built"]
