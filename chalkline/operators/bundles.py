"""Repartitioning of wide numeric rows in compressed columnar bundles, to reduce shuffle size.

A shuffle compresses data row by row, which gains little once the rows are in random order. The rows that one task
sends to one partition take far less space in a columnar format.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

# Number of rows a task buffers before splitting them by target partition.
ROW_BATCH_SIZE = 1 << 19

_TARGET_PARTITION_COL = "_target_partition"


def repartition_in_bundles(
    df: DataFrame, num_partitions: int, key: Column
) -> DataFrame:
    """Shuffle rows as Parquet bundles into the same partitions as ``df.repartition(num_partitions, key)``."""
    # Arrow cannot write a null struct to Parquet if one of its fields is non-nullable.
    schema = df.schema.toNullable()
    columns = [col(field.name).cast(field.dataType) for field in schema]
    with_partition_id = df.select(
        *columns, pmod(F.hash(key), lit(num_partitions)).alias(_TARGET_PARTITION_COL)
    )
    bundles = with_partition_id.mapInArrow(
        _serialize_bundles, f"{_TARGET_PARTITION_COL} int, bundle binary"
    )
    return bundles.repartitionById(num_partitions, _TARGET_PARTITION_COL).mapInArrow(
        _deserialize_bundles, schema
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_rows: int
) -> Iterator[pa.Table]:
    """Combine ``batches`` into tables of at least ``min_rows`` rows. The last table may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        if (row_count := row_count + batch.num_rows) >= min_rows:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _serialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in coalesce_batches(batches, ROW_BATCH_SIZE):
        table = table.sort_by(_TARGET_PARTITION_COL)
        partition_ranges = np.unique(
            table[_TARGET_PARTITION_COL].to_numpy(),
            return_index=True,
            return_counts=True,
        )
        for partition_id, start, length in zip(*partition_ranges):
            rows = table.slice(start, length).drop_columns(_TARGET_PARTITION_COL)
            sink = pa.BufferOutputStream()
            pq.write_table(rows, sink, compression="zstd", write_statistics=False)
            yield pa.record_batch(
                {
                    _TARGET_PARTITION_COL: pa.array([partition_id], pa.int32()),
                    "bundle": [sink.getvalue().to_pybytes()],
                }
            )


def _deserialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch["bundle"]:
            yield from pq.ParquetFile(pa.BufferReader(bundle.as_buffer())).iter_batches(
                use_threads=False
            )
