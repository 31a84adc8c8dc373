"""A merge-on-read Parquet table with one row per key, updated in batches.

Each batch writes only its changed rows to its own versioned folder, and readers merge those
changes with the latest snapshot. Earlier folders are immutable, and a folder is visible only once it is
complete, so a job can fail at any point and safely retry its batch. Only one writer per table is supported.

All folders are partitioned by a hash *bucket*. A batch reads only the buckets of its own rows, and
each bucket is compacted into a new snapshot independently once it has accumulated enough changes.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnull,
    lit,
    pmod,
    regexp_extract,
    struct,
    xxhash64,
)
from pyspark.sql.types import BooleanType, StructField, StructType

from chalkline.operators.keyed import (
    MAY_MATCH_COL,
    get_latest_records,
    join_lookup,
    with_bloom_filter_match,
)
from chalkline.sources.sinks import (
    list_completed_folders,
    literal_path,
    glob_paths,
    read_output,
    total_size_bytes,
    write_table,
)

TOMBSTONE_COLUMN = "_removed"
REPLACED = "replaced"
CHANGES_PER_SNAPSHOT = 16

# The bucket count for new tables. An existing table keeps the count encoded in its folder names.
BUCKETS_SETTING = "spark.chalkline.tableBuckets"
DEFAULT_BUCKETS = 8

# Batch ids start at 0, so this version holds the initial load that precedes the first batch.
INITIAL_VERSION = -1

# Apply a Bloom filter before a join if the stored rows exceed both this size and this multiple of the other side's.
SIFTED_BYTES, _SIFTED_RATIO = 4 << 20, 4
# Estimated size of a stored row.
_ROW_BYTES = 32


class KeyedTable:
    """A table stored under ``path`` and bucketed by ``bucket_by``, a subset of the key (the full key by default).

    Methods that take a ``version`` operate on the table state before that version, which makes
    batch retries idempotent. If it is omitted, they use the latest state.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        schema: StructType | str,
        bucket_by: Sequence[str] | None = None,
        changes_per_snapshot: int = CHANGES_PER_SNAPSHOT,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.bucket_by = list(bucket_by or key)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.changes_per_snapshot = changes_per_snapshot
        bucket_counts = (
            name.split("=")[0].removeprefix("bucket_of_")
            for *_, name in self._partitions()
        )
        self.buckets = int(
            next(bucket_counts, spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        )

    def last_version(self) -> int | None:
        """Return the latest committed version, or ``None`` for a new table."""
        return max(self._versions("changes"), default=None)

    def read(
        self, before_version: int | None = None, buckets: Collection[int] | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to ``before_version``, optionally limited to ``buckets``."""
        bucket_layers = [
            layers
            for bucket, layers in self._layers(before_version).items()
            if buckets is None or bucket in buckets
        ]
        if not bucket_layers:
            null_cols = [
                lit(None).cast(field.dataType).alias(field.name)
                for field in self.schema
            ]
            return self.spark.range(0).select(null_cols).limit(0)
        df = self._read_layers([layers[0] for layers in bucket_layers])
        if change_folders := [
            layer for layers in bucket_layers for layer in layers[1:]
        ]:
            version = regexp_extract(
                "_metadata.file_path", r"=(-?\d+)/[^/]+/[^/]+$", 1
            ).cast("bigint")
            changelog_df = self._read_layers(change_folders).withColumn(
                "_version", version
            )
            changes_df = (
                get_latest_records(changelog_df, self.key, ["_version"])
                if max(map(len, bucket_layers)) > 2
                else changelog_df
            )
            if self._worth_sifting(
                [layers[0] for layers in bucket_layers],
                total_size_bytes(self.spark, change_folders),
            ):
                flagged_df = with_bloom_filter_match(df, changelog_df.select(*self.key))
                df, unchanged_df = (
                    flagged_df.filter(col(MAY_MATCH_COL) == may_match).drop(
                        MAY_MATCH_COL
                    )
                    for may_match in (True, False)
                )
                changes_df = changes_df.drop("_version").unionByName(unchanged_df)
            df = df.join(changelog_df, self.key, "left_anti").unionByName(
                changes_df.drop("_version")
            )
        return df.filter(~col(TOMBSTONE_COLUMN)).select(*self.schema.names)

    def matching(
        self, lookup_df: DataFrame, before_version: int | None = None
    ) -> DataFrame:
        """Semi-join the table with ``lookup_df`` on all lookup columns, which must include ``bucket_by``."""
        layers = self._layers(before_version)
        counts_by_bucket = (
            dict(lookup_df.groupBy(self._bucket()).count().collect()) if layers else {}
        )
        df = self.read(before_version, counts_by_bucket)
        folders = [folder for bucket in counts_by_bucket for folder in layers[bucket]]
        if self._worth_sifting(folders, _ROW_BYTES * sum(counts_by_bucket.values())):
            df = (
                with_bloom_filter_match(df, lookup_df)
                .filter(MAY_MATCH_COL)
                .drop(MAY_MATCH_COL)
            )
        return join_lookup(df, lookup_df.distinct(), lookup_df.columns, "left_semi")

    def commit(
        self, changes_df: DataFrame, version: int | None = None, rebalance: bool = True
    ) -> DataFrame:
        """Upsert the rows of ``changes_df``, deleting those flagged in the optional ``TOMBSTONE_COLUMN``.

        Return the changes as stored, including any extra columns. An already committed ``version``
        is not rewritten. If ``rebalance`` is false, the rows are not shuffled and each task writes to every bucket.
        """
        if version is None:
            version = max(self._versions("changes"), default=-1) + 1
        committed_df = self._write_once(changes_df, "changes", version, rebalance)
        buckets_to_compact = {
            bucket
            for bucket, layers in self._layers(version + 1).items()
            if len(layers) > self.changes_per_snapshot
        }
        if buckets_to_compact:
            self._write_once(
                self.read(version + 1, buckets_to_compact), "snapshot", version
            )
        return committed_df

    def newer_rows(
        self,
        incoming_df: DataFrame,
        order_cols: Sequence[str],
        version: int | None = None,
    ) -> DataFrame:
        """Return the latest incoming row per key by ``order_cols``, if it is newer than the stored row.

        The stored row, if any, is attached as the ``REPLACED`` struct column.
        """
        existing_df = self.matching(incoming_df.select(*self.key), version)
        replaced_df = existing_df.select(
            *self.key, struct(*existing_df.columns).alias(REPLACED)
        )
        joined_df = get_latest_records(incoming_df, self.key, order_cols).join(
            replaced_df, self.key, "left"
        )
        # Nulls sort first inside a struct, so an incoming row with no stored match compares as newer.
        existing_order = struct(
            *[col(REPLACED)[name].alias(name) for name in order_cols]
        )
        return joined_df.filter(struct(*order_cols) > existing_order)

    def totals_after(
        self, increments_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """For a table of running totals, return the stored totals plus the increments for each key in ``increments_df``."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in self.schema.names
            if name not in self.key
        ]
        return (
            self.matching(increments_df.select(*self.key), version)
            .unionByName(increments_df)
            .groupBy(*self.key)
            .agg(*sum_exprs)
        )

    def replace(
        self, scope_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Overwrite the rows that match ``scope_df`` with ``new_df``; see ``matching`` and ``exchange``."""
        return self.exchange(self.matching(scope_df, version), new_df, version)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Replace the stored rows ``old_df`` with ``new_df``, writing only the diff. Return the changed keys."""
        values = struct(*[name for name in self.schema.names if name not in self.key])
        joined_df = new_df.select(*self.key, values.alias("_new")).join(
            old_df.select(*self.key, values.alias("_old")), self.key, "full"
        )
        diff_df = joined_df.filter(~col("_new").eqNullSafe(col("_old")))
        changes_df = diff_df.select(
            *self.key, "_new.*", isnull("_new").alias(TOMBSTONE_COLUMN)
        )
        return self.commit(changes_df, version).select(*self.key)

    def _bucket(self) -> Column:
        columns = [
            col(name).cast(self.schema[name].dataType) for name in self.bucket_by
        ]
        return pmod(xxhash64(*columns), lit(self.buckets))

    def _worth_sifting(self, folders: Sequence[str], other_side_bytes: int) -> bool:
        return total_size_bytes(self.spark, folders) > max(
            SIFTED_BYTES, _SIFTED_RATIO * other_side_bytes
        )

    def _write_once(
        self, df: DataFrame, layer_type: str, version: int, rebalance: bool = True
    ) -> DataFrame:
        parent = f"{self.path}/{layer_type}"
        version_folder = f"version={version}"
        bucket_col = f"bucket_of_{self.buckets}"
        if TOMBSTONE_COLUMN not in df.columns:
            df = df.withColumn(TOMBSTONE_COLUMN, lit(False))
        if version not in self._versions(layer_type):
            bucketed_df = df.withColumn(bucket_col, self._bucket())
            write_table(
                bucketed_df.hint("rebalance", bucket_col) if rebalance else bucketed_df,
                parent,
                version_folder,
                [bucket_col],
            )
        return read_output(self.spark, parent, version_folder, df.schema).select(
            *df.columns
        )

    def _layers(self, before_version: int | None) -> dict[int, list[str]]:
        """Map each bucket to its latest snapshot folder, if any, and later change folders, prior to ``before_version``."""
        end_version = math.inf if before_version is None else before_version
        committed_versions = {
            layer_type: set(self._versions(layer_type))
            for layer_type in ("changes", "snapshot")
        }
        layers = defaultdict(list)
        for layer_type, folder, partition in sorted(
            self._partitions(), key=lambda parts: (_number(parts[1]), parts[0])
        ):
            if (
                _number(folder) < end_version
                and _number(folder) in committed_versions[layer_type]
            ):
                if layer_type == "snapshot":
                    layers[_number(partition)].clear()
                layers[_number(partition)].append(
                    f"{self.path}/{layer_type}/{folder}/{partition}"
                )
        return layers

    def _read_layers(self, folders: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        return self.spark.read.schema(schema).parquet(*map(literal_path, folders))

    def _partitions(self) -> list[list[str]]:
        return glob_paths(self.spark, self.path, "*/version=*/bucket_of_*")

    def _versions(self, layer_type: str) -> list[int]:
        return [
            _number(name)
            for name in list_completed_folders(self.spark, f"{self.path}/{layer_type}")
        ]


def opened_with(
    initial_df: DataFrame,
    path: str,
    key: Sequence[str],
    bucket_by: Sequence[str] | None = None,
) -> KeyedTable:
    """Return the table under ``path``, initializing it with ``initial_df`` unless an earlier run already did."""
    table = KeyedTable(initial_df.sparkSession, path, key, initial_df.schema, bucket_by)
    table.commit(initial_df, INITIAL_VERSION)
    return table


def _number(partition: str) -> int:
    return int(partition.split("=")[1])
