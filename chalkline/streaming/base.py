"""Base classes for live tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.streaming import StreamingQuery

from chalkline.plans.season.results import CURRENT_LINE_SCHEMA, CurrentLines
from chalkline.sources.keyed_table import REPLACED
from chalkline.sources.schemas import TABLE_SCHEMAS, to_ddl
from chalkline.workspace import scratch


class LiveTable(ABC):
    """A table updated from a stream of Parquet files. All state is stored under ``output/<name>``."""

    name: ClassVar[str]
    feed: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.spark, self.folder = spark, f"{output}/{self.name}"

    def start(
        self,
        landing: str,
        files_per_batch: int | None = None,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start streaming from ``landing``, resuming from the last checkpoint.

        With a trigger ``interval`` such as ``"1 minute"``, the query runs indefinitely. Otherwise it stops
        after processing the currently available files.
        """
        reader = self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.feed]))
        if files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        writer = reader.parquet(landing).writeStream.option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        writer = writer.foreachBatch(self._apply_and_clean_up)
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def catch_up(self, landing: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all pending files in ``landing`` and return the updated table."""
        self.start(landing, files_per_batch).awaitTermination()
        return self.read()

    @abstractmethod
    def apply(self, batch_df: DataFrame, version: int) -> None:
        """Apply a micro-batch to the stored tables as ``version``. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the table."""

    def _apply_and_clean_up(self, batch_df: DataFrame, version: int) -> None:
        with scratch(self.spark):
            self.apply(batch_df, version)


class LiveResultsTable(LiveTable):
    """A live table derived from each game's current result line, which it tracks in a separate state table."""

    feed = "result_entries"

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, output)
        self.lines = CurrentLines(spark, self.folder)

    def apply(self, batch_df: DataFrame, version: int) -> None:
        changed_lines = self.lines.apply(batch_df, version)
        additions = changed_lines.select(*CURRENT_LINE_SCHEMA, lit(1).alias("sign"))
        retractions = changed_lines.filter(isnotnull(REPLACED)).select(
            f"{REPLACED}.*", lit(-1).alias("sign")
        )
        self.refresh(additions.unionByName(retractions), version)

    @abstractmethod
    def refresh(self, changes: DataFrame, version: int) -> None:
        """Apply a changelog of new result lines (``sign`` 1) and the lines they replaced (``sign`` -1)."""
