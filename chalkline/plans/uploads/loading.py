"""Load uploaded files into typed tables. Invalid records are quarantined without failing the file or the job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    bool_and,
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    when,
)

from chalkline.functions.games import game_state
from chalkline.functions.text import is_full_match
from chalkline.operators.keyed import get_latest_records
from chalkline.operators.ranking import row_numbers
from chalkline.sources.csv_text import (
    TYPE_PATTERNS,
    parse_files,
    split_fields,
    split_records,
)
from chalkline.sources.keyed_table import REPLACED, KeyedTable
from chalkline.sources.schemas import (
    HISTORY_RECORD_SCHEMA,
    SHEET_LINE_SCHEMA,
    SUSPENSION_RECORD_SCHEMA,
    TABLE_SCHEMAS,
    Schema,
    to_ddl,
)
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import TEAM_WEEK_KEY, read_raw, read_table
from chalkline.workspace import map_concurrently, materialize, output_folder

# Deduplication order: the last record for each team-week is kept.
RECORD_ORDER: Schema = {
    "uploaded_at": "timestamp",
    "upload_id": "bigint",
    "record_no": "int",
}
MERGED_ARCHIVE_SCHEMA: Schema = {
    **TABLE_SCHEMAS["team_games"],
    "origin": "string",
    **RECORD_ORDER,
}

# Candidate types for schema inference, narrowest first, with the regex their values must match.
TYPE_INFERENCE_PATTERNS = {
    "boolean": TYPE_PATTERNS["boolean"],
    "integer": "-?[0-9]+",
    "double": TYPE_PATTERNS["double"],
}

_RECORD_KEY = ("upload_id", "record_no", "league_id")
_RESULT_KEY = ("week", "home_team", "away_team")


def load_history_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load uploaded archive files into ``history_records``, partitioned by season, and quarantine invalid records."""
    output = output_folder(spark, output)
    records_df = _read_history(spark, source, output)
    valid_df = _filter_valid_records(records_df).hint("rebalance", "season")
    write_table(valid_df, output, "history_records", partition_by=["season"])
    return records_df.select(*_RECORD_KEY, "problem", *HISTORY_RECORD_SCHEMA)


def load_results_sheets(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load exported results sheets into ``results_records`` as played or upcoming, and quarantine invalid records."""
    output = output_folder(spark, output)
    records_df = _read_results(spark, source, output)
    records_df = records_df.withColumn("state", coalesce("problem", game_state()))
    write_table(_filter_valid_records(records_df), output, "results_records")
    return records_df.select(*_RECORD_KEY, "state", *SHEET_LINE_SCHEMA)


def load_suspension_files(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load suspension lists into ``suspensions_records``, preserving embedded commas, quotes and line breaks."""
    output = output_folder(spark, output)
    records_df = _read_records(
        spark, source, output, "suspensions", SUSPENSION_RECORD_SCHEMA
    )
    write_table(_filter_valid_records(records_df), output, "suspensions_records")
    return records_df.select(
        *_RECORD_KEY, isnotnull("problem").alias("malformed"), *SUSPENSION_RECORD_SCHEMA
    )


def infer_file_schemas(spark: SparkSession, source: str) -> DataFrame:
    """Infer the column types of every uploaded file, to detect numeric columns that have become strings.

    Records with more fields than the header are ignored because their fields cannot be mapped to columns.
    """
    files_df = repartition_files(read_table(spark, source, "csv_uploads")).withColumn(
        "records", split_records("content")
    )
    records_df = (
        files_df.select(
            "upload_id", "records", split_fields(get("records", 0)).alias("header")
        )
        .select(
            "upload_id", "header", posexplode("records").alias("record_no", "record")
        )
        .withColumn("fields", split_fields("record"))
    )
    header_field_pairs = when(
        size("fields") <= size("header"), arrays_zip("header", "fields")
    )
    cells_df = records_df.select(
        "upload_id", "record_no", posexplode(header_field_pairs).alias("index", "cell")
    )

    value = when(col("record_no") > 0, col("cell.fields"))
    inferred_type = when(count(value) == 0, "empty")
    for dtype, pattern in TYPE_INFERENCE_PATTERNS.items():
        inferred_type = inferred_type.when(
            bool_and(is_full_match(value, pattern)), dtype
        )
    return cells_df.groupBy(
        "upload_id",
        (col("index") + 1).alias("column_no"),
        coalesce("cell.header", lit("")).alias("column_name"),
    ).agg(
        inferred_type.otherwise("string").alias("inferred_type"),
        count(value).alias("filled"),
        (count("*") - 1 - count(value)).alias("missing"),
    )


def merge_history_uploads(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Upsert uploaded corrections and backfill into ``merged_archive``, a stored copy of the archive.

    The first run creates the copy; later runs write only changed rows. Each row tracks its source
    record, so the merge is idempotent and files can be applied in any order.
    """
    output = output_folder(spark, output)
    table = KeyedTable(
        spark, f"{output}/merged_archive", TEAM_WEEK_KEY, to_ddl(MERGED_ARCHIVE_SCHEMA)
    )
    if table.last_version() is None:
        null_order_cols = {
            name: lit(None).cast(dtype) for name, dtype in RECORD_ORDER.items()
        }
        archive_df = read_raw(spark, source, "team_games").distinct()
        table.commit(
            archive_df.withColumns({"origin": lit("kept"), **null_order_cols}),
            rebalance=False,
        )

    upserts_df = table.newer_rows(
        _filter_valid_records(_read_history(spark, source, output)), list(RECORD_ORDER)
    )
    was_archived = col(REPLACED).origin != "added"
    table.commit(
        upserts_df.withColumn(
            "origin", when(was_archived, "replaced").otherwise("added")
        )
    )
    return table.read().select(*TABLE_SCHEMAS["team_games"], "origin", "upload_id")


def publish_uploads(spark: SparkSession, source: str, output: str) -> None:
    """Write the merged archive and uploaded results as input tables, so ``output`` can be used as a ``source``.

    Results are deduplicated by league, week and matchup, keeping the latest record in full. Game ids
    follow record order, so the later game also takes precedence when a team is double-booked.
    """

    def publish_archive() -> None:
        merged_df = merge_history_uploads(spark, source, output).select(
            *TABLE_SCHEMAS["team_games"]
        )
        write_table(merged_df, output, "team_games.parquet")

    def publish_results() -> None:
        order_cols = list(RECORD_ORDER)
        game_id = col("game_id")
        uploaded_at = col("uploaded_at")
        latest_df = get_latest_records(
            _filter_valid_records(_read_results(spark, source, output)),
            ["league_id", *_RESULT_KEY],
            order_cols,
        )
        entries_df = row_numbers(latest_df, (), order_cols, "game_id")
        entries_df = entries_df.withColumns(
            {"entry_id": game_id, "saved_at": uploaded_at, "received_at": uploaded_at}
        )
        write_table(
            entries_df.select(*TABLE_SCHEMAS["result_entries"]),
            output,
            "result_entries.parquet",
        )

    map_concurrently(
        spark, lambda publish: publish(), [publish_archive, publish_results]
    )


def _read_results(spark: SparkSession, source: str, output: str) -> DataFrame:
    return _read_records(
        spark, source, output, "results", SHEET_LINE_SCHEMA, _RESULT_KEY
    )


def _read_history(spark: SparkSession, source: str, output: str) -> DataFrame:
    required = ["season", "category", "week", "team", "at_home"]
    return _read_records(
        spark, source, output, "history", HISTORY_RECORD_SCHEMA, required
    )


def _read_records(
    spark: SparkSession,
    source: str,
    output: str,
    kind: str,
    schema: Schema,
    required: Sequence[str] = (),
) -> DataFrame:
    """Parse and materialize the uploads of one ``kind``, and write invalid records to ``<kind>_quarantine``."""
    files_df = (
        read_table(spark, source, "csv_uploads")
        .filter(col("kind") == kind)
        .drop("kind")
    )
    records_df = materialize(parse_files(repartition_files(files_df), schema, required))
    write_table(
        records_df.filter(isnotnull("problem")).select(*_RECORD_KEY, "problem"),
        output,
        f"{kind}_quarantine",
    )
    return records_df


def repartition_files(files_df: DataFrame, file_id: str = "upload_id") -> DataFrame:
    """Ensure at least one partition per core, since compressed text yields few input splits but is costly to parse."""
    parallelism = files_df.sparkSession.sparkContext.defaultParallelism
    return (
        files_df.repartition(parallelism, file_id)
        if files_df.rdd.getNumPartitions() < parallelism
        else files_df
    )


def _filter_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(isnull("problem")).drop("problem")
