"""Ingestion of the sheets exported by ``results_template``, the last step of the weekly workflow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, when

from chalkline.functions.logic import all_filled
from chalkline.sources.forms import QUARANTINE_COLUMNS, read_forms
from chalkline.sources.schemas import RESULTS_TEMPLATE_SCHEMA, TABLE_SCHEMAS
from chalkline.sources.sinks import write_table
from chalkline.sources.tables import without_nan
from chalkline.workspace import materialize_table, output_folder

LINE_KEY = ("game_id", "league_id", "week", "home_team", "away_team")


def import_results_templates(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Load the blank or filled-in results templates from the ``source`` folder into the ``result_entries`` table.

    ``saved_at`` is the file's modification time, so the newest copy of a sheet takes precedence. Malformed
    lines and those missing a game, league, week or team are written to ``template_quarantine``.
    """
    output = output_folder(spark, output)
    rejection_reason = coalesce("problem", when(~all_filled(LINE_KEY), "missing_key"))
    lines = materialize_table(
        read_forms(spark, source, RESULTS_TEMPLATE_SCHEMA).withColumn(
            "problem", rejection_reason
        )
    )
    write_table(
        lines.filter(isnotnull("problem")).select(*QUARANTINE_COLUMNS),
        output,
        "template_quarantine",
    )
    entries = lines.filter(isnull("problem")).withColumns(
        {"entry_id": lines.position, "received_at": lines.saved_at}
    )
    return write_table(
        without_nan(entries.select(*TABLE_SCHEMAS["result_entries"])),
        output,
        "result_entries.parquet",
    )
