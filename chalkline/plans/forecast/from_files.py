"""Forecast jobs that ingest files directly, so file corrections are picked up by the next run.

Each job first writes the ingested data under ``output`` with the name and schema of an input table.
That folder can then be used as the ``source`` of other jobs.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chalkline.plans import CURRENT_SEASON, RUN_DATE
from chalkline.plans.forecast.predictions import forecast_points, weekly_forecast
from chalkline.plans.season.templates import import_results_templates
from chalkline.plans.uploads.loading import publish_uploads
from chalkline.workspace import output_folder


def forecast_from_uploads(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Run the weekly forecast for ``run_date`` on the archive, its uploaded corrections and uploaded results sheets."""
    output = output_folder(spark, output)
    publish_uploads(spark, source, output)
    return weekly_forecast(spark, output, output, run_date, season)


def forecast_from_templates(
    spark: SparkSession,
    source: str,
    sheets: str,
    output: str | None = None,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Forecast scores from the archive in ``source`` and the filled-in results templates in the folder ``sheets``."""
    output = output_folder(spark, output)
    import_results_templates(spark, sheets, output)
    return forecast_points(spark, source, season, results=output)
