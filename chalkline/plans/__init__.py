"""Spark jobs. Each is a function that takes a SparkSession and the ``source`` directory of input tables.

Jobs that publish tables also take an ``output`` directory and write each table to its own
subdirectory. If it is omitted, they write to a new directory under ``spark.checkpoint.dir``.
"""

from datetime import date

# The current season, the latest archived season and the default run date.
CURRENT_SEASON = 2015
LAST_SEASON = CURRENT_SEASON - 1
RUN_DATE = date(2015, 11, 5)

REGULAR_WEEKS = 17
