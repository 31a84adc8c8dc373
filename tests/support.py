"""Test helpers for writing small input tables and comparing results."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from chalkline.sources.schemas import TABLE_SCHEMAS
from chalkline.specs import load_sql

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def write_rows(path, table, rows):
    """Write dict rows to a single Parquet file using the schema of ``table``. Missing columns are null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table].items()]
    )
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_source(directory, **tables):
    """Write the given tables to a source directory and return its path. All other tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_rows(Path(directory, f"{table}.parquet"), table, tables.get(table, ()))
    return str(directory)


def read_rows(source, table):
    return pq.read_table(Path(source, f"{table}.parquet")).to_pylist()


def run_sql(source, query):
    """Run ``query`` in DuckDB over the tables in ``source`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(source).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(query).to_arrow_table()


def run_spec(source, name):
    return run_sql(source, load_sql(name))


def as_pandas(table):
    """Convert a Spark, Arrow or pandas table to a pandas DataFrame."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    return table.to_pandas() if isinstance(table, pa.Table) else table


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that both tables have the same columns and rows, ignoring row order."""
    actual = as_pandas(actual)
    expected = as_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)

    def sort_rows(df):
        return df.loc[df.round(5).sort_values(list(df.columns)).index].reset_index(
            drop=True
        )

    def normalize(df):
        timestamp_columns = df.select_dtypes("datetimetz").columns
        df = df.assign(
            **{name: df[name].dt.tz_convert(None) for name in timestamp_columns}
        )
        return sort_rows(df.mask(df.isna()).reset_index(drop=True))

    pd.testing.assert_frame_equal(
        normalize(actual),
        normalize(expected),
        check_dtype=False,
        rtol=tolerance,
        atol=tolerance,
    )


def column_values(df, column, order_by):
    """Collect the values of ``column``, sorted by ``order_by``."""
    return [row[column] for row in df.orderBy(order_by).collect()]


def final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def started_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setJobGroup(group_id, "counted jobs")
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
