"""Tests that each job expressible in SQL matches its SQL spec on sample, dirty and empty data."""

import pyarrow as pa
import pytest

from chalkline.cli import discover_jobs
from chalkline.specs import load_sql, spec_names
from chalkline.workspace import map_concurrently
from tests.support import assert_same_rows, run_spec

JOBS = discover_jobs()
SPECS = {
    **{name: name for name in JOBS if name in spec_names()},
    "custom_group_transform": "season_streaks",
    "custom_group_reduce": "trimmed_points_allowed",
    "custom_row_function": "roster_numbers",
}


def numeric_types(table):
    return {
        f.name: f.type
        for f in table.schema
        if pa.types.is_integer(f.type) or pa.types.is_floating(f.type)
    }


def test_every_sql_spec_is_covered_directly_or_as_cte():
    covered_sql = "".join(map(load_sql, SPECS.values()))
    assert [
        name
        for name in spec_names()
        if name not in SPECS.values() and f"{name} AS (" not in covered_sql
    ] == []


@pytest.mark.parametrize("name", SPECS)
def test_job_matches_sql_spec(spark, sample, dirty, empty, name):
    sources = [sample, dirty, empty]
    results = map_concurrently(
        spark, lambda source: JOBS[name](spark, source).toArrow(), sources
    )
    for source, actual in zip(sources, results):
        expected = run_spec(source, SPECS[name])
        assert_same_rows(actual, expected)
        assert numeric_types(actual) == numeric_types(expected)
        assert source == empty or len(actual) > 0
