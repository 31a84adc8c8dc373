"""Test CSV loading against Python's CSV reader. The inline files are synthetic and intentionally malformed."""

import csv
import io
import re
from datetime import UTC, date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chalkline.plans.forecast.features import team_week_panel
from chalkline.plans.season.results import read_current_lines, validate_results
from chalkline.plans.uploads import league_files, loading
from chalkline.plans.uploads.league_files import import_league_files, load_league_files
from chalkline.sources.csv_text import explode_records
from chalkline.sources.schemas import (
    HISTORY_RECORD_SCHEMA,
    SHEET_LINE_SCHEMA,
    SUSPENSION_RECORD_SCHEMA,
)
from tests.support import column_values, read_rows, write_source

HISTORY_HEADER = ",".join(HISTORY_RECORD_SCHEMA)
EDGE_CASE_FILES = [
    ("history", ""),
    ("history", HISTORY_HEADER),
    (
        "history",
        f"\ufeff{HISTORY_HEADER}\r\n\r\n"
        '2014.0,regular,1,Ants,"Bees, The",True,-0,17.0,2016-02-29,"",OT,-3.5,40,+145,1,2.5,0,35\r\n'
        "2014,regular,1,Ants,,False\n"
        "2007,regular,2,Ants ,,True,2147483647\n"
        "2014,regular,3,Ants,,True,2147483648\n"
        "2014,regular,3,Ants,,True,17.00\n"
        "2014,regular,3,Ants,,true\n"
        "2014,regular, 3,Ants,,True\n"
        '2014,regular,"3\n",Ants,,True\n'
        "2014,regular,\u0663,Ants,,True\n"
        "2014,regular,3,Ants,,True,,,2015-02-29\n"
        "2014,regular,3,Ants,,True,,,0000-01-01\n"
        "2014,regular,4,Ants,,True,,,1500-03-01\n"
        "2014,regular,3,Ants,,True,,,2015-2-1\n"
        "2014,regular,3,Ants,,True,,,,,,1e3\n"
        "2014,regular,3,Ants,,True,,,,,,NaN\n"
        '2014,regular,3,"",,True\n'
        ",regular,x,Ants,,True\n"
        "2014,regular,x,Ants,,True,,,,,,,,,,,,,\n"
        '""\n'
        " ",
    ),
    (
        "history",
        f"{HISTORY_HEADER}\n2007,regular,2,Ants ,,True,5\n2014,regular,9,Cats,,True\n",
    ),
    (
        "results",
        "Week,,Day\n1,2015-09-06,Sunday,Ants,20,Bees,17\n2,,,Ants,3,Bees\n3,,,Ants\n4,,,Ants,won,Bees\n5,True\n",
    ),
    (
        "suspensions",
        '\ufeff"player",pos\r\n"Bo ""Ace"", Jr.",QB,"late,\r\n\r\nagain\n", a\\b\\,lone\rreturn\n1,2,3,4,5,6,7,8',
    ),
    ("suspensions", 'player\n"' + 'very ""long"",\n' * 7000 + '"\n'),
]


def make_upload(upload_id, kind, content, day=1):
    uploaded_at = datetime(2015, 10, day, tzinfo=UTC)
    return {
        "upload_id": upload_id,
        "league_id": 1,
        "kind": kind,
        "uploaded_at": uploaded_at,
        "content": content,
    }


ARCHIVE = [
    {
        "league_id": 1,
        "season": 2014,
        "category": "regular",
        "week": week,
        "team": "Ants",
        "at_home": True,
        "points": 9,
    }
    for week in (1, 1, 2)
]
UPLOADS = [
    make_upload(n, kind, content, day=20 - n)
    for n, (kind, content) in enumerate(EDGE_CASE_FILES, 1)
]


@pytest.fixture(scope="module", params=["odd", "sample"])
def source(request, tmp_path_factory, larger_sample):
    if request.param == "sample":
        return larger_sample
    return write_source(
        tmp_path_factory.mktemp("uploads"), csv_uploads=UPLOADS, team_games=ARCHIVE
    )


def read_records(content):
    """Parse non-empty CSV records. Bare carriage returns are field data, so they are masked during parsing."""
    text = re.sub("\r(?!\n)", "\0", content.removeprefix("\ufeff"))
    return [
        [field.replace("\0", "\r") for field in record]
        for record in csv.reader(io.StringIO(text))
        if record
    ]


def convert(text, dtype):
    if dtype == "string":
        return text
    if dtype == "boolean" and text in ("True", "False"):
        return text == "True"
    if dtype == "date" and date.fromisoformat(text).isoformat() == text:
        return date.fromisoformat(text)
    if dtype == "double" and re.fullmatch(r"-?\d+(\.\d+)?", text, re.ASCII):
        return float(text)
    if (
        dtype == "int"
        and re.fullmatch(r"-?\d+(\.0)?", text, re.ASCII)
        and -(2**31) <= float(text) < 2**31
    ):
        return int(float(text))
    raise ValueError(text)


def expected_records(source, kind, schema, required=()):
    """Yield the expected (upload, record number, validation error, values) tuple for each record."""
    for upload in read_rows(source, "csv_uploads"):
        for record_no, fields in enumerate(
            read_records(upload["content"])[1:] if upload["kind"] == kind else [], 1
        ):
            values = dict.fromkeys(schema)
            try:
                values |= {
                    name: convert(text, schema[name])
                    for name, text in zip(schema, fields)
                    if text
                }
                error = (
                    "missing_key"
                    if any(values[name] is None for name in required)
                    else None
                )
            except ValueError:
                error = "bad_value"
            error = "extra_fields" if len(fields) > len(schema) else error
            yield upload, record_no, error, dict.fromkeys(schema) if error else values


def history_records(source):
    return expected_records(
        source,
        "history",
        HISTORY_RECORD_SCHEMA,
        ["season", "category", "week", "team", "at_home"],
    )


def assert_loaded(spark, loaded_df, records, get_status, path_prefix):
    records = list(records)
    expected = [
        (f["upload_id"], n, f["league_id"], get_status(error, v), *v.values())
        for f, n, error, v in records
    ]
    assert sorted(map(tuple, loaded_df.collect())) == sorted(expected)
    rejected = [
        (f["upload_id"], n, f["league_id"], error)
        for f, n, error, _ in records
        if error
    ]
    assert sorted(
        map(tuple, spark.read.parquet(f"{path_prefix}_quarantine").collect())
    ) == sorted(rejected)
    assert spark.read.parquet(f"{path_prefix}_records").count() == len(records) - len(
        rejected
    )


def test_load_history_files(spark, source, tmp_path):
    loaded_df = loading.load_history_files(spark, source, str(tmp_path))
    assert_loaded(
        spark,
        loaded_df,
        history_records(source),
        lambda error, _: error,
        tmp_path / "history",
    )
    assert (tmp_path / "history_records" / "season=2007").is_dir()


def test_load_results_sheets(spark, source, tmp_path):
    def get_status(error, record):
        return error or (
            "upcoming"
            if None in (record["home_points"], record["away_points"])
            else "played"
        )

    records = expected_records(
        source, "results", SHEET_LINE_SCHEMA, ["week", "home_team", "away_team"]
    )
    loaded_df = loading.load_results_sheets(spark, source, str(tmp_path))
    assert_loaded(spark, loaded_df, records, get_status, tmp_path / "results")


def test_load_suspension_files(spark, source, tmp_path):
    loaded_df = loading.load_suspension_files(spark, source, str(tmp_path))
    records = expected_records(source, "suspensions", SUSPENSION_RECORD_SCHEMA)
    assert_loaded(
        spark,
        loaded_df,
        records,
        lambda error, _: bool(error),
        tmp_path / "suspensions",
    )


def test_infer_file_schemas(spark, source):
    patterns = {
        "empty": "",
        "boolean": "True|False",
        "integer": r"-?\d+",
        "double": r"-?\d+(\.\d+)?",
        "string": ".*",
    }
    expected = []
    for upload in read_rows(source, "csv_uploads"):
        header, *records = read_records(upload["content"]) or [[]]
        records = [record for record in records if len(record) <= len(header)]
        for index, name in enumerate(header):
            values = [
                record[index]
                for record in records
                if index < len(record) and record[index]
            ]
            dtypes = [
                k
                for k, p in patterns.items()
                if all(re.fullmatch(p, x, re.ASCII | re.DOTALL) for x in values)
            ]
            expected.append(
                (
                    upload["upload_id"],
                    index + 1,
                    name,
                    dtypes[0],
                    len(values),
                    len(records) - len(values),
                )
            )
    assert sorted(
        map(tuple, loading.infer_file_schemas(spark, source).collect())
    ) == sorted(expected)


def expected_merged_archive(source):
    def merge_key(row):
        return row["league_id"], row["season"], row["week"], row["team"]

    archive = {
        merge_key(row): (*row.values(), "kept", None)
        for row in read_rows(source, "team_games")
    }
    merged = dict(archive)
    sorted_records = sorted(
        history_records(source),
        key=lambda r: (r[0]["uploaded_at"], r[0]["upload_id"], r[1]),
    )
    for upload, _, error, values in sorted_records:
        row = {"league_id": upload["league_id"], **values}
        if not error:
            merged[merge_key(row)] = (
                *row.values(),
                "replaced" if merge_key(row) in archive else "added",
                upload["upload_id"],
            )
    return sorted(merged.values(), key=repr)


def test_merge_keeps_latest_record_per_key(spark, source):
    merged = loading.merge_history_uploads(spark, source).collect()
    assert len(merged) == len(expected_merged_archive(source))
    assert set(map(tuple, merged)) == set(expected_merged_archive(source))


def test_merge_is_order_independent_and_idempotent(spark, tmp_path):
    for run, uploads in enumerate([UPLOADS[3:], UPLOADS[:3], UPLOADS[3:]]):
        source = write_source(
            tmp_path / f"run{run}", csv_uploads=uploads, team_games=ARCHIVE
        )
        merged_df = loading.merge_history_uploads(spark, source, str(tmp_path / "out"))
    full_source = write_source(
        tmp_path / "all", csv_uploads=UPLOADS, team_games=ARCHIVE
    )
    assert sorted(map(tuple, merged_df.collect()), key=repr) == expected_merged_archive(
        full_source
    )


def test_malformed_quoting_does_not_affect_other_files(spark, tmp_path):
    uploads = [
        make_upload(1, "suspensions", 'player\n"never closed,QB\n"\nx"y"\n'),
        make_upload(2, "suspensions", "player\nAda\n"),
    ]
    loaded_df = loading.load_suspension_files(
        spark, write_source(tmp_path, csv_uploads=uploads)
    )
    assert column_values(loaded_df.filter("upload_id = 2"), "player", "record_no") == [
        "Ada"
    ]


@pytest.mark.parametrize(
    "job",
    [
        loading.load_history_files,
        loading.infer_file_schemas,
        loading.merge_history_uploads,
    ],
)
def test_empty_source_returns_no_rows(spark, empty, job):
    assert job(spark, empty).isEmpty()


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.text('ab ,"\r\n\\é\U0001f98a', max_size=6), min_size=1, max_size=5),
        min_size=40,
    )
)
def test_csv_records_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = column_values(
        explode_records(spark.createDataFrame([(buffer.getvalue(),)], ["content"])),
        "fields",
        "record_no",
    )
    assert fields == [[field or None for field in record] for record in records]


def test_import_league_files_writes_tables_readable_by_downstream_jobs(spark, tmp_path):
    for league in (1, 2):
        league_dir = tmp_path / "files" / f"league_id={league}"
        league_dir.mkdir(parents=True)
        (league_dir / "team_games.csv").write_text(
            f"{HISTORY_HEADER}\n2014.0,regular,1.0,Ants,Bees,True,{league},0\n"
        )
        (league_dir / "result_entries.csv").write_text(
            "Week\n1,2015-09-06,Sunday,Ants,20,Bees,17\nsoon,,,Ants,,Bees\n"
        )
    rejected_df = import_league_files(
        spark, str(tmp_path / "files"), str(tmp_path / "tables")
    )
    assert sorted(map(tuple, rejected_df.collect())) == [
        ("result_entries", league, 2, "bad_value") for league in (1, 2)
    ]
    panel_df = team_week_panel(spark, str(tmp_path / "tables"))
    assert column_values(panel_df, "spread", ["league_id", "season", "team"]) == [
        1,
        3,
        -3,
        2,
        3,
        -3,
    ]


def test_load_league_files_gives_latest_records_precedence(spark, tmp_path):
    contents = [
        (
            "team_games",
            "h\n2014,regular,1,Ants,Bees,True,3,0\n2014,regular,,Ants,Bees,True",
        ),
        ("team_games", "h\n2014,regular,1,Ants,Bees,True,30,0"),
        ("season_schedule", "h\n1,,,Ants,Bees\n2,,,Bees,Ants"),
        ("result_entries", "h\n2,,,Bees,,Ants\n9,,,Cats,1,Ants,0"),
        ("result_entries", "h\n2,,,Bees,21,Ants,7\n9,,,Cats,2,Ants,0"),
        ("top_lists", "h\n2015,1,Ada Vale\n2015,1,Cy Dunn"),
        ("rosters", "h"),
        ("notes", "Made-up notes, not a table.\nSecond line."),
    ]
    files = [
        {
            "file_id": n,
            "league_id": 7,
            "kind": kind,
            "saved_at": datetime(2015, 9, n, tzinfo=UTC),
            "content": content,
        }
        for n, (kind, content) in enumerate(contents, 1)
    ]
    tables_dir = str(tmp_path / "tables")
    assert sorted(
        load_league_files(
            spark, write_source(tmp_path, league_files=files), tables_dir
        ).collect()
    ) == [
        (7, "result_entries", 4, 0),
        (7, "season_schedule", 2, 0),
        (7, "team_games", 1, 1),
        (7, "top_lists", 1, 0),
    ]
    assert read_rows(tables_dir, "team_games")[0]["points"] == 30
    assert read_rows(tables_dir, "top_lists")[0]["player"] == "Cy Dunn"
    assert column_values(
        read_current_lines(spark, tables_dir), "home_points", "week"
    ) == [21, 2]
    assert column_values(validate_results(spark, tables_dir), "problem", "week") == [
        "not_in_sheet",
        "not_scheduled",
    ]


def test_load_league_files_handles_large_ids_and_reads_in_small_batches(
    spark, tmp_path, monkeypatch
):
    conf_key = "spark.sql.parquet.columnarReaderBatchSize"
    batch_sizes = []
    parse = league_files.parse_files
    monkeypatch.setattr(
        league_files,
        "parse_files",
        lambda *args: batch_sizes.append(spark.conf.get(conf_key)) or parse(*args),
    )
    metadata = {
        "league_id": 7,
        "kind": "result_entries",
        "saved_at": datetime(2015, 9, 1, tzinfo=UTC),
    }
    files = [
        {**metadata, "file_id": 3 << bits, "content": f"h\n2,,,Bees,{bits},Ants,7"}
        for bits in (0, 60, 32)
    ]
    tables_dir = str(tmp_path / "tables")
    load_league_files(spark, write_source(tmp_path, league_files=files), tables_dir)
    assert (
        len({row["entry_id"] for row in read_rows(tables_dir, "result_entries")}) == 3
    )
    assert column_values(
        read_current_lines(spark, tables_dir), "home_points", "week"
    ) == [60]
    assert (set(batch_sizes), spark.conf.get(conf_key)) == ({"16"}, "4096")
