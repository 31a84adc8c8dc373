"""Parse CSV files stored as text, one file per row, into records and typed fields.

Spark's CSV reader reports neither record numbers nor rejection reasons, so the text is parsed
with regular expressions. All parsing runs in the scan stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    substr,
    substring_index,
    transform,
    when,
)

from chalkline.functions.logic import any_of
from chalkline.functions.text import is_full_match
from chalkline.sources.schemas import Schema

# The quantifiers are possessive, so matching takes linear time and constant stack space on any field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
_BYTE_ORDER_MARK = "\\A\ufeff"

# The accepted text format for each data type.
TYPE_PATTERNS = {
    "boolean": "True|False",
    "int": r"-?[0-9]+(\.0)?",
    "double": r"-?[0-9]+(\.[0-9]+)?",
    "date": "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_records(content: Column | str) -> Column:
    """Split a file into non-empty records, header first. Quoted line breaks do not end a record."""
    records = regexp_extract_all(
        regexp_replace(content, _BYTE_ORDER_MARK, ""), lit(_RECORD_PATTERN), 1
    )
    return array_remove(records, "")


def split_fields(record: Column | str) -> Column:
    """Split a record into unquoted fields. Empty fields, quoted or not, become null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            substr(field, lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return (
            when(field.isin("", '""'), None)
            .when(field.startswith('"'), unescaped)
            .otherwise(field)
        )

    return transform(
        regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD_PATTERN})"), 1),
        unquote,
    )


def explode_records(files: DataFrame, content_col: str = "content") -> DataFrame:
    """Explode each file's ``content_col`` into rows of ``record_no`` and ``fields``. The header is record 0."""
    passthrough_cols = [name for name in files.columns if name != content_col]
    records_df = files.select(
        *passthrough_cols,
        posexplode(split_records(content_col)).alias("record_no", "record"),
    )
    return records_df.select(
        *passthrough_cols, "record_no", split_fields("record").alias("fields")
    )


def parse_value(text: Column, dtype: str) -> Column:
    """Cast ``text`` to ``dtype``, returning null if it is malformed or out of range for that type."""
    if dtype == "string":
        return text
    normalized = substring_index(text, ".", 1) if dtype == "int" else text
    return when(is_full_match(text, TYPE_PATTERNS[dtype]), normalized.try_cast(dtype))


def parse_files(
    files: DataFrame, schema: Schema, required: Sequence[str] = ()
) -> DataFrame:
    """Parse each record after the header into a typed row with ``record_no`` and ``problem`` columns.

    ``problem`` is the first validation error among ``extra_fields``, ``bad_value`` and ``missing_key`` (a
    ``required`` column is blank). Invalid records are retained with all ``schema`` columns set to null.
    """
    records_df = explode_records(files).filter(col("record_no") > 0)
    raw_values = {name: get("fields", index) for index, name in enumerate(schema)}
    typed_df = records_df.withColumns(
        {name: parse_value(raw_values[name], dtype) for name, dtype in schema.items()}
    )
    validation_error = (
        when(size("fields") > len(schema), "extra_fields")
        .when(
            any_of(raw_values[name].isNotNull() & isnull(name) for name in schema),
            "bad_value",
        )
        .when(any_of(isnull(name) for name in required), "missing_key")
    )
    return typed_df.withColumn("problem", validation_error).select(
        *records_df.drop("fields").columns,
        "problem",
        *[when(isnull("problem"), col(name)).alias(name) for name in schema],
    )
