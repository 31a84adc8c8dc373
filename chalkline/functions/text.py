"""String expressions for parsing user input and formatting values for display."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_format,
    length,
    lit,
    repeat,
    trim,
    when,
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether all of ``text`` matches ``pattern``. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null or empty. Whitespace does not count as blank."""
    return text.isNull() | (text == "")


def parse_integer(text: Column) -> Column:
    """Parse one to nine digits as an integer, ignoring surrounding spaces. Null for any other input."""
    digits = trim(text)
    return when(is_full_match(digits, "[0-9]{1,9}"), digits.try_cast("int"))


def normalize_prefix(text: Column, prefixes: Iterable[str]) -> Column:
    """Return the first of ``prefixes`` that ``text`` starts with, or ``text`` unchanged if none match."""
    return coalesce(
        *[when(text.startswith(prefix), prefix) for prefix in prefixes], text
    )


def format_integer(number: Column, placeholder: str = "--") -> Column:
    """Format ``number`` as an integer, truncating toward zero and using ``placeholder`` for null."""
    return coalesce(number.try_cast("bigint").cast("string"), lit(placeholder))


def pad_right(text: Column, width: int) -> Column:
    """Right-pad ``text`` with spaces to ``width`` characters. Longer text is not truncated."""
    return concat(text, repeat(lit(" "), width - length(text)))


def format_date(date: Column) -> Column:
    """Format a date as ``dd MMM yyyy``, e.g. ``05 Nov 2015``."""
    return date_format(date, "dd MMM yyyy")
