"""Helpers for strings, column names and file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    when,
)


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots, spaces or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, unlike `trim`, which removes only spaces."""
    return regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def blank_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional leading minus sign as a bigint. Returns null for anything else."""
    return when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("bigint"))


def decode_utf8(file_bytes: Column) -> Column:
    """Decode file content as UTF-8, stripping the byte order mark (BOM) that some editors add."""
    return regexp_replace(file_bytes.cast("string"), r"\A\x{FEFF}", "")


def file_stem(file_name: Column) -> Column:
    return regexp_replace(file_name, r"\.[^.]*\z", "")


def file_extension(file_name: Column) -> Column:
    """Return the lowercase file extension, without the dot."""
    return lower(regexp_extract(file_name, r"\.([^.]*)\z", 1))
