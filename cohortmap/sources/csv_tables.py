"""Read and write the CSV outputs that pass a study's tables to downstream stages and external tools.

An output is a folder of part files, each with a header, written and read in parallel.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortmap.errors import IncompleteOutputError
from cohortmap.sources.files import is_complete, overwrite_output

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV, overwriting any previous output. Nulls are written as empty fields."""
    overwrite_output(df, path, "csv", **_CSV_OPTIONS)


def read_csv(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a completed CSV output whose header must match `column_types`, a mapping of column name to type.

    A value that cannot be parsed as its type fails the read. Without `column_types`, Spark infers the schema,
    which requires a second pass and reads an all-null column as a string.
    """
    if not is_complete(spark, path):
        raise IncompleteOutputError(f"{path} is missing or was not written to its end")
    # An empty field is null under any nullValue; a sentinel that never occurs preserves quoted empty strings.
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", enforceSchema=False, nullValue="\0"
    )
    if column_types is None:
        return reader.csv(path, inferSchema=True)
    return reader.csv(
        path,
        schema=", ".join(
            f"`{name}` {data_type}" for name, data_type in column_types.items()
        ),
    )
