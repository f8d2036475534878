"""Helpers for creating, unioning and collecting DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortmap.errors import SourceError


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows of settings or results, using Arrow to avoid starting Python workers."""
    spark_schema = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(table, spark_schema)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small table needed to build a query plan, such as a record layout; raise if it exceeds `max_rows`."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise SourceError(f"Found more than {max_rows:,} {description}")
    return rows
