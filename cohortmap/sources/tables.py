"""Access tables by name from a folder of Parquet tables or a catalog namespace."""

import copy
from collections.abc import Iterable, Mapping
from contextlib import suppress
from functools import cached_property
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    DateType,
    NullType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from cohortmap.errors import SourceError
from cohortmap.frames import create_small_dataframe, union_all
from cohortmap.session import run_in_parallel
from cohortmap.sources.files import list_names, qualify_path

STAGING_PREFIX = "stg_"


def is_folder(location: str) -> bool:
    """Return whether the location is a folder path (contains a slash) rather than a catalog namespace."""
    return "/" in location


class TableSource:
    """Resolves tables by name. In a folder, table NAME is the file or subfolder `NAME.parquet` or `NAME`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._opened: dict[str, DataFrame] = {}
        self._projections: dict[tuple, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, tables: Mapping[str, DataFrame]) -> Self:
        """Create a source from existing DataFrames, for tables loaded some other way."""
        source = cls(spark, "the given tables")
        source._addresses = {}
        return source.replacing(tables)

    def replacing(self, tables: Mapping[str, DataFrame]) -> Self:
        """Return a copy of this source with the given tables overridden, e.g. by an incremental load or a stream."""
        new_source = copy.copy(self)
        new_source._opened = {**self._opened, **tables}
        new_source._projections = {
            key: df for key, df in self._projections.items() if key[0] not in tables
        }
        return new_source

    @cached_property
    def _addresses(self) -> dict[str, str]:
        if is_folder(self.location):
            return {
                name.removesuffix(".parquet"): f"{self.location.rstrip('/')}/{name}"
                for name in list_names(self.spark, self.location)
                if name.endswith(".parquet") or "." not in name
            }
        if not self.spark.catalog.databaseExists(self.location):
            raise SourceError(f"Namespace {self.location} does not exist")
        tables_df = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(:namespace)", {"namespace": self.location}
        )
        names = [row.tableName for row in tables_df.collect() if not row.isTemporary]
        return {name: f"{self.location}.`{name}`" for name in names}

    @property
    def full_location(self) -> str:
        """The fully qualified location, independent of the working directory."""
        return (
            qualify_path(self.spark, self.location)
            if is_folder(self.location)
            else self.location
        )

    def names(self) -> list[str]:
        """Return the sorted table names, excluding staging tables."""
        all_names = self._addresses.keys() | self._opened.keys()
        return sorted(name for name in all_names if not name.startswith(STAGING_PREFIX))

    def open(self, name: str) -> DataFrame:
        """Return a table with its full stored schema."""
        if name not in self._opened:
            if name not in self._addresses:
                raise SourceError(f"Table {name} is missing from {self.location}")
            reader = (
                self.spark.read.parquet
                if is_folder(self.location)
                else self.spark.table
            )
            self._opened[name] = reader(self._addresses[name])
        return self._opened[name]

    def require(self, name: str, columns: Iterable[str]) -> DataFrame:
        """Open a table, raising a `SourceError` that lists any missing `columns`."""
        df = self.open(name)
        existing_columns = {column.lower() for column in df.columns}
        missing_columns = [
            column for column in columns if column.lower() not in existing_columns
        ]
        if missing_columns:
            raise SourceError(
                f"Table {name} lacks the columns {', '.join(missing_columns)}"
            )
        return df

    def require_types(self, name: str, columns: Mapping[str, str]) -> None:
        """Like `require`, but also check that numeric and date columns have a compatible type or are strings."""
        actual_types = {
            field.name.lower(): field.dataType
            for field in self.require(name, columns).schema
        }
        for column, expected_type in columns.items():
            compatible_types = (
                (DateType, TimestampType, TimestampNTZType)
                if expected_type == "date"
                else (NumericType,)
            )
            if not isinstance(
                actual_types[column.lower()], (*compatible_types, StringType, NullType)
            ):
                actual_type = actual_types[column.lower()].simpleString()
                raise SourceError(
                    f"Column {column} of table {name} holds {actual_type}, which cannot be read as {expected_type}"
                )

    def read(self, name: str, columns: Mapping[str, str]) -> DataFrame:
        """Select the given columns from a table and cast them to the given types.

        Repeated calls return the same DataFrame, so its rows are counted only once across all joins that use it.
        """
        cast_exprs = tuple(
            f"CAST(`{column}` AS {data_type}) AS `{column}`"
            for column, data_type in columns.items()
        )
        if (name, cast_exprs) not in self._projections:
            self._projections[name, cast_exprs] = self.require(
                name, columns
            ).selectExpr(*cast_exprs)
        return self._projections[name, cast_exprs]

    def open_ahead(self, names: Iterable[str]) -> None:
        """Prefetch the tables' file listings and schemas in parallel. Errors are deferred until a table is used."""

        def try_open(name: str) -> None:
            with suppress(PySparkException, Py4JJavaError):
                self.open(name)

        run_in_parallel(
            self.spark,
            try_open,
            (self._addresses.keys() & set(names)) - self._opened.keys(),
        )

    def inventory(self) -> DataFrame:
        """Return the row and column counts of every table; both are null for an unreadable table.

        Counting rows reads no column data. Unreadable subfolders without a `.parquet` suffix are omitted.
        """
        self.open_ahead(self.names())
        tables = {
            name: self._opened[name] for name in self.names() if name in self._opened
        }
        unreadable_names = [
            name
            for name in self.names()
            if name not in tables
            and (
                self._addresses[name].endswith(".parquet")
                or not is_folder(self.location)
            )
        ]
        tagged_rows_df = union_all(
            df.select(lit(i).alias("place")) for i, df in enumerate(tables.values())
        )
        metadata_df = create_small_dataframe(
            self.spark,
            [(i, name, len(tables[name].columns)) for i, name in enumerate(tables)]
            + [(None, name, None) for name in unreadable_names],
            "place int, table_name string, column_count int",
        )
        return metadata_df.join(
            tagged_rows_df.groupBy("place").count(), "place", "left"
        ).selectExpr(
            "table_name",
            "nvl2(place, zeroifnull(count), NULL) AS row_count",
            "column_count",
        )
