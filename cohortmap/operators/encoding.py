"""Turn features into model inputs: impute nulls, one-hot encode categories and standardize numeric columns.

Fitting and applying are separate, so an encoding can be fitted on training rows, saved, and applied unchanged
to new patients.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    explode,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    stddev_samp,
    when,
)
from pyspark.sql.types import NullType, NumericType, StringType, StructField

from cohortmap.frames import collect_bounded
from cohortmap.functions.text import column_named
from cohortmap.sources.files import read_text, write_bytes

UNKNOWN = "unknown"

# Every level becomes a column. Higher cardinality suggests an id or free-text column was passed by mistake.
MAX_LEVELS = 50_000


def _impute_column(field: StructField) -> Column:
    column = column_named(field.name)
    if isinstance(field.dataType, NullType):
        return lit(0)
    if isinstance(field.dataType, NumericType):
        return coalesce(column, expr(f"CAST(0 AS {field.dataType.simpleString()})"))
    return (
        coalesce(column, lit(UNKNOWN))
        if isinstance(field.dataType, StringType)
        else column
    )


def _to_category_level(field: StructField) -> Column:
    return coalesce(_impute_column(field).cast("string"), lit(UNKNOWN))


def impute(df: DataFrame) -> DataFrame:
    """Replace nulls with 0 in numeric columns and 'unknown' in string columns, preserving types and other values."""
    return df.select(*[_impute_column(field).alias(field.name) for field in df.schema])


@dataclass(frozen=True)
class ScalingStats:
    """A column's mean and sample standard deviation, which is 0 if it has fewer than two distinct values."""

    mean: float | None
    deviation: float

    def apply(self, value: Column) -> Column:
        """Return the z-score. A constant column is returned unchanged, without centring."""
        return (value - self.mean) / self.deviation if self.deviation else value


@dataclass(frozen=True)
class Encoding:
    """Fitted scaling statistics for numeric columns and levels for categorical ones. Nulls are imputed first."""

    scales: dict[str, ScalingStats]
    levels: dict[str, list[str]]

    @classmethod
    def fit(
        cls, df: DataFrame, numeric: Sequence[str] = (), categorical: Sequence[str] = ()
    ) -> Self:
        return cls(
            scales=_fit_scaling_stats(df, numeric) if numeric else {},
            levels=_fit_levels(df, categorical) if categorical else {},
        )

    @property
    def indicators(self) -> list[tuple[str, str]]:
        """Each indicator's source column and level, in the order of the encoded columns."""
        return [
            (name, level) for name, levels in self.levels.items() for level in levels
        ]

    @property
    def feature_names(self) -> list[str]:
        return [*self.scales, *(f"{name}_{level}" for name, level in self.indicators)]

    def apply(self, df: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
        """Return `keep_columns` followed by one double column per feature. Unseen levels encode as all zeros."""
        scaled = [
            stats.apply(_impute_column(df.schema[name]).cast("double"))
            for name, stats in self.scales.items()
        ]
        # Wrapping the level lookup in a generator evaluates it once per row instead of once per indicator.
        indexed_df = df.select(
            *keep_columns, *scaled, explode(array(self.level_numbers(df)))
        )
        temp_names = [f"_{i}" for i in range(len(keep_columns) + len(scaled))]
        indicators = [
            f"double(level_numbers[{column_no}] = {level_no})"
            for column_no, levels in enumerate(self.levels.values())
            for level_no in range(1, len(levels) + 1)
        ]
        return (
            indexed_df.toDF(*temp_names, "level_numbers")
            .selectExpr(*temp_names, *indicators)
            .toDF(*keep_columns, *self.feature_names)
        )

    def level_numbers(self, df: DataFrame) -> Column:
        """Return an array of 1-based level indices, one per categorical column, with 0 for a level not fitted."""
        indices = [
            array_position(
                from_json(lit(json.dumps(levels)), "array<string>"),
                _to_category_level(df.schema[name]),
            )
            for name, levels in self.levels.items()
        ]
        return array(*indices)

    def save(self, spark: SparkSession, path: str) -> None:
        write_bytes(spark, path, json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        payload = json.loads(read_text(spark, path))
        return cls(
            {name: ScalingStats(**stats) for name, stats in payload["scales"].items()},
            payload["levels"],
        )


def _fit_scaling_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalingStats]:
    """Compute means, then standard deviations. A single pass loses precision on large values with low variance."""

    def centred_stddev(value: Column, mean: float | None) -> Column:
        # Comparing min and max detects a constant column even if rounding makes its standard deviation nonzero.
        return when(
            F.min(value) < F.max(value), stddev_samp(value - lit(mean))
        ).otherwise(0.0)

    values = [_impute_column(df.schema[name]).cast("double") for name in columns]
    means = df.agg(*map(avg, values)).first()
    stddevs = df.agg(*map(centred_stddev, values, means)).first()
    return dict(zip(columns, map(ScalingStats, means, stddevs)))


def _fit_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Return each column's distinct values as strings, sorted by code point and excluding 'unknown'."""
    values = array(*[_to_category_level(df.schema[name]) for name in columns])
    levels_df = df.select(posexplode(values)).distinct()
    level_rows = collect_bounded(
        levels_df, MAX_LEVELS, f"levels in {', '.join(columns)}"
    )
    return {
        name: sorted(
            level
            for column_no, level in level_rows
            if column_no == i and level != UNKNOWN
        )
        for i, name in enumerate(columns)
    }


def one_hot_encode_long(
    df: DataFrame, encoding: Encoding, keep_columns: Sequence[str]
) -> DataFrame:
    """One-hot encode in long format: `keep_columns`, `source_column`, `level`, `level_no` and `value` per indicator.

    The levels are passed as a single literal, so the query plan does not grow with their number.
    """
    levels = [
        {
            "column_no": column_no,
            "source_column": name,
            "level": level,
            "level_no": level_no,
        }
        for column_no, (name, fitted_levels) in enumerate(encoding.levels.items())
        for level_no, level in enumerate(fitted_levels, 1)
    ]
    schema = "array<struct<column_no: int, source_column: string, level: string, level_no: int>>"
    return (
        df.select(*keep_columns, encoding.level_numbers(df).alias("level_numbers"))
        .select("*", inline(from_json(lit(json.dumps(levels)), schema)))
        .selectExpr(
            *keep_columns,
            "source_column",
            "level",
            "level_no",
            "double(level_numbers[column_no] = level_no) AS value",
        )
    )
