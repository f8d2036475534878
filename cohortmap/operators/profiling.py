"""Column profiling and summary statistics for checking data before modelling."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    percentile_approx,
    stack,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from cohortmap.functions.text import column_named
from cohortmap.operators.running_totals import with_running_totals
from cohortmap.sources.workspace import materialize

PROFILE_QUANTILES = {"p01": 0.01, "median": 0.5, "p99": 0.99}


def _cast_numeric_to_double(field: StructField) -> Column:
    """Cast a numeric column to double. Non-numeric columns become null."""
    return (
        column_named(field.name)
        if isinstance(field.dataType, NumericType)
        else lit(None)
    ).cast("double")


def _approx_quantiles_expr(
    value: Column, quantiles: Mapping[str, float], rank_error: float
) -> Column:
    # Target half the allowed error to leave room for rounding ranks to integers.
    return percentile_approx(
        value, list(quantiles.values()), round(2 / rank_error)
    ).alias("quantiles")


def _unpack_quantiles(quantiles: Mapping[str, float]) -> list[Column]:
    return [col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)]


def _summarize_columns(df: DataFrame, rank_error: float | None = None) -> DataFrame:
    """Compute one summary row per column in a single pass, with approximate `quantiles` if `rank_error` is set."""
    summaries = []
    for field in df.schema:
        value = _cast_numeric_to_double(field)
        summaries.append(
            struct(
                lit(field.name).alias("variable"),
                count_if(isnull(column_named(field.name))).alias("nmissing"),
                avg(value).alias("mean"),
                F.min(value).alias("min"),
                F.max(value).alias("max"),
                lit(field.dataType.simpleString()).alias("eltype"),
                *(
                    [_approx_quantiles_expr(value, PROFILE_QUANTILES, rank_error)]
                    if rank_error
                    else []
                ),
            )
        )
    return df.agg(array(*summaries).alias("summaries")).select(inline("summaries"))


def compute_exact_medians(df: DataFrame) -> DataFrame:
    """Compute the exact `median` of each numeric `variable` that has non-null values.

    Spark's built-in median holds all of a column's distinct values in one task, so this finds the middle ranks
    from running totals instead.
    """
    stack_args = [
        arg
        for field in df.schema
        for arg in (lit(field.name), _cast_numeric_to_double(field))
    ]
    value_counts = (
        df.select(stack(lit(len(df.columns)), *stack_args).alias("variable", "value"))
        .filter("value IS NOT NULL")
        .groupBy("variable", "value")
        .agg(count("*").alias("tied"))
    )
    return (
        with_running_totals(value_counts, "variable", "value", ["tied"])
        .filter("tied_total BETWEEN 2 * tied_below AND 2 * (tied_below + tied)")
        .groupBy("variable")
        .agg(avg("value").alias("median"))
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the exact mean, min, median, max, null count and data type of each column.

    The input is often CSV, so it is read once and materialized in a columnar format for the subsequent passes.
    """
    df = materialize(df)
    return (
        _summarize_columns(df)
        .join(compute_exact_medians(df), "variable", "left")
        .select("variable", "mean", "min", "median", "max", "nmissing", "eltype")
    )


def profile_columns_approx(df: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Profile each column in one pass without shuffling raw values. `p01`, `median` and `p99` are approximate."""
    summary_df = _summarize_columns(df, rank_error)
    return summary_df.select(
        "variable",
        "nmissing",
        "mean",
        "min",
        "max",
        *_unpack_quantiles(PROFILE_QUANTILES),
    )


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    rank_error: float,
) -> DataFrame:
    """Compute the named quantiles and exact `value_count`, `min_value` and `max_value` per group.

    Groups with only null values are omitted. Each quantile is a value from the group whose rank is off by at most
    `rank_error` times the group size. Only sketches are shuffled, so large groups do not cause skew.
    """
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            F.min(value_col).alias("min_value"),
            F.max(value_col).alias("max_value"),
            _approx_quantiles_expr(col(value_col), quantiles, rank_error),
        )
        .select(
            *keys,
            "value_count",
            "min_value",
            "max_value",
            *_unpack_quantiles(quantiles),
        )
    )
