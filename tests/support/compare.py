"""Helpers for comparing Spark results with expected values."""

from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from cohortmap.plans.sql import build_query


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    collected = map(tuple, df.select(*columns or "*").collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def run_reference_query(query_name: str, data_dir: str) -> pd.DataFrame:
    """Run the named reference SQL query against the Parquet tables in `data_dir`."""
    return run_sql(build_query(query_name), data_dir).to_pandas()


def _to_sorted_pandas(table: pa.Table) -> pd.DataFrame:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    ).to_pandas(integer_object_nulls=True)


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Only floating-point columns are compared with a tolerance, since their values depend on summation order.
    """
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_pdf = _to_sorted_pandas(actual)
    expected_pdf = _to_sorted_pandas(expected)
    for field in actual.schema:
        tolerance = (
            {"rtol": 1e-12, "atol": 1e-9}
            if pa.types.is_floating(field.type)
            else {"check_exact": True}
        )
        pd.testing.assert_series_equal(
            actual_pdf[field.name], expected_pdf[field.name], **tolerance
        )


def assert_matches_sql(df: DataFrame, query_name: str, data_dir: str) -> None:
    assert_tables_equal(df.toArrow(), run_sql(build_query(query_name), data_dir))


def pairwise_auc(outcomes, scores) -> float | None:
    """Compute ROC AUC by comparing every positive-negative pair."""
    outcomes = np.asarray(outcomes)
    scores = np.asarray(scores, dtype=float)
    score_diffs = scores[outcomes == 1][:, None] - scores[outcomes == 0][None, :]
    return float((np.sign(score_diffs).mean() + 1) / 2) if score_diffs.size else None


def assert_quantile(
    actual: float, values, probability: float, rank_error: float
) -> None:
    values = np.asarray(values)
    assert actual in values
    assert (values < actual).sum() <= (probability + rank_error) * len(values)
    assert (values <= actual).sum() >= (probability - rank_error) * len(values)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_scan_and_shuffle_rows(df: DataFrame) -> tuple[int, int]:
    """Execute a DataFrame's plan and return the Parquet scan output row count and shuffle write row count."""

    def sum_metric(node, node_prefix: str, metric: str) -> int:
        node_value = (
            node.metrics().apply(metric).value()
            if node.nodeName().startswith(node_prefix)
            else 0
        )
        return node_value + sum(
            sum_metric(node.children().apply(i), node_prefix, metric)
            for i in range(node.children().size())
        )

    with session_setting(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
    return sum_metric(plan, "Scan parquet", "numOutputRows"), sum_metric(
        plan, "Exchange", "shuffleRecordsWritten"
    )


@contextmanager
def session_setting(spark, key: str, value: str):
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)
