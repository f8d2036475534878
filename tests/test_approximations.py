"""Tests that the approximate jobs stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, greatest, lit, randn

from cohortmap.operators.evaluation import approximate_roc_auc, roc_auc
from cohortmap.operators.profiling import PROFILE_QUANTILES, compute_approx_quantiles
from cohortmap.plans import census_indicators, database, lookback, preparation
from tests.support.compare import assert_quantile, run_sql, run_reference_query


def test_feature_quantiles(spark, medium):
    actual = (
        preparation.approximate_feature_profile(spark, medium)
        .toPandas()
        .set_index("variable")
    )
    values_by_variable = (
        run_reference_query("feature_values", medium).groupby("variable").value
    )
    assert sorted(actual.index) == sorted(values_by_variable.groups)
    for variable, values in values_by_variable:
        row = actual.loc[variable]
        expected = [values.isna().sum(), values.mean(), values.min(), values.max()]
        assert list(row[["nmissing", "mean", "min", "max"]]) == pytest.approx(
            expected, rel=1e-12
        )
        for name, probability in PROFILE_QUANTILES.items():
            assert_quantile(row[name], values.dropna(), probability, 0.001)


def test_feature_profile_includes_all_null_column(spark, awkward):
    row = (
        preparation.approximate_feature_profile(spark, awkward)
        .where("variable = 'ethnicity_concept_id'")
        .first()
    )
    assert row.nmissing > 0 and set(row[2:]) == {None}


def test_measurement_quantiles(spark, medium):
    actual = {
        tuple(row[:2]): row
        for row in database.measurement_quantiles(spark, medium).collect()
    }
    sql = "SELECT measurement_concept_id AS kind, ifnull(unit_concept_id, 0) AS unit, value_as_number FROM measurement"
    groups = (
        run_sql(sql, medium)
        .to_pandas()
        .dropna()
        .groupby(["kind", "unit"])
        .value_as_number
    )
    assert actual.keys() == groups.groups.keys()
    for key, values in groups:
        assert actual[key][2:5] == (len(values), values.min(), values.max())
        for name, probability in PROFILE_QUANTILES.items():
            assert_quantile(actual[key][name], values, probability, 0.002)


def test_income_quantiles(spark, medium):
    actual = {
        row.region: row
        for row in census_indicators.region_income_quantiles(spark, medium).collect()
    }
    microdata = (
        run_reference_query("census_microdata", medium)
        .dropna(subset="income")
        .query("income != 9999999")
    )
    groups = microdata.groupby("enuts2_2013").income
    assert actual.keys() == groups.groups.keys()
    for region, incomes in groups:
        assert actual[region].person_count == len(incomes)
        for name, probability in {"p10": 0.1, "median": 0.5, "p90": 0.9}.items():
            assert_quantile(actual[region][name], incomes, probability, 0.005)


def test_quantiles_of_large_group_merged_across_partitions(spark):
    num_rows = 500_000
    values_df = spark.range(0, num_rows, numPartitions=64).selectExpr(
        "0 AS kind", f"id * 7919 % {num_rows} AS value"
    )
    row = compute_approx_quantiles(
        values_df, ["kind"], "value", PROFILE_QUANTILES, 0.002
    ).first()
    for name, probability in PROFILE_QUANTILES.items():
        assert_quantile(row[name], np.arange(num_rows), probability, 0.002)


def test_patient_counts(spark, medium):
    actual = database.concept_patient_counts(spark, medium).toPandas()
    expected = run_reference_query("concept_patient_counts", medium)
    joined = actual.merge(
        expected, on=["event_table", "ancestor_concept_id", "row_count"]
    )
    assert len(joined) == len(actual) == len(expected)
    abs_error = (joined.approx_persons - joined.persons).abs()
    assert (joined.approx_persons >= 1).all()
    assert (abs_error <= np.maximum(0.05 * joined.persons, 2)).all()


def test_measurement_aucs(spark, medium):
    actual = lookback.measurement_auc_screen(spark, medium).toPandas()
    expected = run_reference_query("measurement_auc", medium)
    joined = actual.merge(
        expected, on=["measurement_concept_id", "positives", "negatives"]
    )
    assert len(joined) == len(actual) == len(expected)
    pd.testing.assert_series_equal(
        joined.approx_auc, joined.auc, check_names=False, rtol=0, atol=0.01
    )


def test_auc_of_large_group_with_class_imbalance_and_many_ties(spark):
    subjects_df = spark.range(0, 300_000, numPartitions=16).selectExpr(
        "'all' AS name", "int(id % 50 = 0) AS outcome"
    )
    scored_df = subjects_df.withColumn(
        "score", greatest(randn(1) + col("outcome"), lit(0.0))
    )
    exact_auc = roc_auc(scored_df, "name").first().auc
    assert approximate_roc_auc(scored_df, "name").first().approx_auc == pytest.approx(
        exact_auc, abs=0.01
    )
