"""Compare every job that can be expressed in SQL against its reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortmap.operators import features, joins
from cohortmap.plans import (
    census_indicators,
    cohort_design,
    database,
    library,
    lookback,
    modelling,
    outcomes,
    preparation,
    refresh,
    study,
)
from tests.support import clinic
from tests.support.compare import assert_matches_sql

CLINICAL_JOBS = [
    database.person_preview,
    database.clinical_event_audit,
    database.concept_hierarchy_closure,
    library.concept_set_expand,
    library.concept_set_usage,
    library.cohort_entry_events,
    library.cohort_observation_window,
    library.cohort_event_limit,
    library.cohort_library_build,
    library.cohort_counts,
    library.cohort_overlap,
    library.cohort_incidence_rates,
    library.cohort_revisions,
    cohort_design.cohort_inclusion,
    cohort_design.cohort_attrition,
    cohort_design.cohort_censor_events,
    cohort_design.cohort_censor_window,
    cohort_design.drug_eras,
    cohort_design.new_user_cohort,
    lookback.lookback_events,
    lookback.demographic_features,
    lookback.condition_features,
    lookback.drug_features,
    lookback.measurement_features,
    lookback.procedure_features,
    lookback.observation_features,
    lookback.visit_features,
    lookback.lookback_length_sweep,
    lookback.cohort_entry_features,
    lookback.cohort_concept_prevalence,
    outcomes.outcome_time_at_risk,
    outcomes.label_timing_audit,
    outcomes.outcome_rate_by_group,
    outcomes.outcome_cumulative_incidence,
    outcomes.multi_outcome_labels,
    study.study_cohorts,
    study.feature_matrix,
    study.feature_profile,
    study.outcome_label,
    preparation.feature_impute,
    preparation.feature_one_hot,
    preparation.feature_standardize,
    preparation.model_matrix_train_fitted,
    modelling.feature_roc_auc,
    modelling.feature_roc_curve,
    refresh.cohort_incremental_merge,
    refresh.feature_incremental_merge,
]
CENSUS_JOBS = [
    census_indicators.dataset_metadata,
    census_indicators.census_code_frequencies,
    census_indicators.boundary_clean,
    census_indicators.region_code_counts,
    census_indicators.category_recode,
    census_indicators.region_category_counts,
    census_indicators.region_minmax,
    census_indicators.region_geometry_join,
    census_indicators.region_weighted_shares,
    census_indicators.region_share_change,
    census_indicators.region_household_crowding,
    census_indicators.region_priority_ranking,
]


def parametrize_jobs(jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


def run_comparisons_in_parallel(request, test_name: str, spark, data_dir: str) -> dict:
    """Run the comparisons for a test's selected cases concurrently, since each mostly waits on short Spark jobs."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if item.originalname == test_name
    ]

    def compare(job) -> None:
        assert_matches_sql(job(spark, data_dir), job.__name__, data_dir)

    with ThreadPoolExecutor(4) as pool:
        return {job: pool.submit(compare, job) for job in jobs}


@pytest.fixture(scope="module")
def on_samples(request, spark, small) -> dict:
    return run_comparisons_in_parallel(
        request, "test_on_the_sample_tables", spark, small
    )


@pytest.fixture(scope="module")
def on_edge_cases(request, spark, awkward) -> dict:
    return run_comparisons_in_parallel(
        request, "test_on_a_database_of_edge_cases", spark, awkward
    )


@parametrize_jobs(CLINICAL_JOBS + CENSUS_JOBS)
def test_on_the_sample_tables(on_samples, job):
    on_samples[job].result()


@parametrize_jobs(CLINICAL_JOBS)
def test_on_a_database_of_edge_cases(on_edge_cases, job):
    on_edge_cases[job].result()


@parametrize_jobs(
    [
        database.clinical_event_audit,
        database.concept_hierarchy_closure,
        cohort_design.new_user_cohort,
        lookback.cohort_entry_features,
        lookback.cohort_concept_prevalence,
        study.outcome_label,
        refresh.feature_incremental_merge,
    ]
)
def test_with_shuffle_joins_and_salted_hot_keys(
    spark, awkward, without_broadcast, monkeypatch, job
):
    monkeypatch.setattr(joins, "_SAMPLE_FRACTION", 1.0)
    assert_matches_sql(job(spark, awkward), job.__name__, awkward)


def test_entry_features_with_daily_preaggregation(spark, awkward, monkeypatch):
    monkeypatch.setattr(features, "_MANY_WINDOWS", 1)
    assert_matches_sql(
        lookback.cohort_entry_features(spark, awkward), "cohort_entry_features", awkward
    )


@parametrize_jobs(
    [
        database.clinical_event_audit,
        library.cohort_counts,
        cohort_design.cohort_attrition,
        study.outcome_label,
    ]
)
def test_on_a_database_without_patients(spark, awkward_tables, tmp_path, job):
    empty_source = clinic.write_database(
        tmp_path, cohort_definition=awkward_tables["cohort_definition"]
    )
    assert_matches_sql(job(spark, empty_source), job.__name__, empty_source)


@parametrize_jobs(
    [library.cohort_library_build, library.cohort_counts, library.concept_set_usage]
)
def test_on_a_library_without_valid_definitions(spark, awkward_tables, tmp_path, job):
    tables = awkward_tables | {
        "cohort_definition": clinic.make_definition_rows({1: None, 2: {}})
    }
    assert_matches_sql(
        job(spark, clinic.write_database(tmp_path, **tables)),
        job.__name__,
        str(tmp_path),
    )
