"""Feature and label tests, with hand-computed expected values for six synthetic patients."""

import json
from datetime import UTC, date, datetime

import pytest

from cohortmap.errors import IncompleteOutputError
from cohortmap.operators import features
from cohortmap.plans import cohort_design, lookback, outcomes, refresh, study
from cohortmap.plans.population import StudyPopulation
from cohortmap.session import run_in_parallel
from cohortmap.sources.clinical import CONDITIONS, DRUGS, EVENT_TABLES, EventTable
from tests.support.clinic import (
    day,
    make_definition_rows,
    document,
    event,
    item,
    links,
    period,
    write_database,
)
from tests.support.compare import assert_matches_sql, rows, run_reference_query

DIAGNOSES = {
    1: [(30, "2019-06-02"), (12, "2020-06-01"), (10, "2021-01-01"), (21, "2021-06-01")],
    2: [(30, "2019-06-01"), (20, "2020-01-01"), (11, "2020-06-01"), (21, "2020-07-01")],
    3: [(10, "2019-06-01"), (10, "2020-06-01"), (20, "2021-06-02")],
    4: [(20, "2020-06-01")],
    5: [(99, "2020-06-01")],
    6: [(10, "2020-06-01"), (11, "2020-06-01")],
}
EXPOSURES = [
    (1, 40, "2020-01-01", 10, 7),
    (1, 41, "2020-06-01", 30, 5),
    (1, 41, "2020-06-02", 90, 9),
    (2, 99, "2020-05-01", 30, 5),
    (2, None, "2020-05-02", 30, 5),
    (3, 40, "2020-05-01", None, None),
]
OBSERVED_FROM = {3: "2020-01-01", 6: "2020-06-01"}
SELF_ANCESTOR_ROWS = [
    (concept, concept) for concept in (10, 11, 12, 20, 21, 30, 40, 41)
]
HIERARCHY = [(10, 11), (10, 12), (11, 12), (20, 21), (40, 41), *SELF_ANCESTOR_ROWS]


@pytest.fixture(scope="module")
def six_patients(tmp_path_factory) -> str:
    return write_database(
        tmp_path_factory.mktemp("six"),
        cohort_definition=make_definition_rows(
            {1: document([item(10)]), 2: document([item(20)])}
        ),
        concept_ancestor=links(HIERARCHY),
        person=[
            {"person_id": person_id, "year_of_birth": 1950} for person_id in (1, 2, 3)
        ],
        observation_period=[
            period(
                person_id,
                day(OBSERVED_FROM.get(person_id, "2018-01-01")),
                day("2022-12-31"),
            )
            for person_id in DIAGNOSES
        ],
        condition_occurrence=[
            event(CONDITIONS, person_id, concept, day(event_date))
            for person_id, diagnoses in DIAGNOSES.items()
            for concept, event_date in diagnoses
        ],
        drug_exposure=[
            event(
                DRUGS,
                person_id,
                concept,
                day(event_date),
                days_supply=days_supply,
                route_concept_id=route,
            )
            for person_id, concept, event_date, days_supply, route in EXPOSURES
        ],
    )


def test_window_boundaries_ancestor_rollups_nulls_and_any_date_labels(
    spark, six_patients
):
    columns = (
        "subject_id",
        "age",
        "condition_count",
        "drug_count",
        "total_days_supply",
        "max_common_route",
        "outcome",
    )
    assert rows(study.outcome_label(spark, six_patients), *columns) == [
        (1, 75, 4, 2, 70, 7, 1),
        (2, 75, 3, None, None, None, 1),
        (3, 75, 1, 1, None, None, 1),
        (6, None, 2, None, None, None, 0),
    ]


def test_lookback_and_reference_year_are_configurable(spark, six_patients):
    features_df = study.feature_matrix(
        spark, six_patients, lookback_days=0, reference_year=2000
    )
    assert rows(
        features_df.filter("subject_id = 1"),
        "age",
        "condition_count",
        "total_days_supply",
    ) == [(50, 3, 60)]


def test_time_at_risk_ends_on_day_365_and_includes_recurrences(spark, six_patients):
    labels_df = outcomes.outcome_time_at_risk(spark, six_patients).drop(
        "cohort_start_date"
    )
    assert rows(labels_df) == [
        (1, 1, 1, 365),
        (2, 0, 1, 30),
        (3, 0, 0, None),
        (6, 0, 0, None),
    ]


def test_index_date_can_be_excluded_from_lookback(spark, six_patients):
    population = StudyPopulation(spark, six_patients, 1)
    counts_df = features.compute_event_features(
        population.target, population.source, [features.CONDITION_BLOCK], last_day=-1
    )
    assert rows(counts_df, "subject_id", "condition_count") == [(1, 1), (2, 1)]


def test_events_after_index_date_do_not_leak_into_features(
    spark, awkward, awkward_tables, tmp_path
):
    index_dates = (
        run_reference_query("target_cohort", awkward)
        .set_index("subject_id")
        .cohort_start_date.to_dict()
    )

    def filter_events_through_index_date(table: EventTable) -> list[dict]:
        events = awkward_tables[table.name]
        return [
            row
            for row in events
            if row[table.date_column] <= index_dates.get(row["person_id"], date.min)
        ]

    filtered_source = write_database(
        tmp_path,
        **awkward_tables
        | {
            table.name: filter_events_through_index_date(table)
            for table in EVENT_TABLES
        }
    )
    assert_matches_sql(
        study.feature_matrix(spark, filtered_source), "feature_matrix", awkward
    )


def test_target_with_reentry_uses_first_entry_as_index_date(spark, awkward):
    entries = run_reference_query("cohort_library_build", awkward).query(
        "cohort_definition_id == 8"
    )
    first_entries = (
        entries.sort_values("cohort_start_date").groupby("subject_id").first()
    )
    assert len(first_entries) < len(entries)
    assert rows(StudyPopulation(spark, awkward, 8).target) == list(
        first_entries.iloc[:, 1:].itertuples()
    )


def test_demographics_have_one_row_per_subject_with_multiple_entries(
    spark, awkward, awkward_tables
):
    subject_ids = set(
        run_reference_query("cohort_library_build", awkward)
        .query("cohort_definition_id == 8")
        .subject_id
    )
    expected = sorted(
        (row["person_id"],)
        for row in awkward_tables["person"]
        if row["person_id"] in subject_ids
    )
    assert (
        rows(lookback.demographic_features(spark, awkward, target_id=8), "subject_id")
        == expected
    )


def test_jobs_return_same_rows_for_equivalent_rule_based_definitions(
    spark, awkward_tables, awkward, tmp_path
):
    target, outcome = (
        json.loads(row["cohort_definition_syntax"])
        for row in awkward_tables["cohort_definition"][:2]
    )
    rule_based_definitions = {
        1: target | {"Title": "x"},
        2: outcome | {"CensorWindow": {"EndDate": "2999-01-01"}},
    }
    source = write_database(
        tmp_path,
        **awkward_tables
        | {"cohort_definition": make_definition_rows(rule_based_definitions)}
    )
    jobs = [
        lookback.drug_features,
        outcomes.outcome_time_at_risk,
        cohort_design.cohort_attrition,
        study.outcome_label,
    ]
    run_in_parallel(
        spark,
        lambda job: assert_matches_sql(job(spark, source), job.__name__, awkward),
        jobs,
    )


def test_extra_block_adds_features_without_changing_existing_ones(spark, awkward):
    feature_set = features.FeatureSet(
        blocks=(*features.STANDARD_BLOCKS, *features.EXTRA_BLOCKS.values())
    )
    features_df = StudyPopulation(spark, awkward, 1).features(feature_set)
    drug_columns = features.DRUG_BLOCK.plus(*features.EXPOSURE_TOTALS).types
    assert_matches_sql(
        features_df.select("subject_id", "visit_count").dropna(),
        "visit_features",
        awkward,
    )
    assert_matches_sql(
        features_df.select("subject_id", *drug_columns).dropna(subset="drug_count"),
        "drug_features",
        awkward,
    )


def test_merge_deletes_subject_whose_shifted_lookback_window_is_empty(spark, tmp_path):
    source = write_database(
        tmp_path,
        cohort_definition=make_definition_rows({1: document([item(10), item(99)])}),
        concept_ancestor=links(HIERARCHY),
        observation_period=[
            period(person_id, day("2018-01-01"), day("2024-12-31"))
            for person_id in (1, 2)
        ],
        condition_occurrence=[
            event(CONDITIONS, 1, 10, day("2022-01-01")),
            event(
                CONDITIONS,
                1,
                99,
                day("2019-01-01"),
                loaded_at=datetime(2025, 1, 1, tzinfo=UTC),
            ),
            event(CONDITIONS, 2, 10, day("2024-10-01")),
        ],
    )
    assert rows(
        refresh.feature_incremental_merge(spark, source), "subject_id", "is_new"
    ) == [(2, True)]


def test_later_run_merges_into_stored_features_and_overlapping_merges_are_idempotent(
    spark, awkward, tmp_path
):
    def make_incremental_features() -> refresh.MaintainedFeatures:
        return refresh.MaintainedFeatures(spark, awkward, str(tmp_path), target_id=1)

    cutoff = datetime(2023, 1, 1, tzinfo=UTC)
    with pytest.raises(IncompleteOutputError):
        make_incremental_features().merge(cutoff)
    make_incremental_features().build(cutoff)
    later_run = make_incremental_features()
    for loaded_from in (cutoff, datetime(2024, 6, 1, tzinfo=UTC)):
        later_run.merge(loaded_from)
        assert_matches_sql(later_run.table.read(), "feature_matrix", awkward)
