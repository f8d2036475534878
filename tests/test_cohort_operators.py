"""Tests for the cohort operators and the cohort table, using small inputs that can be verified by hand."""

import pytest
from pyspark.sql.functions import lit, raise_error

from cohortmap.errors import DefinitionError, IncompleteOutputError, SettingsError
from cohortmap.frames import create_small_dataframe
from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.concepts import compute_transitive_closure
from cohortmap.operators.eras import collapse_eras
from cohortmap.operators.incremental import upsert_cohort_entries
from cohortmap.operators.observation import (
    remove_nested_periods,
    join_observation_period,
)
from cohortmap.operators.restrictions import censor_at_events, clip_to_period
from cohortmap.sources.clinical import ClinicalSource
from cohortmap.sources.cohort_table import COHORT_KEY, CohortTable
from cohortmap.sources.upsert_table import UpsertTable
from tests.support.clinic import day
from tests.support.compare import rows

ENTRY_SCHEMA = "subject_id bigint, cohort_start_date date, cohort_end_date date"
ANCESTOR_SCHEMA = "ancestor_concept_id bigint, descendant_concept_id bigint"


def january_date(day_of_month: int):
    return day(f"2020-01-{day_of_month:02}")


def make_events(spark, *days: int):
    return create_small_dataframe(
        spark,
        [(1, january_date(event_day)) for event_day in days],
        "person_id bigint, event_date date",
    )


@pytest.mark.parametrize(
    "pad, expected",
    [
        (
            0,
            [
                (january_date(1), january_date(25), 4),
                (january_date(26), january_date(28), 1),
            ],
        ),
        (1, [(january_date(1), january_date(28), 5)]),
    ],
)
def test_collapse_eras_merges_nested_intervals_and_respects_pad(spark, pad, expected):
    intervals = [(1, 20), (3, 5), (10, 15), (20, 25), (26, 28)]
    schema = (
        "person_id bigint, era_start_date date, era_end_date date, event_count bigint"
    )
    intervals_df = create_small_dataframe(
        spark,
        [(1, january_date(start), january_date(end), 1) for start, end in intervals],
        schema,
    )
    eras_df = collapse_eras(intervals_df, ["person_id"], pad)
    assert rows(eras_df.drop("person_id")) == expected
    assert rows(collapse_eras(eras_df, ["person_id"], pad)) == rows(eras_df)


@pytest.mark.parametrize(
    "prior, post, exits",
    [
        (0, 0, {1: 10, 10: 10, 11: 20, 16: 25, 25: 25}),
        (2, 0, {10: 10, 16: 20, 25: 25}),
        (2, 4, {16: 20}),
    ],
)
def test_event_window_must_fit_within_single_observation_period(
    spark, prior, post, exits
):
    intervals = [(1, 10), (11, 20), (11, 20), (12, 13), (15, 25), (30, 28)]
    schema = "person_id bigint, observation_period_start_date date, observation_period_end_date date"
    periods_df = remove_nested_periods(
        create_small_dataframe(
            spark,
            [(1, january_date(start), january_date(end)) for start, end in intervals],
            schema,
        )
    )
    observed_df = join_observation_period(
        make_events(spark, 1, 10, 11, 16, 25, 26, 29), periods_df, prior, post
    )
    assert rows(observed_df, "event_date", "exit_date") == [
        (january_date(event_day), january_date(exit_day))
        for event_day, exit_day in exits.items()
    ]


def test_censors_each_entry_of_a_subject_independently(spark):
    entries_df = create_small_dataframe(
        spark,
        [
            (1, january_date(2), january_date(5)),
            (1, january_date(10), january_date(15)),
            (1, january_date(20), january_date(25)),
        ],
        ENTRY_SCHEMA,
    )
    assert rows(
        censor_at_events(entries_df, make_events(spark, 1, 6, 10, 10, 12, 25))
    ) == [
        (1, january_date(2), january_date(5), False),
        (1, january_date(10), january_date(10), True),
        (1, january_date(20), january_date(25), True),
    ]


def test_clipping_keeps_one_day_entries_and_allows_open_ended_period(spark):
    entries_df = create_small_dataframe(
        spark,
        [
            (1, january_date(1), january_date(9)),
            (2, january_date(1), january_date(10)),
            (3, january_date(10), january_date(30)),
        ],
        ENTRY_SCHEMA,
    )
    assert rows(clip_to_period(entries_df, january_date(10), None)) == [
        (2, january_date(10), january_date(10), True),
        (3, january_date(10), january_date(30), False),
    ]


def test_transitive_closure_of_long_cycle_is_complete_with_shortest_paths(spark):
    node_count = 11
    closure_df = compute_transitive_closure(
        create_small_dataframe(
            spark,
            [(node, (node + 1) % node_count) for node in range(node_count)] * 2,
            ANCESTOR_SCHEMA,
        )
    )
    hops = {
        (ancestor, descendant): (descendant - ancestor) % node_count
        for ancestor in range(node_count)
        for descendant in range(node_count)
    }
    assert rows(closure_df) == [
        (*pair, count, count == 1) for pair, count in hops.items()
    ]
    assert rows(compute_transitive_closure(closure_df)) == [
        (*pair, min(count, 1), True) for pair, count in hops.items()
    ]


def get_modification_times(folder) -> dict:
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}


class TestCohortTable:
    @pytest.fixture
    def table(self, spark, tmp_path) -> CohortTable:
        table = CohortTable(spark, str(tmp_path))
        for cohort_id in (1, 2):
            table.append(
                create_small_dataframe(
                    spark, [(7, january_date(1), january_date(2))], ENTRY_SCHEMA
                ),
                cohort_id,
            )
        return table

    def test_append_stores_empty_cohort_and_rejects_duplicate_id(self, table):
        table.append(table.cohort(1).limit(0), 3)
        assert table.cohort(3).isEmpty()
        with pytest.raises(SettingsError, match="Cohort 1 is already stored"):
            table.append(table.cohort(2), 1)

    def test_replace_with_empty_cohort_clears_only_its_partition(self, table, tmp_path):
        mtimes_before = get_modification_times(tmp_path / "cohort_definition_id=2")
        assert table.replace(table.read().limit(0), [1]) == {1: 0}
        assert rows(table.read()) == [(2, 7, january_date(1), january_date(2))]
        assert table.cohort(1).isEmpty()
        assert (
            get_modification_times(tmp_path / "cohort_definition_id=2") == mtimes_before
        )

    def test_failed_replace_preserves_existing_rows(self, table):
        failing_df = table.read().withColumn(
            "subject_id", raise_error(lit("lost")).cast("bigint")
        )
        with pytest.raises(Exception, match="lost"):
            table.replace(failing_df, [1, 2])
        assert table.read().count() == 2

    def test_reading_missing_cohort_raises(self, table):
        with pytest.raises(IncompleteOutputError, match="Cohort 3"):
            table.cohort(3)


def test_repeated_upsert_writes_no_files(spark, awkward, tmp_path):
    builder = CohortBuilder.of(ClinicalSource(spark, awkward), [1, 2])
    table = UpsertTable(spark, f"{tmp_path}/cohort", COHORT_KEY)
    upsert_cohort_entries(table, builder, builder.source)
    mtimes_before = get_modification_times(tmp_path)
    upsert_cohort_entries(table, builder, builder.source)
    assert mtimes_before and get_modification_times(tmp_path) == mtimes_before


def test_upsert_requires_first_event_cohorts(spark, awkward, tmp_path):
    builder = CohortBuilder.of(ClinicalSource(spark, awkward), [5])
    with pytest.raises(DefinitionError, match="Cohort 5"):
        upsert_cohort_entries(
            UpsertTable(spark, str(tmp_path), COHORT_KEY), builder, builder.source
        )
