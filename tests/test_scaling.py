"""Test the physical plan properties that let jobs scale to large, skewed data."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from cohortmap.frames import create_small_dataframe
from cohortmap.operators import joins
from cohortmap.operators.encoding import Encoding, one_hot_encode_long
from cohortmap.operators.features import (
    DEMOGRAPHIC_CODES,
    STANDARD_BLOCKS,
    demographics,
    get_window_events,
)
from cohortmap.operators.joins import (
    fits_broadcast,
    find_hot_keys,
    hot_keys,
    is_estimated_small,
    lookup_join,
)
from cohortmap.operators.windows import join_events_in_window
from cohortmap.plans import census_indicators, database, library, lookback, outcomes
from cohortmap.plans.population import StudyPopulation
from cohortmap.sources.clinical import MEASUREMENTS, ClinicalSource
from cohortmap.sources.event_history import EventHistory
from cohortmap.sources.sorted_tables import build_key_prefilter
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize
from cohortmap.streaming.ingest import EventStore
from tests.support.compare import (
    get_executed_plan,
    count_scan_and_shuffle_rows,
    rows,
    session_setting,
    run_reference_query,
)

HOT_KEY = 7


@pytest.fixture
def facts(spark):
    """Return a skewed fact table in which a third of the rows are duplicates with the same hot key."""
    return spark.range(0, 240_000, numPartitions=16).selectExpr(
        f"if(id % 3 = 0, {HOT_KEY}, id % 5000) AS person_id"
    )


@pytest.fixture
def lookup(spark):
    return spark.range(4_000).selectExpr(
        "id AS person_id", "explode(array(1, 2)) AS entry_no"
    )


def test_hot_key_salt_buckets_are_well_below_average_partition_size(facts):
    assert hot_keys(facts, "person_id", tasks=8) == {HOT_KEY: 32}


def test_salting_distributes_hot_key_evenly_and_deterministically(
    spark, facts, lookup, without_broadcast
):
    with session_setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined = lookup_join(facts, lookup, "person_id")
        assert "Broadcast" not in get_executed_plan(joined)
        partition_sizes, recomputed_sizes = (
            dict(rows(joined.groupBy(spark_partition_id()).count())) for _ in range(2)
        )
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes.values()) < 1.6 * sum(partition_sizes.values()) / 8
    )
    assert recomputed_sizes == partition_sizes


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, without_broadcast, how):
    salted = lookup_join(facts, lookup, "person_id", how)
    unsalted = facts.join(lookup, "person_id", how)
    assert rows(salted.groupBy(salted.columns).count()) == rows(
        unsalted.groupBy(unsalted.columns).count()
    )


def test_lookup_is_broadcast_only_within_threshold(spark, facts, lookup):
    materialized = materialize(lookup)
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup_join(facts, materialized, "person_id")
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1000"):
        assert not fits_broadcast(materialized)
        assert "Broadcast" not in get_executed_plan(
            lookup_join(facts, materialized, "person_id")
        )


def test_highly_compressed_large_lookup_is_not_broadcast(spark, facts):
    materialized = materialize(
        spark.range(20_000_000).selectExpr("id DIV 100000 AS person_id")
    )
    assert is_estimated_small(materialized) and not fits_broadcast(materialized)
    assert "Broadcast" not in get_executed_plan(
        lookup_join(facts, materialized, "person_id")
    )


def test_large_person_table_is_not_broadcast_after_column_pruning(spark):
    code_exprs = [f"xxhash64(id, '{name}') AS {name}" for name in DEMOGRAPHIC_CODES]
    persons = materialize(
        spark.range(60_000).selectExpr(
            "id AS person_id", "1950 AS year_of_birth", *code_exprs
        )
    )
    entries = materialize(
        spark.range(120_000).selectExpr(
            "id AS subject_id", "DATE'2020-05-01' AS cohort_start_date"
        )
    )
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        ages = demographics(entries, persons).select("age_at_index")
        assert "Broadcast" not in get_executed_plan(ages)
        assert rows(ages.groupBy("age_at_index").count()) == [(70, 60_000)]


def test_prefilter_for_many_windows_does_not_use_subquery(spark, without_broadcast):
    entries = spark.range(0, 3_000, 3).selectExpr(
        "id AS subject_id", "DATE'2020-05-01' AS cohort_start_date"
    )
    events = spark.range(3_000).selectExpr(
        "id AS person_id", "DATE'2020-05-01' + int(id % 2) AS event_date"
    )
    joined = join_events_in_window(entries, events, -30, 0)
    # A subquery's result would be shipped with every task.
    assert "Subquery" not in get_executed_plan(joined)
    assert rows(joined, "subject_id") == [
        (subject_id,) for subject_id in range(0, 3_000, 6)
    ]


def test_finds_all_hot_keys_with_high_task_count(spark):
    counts = spark.range(3_000).selectExpr(
        "id AS person_id", "if(id < 1500, 100, 1) AS count"
    )
    assert find_hot_keys(counts, "person_id", tasks=2_000).keys() == set(range(1_500))


def test_events_outside_all_windows_are_filtered_before_shuffle(
    spark, small, without_broadcast
):
    population = StudyPopulation(spark, small, 1)
    events = join_events_in_window(
        population.target, population.source.all_events(), -365, 0
    )
    scanned_rows, shuffled_rows = count_scan_and_shuffle_rows(events)
    assert events.count() == len(run_reference_query("lookback_events", small))
    assert shuffled_rows < 1.3 * events.count() and shuffled_rows < scanned_rows / 2.5


def test_each_event_table_is_sampled_for_hot_keys_only_once(
    spark, tiny, without_broadcast, monkeypatch
):
    population = StudyPopulation(spark, tiny, 1)
    sampled_columns = []
    monkeypatch.setattr(
        joins, "hot_keys", lambda _, key: sampled_columns.append(key) or {}
    )
    for _ in range(2):
        get_window_events(population.target, population.source, STANDARD_BLOCKS, 365)
    assert (
        sampled_columns.count("person_id") == len(STANDARD_BLOCKS)
        and "subject_id" not in sampled_columns
    )


def test_reading_few_keys_prunes_large_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.rewrite(
        spark.range(1_000_000).selectExpr("id * 7919 % 1000000 AS id", "'old' AS word")
    )
    table.upsert(spark.range(0, 1_000_000, 4).selectExpr("id", "'new' AS word"))
    actual = table.read(keys=spark.range(1, 1_000_000, 99_991))
    assert rows(actual) == [
        (key, "old" if key % 4 else "new") for key in range(1, 1_000_000, 99_991)
    ]
    assert count_scan_and_shuffle_rows(actual)[0] < 50_000


def test_reading_many_clustered_keys_prunes_large_table_scan(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.rewrite(spark.range(1_000_000))
    keys = (
        spark.range(5_000)
        .union(spark.range(700_000, 710_000, 2))
        .union(spark.range(999_999, 1_000_000))
    )
    actual = table.read(keys=keys)
    assert (
        rows(actual) == rows(keys) and count_scan_and_shuffle_rows(actual)[0] < 50_000
    )


@pytest.mark.parametrize(
    "wanted", [[], [None], [-(2**63), *range(-900, 900, 3), None, 2**63 - 1]]
)
def test_key_prefilter_matches_requested_keys_and_excludes_distant_keys(spark, wanted):
    keys = create_small_dataframe(spark, [(key,) for key in wanted], "id bigint")
    all_keys = keys.union(spark.range(10**6, 10**6 + 1))
    assert rows(all_keys.filter(build_key_prefilter(keys, "id"))) == rows(keys.dropna())


def test_reading_few_patients_prunes_event_history_scan(spark, medium, tmp_path):
    source = ClinicalSource(spark, medium)
    history = EventHistory(spark, str(tmp_path), [MEASUREMENTS])
    history.rewrite(source, [MEASUREMENTS])
    subjects = (
        source.persons()
        .selectExpr("person_id AS subject_id")
        .orderBy(F.hash("subject_id"))
        .limit(10)
    )
    pruned_events = history.around(subjects, source).events(MEASUREMENTS)
    all_events = source.events(MEASUREMENTS)
    subject_filter = col("person_id").isin(
        [subject_id for (subject_id,) in subjects.collect()]
    )
    assert (
        rows(pruned_events.filter(subject_filter))
        == rows(all_events.filter(subject_filter))
        != []
    )
    assert count_scan_and_shuffle_rows(pruned_events)[0] < all_events.count() / 20


def test_reading_few_load_dates_prunes_event_store_scan(spark, medium, tmp_path):
    store = EventStore(spark, str(tmp_path), MEASUREMENTS)
    store.append_new(ClinicalSource(spark, medium).open(MEASUREMENTS.name), 0)
    load_dates = [
        date(year, month, 9) for year in range(2020, 2025) for month in range(1, 13, 2)
    ]
    assert (
        store.loaded_on(load_dates).count()
        == store.read().filter(col("load_date").isin(load_dates)).count()
        > 0
    )
    assert (
        count_scan_and_shuffle_rows(store.loaded_on(load_dates))[0]
        < store.read().count() / 8
    )


def test_long_format_one_hot_plan_size_is_independent_of_cardinality(spark):
    df = spark.range(2_000).selectExpr("id", "string(id) AS typed")
    low_cardinality_df, high_cardinality_df = (
        one_hot_encode_long(
            df, Encoding.fit(df.limit(num_levels), categorical=["typed"]), ["id"]
        )
        for num_levels in (2, 2_000)
    )
    assert get_executed_plan(low_cardinality_df).count("#") == get_executed_plan(
        high_cardinality_df
    ).count("#")
    assert rows(high_cardinality_df.agg(count("*"), F.sum("value"))) == [
        (2_000**2, 2_000)
    ]


def test_read_after_small_upsert_avoids_full_table_shuffle(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    table.rewrite(spark.range(1_000))
    table.upsert(spark.range(3))
    plan = get_executed_plan(table.read())
    assert plan.count("Exchange hashpartitioning") == 1 and re.search(
        "BroadcastHashJoin.*LeftAnti", plan
    )


def get_scanned_columns(df) -> list[str]:
    """Return the read schema of each file scan in the executed plan."""
    with session_setting(df.sparkSession, "spark.sql.maxMetadataStringLength", "1000"):
        return re.findall(r"ReadSchema: struct<(.*)>", get_executed_plan(df))


def test_features_scan_each_event_table_once_with_column_pruning(spark, tiny):
    scans = get_scanned_columns(StudyPopulation(spark, tiny, 1).features())
    for column in (
        "condition_start_date",
        "days_supply",
        "measurement_date",
        "procedure_date",
        "observation_date",
    ):
        assert sum(column in scan for scan in scans) == 1
    assert not re.search(
        "value_as_string|loaded_at|measurement_id|end_date", " ".join(scans)
    )


def test_overall_window_date_range_is_pushed_down_to_large_scan(
    spark, tiny, without_broadcast
):
    schema = "subject_id bigint, cohort_start_date date"
    entries = create_small_dataframe(
        spark, [(1, date(2024, 3, 1)), (2, date(2024, 6, 1))], schema
    )
    events = join_events_in_window(
        entries, ClinicalSource(spark, tiny).events(MEASUREMENTS), -30, 0
    )
    with session_setting(spark, "spark.sql.maxMetadataStringLength", "1000"):
        plan = get_executed_plan(events)
    assert (
        "GreaterThanOrEqual(measurement_date,2024-01-31), LessThanOrEqual(measurement_date,2024-06-01)"
        in plan
    )


def test_cohort_library_scans_each_event_table_once(spark, tiny):
    scans = get_scanned_columns(library.cohort_overlap(spark, tiny))
    for column in (
        "condition_start_date",
        "drug_exposure_start_date",
        "measurement_date",
        "visit_start_date",
    ):
        assert sum(column in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "job",
    [
        database.clinical_event_audit,
        library.cohort_overlap,
        lookback.lookback_length_sweep,
        outcomes.multi_outcome_labels,
        census_indicators.region_geometry_join,
    ],
    ids=lambda job: job.__name__,
)
def test_jobs_avoid_cartesian_joins_and_row_wise_python_udfs(spark, tiny, job):
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(job(spark, tiny))
    )
