"""Tests that each streaming job matches its batch result despite out-of-order input, restarts and a replayed batch."""

import os
import random
from collections.abc import Callable
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.errors import DefinitionError
from cohortmap.operators.eras import collapse_eras, to_deduplicated_intervals
from cohortmap.operators.features import FeatureSet
from cohortmap.operators.models import RiskModel
from cohortmap.operators.windows import ENTRY_KEY
from cohortmap.plans import modelling
from cohortmap.plans.population import StudyPopulation, build_labelled_features
from cohortmap.plans.sql import build_query
from cohortmap.sources.census import CensusSource
from cohortmap.sources.clinical import CONDITIONS, DRUGS, MEASUREMENTS, ClinicalSource
from cohortmap.sources.cohort_table import COHORT_KEY
from cohortmap.sources.sorted_tables import build_key_prefilter
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.streaming import cohorts, drugs, ingest, regions, risk
from cohortmap.streaming.arrivals import read_parquet_stream
from tests.support.compare import (
    assert_matches_sql,
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    session_setting,
)

NUM_DELIVERIES = 3


def fail_after_second_call(sink, method_name: str) -> None:
    """Patch a sink to raise after completing its second write, so that the stream replays that micro-batch."""
    original_write = getattr(sink, method_name)
    calls = []

    def write_and_fail_once(*args, **kwargs):
        original_write(*args, **kwargs)
        calls.append(method_name)
        if len(calls) == 2:
            raise RuntimeError("stopped before progress was saved")

    setattr(sink, method_name, write_and_fail_once)


@pytest.fixture
def keyed_by(spark, tmp_path) -> Callable[..., UpsertTable]:
    def create_table(*key_columns: str) -> UpsertTable:
        table = UpsertTable(spark, f"{tmp_path}/table", key_columns, full_copy_every=2)
        fail_after_second_call(table, "upsert")
        return table

    return create_table


@pytest.fixture
def deliver(spark, tmp_path) -> Callable:
    def stream_table(
        source: str, table_name: str, job: Callable[[DataFrame, str], DataStreamWriter]
    ) -> None:
        """Stream a table's rows in random order, in files with decreasing mtimes, recreating the job for each run."""
        path = f"{source}/{table_name}.parquet"
        input_dir = tmp_path / "inbox"
        table = pq.read_table(path)
        schema = spark.read.parquet(path).schema
        row_order = random.Random(table_name).sample(range(len(table)), len(table))
        input_dir.mkdir()

        def process_available_files() -> None:
            writer = job(
                read_parquet_stream(spark, str(input_dir), schema),
                f"{tmp_path}/checkpoint",
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        for file_no in range(NUM_DELIVERIES):
            file_path = input_dir / f"{file_no}.parquet"
            mtime = datetime(2020 - file_no, 1, 1).timestamp()
            pq.write_table(table.take(row_order[file_no::NUM_DELIVERIES]), file_path)
            os.utime(file_path, (mtime, mtime))
            if file_no == 1:
                with pytest.raises(
                    StreamingQueryException, match="stopped before progress"
                ):
                    process_available_files()
            else:
                process_available_files()

    return stream_table


def test_ingest_deduplicates_measurements_and_adds_utc_load_date(
    spark, awkward, deliver, tmp_path
):
    store = ingest.EventStore(spark, f"{tmp_path}/store", MEASUREMENTS)
    fail_after_second_call(store, "append_new")
    with session_setting(spark, "spark.sql.session.timeZone", "America/Los_Angeles"):
        deliver(
            awkward,
            MEASUREMENTS.name,
            lambda df, checkpoint: ingest.ingest_events(df, store, checkpoint),
        )
    load_date_expr = "make_timestamp(epoch_us(loaded_at))::DATE AS load_date"
    sql = f"SELECT DISTINCT * EXCLUDE (loaded_at), {load_date_expr} FROM measurement"
    assert_tables_equal(store.read().toArrow(), run_sql(sql, awkward))


def test_first_and_last_event_cohorts_match_batch(
    spark, awkward, deliver, keyed_by, without_broadcast
):
    source = ClinicalSource(spark, awkward)
    table = keyed_by(*COHORT_KEY)
    ids = (1, 2, 5)
    deliver(
        awkward,
        CONDITIONS.name,
        lambda df, checkpoint: cohorts.maintain_cohorts(
            df, source, ids, table, checkpoint
        ),
    )
    sql = f"SELECT * FROM ({build_query('cohort_library_build')}) WHERE cohort_definition_id IN {ids}"
    assert_tables_equal(table.read().toArrow(), run_sql(sql, awkward))


def test_diagnosis_cohort_builder_rejects_non_diagnosis_cohort(spark, awkward):
    with pytest.raises(DefinitionError, match="Cohort 3"):
        cohorts.create_diagnosis_cohort_builder(ClinicalSource(spark, awkward), [1, 3])


def test_outcome_labels_match_batch(spark, awkward, deliver, keyed_by):
    source = ClinicalSource(spark, awkward)
    table = keyed_by("subject_id")
    job = cohorts.maintain_outcome_labels
    deliver(
        awkward,
        CONDITIONS.name,
        lambda df, checkpoint: job(df, source, 1, 2, table, checkpoint),
    )
    sql = f"SELECT * EXCLUDE (first_outcome) RENAME (any_outcome AS outcome) FROM ({build_query('outcome_time_at_risk')})"
    assert_tables_equal(table.read().toArrow(), run_sql(sql, awkward))


def test_drug_features_match_batch(spark, awkward, deliver, keyed_by):
    population = StudyPopulation(spark, awkward, 1)
    table = keyed_by(*ENTRY_KEY)
    static_inputs = population.target, population.source
    deliver(
        awkward,
        DRUGS.name,
        lambda df, checkpoint: drugs.maintain_drug_features(
            df, *static_inputs, table, checkpoint
        ),
    )
    sql = f"SELECT * EXCLUDE (exposure_days_supply, exposure_quantity) FROM ({build_query('drug_features')})"
    assert_tables_equal(
        table.read().drop("cohort_start_date").toArrow(), run_sql(sql, awkward)
    )


def test_drug_eras_match_batch(spark, awkward, deliver, keyed_by, without_broadcast):
    table = keyed_by(*drugs.ERA_KEY)
    deliver(
        awkward,
        DRUGS.name,
        lambda df, checkpoint: drugs.maintain_drug_eras(df, table, checkpoint),
    )
    exposures = ClinicalSource(spark, awkward).events(DRUGS, with_end=True)
    intervals = to_deduplicated_intervals(
        exposures.withColumnRenamed("concept_id", "drug_concept_id"), drugs.ERA_KEY
    )
    assert_tables_equal(
        table.read().toArrow(), collapse_eras(intervals, drugs.ERA_KEY, 30).toArrow()
    )


def test_region_counts_match_batch(spark, tiny, deliver, keyed_by):
    files = CensusSource.from_tables(spark, tiny).files
    table = keyed_by(*regions.COUNT_KEY)
    deliver(
        tiny,
        "census_line",
        lambda df, checkpoint: regions.maintain_region_counts(
            df, files, table, checkpoint
        ),
    )
    assert_matches_sql(table.read(), "scaled_education_counts", tiny)


def test_risk_scores_match_batch(spark, awkward, deliver, keyed_by, tmp_path):
    source = ClinicalSource(spark, awkward)
    table = keyed_by("subject_id")
    model_dir = f"{tmp_path}/model"
    labelled_df = build_labelled_features(spark, awkward, 1, 2)
    modelling.train_risk_model(spark, awkward, model_dir, new_from=date(2100, 1, 1))
    model = RiskModel.load(spark, model_dir)
    assert (
        model.classifier.coefficients[
            model.encoding.feature_names.index("condition_count")
        ]
        != 0
    )

    job = risk.maintain_risk_scores
    deliver(
        awkward,
        CONDITIONS.name,
        lambda df, checkpoint: job(df, source, 1, model_dir, table, checkpoint),
    )
    assert_tables_equal(
        table.read().toArrow(), model.score(labelled_df, ENTRY_KEY).toArrow()
    )


def test_rescoring_reads_accumulated_diagnoses_without_a_shuffle(
    spark, tiny, tmp_path, monkeypatch
):
    source = ClinicalSource(spark, tiny)
    model_dir = f"{tmp_path}/model"
    plans = []
    original_matrix = FeatureSet.matrix
    modelling.train_risk_model(spark, tiny, model_dir)

    def matrix_spy(
        feature_set: FeatureSet, entries: DataFrame, accumulated_source: ClinicalSource
    ) -> DataFrame:
        plans.append(get_executed_plan(accumulated_source.open(CONDITIONS.name)))
        return original_matrix(feature_set, entries, accumulated_source)

    monkeypatch.setattr(FeatureSet, "matrix", matrix_spy)
    monkeypatch.setattr(risk, "each_batch", lambda stream, handler, checkpoint: handler)
    diagnoses = source.open(CONDITIONS.name)
    table = UpsertTable(spark, f"{tmp_path}/scores", ["subject_id"])
    rescore = risk.maintain_risk_scores(
        diagnoses, source, 1, model_dir, table, f"{tmp_path}/saved"
    )
    for batch_id in range(2):
        rescore(diagnoses, batch_id)
    assert len(plans) == 2 and not any("Exchange" in plan for plan in plans)


def test_key_prefilter_uses_smallest_covering_buckets_for_large_batch(spark):
    keys_df = spark.range(100_000).union(spark.range(2**40, 2**40 + 1))
    candidates_df = spark.range(-10, 200_000).union(
        spark.range(2**40 - 10, 2**40 + 2_000)
    )
    assert (
        candidates_df.filter(build_key_prefilter(keys_df, "id")).count()
        == (98 + 1) * 1_024
    )
