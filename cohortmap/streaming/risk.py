"""Score patients with a saved model as their diagnoses arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cohortmap.operators.features import FeatureSet
from cohortmap.operators.incremental import find_affected_entries
from cohortmap.operators.joins import lookup_join
from cohortmap.operators.models import RiskModel
from cohortmap.operators.skew import make_hot_person_loader
from cohortmap.operators.windows import ENTRY_KEY
from cohortmap.sources.clinical import CONDITIONS, ClinicalSource
from cohortmap.sources.event_history import EventHistory
from cohortmap.sources.upsert_table import UpsertTable
from cohortmap.sources.workspace import materialize
from cohortmap.streaming.arrivals import each_batch
from cohortmap.streaming.cohorts import create_diagnosis_cohort_builder


def maintain_risk_scores(
    diagnoses: DataFrame,
    source: ClinicalSource,
    target_id: int,
    model_folder: str,
    table: UpsertTable,
    checkpoint: str,
    feature_set: FeatureSet = FeatureSet(),
) -> DataStreamWriter:
    """Maintain each target patient's index date and `probability` in a table keyed by `subject_id`.

    A late row can shift a lookback window arbitrarily far back, so the checkpoint folder stores events by person: all
    diagnoses seen so far, plus a snapshot of the source's other events taken on first start. Each micro-batch reads
    only the key ranges covering its patients, and rescores only those with a new row in their current window.
    """
    spark = source.spark
    model = RiskModel.load(spark, model_folder)
    builder = create_diagnosis_cohort_builder(source, [target_id])
    builder.require_first_event([target_id])
    history = EventHistory(
        spark, f"{checkpoint}/events", [CONDITIONS, *feature_set.tables]
    )
    history.rewrite(
        source,
        [event_table for event_table in history.missing() if event_table != CONDITIONS],
    )

    def upsert_scores(batch_df: DataFrame, batch_id: int) -> None:
        batch_source = source.replacing(
            {CONDITIONS.name: materialize(batch_df.select(*CONDITIONS.columns))}
        )
        history.add(batch_source, [CONDITIONS], batch_id)
        patients_df = materialize(
            batch_source.events(CONDITIONS).select("person_id").distinct()
        )
        history_source = history.around(patients_df.toDF("subject_id"), source)
        # Merging the stored batches takes two shuffles; materialize so that downstream steps do not repeat them.
        history_source = history_source.replacing(
            {CONDITIONS.name: materialize(history_source.open(CONDITIONS.name))}
        )
        hot_person_loader = make_hot_person_loader(history_source, [CONDITIONS])
        matching_df = lookup_join(
            builder.matching_events(history_source),
            patients_df,
            "person_id",
            "left_semi",
            hot=hot_person_loader,
        )
        entries_df = materialize(builder.cohorts(matching_df))
        affected_df = find_affected_entries(
            entries_df, batch_source, [CONDITIONS], feature_set.lookback_days
        )
        table.upsert(
            model.score(feature_set.matrix(affected_df, history_source), ENTRY_KEY),
            batch_id,
            keys=affected_df,
        )

    return each_batch(diagnoses, upsert_scores, checkpoint)
