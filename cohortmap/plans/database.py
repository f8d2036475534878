"""Jobs that profile and audit a clinical database before any cohort is built."""

from pyspark.sql import DataFrame, SparkSession

from cohortmap.operators.audits import approximate_patient_counts, audit_events
from cohortmap.operators.concepts import compute_transitive_closure
from cohortmap.operators.profiling import PROFILE_QUANTILES, compute_approx_quantiles
from cohortmap.sources.clinical import MEASUREMENTS, ClinicalSource
from cohortmap.sources.workspace import write_result


def source_inventory(spark: SparkSession, source: str) -> DataFrame:
    """List a source's tables and their sizes, excluding staging tables; fail if anything required is missing."""
    clinical_source = ClinicalSource(spark, source)
    clinical_source.check()
    return clinical_source.inventory()


def person_preview(spark: SparkSession, source: str, rows: int = 10) -> DataFrame:
    """Return the patients with the lowest IDs, using a per-partition top-N instead of a global sort."""
    columns = {
        "person_id": "bigint",
        "year_of_birth": "int",
        "gender_concept_id": "bigint",
    }
    return (
        ClinicalSource(spark, source)
        .read("person", columns)
        .orderBy("person_id")
        .limit(rows)
    )


def clinical_event_audit(spark: SparkSession, source: str) -> DataFrame:
    """Count the event rows that cohort and feature jobs would drop or double-count, to diagnose unexpected results."""
    return audit_events(ClinicalSource(spark, source))


def concept_hierarchy_closure(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the concept hierarchy's transitive closure as `completed_hierarchy`, flagging pairs the source lacks."""
    return write_result(
        compute_transitive_closure(ClinicalSource(spark, source).hierarchy()),
        output,
        "completed_hierarchy",
    )


def concept_patient_counts(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the patient count per concept, including descendants, to size a cohort before defining it."""
    return approximate_patient_counts(ClinicalSource(spark, source))


def measurement_quantiles(
    spark: SparkSession, source: str, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate quantiles per measurement concept and unit, to find outliers that would dominate a maximum."""
    measurements = (
        ClinicalSource(spark, source)
        .read(MEASUREMENTS.name, MEASUREMENTS.columns)
        .fillna(0, "unit_concept_id")
    )
    group_cols = [MEASUREMENTS.concept_column, "unit_concept_id"]
    return compute_approx_quantiles(
        measurements, group_cols, "value_as_number", PROFILE_QUANTILES, rank_error
    )
