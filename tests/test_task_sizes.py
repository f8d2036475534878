"""Tests that larger event tables increase the number of partitions rather than their size."""

from cohortmap.operators.cohorts import CohortBuilder
from cohortmap.operators.joins import repartition_by_key
from cohortmap.sources.clinical import ClinicalSource
from tests.support.compare import assert_matches_sql, session_setting


def test_cohort_entry_partition_count_scales_with_input_splits(spark, small):
    builder = CohortBuilder.of(ClinicalSource(spark, small), [1, 2])
    partition_counts = []
    for split_size in ("16k", "8k"):
        with session_setting(spark, "spark.sql.files.maxPartitionBytes", split_size):
            partition_counts.append(builder.observed_days().rdd.getNumPartitions())
            assert_matches_sql(builder.cohorts(), "study_cohorts", small)
    assert partition_counts[1] >= 2 * partition_counts[0] - 1 > 16


def test_repartition_defers_to_spark_when_input_size_is_unknown(spark):
    unknown_size_df = spark.createDataFrame(
        spark.sparkContext.parallelize([(1,), (2,)], 1), "person_id bigint"
    )
    assert (
        repartition_by_key(
            unknown_size_df, "person_id", [unknown_size_df.distinct()]
        ).rdd.getNumPartitions()
        == 1
    )
