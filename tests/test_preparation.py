"""Test imputation, encoding, train/test splitting, column profiling and ROC analysis."""

import random
import statistics

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql.functions import col, desc

from cohortmap.frames import create_small_dataframe
from cohortmap.operators.encoding import Encoding, impute
from cohortmap.operators.evaluation import roc_auc, roc_curve
from cohortmap.operators.profiling import profile_columns
from cohortmap.operators.running_totals import with_rank
from cohortmap.operators.splitting import split_randomly
from cohortmap.plans import preparation
from cohortmap.session import clone_case_sensitive_session
from tests.support.compare import (
    pairwise_auc,
    rows,
    session_setting,
    run_reference_query,
)

SCORE_SCHEMA = "name string, outcome int, score double"


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so that running totals span multiple partitions even on small inputs."""
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def test_impute_fills_only_nulls_and_preserves_types(spark):
    df = create_small_dataframe(
        spark, [(None, None, None), (-1, None, "")], "`a.b` int, c double, d string"
    )
    assert impute(df).dtypes == df.dtypes
    assert rows(impute(impute(df))) == [(-1, 0.0, ""), (0, 0.0, "unknown")]


def test_one_hot_encoding_sorts_levels_lexicographically_and_omits_unknown(spark):
    df = create_small_dataframe(
        spark,
        [(1, 9, "a"), (2, 10, None), (3, None, "unknown")],
        "id int, code bigint, word string",
    )
    encoded = Encoding.fit(df, categorical=["code", "word"]).apply(df, ["id"])
    assert encoded.columns == ["id", "code_0", "code_10", "code_9", "word_a"]
    assert rows(encoded) == [(1, 0, 0, 1, 1), (2, 0, 1, 0, 0), (3, 1, 0, 0, 0)]


def test_scaling_includes_imputed_zeros_and_skips_constant_columns(spark):
    df = create_small_dataframe(
        spark, [(70, 0.1), *[(None, 0.1)] * 3], "amount bigint, constant double"
    )
    assert rows(Encoding.fit(df, df.columns).apply(df, [])) == [
        *[(-0.5, 0.1)] * 3,
        (1.5, 0.1),
    ]
    single_row_df = df.dropna()
    assert rows(Encoding.fit(single_row_df, df.columns).apply(single_row_df, [])) == [
        (70.0, 0.1)
    ]


def test_stddev_is_numerically_stable_for_large_close_values(spark):
    ids = [69_000_000 + i * i % 257 for i in range(54)]
    encoding = Encoding.fit(
        create_small_dataframe(spark, [(unit_id,) for unit_id in ids], "unit bigint"),
        ["unit"],
    )
    assert encoding.scales["unit"].deviation == pytest.approx(
        statistics.stdev(ids), rel=1e-14, abs=0
    )


def test_saved_encoding_maps_unseen_level_to_all_zeros(spark, tmp_path):
    path = f"{tmp_path}/encoding.json"
    schema = "amount double, code bigint"
    Encoding.fit(
        create_small_dataframe(spark, [(1.0, 4), (2.0, 5), (3.0, 5)], schema),
        ["amount"],
        ["code"],
    ).save(spark, path)
    assert rows(
        Encoding.load(spark, path).apply(
            create_small_dataframe(spark, [(12.0, 6)], schema), []
        )
    ) == [(10.0, 0.0, 0.0)]


def test_wide_table_preserves_levels_differing_only_in_case(spark, awkward, tmp_path):
    levels = rows(
        preparation.feature_one_hot(spark, awkward, str(tmp_path)),
        "source_column",
        "level_no",
        "level",
    )
    gender_columns = [
        f"{name}_{level}"
        for name, _, level in dict.fromkeys(levels)
        if name == "gender_source_value"
    ]
    assert (
        clone_case_sensitive_session(spark)
        .read.parquet(f"{tmp_path}/person_indicators")
        .columns[-len(gender_columns) :]
        == gender_columns
    )
    assert {"gender_source_value_F", "gender_source_value_f"} < set(gender_columns)
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def collect_train_ids(subjects, **options) -> set[int]:
    return {
        subject_id
        for subject_id, split in split_randomly(subjects, **options).collect()
        if split == "train"
    }


@pytest.mark.parametrize(
    "size, fraction",
    [(0, 0.8), (1, 0.8), (1, 0.2), (7, 0.8), (50, 1.0), (269_607, 0.8)],
)
def test_split_has_exact_train_size(spark, size, fraction):
    split_df = split_randomly(spark.range(size).toDF("subject_id"), fraction)
    assert split_df.filter("split = 'train'").count() == round(fraction * size)


def test_split_depends_on_seed_but_not_partitioning_or_id_range(spark):
    subjects = spark.range(2_000).toDF("subject_id")
    train_ids = collect_train_ids(subjects)
    assert train_ids == collect_train_ids(
        subjects.orderBy(desc("subject_id")).repartition(5)
    )
    assert len(train_ids & collect_train_ids(subjects, seed=1)) == pytest.approx(
        0.8 * 1_600, abs=50
    )
    assert sum(subject_id < 1_000 for subject_id in train_ids) == pytest.approx(
        800, abs=50
    )


def test_cohort_split_includes_each_subject_once(spark, awkward):
    split_df = preparation.train_test_split(spark, awkward, fraction=0.7)
    target_df = run_reference_query("target_cohort", awkward)
    assert rows(split_df, "subject_id", "outcome") == sorted(
        zip(target_df.subject_id, target_df.outcome)
    )
    assert split_df.filter("split = 'train'").count() == round(0.7 * len(target_df))


@pytest.mark.parametrize("size", [1, 2, 199, 200])
def test_profile_has_exact_medians_and_includes_all_columns(spark, many_ranges, size):
    rng = random.Random(size)
    uniform_values = [rng.random() for _ in range(size)]
    tied_values = [i % 2 for i in range(size)]
    schema = "spread double, tied int, vacant bigint, word string"
    df = create_small_dataframe(
        spark, [(*pair, None, "a") for pair in zip(uniform_values, tied_values)], schema
    )
    assert rows(profile_columns(df), "variable", "median", "nmissing") == [
        ("spread", statistics.median(uniform_values), 0),
        ("tied", statistics.median(tied_values), 0),
        ("vacant", None, size),
        ("word", None, 0),
    ]


def test_auc_handles_ties_constant_scores_and_single_class(spark):
    mixed_rows = [
        ("mixed", outcome, score)
        for outcome, score in zip((1, 1, 1, 0, 0, 0), (0.9, 0.6, 0.4, 0.6, 0.3, 0.1))
    ]
    edge_case_rows = [
        ("constant", 1, 0.0),
        ("constant", 0, -0.0),
        ("one class", 1, 0.3),
    ]
    assert rows(
        roc_auc(
            create_small_dataframe(spark, mixed_rows + edge_case_rows, SCORE_SCHEMA),
            "name",
        )
    ) == [
        ("constant", 1, 1, 0.5),
        ("mixed", 3, 3, 7.5 / 9),
        ("one class", 1, 0, None),
    ]


def test_auc_roc_curve_and_ranks_match_brute_force_across_partitions(
    spark, many_ranges
):
    rng = random.Random(0)
    outcomes = [rng.randrange(2) for _ in range(400)]
    scores = [
        0.5 if rng.random() < 1 / 3 else round(rng.gauss(outcome, 1), 1)
        for outcome in outcomes
    ]
    scored_df = create_small_dataframe(
        spark, [("up", *pair) for pair in zip(outcomes, scores)], SCORE_SCHEMA
    )

    expected = pairwise_auc(outcomes, scores)
    combined_df = scored_df.union(scored_df.selectExpr("'down'", "outcome", "-score"))
    assert dict(rows(roc_auc(combined_df, "name"), "name", "auc")) == pytest.approx(
        {"up": expected, "down": 1 - expected}
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="outcome", numBins=0
    )
    # MLlib treats -0.0 and 0.0 as distinct scores; adding zero normalizes -0.0 to 0.0.
    assert evaluator.evaluate(
        scored_df.withColumn("score", col("score") + 0.0)
    ) == pytest.approx(expected)

    def count_at_or_above(threshold: float, label: int) -> int:
        return sum(
            score >= threshold and outcome == label
            for outcome, score in zip(outcomes, scores)
        )

    points = [
        (threshold, count_at_or_above(threshold, 1), count_at_or_above(threshold, 0))
        for threshold in sorted(set(scores))
    ]
    assert (
        rows(
            roc_curve(scored_df, "name"),
            "threshold",
            "true_positives",
            "false_positives",
        )
        == points
    )
    ranks = [
        (score, 1 + sum(other > score for other in scores)) for score in sorted(scores)
    ]
    assert rows(with_rank(scored_df, "score", "rank"), "score", "rank") == ranks
