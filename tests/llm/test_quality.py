import numpy as np
import pytest
from pyspark.sql.functions import expr

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.llm.passages import FEATURE_COUNT
from cohortmap.llm.quality import (
    forward,
    init_weights,
    loss_gradient,
    train_quality_model,
)
from cohortmap.llm.training import sample_labelled_documents
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.compare import pairwise_auc, rows

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic spam text, exactly one passage long.
SPAM = "BUY!! NOW!! $$$ " * 16


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(rng)
    passage_counts = np.array([1, 4, 2])
    labels = np.array([1, 0, 1])
    features = rng.normal(size=(7, FEATURE_COUNT))

    def compute_loss(weight_overrides: dict) -> float:
        score = forward(weights | weight_overrides, features, passage_counts).score
        return -np.log(np.where(labels, score, 1 - score)).mean()

    for name, gradient in loss_gradient(
        weights, features, passage_counts, labels
    ).items():
        step = rng.normal(size=gradient.shape) * 1e-6
        central_difference = (
            compute_loss({name: weights[name] + step})
            - compute_loss({name: weights[name] - step})
        ) / 2
        assert (gradient * step).sum() == pytest.approx(central_difference, rel=1e-4)


def test_attention_locates_spam_passage_from_document_level_labels(spark):
    doc_rows = [
        (
            n,
            f"{generate_text(n, 48 * (n % 5))} {'' if n % 2 else SPAM} {generate_text(-n, 96)}",
        )
        for n in range(120)
    ]
    model = train_quality_model(
        documents(spark, doc_rows),
        create_small_dataframe(spark, [(n, n % 2) for n in range(120)], LABEL_SCHEMA),
    )
    test_df = documents(
        spark,
        [
            (0, generate_text(999, 48 * 30)),
            (1, f"{generate_text(999, 48 * 30)} {SPAM}"),
        ],
    )
    (_, clean_result), (_, spam_result) = rows(
        test_df.select("doc_id", model.assess("text"))
    )
    assert clean_result.score > 0.9 and spam_result.score < 0.3
    assert (
        len(spam_result.attention) == 31
        and spam_result.attention[-1] > 0.5
        and sum(clean_result.attention) == pytest.approx(1)
    )


def test_sample_respects_count_and_size_limits_regardless_of_partitioning(spark):
    doc_rows = [(n, generate_text(n, 10 + n)) for n in range(100)] + [
        (100, generate_text(0, 9_000))
    ]
    labels_df = create_small_dataframe(
        spark, [(n, n % 2) for n in range(500)], LABEL_SCHEMA
    )
    count_limited_sample = rows(
        sample_labelled_documents(
            documents(spark, doc_rows), labels_df, "quality", 30, 10**6, 0
        )
    )
    assert len(count_limited_sample) == 30
    assert (
        rows(
            sample_labelled_documents(
                documents(spark, doc_rows[::-1], 5), labels_df, "quality", 30, 10**6, 0
            )
        )
        == count_limited_sample
    )
    size_limited_sample = rows(
        sample_labelled_documents(
            documents(spark, doc_rows), labels_df, "quality", 200, 5_000, 0
        ),
        "text",
    )
    assert 4_500 < sum(len(text) for (text,) in size_limited_sample) <= 5_000


@pytest.mark.parametrize(
    "labels, constant",
    [
        ([(1, 0), (2, None), (None, 0), (3, 1), (3, 0), (4, 1)], None),
        ([], 1),
        ([(3, 1)], 1),
        ([(3, 0)], 0),
    ],
)
def test_handles_edge_case_rows(spark, labels, constant):
    doc_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (None, generate_text(1)),
        (5, generate_text(2, 300_000)),
    ]
    input_df = with_colliding_columns(documents(spark, [*doc_rows, (6, "x" * 10**6)]))
    model = train_quality_model(
        input_df,
        with_colliding_columns(create_small_dataframe(spark, labels, LABEL_SCHEMA)),
        steps=100,
    )
    scores = [
        score
        for _, score in rows(input_df.select("doc_id", model.assess("text")["score"]))
    ]
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[1] == scores[2]
        and scores[0] == scores[3] == scores[4]
    )
    assert (
        scores[1] < 0.5 < scores[0] if constant is None else set(scores) == {constant}
    )
    assert model.keep(input_df, 0.7).columns == input_df.columns


def test_job_is_accurate_on_held_out_set_without_label_leakage(spark, small, tmp_path):
    result_df = jobs.quality_classification(spark, small)
    labels_df = (
        spark.read.parquet(f"{small}/labels.parquet").join(result_df, "doc_id").cache()
    )
    held_out_pdf = labels_df.where("held_out").toPandas()
    assert pairwise_auc(held_out_pdf.quality, held_out_pdf.score) > 0.98
    assert (held_out_pdf.predicted == held_out_pdf.quality).mean() > 0.96

    labels_df.select(
        "doc_id", expr("if(held_out, 1 - quality, quality) AS quality")
    ).write.parquet(f"{tmp_path}/labels")
    spark.read.parquet(f"{small}/documents.parquet").write.parquet(
        f"{tmp_path}/documents"
    )
    assert rows(jobs.quality_classification(spark, str(tmp_path))) == rows(result_df)
