"""Toxicity grading with cumulative-link ordinal regression on sparse text features.

The probability that a text's grade exceeds k is sigmoid(weights . features - threshold k), with one weight vector
shared across all ordered thresholds. Each binary feature indicates that a term occurs at least a given number of
times. Terms are whole words plus byte prefixes of longer words, which act as stems and generalize to inflections not
seen in training. Weights are non-negative, so adding benign text cannot lower the score of a toxic one.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, lit, sqrt, when

from cohortmap.llm.batches import (
    as_lists,
    flatten_list_array,
    map_text_chunks,
    ragged_indices,
    text_udf,
)
from cohortmap.llm.training import Weights, sample_labelled_documents, minimize, sigmoid
from cohortmap.llm.words import NON_ALPHANUMERIC, TokenizedTexts, combine_hashes, mixed

_PREFIX_LENGTHS = (4, 5, 6, 7)
_OCCURRENCE_THRESHOLDS = (1, 2, 3, 5)
_LEARNING_RATE = 0.3
_MIN_THRESHOLD_GAP = 1e-3

# Minimum association with higher grades, in standard errors, for a feature to be eligible for selection.
_MIN_Z_SCORE = 3.5


@dataclass(frozen=True)
class SeverityModel:
    """A fitted model: ascending `grades`, the `thresholds` between them, and hashed `features` with their `weights`."""

    grades: np.ndarray
    thresholds: np.ndarray
    features: np.ndarray
    weights: np.ndarray

    def assess(self, text: Column | str) -> Column:
        """Score the full text, returning a struct of `expected_severity`, median `grade` and per-grade `probabilities`.

        Null or empty text has no features and scores the same as benign text. Results are deterministic, and a tie
        between two grades resolves to the lower one.
        """

        def predict_batch(texts: pa.Array) -> pa.StructArray:
            text_idx, feature_idx = _build_sparse_indices(texts, self.features)
            exceedance_probs = sigmoid(
                np.bincount(text_idx, self.weights[feature_idx], len(texts))[:, None]
                - self.thresholds
            )
            grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
            columns = {
                "expected_severity": self.grades[0]
                + (exceedance_probs * np.diff(self.grades)).sum(axis=1),
                "grade": self.grades[(exceedance_probs > 0.5).sum(axis=1)].astype(
                    np.int32
                ),
                "probabilities": as_lists(
                    grade_probs.ravel(), np.full(len(texts), len(self.grades))
                ),
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        return text_udf(
            predict_batch,
            "struct<expected_severity: double, grade: int, probabilities: array<double>>",
        )(text)


def train_severity_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_documents: int = 30_000,
    max_bytes: int = 96 << 20,
    max_features: int = 4_096,
    l1_penalty: float = 1.0,
    steps: int = 600,
    seed: int = 0,
) -> SeverityModel:
    """Fit a model to the integer grades in the `label_col` column of `labels`; higher is more severe.

    Training uses `sample_labelled_documents` to draw at most `max_documents` untruncated texts and `max_bytes` in
    total. Spark selects the `max_features` features most strongly associated with high grades. `l1_penalty`, applied to
    the summed log loss, sparsifies the weights and is scaled down for features with higher z-scores. If the sample has
    only one grade, the model always predicts it; if the sample is empty, the model predicts grade 0.
    """
    sample = sample_labelled_documents(
        documents, labels, label_col, max_documents, max_bytes, seed
    )
    features, z_scores = _select_features(sample, max_features)

    def vectorize(texts: pa.Array) -> pa.ListArray:
        text_idx, feature_idx = _build_sparse_indices(texts, features)
        return as_lists(
            feature_idx.astype(np.int32), np.bincount(text_idx, minlength=len(texts))
        )

    training_data = sample.select(
        "draw", "label", text_udf(vectorize, "array<int>")("text").alias("columns")
    )
    training_data = training_data.toArrow().sort_by("draw")
    grades, grade_idx = np.unique(
        training_data["label"].to_numpy(), return_inverse=True
    )
    if len(grades) < 2:
        return SeverityModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(0),
            features[:0],
            np.zeros(0),
        )
    feature_idx, counts = flatten_list_array(training_data["columns"])
    penalties = l1_penalty * (_MIN_Z_SCORE / z_scores) ** 2
    weights, thresholds = fit_ordinal_regression(
        ragged_indices(counts)[0], feature_idx, grade_idx, penalties, steps
    )
    return SeverityModel(
        grades, thresholds, features[weights > 0], weights[weights > 0]
    )


def _extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text indices and feature hashes, with one entry per feature of each text."""
    words = TokenizedTexts(texts, NON_ALPHANUMERIC, lower=True)
    text_idx = ragged_indices(words.counts)[0]
    text_indices = [text_idx]
    hashes = [mixed(words.hashes())]
    for prefix_length in _PREFIX_LENGTHS:
        has_stem = words.lengths > prefix_length
        text_indices.append(text_idx[has_stem])
        hashes.append(words.hashes(prefix_length)[has_stem])
    terms = pa.array(np.concatenate(hashes)).dictionary_encode()
    text_term_pairs, counts = np.unique_counts(
        (np.concatenate(text_indices) << 32) + terms.indices.to_numpy()
    )
    pair_idx, threshold_idx = ragged_indices(
        np.searchsorted(_OCCURRENCE_THRESHOLDS, counts, "right")
    )
    text_idx, term_idx = np.divmod(text_term_pairs[pair_idx], 1 << 32)
    return text_idx, combine_hashes(
        terms.dictionary.to_numpy()[term_idx], threshold_idx.view(np.uint64)
    ).view(np.int64)


def _build_sparse_indices(
    texts: pa.Array, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices (COO) of the binary text-by-feature matrix, in row-major order."""
    text_idx, hashes = _extract_hashed_features(texts)
    feature_idx = pc.index_in(hashes, pa.array(features)).fill_null(-1).to_numpy()
    return np.divmod(
        np.sort((text_idx[feature_idx >= 0] << 32) + feature_idx[feature_idx >= 0]),
        1 << 32,
    )


def _count_document_frequencies(sample: pa.RecordBatch) -> dict:
    """Count the texts that contain each feature, per grade."""
    text_idx, hashes = _extract_hashed_features(sample["text"])
    occurrences = pa.table({"feature": hashes, "label": sample["label"].take(text_idx)})
    frequencies = occurrences.group_by(
        ["feature", "label"], use_threads=False
    ).aggregate([([], "count_all")])
    return {
        name: column.to_numpy()
        for name, column in zip(("feature", "label", "texts"), frequencies.columns)
    }


def _select_features(
    sample: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top features whose texts reach some grade more often than the base rate, and their z-scores."""
    counts_by_grade = dict(sample.groupBy("label").count().collect())
    z_scores = [lit(0.0)] * 2
    for grade in sorted(counts_by_grade)[1:]:
        base_rate = sum(
            count for label, count in counts_by_grade.items() if label >= grade
        ) / sum(counts_by_grade.values())
        observed_count = F.sum(when(col("label") >= grade, col("texts")))
        z_scores.append(
            (observed_count - base_rate * F.sum("texts"))
            / sqrt(F.sum("texts") * base_rate * (1 - base_rate))
        )
    top_features = (
        map_text_chunks(
            sample, _count_document_frequencies, "feature long, label int, texts long"
        )
        .groupBy("feature")
        .agg(greatest(*z_scores).alias("evidence"))
        .filter(col("evidence") >= _MIN_Z_SCORE)
        .orderBy(desc("evidence"), "feature")
        .take(max_features)
    )
    return np.array([row.feature for row in top_features], np.int64), np.array(
        [row.evidence for row in top_features]
    )


def fit_ordinal_regression(
    row_idx: np.ndarray,
    col_idx: np.ndarray,
    grade_idx: np.ndarray,
    penalties: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and ascending thresholds that maximize the penalized likelihood.

    The binary feature matrix has ones at (`row_idx`, `col_idx`). `penalties` holds the L1 penalty for each column, and
    `grade_idx` holds the zero-based index of each row's grade.
    """
    cumulative_probs = np.cumsum(np.bincount(grade_idx))[:-1] / len(grade_idx)
    initial_thresholds = np.log(cumulative_probs / (1 - cumulative_probs))

    def compute_thresholds(params: Weights) -> np.ndarray:
        return np.cumsum(np.r_[params["first"], params["gaps"]])

    def compute_gradients(params: Weights) -> Weights:
        latent = np.bincount(row_idx, params["weights"][col_idx], len(grade_idx))
        cutpoints = np.r_[-np.inf, compute_thresholds(params), np.inf]
        lower = sigmoid(cutpoints[grade_idx] - latent)
        upper = sigmoid(cutpoints[grade_idx + 1] - latent)
        # P(grade) = upper * (1 - lower) * (1 - exp(-gap)), which is numerically stable far from the thresholds.
        gap_term = 1 / np.expm1(np.diff(cutpoints))[grade_idx]
        cutpoint_grad = np.bincount(
            grade_idx, lower + gap_term, len(cutpoints)
        ) + np.bincount(grade_idx + 1, upper - 1 - gap_term)
        increment_grad = np.cumsum(cutpoint_grad[-2:0:-1])[::-1]
        weight_grad = np.bincount(col_idx, (1 - upper - lower)[row_idx], len(penalties))
        return {
            "weights": weight_grad + penalties,
            "first": increment_grad[:1],
            "gaps": increment_grad[1:],
        }

    initial_params = {
        "weights": np.zeros(len(penalties)),
        "first": initial_thresholds[:1],
        "gaps": np.diff(initial_thresholds),
    }
    params = minimize(
        initial_params,
        compute_gradients,
        steps,
        _LEARNING_RATE,
        lowest={"weights": 0, "gaps": _MIN_THRESHOLD_GAP},
    )
    return params["weights"], compute_thresholds(params)
