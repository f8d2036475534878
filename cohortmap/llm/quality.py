"""A quality classifier that learns passage importance from document-level labels.

Each document is a bag of passages. Passages are encoded independently and pooled with gated attention, and the pooled
encoding is scored (Ilse, Tomczak and Welling, "Attention-based Deep Multiple Instance Learning", 2018). A single
low-quality passage can therefore determine a long document's score, whereas mean pooling would dilute it.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from cohortmap.llm.batches import (
    to_utf8_bytes,
    as_lists,
    offsets,
    ragged_indices,
    text_udf,
)
from cohortmap.llm.passages import FEATURE_COUNT, extract_passage_features
from cohortmap.llm.training import Weights, sample_labelled_documents, minimize, sigmoid

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_MINIBATCH_SIZE = 64
_LEARNING_RATE = 0.01

# L2 penalty on all weights, and a group lasso penalty on each feature's encoder weights to prune useless features.
_WEIGHT_PENALTY, _FEATURE_PENALTY = 1e-4, 2e-3

# Added to each feature's standard deviation so that standardization does not amplify near-constant features.
_MIN_STDDEV = 0.05


class _ForwardPass(NamedTuple):
    """Forward pass activations. The first four fields are per passage, and the last two are per document."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    score: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    weights: Weights
    mean: np.ndarray
    deviation: np.ndarray
    passage_words: int

    def assess(self, text: Column | str) -> Column:
        """Return a struct of `score` (the probability of label 1) and per-passage `attention` over the full text.

        Null or empty text is scored as one empty passage. Identical texts get identical scores.
        """

        def score_batch(texts: pa.Array) -> pa.StructArray:
            features, passage_counts = extract_passage_features(
                texts, self.passage_words
            )
            outputs = forward(
                self.weights, (features - self.mean) / self.deviation, passage_counts
            )
            columns = [
                outputs.score.round(12),
                as_lists(outputs.attention.astype(np.float32), passage_counts),
            ]
            return pa.StructArray.from_arrays(columns, ["score", "attention"])

        return text_udf(score_batch, "struct<score: double, attention: array<float>>")(
            text
        )

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows whose text scores at least `threshold`, preserving all columns."""
        return documents.filter(
            self.assess(col("text").cast("string"))["score"] >= threshold
        )


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    passage_words: int = 48,
    max_documents: int = 10_000,
    max_bytes: int = 32 << 20,
    steps: int = 1_000,
    seed: int = 0,
) -> QualityModel:
    """Train a model to predict the binary `label_col` from text alone. `labels` may cover only some document ids.

    The training set comes from `sample_labelled_documents` and is limited to `max_documents` full texts and `max_bytes`
    in total. If the sample contains only one class, every text gets that label as its score. If it is empty, there is
    no evidence of low quality, so every text scores 1.
    """

    def extract_bags(texts: pa.Array) -> pa.Array:
        features, passage_counts = extract_passage_features(texts, passage_words)
        return pa.array(
            [
                bag.tobytes()
                for bag in np.split(features, offsets(passage_counts)[1:-1])
            ],
            pa.binary(),
        )

    sample = sample_labelled_documents(
        documents, labels, label_col, max_documents, max_bytes, seed
    )
    sample = (
        sample.select(
            "draw", "label", text_udf(extract_bags, "binary")("text").alias("bag")
        )
        .toArrow()
        .sort_by("draw")
    )
    bags = [
        np.frombuffer(bag, np.float16).reshape(-1, FEATURE_COUNT)
        for bag in to_utf8_bytes(sample["bag"])
    ]
    is_positive = sample["label"].to_numpy() > 0

    rng = np.random.default_rng(seed)
    weights = init_weights(rng)
    if is_positive.all() or not is_positive.any():
        constant_weights = weights | {
            "bias": np.array([np.inf if is_positive.all() else -np.inf])
        }
        return QualityModel(
            constant_weights,
            np.zeros(FEATURE_COUNT),
            np.ones(FEATURE_COUNT),
            passage_words,
        )

    num_passages = sum(map(len, bags))
    mean = sum(bag.sum(axis=0, dtype=float) for bag in bags) / num_passages
    stddev = (
        np.sqrt(sum(((bag - mean) ** 2).sum(axis=0) for bag in bags) / num_passages)
        + _MIN_STDDEV
    )

    def compute_regularized_gradient(weights: Weights) -> Weights:
        batch_idx = rng.integers(len(bags), size=_MINIBATCH_SIZE)
        features = (np.concatenate([bags[i] for i in batch_idx]) - mean) / stddev
        grads = loss_gradient(
            weights,
            features,
            np.array([len(bags[i]) for i in batch_idx]),
            is_positive[batch_idx],
        )
        feature_norms = np.linalg.norm(weights["encoder"], axis=1, keepdims=True)
        grads["encoder"] += (
            _FEATURE_PENALTY * weights["encoder"] / (feature_norms + 1e-6)
        )
        return {
            name: grad + _WEIGHT_PENALTY * weights[name] for name, grad in grads.items()
        }

    return QualityModel(
        minimize(weights, compute_regularized_gradient, steps, _LEARNING_RATE),
        mean,
        stddev,
        passage_words,
    )


def init_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (FEATURE_COUNT, _ENCODING_SIZE),
        "encoder_bias": (_ENCODING_SIZE,),
        "content": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "gate": (_ENCODING_SIZE, _ATTENTION_SIZE),
        "attention": (_ATTENTION_SIZE,),
        "output": (_ENCODING_SIZE,),
        "bias": (1,),
    }
    return {
        name: rng.normal(0, 0.5 / np.sqrt(shape[0]), shape)
        for name, shape in shapes.items()
    }


def forward(
    weights: Weights, features: np.ndarray, passage_counts: np.ndarray
) -> _ForwardPass:
    """Run the forward pass over consecutive bags whose sizes are given by `passage_counts`."""
    bag_idx = ragged_indices(passage_counts)[0]
    bag_starts = offsets(passage_counts)[:-1]
    encoded = np.tanh(features @ weights["encoder"] + weights["encoder_bias"])
    content = np.tanh(encoded @ weights["content"])
    gate = sigmoid(encoded @ weights["gate"])
    attention_logits = (content * gate) @ weights["attention"]
    attention = np.exp(
        attention_logits - np.maximum.reduceat(attention_logits, bag_starts)[bag_idx]
    )
    attention /= np.add.reduceat(attention, bag_starts)[bag_idx]
    pooled = np.add.reduceat(attention[:, None] * encoded, bag_starts)
    return _ForwardPass(
        encoded,
        content,
        gate,
        attention,
        pooled,
        sigmoid(pooled @ weights["output"] + weights["bias"]),
    )


def loss_gradient(
    weights: Weights,
    features: np.ndarray,
    passage_counts: np.ndarray,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradient of the mean log loss over the bags."""
    encoded, content, gate, attention, pooled, score = forward(
        weights, features, passage_counts
    )
    bag_idx = ragged_indices(passage_counts)[0]
    grad_logit = (score - labels) / len(passage_counts)
    grad_passage = attention * grad_logit[bag_idx]
    grad_attention_logits = grad_passage * (
        (encoded - pooled[bag_idx]) @ weights["output"]
    )
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * gate * (1 - content**2)
    grad_gate = grad_gated * content * gate * (1 - gate)
    grad_via_attention = (
        grad_content @ weights["content"].T + grad_gate @ weights["gate"].T
    )
    grad_encoder = (np.outer(grad_passage, weights["output"]) + grad_via_attention) * (
        1 - encoded**2
    )
    return {
        "encoder": features.T @ grad_encoder,
        "encoder_bias": grad_encoder.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (content * gate).T @ grad_attention_logits,
        "output": pooled.T @ grad_logit,
        "bias": grad_logit.sum(keepdims=True),
    }
