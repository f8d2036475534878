"""Training utilities shared by both classifiers: bounded sampling of labelled texts and an Adam optimizer."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from cohortmap.frames import create_small_dataframe
from cohortmap.llm.documents import select_text_columns
from cohortmap.sources.workspace import materialize

Weights = dict[str, np.ndarray]


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_documents: int,
    max_bytes: int,
    seed: int,
) -> DataFrame:
    """Return a reproducible random sample of untruncated texts with their `label`. Sort by `draw` for a stable order.

    The sample has at most `max_documents` rows and `max_bytes` of text. Null labels and ids are dropped, an id with
    multiple labels takes the highest, and rows are deduplicated on text and label.
    """
    texts = select_text_columns(documents)
    sampled_labels = (
        labels.select(
            col("doc_id").cast("long"), col(label_col).cast("int").alias("label")
        )
        .dropna()
        .join(texts.select("doc_id").distinct(), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64(lit(seed), "doc_id"))
        .limit(max_documents)
    )
    sample = texts.join(broadcast(materialize(sampled_labels)), "doc_id").selectExpr(
        "nvl(text, '') AS text", "label"
    )
    sample = materialize(
        sample.distinct().withColumn("draw", xxhash64(lit(seed), "text", "label"))
    )

    selected_keys, remaining_bytes = [], max_bytes
    for sample_key, text_bytes in (
        sample.select("draw", octet_length("text")).orderBy("draw").take(max_documents)
    ):
        if text_bytes <= remaining_bytes:
            selected_keys.append((sample_key,))
            remaining_bytes -= text_bytes
    return sample.join(
        broadcast(
            create_small_dataframe(documents.sparkSession, selected_keys, "draw long")
        ),
        "draw",
        "left_semi",
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def minimize(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    learning_rate: float,
    lowest: dict[str, float] | None = None,
) -> Weights:
    """Run Adam with linear learning rate decay to zero. Weights named in `lowest` are clipped to that lower bound."""
    weights = {name: value.astype(np.float64) for name, value in weights.items()}
    first_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moment = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moment[name] += 0.1 * (grad - first_moment[name])
            second_moment[name] += 0.01 * (grad**2 - second_moment[name])
            weights[name] -= (
                step_size * first_moment[name] / (np.sqrt(second_moment[name]) + 1e-8)
            )
        for name, lower_bound in (lowest or {}).items():
            np.maximum(weights[name], lower_bound, out=weights[name])
    return weights
