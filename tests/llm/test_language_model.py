import random
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from cohortmap.llm import jobs, language_model
from cohortmap.llm.bloom_counts import (
    build_bloom_filter,
    level_count_estimates,
    probe_levels,
)
from cohortmap.llm.language_model import train_language_model
from tests.llm.corpus import documents, generate_text, with_colliding_columns
from tests.support.compare import get_executed_plan, rows


def tokenize_text(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


def generate_markov_text(seed: int) -> str:
    """Generate synthetic text from a Markov chain in which each word has only three possible successors."""
    rng, word_ids = random.Random(seed), [0]
    while len(word_ids) < 80:
        word_ids.append((word_ids[-1] * 7 + rng.randrange(1, 4)) % 101)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def reference_score(
    text: str, train_texts: list[str], order: int, interpolation_weight: float
) -> float:
    counts = Counter()
    for padded in ([None, *tokenize_text(train_text)] for train_text in train_texts):
        for end in range(2, len(padded) + 1):
            counts.update(
                tuple(padded[end - n : end]) for n in range(1, min(order, end) + 1)
            )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    padded, score = [None, *tokenize_text(text)], 0
    for end in range(2, len(padded) + 1):
        prob = (counts[(padded[end - 1],)] + 0.5) / (
            sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
        )
        for ngram in (
            tuple(padded[end - n : end]) for n in range(2, min(order, end) + 1)
        ):
            prob += (
                interpolation_weight * (counts[ngram] / counts[ngram[:-1]] - prob)
                if counts[ngram[:-1]]
                else 0
            )
        score += log10(prob)
    return score


def test_bloom_filter_has_bounded_quantization_error_and_low_false_positive_rate():
    rng = np.random.default_rng(0)
    keys = rng.integers(2**64, size=40_000, dtype=np.uint64)
    counts = rng.zipf(1.7, 20_000)
    filter_bytes = np.frombuffer(
        build_bloom_filter(keys[:20_000], counts, 1.5), np.uint8
    )
    levels = probe_levels(
        filter_bytes,
        np.zeros(40_000, int),
        np.full(40_000, len(filter_bytes)),
        keys,
        1.5,
    )
    seen_estimates, unseen_estimates = np.split(level_count_estimates(1.5)[levels], 2)
    assert (seen_estimates / counts > 1.5**-0.5).all() and (
        seen_estimates / counts < 1.5**0.5
    ).mean() > 0.98
    assert (unseen_estimates > 0).mean() < 0.015 and len(filter_bytes) < 4 * len(counts)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_approximate_exact_reference_with_and_without_broadcast(spark, order):
    train_texts = [generate_markov_text(seed) for seed in range(200)]
    test_texts = [generate_markov_text(seed) for seed in range(200, 220)] + [
        "new w3 words"
    ]
    model = train_language_model(documents(spark, list(enumerate(train_texts))), order)
    test_df = documents(spark, list(enumerate(test_texts)))
    broadcast_df = model.score(test_df)
    shuffled_df = model.score(test_df, broadcast_bytes=model.size_bytes - 1)
    assert "CoGroup" in get_executed_plan(
        shuffled_df
    ) and "CoGroup" not in get_executed_plan(broadcast_df)
    assert rows(shuffled_df) == rows(broadcast_df)
    expected = [reference_score(text, train_texts, order, 0.3) for text in test_texts]
    assert [
        score for _, score in rows(broadcast_df, "doc_id", "score")
    ] == pytest.approx(expected, rel=0.03)


def test_scores_are_independent_of_key_batch_size(spark, monkeypatch):
    input_df = documents(
        spark, [(seed, generate_markov_text(seed)) for seed in range(60)], 6
    )
    expected = rows(train_language_model(input_df).score(input_df))
    monkeypatch.setattr(language_model, "_KEYS_AT_ONCE", 1)
    assert (
        rows(train_language_model(input_df).score(input_df, broadcast_bytes=0))
        == expected
    )


def test_model_scores_original_word_order_higher_than_shuffled(spark):
    model = train_language_model(
        documents(spark, [(seed, generate_markov_text(seed)) for seed in range(100)])
    )
    shuffled_text = " ".join(
        random.Random(0).sample(generate_markov_text(500).split(), 80)
    )
    original, shuffled = (
        model.score(
            documents(spark, [(0, generate_markov_text(500)), (1, shuffled_text)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (
        original.base_score == pytest.approx(shuffled.base_score)
        and original.score > original.base_score + 50 > shuffled.score + 40
    )


def test_handles_edge_case_rows(spark):
    doc_rows = [
        (1, None),
        (2, " "),
        (None, "A a"),
        (3, "a b"),
        (3, "a b"),
        (4, generate_text(1, 400_000)),
    ]
    input_df = with_colliding_columns(documents(spark, doc_rows))
    model = train_language_model(input_df.filter("doc_id IS DISTINCT FROM 4"))
    assert (model.settings.tokens, model.settings.types) == (11, 3)
    actual = rows(model.score(input_df))
    assert [row[:3] for row in actual] == [
        (None, 3, 3),
        (1, 1, 1),
        (2, 1, 1),
        (3, 3, 3),
        (3, 3, 3),
        (4, 400_001, 1),
    ]
    assert (
        actual[1][3] == pytest.approx(log10(5.5 / 13))
        and rows(model.score(input_df, broadcast_bytes=0)) == actual
    )
    assert {
        row[2:] for row in rows(train_language_model(input_df.limit(0)).score(input_df))
    } == {(0, 0, 0)}


def test_job_unigram_baseline_is_exact(spark, small):
    texts = dict(
        rows(spark.read.parquet(f"{small}/documents.parquet"), "doc_id", "text")
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in tokenize_text(texts[doc_id])
    )
    total_tokens = counts.total()
    actual = jobs.language_model_scoring(spark, small).collect()
    assert len(actual) == len(texts)
    for row in actual:
        token_counts = [counts[token] for token in tokenize_text(texts[row.doc_id])]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(token_counts),
            np.count_nonzero(token_counts),
            total_tokens,
        )
        assert row.base_score == pytest.approx(
            sum(
                log10((c + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
                for c in token_counts
            )
        )
    assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
