import random

import pytest

from cohortmap.llm import jobs
from cohortmap.llm.sql import load_sql
from cohortmap.llm.substrings import remove_repeated_spans, find_repeated_spans
from tests.llm.corpus import (
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import assert_tables_equal, rows, run_sql


def reference_retained_words(docs: list[tuple], min_words: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        words = split_words(text)
        return [
            tuple(words[start : start + min_words])
            for start in range(len(words) - min_words + 1)
        ]

    min_doc_id_by_ngram = {}
    for doc_id, text in docs:
        for ngram in extract_ngrams(text) if doc_id is not None else []:
            min_doc_id_by_ngram[ngram] = min(
                min_doc_id_by_ngram.get(ngram, doc_id), doc_id
            )
    expected = []
    for doc_id, text in docs:
        duplicate_starts = [
            n
            for n, ngram in enumerate(extract_ngrams(text))
            if doc_id is not None and min_doc_id_by_ngram[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(min_words)
        }
        retained_words = [
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        ]
        expected.append(
            (
                doc_id,
                len(retained_words) + len(removed_positions),
                len(removed_positions),
                retained_words,
            )
        )
    return sorted(expected, key=repr)


def collect_retained_words(result_df) -> list[tuple]:
    result_rows = rows(result_df, "doc_id", "n_words", "n_removed", "text")
    return sorted(
        ((*id_and_counts, split_words(text)) for *id_and_counts, text in result_rows),
        key=repr,
    )


@pytest.mark.parametrize(
    "min_words, anchor_words, vocabulary", [(13, 7, 2), (6, 2, 4), (5, 5, 5)]
)
def test_span_removal_matches_brute_force_with_false_positive_seeds(
    spark, without_broadcast, min_words, anchor_words, vocabulary
):
    rng = random.Random(min_words)
    docs = [
        (rng.randrange(-50, 50), generate_text(seed, rng.randrange(120), vocabulary))
        for seed in range(60)
    ]
    result_df = remove_repeated_spans(documents(spark, docs), min_words, anchor_words)
    assert collect_retained_words(result_df) == reference_retained_words(
        docs, min_words
    )


def test_finds_repeated_span_when_earliest_document_contains_only_its_anchors(spark):
    span_words = split_words(generate_text(1, 13))
    anchors_only_text = " | ".join(
        " ".join(span_words[start : start + 7]) for start in range(7)
    )
    docs = [
        (1, anchors_only_text),
        (2, f"a {' '.join(span_words)} b"),
        (3, f"c d {' '.join(span_words)} e"),
    ]
    assert rows(
        find_repeated_spans(documents(spark, docs)),
        "doc_id",
        "start",
        "end",
        "source_id",
    ) == [(3, 2, 15, 2)]


def test_spans_are_maximal_and_surrounding_whitespace_is_preserved(spark):
    first = generate_text(1, 40)
    second = generate_text(2, 13)
    docs = [
        (1, first),
        (2, second),
        (3, f"Head:\n\n{first}\n{second}  tail\tend\n"),
        (4, generate_text(2, 12)),
    ]
    assert rows(
        find_repeated_spans(documents(spark, docs)),
        "doc_id",
        "start",
        "end",
        "source_id",
    ) == [(3, 1, 54, 1)]
    assert (
        dict(rows(remove_repeated_spans(documents(spark, docs)), "doc_id", "text"))[3]
        == "Head:\n\ntail\tend\n"
    )


def test_spans_copied_from_one_source_have_exact_word_boundaries(spark):
    rng = random.Random(0)
    source_words = split_words(generate_text(1, 400))
    copied_spans = [sorted(rng.sample(range(401), 2)) for _ in range(300)]
    docs = [(0, generate_text(1, 400))] + [
        (n, f"a{n} {' '.join(source_words[slice(*span)])} z{n}")
        for n, span in enumerate(copied_spans, 1)
    ]
    expected = [
        (n, 1, 1 + end - start, 0)
        for n, (start, end) in enumerate(copied_spans, 1)
        if end - start >= 13
    ]
    assert (
        rows(
            find_repeated_spans(documents(spark, docs)),
            "doc_id",
            "start",
            "end",
            "source_id",
        )
        == expected
    )


def test_span_removal_handles_edge_case_rows(spark):
    long_text = generate_text(9, 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, generate_text(1)),
        (3, generate_text(1)),
        (None, generate_text(1)),
        (5, generate_text(1)),
        (5, generate_text(1)),
    ]
    docs += [
        (6, "x " * 500),
        (7, "x " * 20),
        (8, long_text),
        (9, f"new {long_text[len(long_text) // 2 :]} end"),
        (10, generate_text(4) * 3),
    ]
    input_df = with_colliding_columns(documents(spark, docs))
    result_df = remove_repeated_spans(input_df)
    assert result_df.columns == [*input_df.columns, "n_words", "n_removed"]
    assert collect_retained_words(result_df) == reference_retained_words(docs, 13)
    assert rows(result_df.filter("doc_id = 1"), "text") == [(None,)]


def test_substring_dedup_job_matches_reference_sql(spark, tiny):
    assert_tables_equal(
        jobs.substring_dedup(spark, tiny).toArrow(),
        run_sql(load_sql("substring_dedup"), tiny),
    )
