import random
from operator import itemgetter

import pytest

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.llm.decontamination import measure_contamination, drop_contaminated
from cohortmap.llm.phrase_index import build_index, find_phrases
from cohortmap.llm.sql import load_sql
from tests.llm.corpus import (
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import assert_tables_equal, rows, run_sql

ITEM_SCHEMA = "item_id long, text string"


def reference_matches(
    doc_rows: list[tuple], item_rows: list[tuple], window_words: int, slop: int
) -> list[tuple]:
    matches = []
    for item_id, item_words in (
        (item_id, split_words(text)) for item_id, text in item_rows
    ):
        for item_start in range(
            max(len(item_words) - window_words + 1, bool(item_words))
        ):
            window = item_words[item_start : item_start + window_words]
            for doc_id, doc_words in (
                (doc_id, split_words(text)) for doc_id, text in doc_rows
            ):
                for start in (
                    position
                    for position, word in enumerate(doc_words)
                    if word == window[0]
                ):
                    remaining = iter(
                        enumerate(
                            doc_words[start : start + len(window) + slop], start + 1
                        )
                    )
                    ends = [
                        next((end for end, word in remaining if word == term), None)
                        for term in window
                    ]
                    matches += (
                        [(doc_id, item_id, item_start, start, ends[-1])]
                        if ends[-1]
                        else []
                    )
    return sorted(matches)


@pytest.mark.parametrize("slop", [0, 1, 3])
def test_phrase_and_proximity_search_matches_brute_force(spark, slop):
    rng = random.Random(slop)
    doc_rows = [(seed, generate_text(seed, rng.randrange(80), 6)) for seed in range(40)]
    item_rows = [(seed, generate_text(100 + seed, seed, 7)) for seed in range(10)]
    index = build_index(documents(spark, doc_rows), segment_bytes=500)
    result_df = find_phrases(
        index,
        create_small_dataframe(spark, item_rows, ITEM_SCHEMA),
        window_words=4,
        slop=slop,
        block_bytes=100,
    )
    assert rows(
        result_df, "doc_id", "item_id", "item_start", "start", "end"
    ) == reference_matches(doc_rows, item_rows, 4, slop)


@pytest.mark.parametrize("slop", [0, 2])
def test_merging_overlapping_spans_matches_brute_force(spark, slop):
    doc_rows = [(seed, generate_text(seed, seed, 3)) for seed in range(40)]
    item_rows = [(seed, generate_text(100 + seed, 3 * seed, 3)) for seed in range(8)]
    merged = []
    for doc_id, item_id, item_start, start, end in sorted(
        reference_matches(doc_rows, item_rows, 4, slop), key=itemgetter(0, 1, 3)
    ):
        if merged and merged[-1][:2] == (doc_id, item_id) and start < merged[-1][4]:
            *_, prev_item_start, start, prev_end = merged.pop()
            item_start = min(item_start, prev_item_start)
            end = max(end, prev_end)
        merged.append((doc_id, item_id, item_start, start, end))
    result_df = find_phrases(
        build_index(documents(spark, doc_rows)),
        create_small_dataframe(spark, item_rows, ITEM_SCHEMA),
        4,
        slop,
        merge=True,
    )
    assert rows(result_df, "doc_id", "item_id", "item_start", "start", "end") == sorted(
        merged
    )


def test_heavily_repeated_passage_merges_to_one_row_per_document(spark):
    passage = generate_text(1, 200)
    index = build_index(
        documents(
            spark,
            [*((doc_id, passage) for doc_id in range(50)), (50, "la " * 10_000)],
            1,
        )
    )
    result_df = find_phrases(
        index,
        create_small_dataframe(spark, [(1, passage), (2, "la " * 30)], ITEM_SCHEMA),
        merge=True,
    )
    expected = [
        *((doc_id, 1, 0, 0, 200) for doc_id in range(50)),
        (50, 2, 0, 0, 10_000),
    ]
    assert (
        rows(result_df, "doc_id", "item_id", "item_start", "start", "end") == expected
    )


def test_persisted_index_stores_each_position_once_and_is_searchable(spark, tmp_path):
    build_index(documents(spark, [(1, "To be, or NOT to be")], 1), str(tmp_path))
    index = spark.read.parquet(f"{tmp_path}/postings")
    assert rows(index, "term", "positions") == [
        ("", [0, 6]),
        ("be", [1, 5]),
        ("not", [3]),
        ("or", [2]),
        ("to", [0, 4]),
    ]
    items_df = create_small_dataframe(
        spark, [("q", "to-be")], "item_id string, text string"
    )
    assert rows(find_phrases(index, items_df), "item_id", "start", "end") == [
        ("q", 0, 2),
        ("q", 4, 6),
    ]


def test_handles_edge_case_rows(spark):
    leaked_text = generate_text(1, 12)
    doc_rows = [
        (1, None),
        (2, "?!"),
        (3, leaked_text.upper()),
        (3, leaked_text.upper()),
        (3, "clean"),
        (None, f"a {leaked_text}"),
        (None, "b"),
    ]
    doc_rows += [
        (4, generate_text(1, 9)),
        (5, f"{generate_text(2, 200_000)} {leaked_text}"),
        (6, "short item, short item"),
    ]
    items_df = create_small_dataframe(
        spark,
        [
            (1, leaked_text),
            (1, leaked_text),
            (2, None),
            (3, "..."),
            (None, "Short item"),
        ],
        ITEM_SCHEMA,
    )
    input_df = with_colliding_columns(documents(spark, doc_rows))
    result_df = measure_contamination(
        build_index(input_df), with_colliding_columns(items_df)
    )
    assert rows(
        result_df.filter("n_hit > 0"), "doc_id", "n_words", "n_hit", "item_ids"
    ) == [
        (None, 13, 12, [1]),
        (3, 12, 12, [1]),
        (3, 12, 12, [1]),
        (5, 200_012, 12, [1]),
        (6, 4, 4, []),
    ]
    decontaminated_df = drop_contaminated(input_df, items_df)
    assert decontaminated_df.columns == input_df.columns
    assert rows(decontaminated_df, "doc_id", "text") == [
        (None, "b"),
        (1, None),
        (2, "?!"),
        (3, "clean"),
        (4, generate_text(1, 9)),
    ]


def test_empty_benchmark_produces_no_matches(spark):
    result_df = measure_contamination(
        build_index(documents(spark, [(1, "a b"), (2, None)])),
        create_small_dataframe(spark, [], ITEM_SCHEMA),
    )
    assert rows(result_df, "doc_id", "n_words", "n_hit", "item_ids") == [
        (1, 2, 0, []),
        (2, 0, 0, []),
    ]


def test_job_matches_reference_sql(spark, tiny):
    actual = jobs.benchmark_decontamination(spark, tiny).toArrow()
    assert_tables_equal(actual, run_sql(load_sql("benchmark_decontamination"), tiny))
    assert any(actual["contaminated"].to_pylist())
