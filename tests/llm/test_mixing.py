import random
from collections import Counter

import numpy as np
import pytest

from cohortmap.llm import jobs
from cohortmap.llm.mixing import (
    compute_capped_targets,
    mix_sources,
    collect_source_names,
    build_source_schedule,
)
from tests.llm.corpus import (
    documents,
    generate_text,
    with_colliding_columns,
    split_words,
)
from tests.support.compare import rows

RNG = random.Random(3)
DOCUMENT_ROWS = [
    (
        n,
        generate_text(n, RNG.randrange(90)),
        RNG.choices(["big", "mid", "small"], [12, 6, 1])[0],
    )
    for n in range(150)
]
WEIGHTS = {"big": 1, "mid": 2, "small": 3}


def test_redistributes_excess_until_no_target_exceeds_cap():
    sizes = {"a": 1_000, "b": 150, "c": 10, "d": 40}
    weights = {"a": 1, "b": 2, "c": 3}
    assert compute_capped_targets(sizes, weights, 1_200, 3) == {
        "a": 720,
        "b": 450,
        "c": 30,
        "d": 0,
    }
    assert compute_capped_targets(sizes, weights, 99_000, 3) == {
        "a": 3_000,
        "b": 450,
        "c": 30,
        "d": 0,
    }


def test_every_schedule_prefix_is_proportional_to_weights(spark):
    block_counts = [7_001, 1, 2_500, 498]
    schedule = np.array(rows(build_source_schedule(spark, block_counts)))
    for source, count in enumerate(block_counts):
        source_mask = schedule[:, 1] == source
        assert schedule[source_mask, 2].tolist() == list(range(count))
        assert (
            np.abs(np.cumsum(source_mask) - np.arange(1, 10_001) * count / 10_000).max()
            < 5
        )


def test_mix_packs_document_words_into_fixed_size_blocks(spark):
    input_df = documents(spark, DOCUMENT_ROWS)
    mix = mix_sources(input_df, WEIGHTS, block_words=64)
    chunks = mix.texts(input_df).toPandas().sort_values(["slot", "place"])
    for chunk in chunks.itertuples():
        assert (
            split_words(chunk.text)
            == split_words(DOCUMENT_ROWS[chunk.doc_id][1])[chunk.start : chunk.end]
        )
    chunks["words"] = chunks.end - chunks.start
    assert (chunks.groupby("slot").words.cumsum() - chunks.words == chunks.place).all()
    assert chunks.groupby("slot").source.nunique().max() == 1
    for source, target in rows(mix.documents.select("source", "target").distinct()):
        source_chunks = chunks[chunks.source == source]
        block_sizes = source_chunks.groupby("slot").words.sum().tolist()
        assert (
            set(block_sizes[:-1]) == {64}
            and sum(block_sizes) == round(target)
            and source_chunks.epoch.is_monotonic_increasing
        )
    first_epoch_ids, second_epoch_ids = (
        chunks.query("source == 'mid' and epoch == @epoch").doc_id.tolist()[:8]
        for epoch in (0, 1)
    )
    assert first_epoch_ids != second_epoch_ids and first_epoch_ids != sorted(
        first_epoch_ids
    )
    assert mix.taken().where("taken > 3 * size").isEmpty()


def test_mix_depends_on_seed_but_not_on_row_order_or_partitioning(spark):
    def collect_chunks(df, seed):
        return rows(
            mix_sources(df, WEIGHTS, block_words=64, seed=seed).pieces.drop(
                "row_no", "key"
            )
        )

    baseline = collect_chunks(documents(spark, DOCUMENT_ROWS), 0)
    assert (
        collect_chunks(documents(spark, DOCUMENT_ROWS[::-1], 7), 0)
        == baseline
        != collect_chunks(documents(spark, DOCUMENT_ROWS), 1)
    )


def test_handles_edge_case_rows(spark):
    doc_rows = [
        (1, None, "a"),
        (2, "", "empty"),
        (None, "x y", "a"),
        (3, "p q", "a"),
        (3, "p q", "a"),
    ]
    input_df = with_colliding_columns(
        documents(
            spark,
            [*doc_rows, (4, generate_text(1, 100_000), None), (5, "left out", "É")],
        )
    )
    assert collect_source_names(input_df) == ["a", "empty", "É", None]
    mix = mix_sources(input_df, {"a": 1, "empty": 1, None: 1})
    assert rows(mix.taken(), "doc_id", "size", "target", "taken") == [
        (None, 2, 18, 6),
        (1, 0, 18, 0),
        (2, 0, 0, 0),
        (3, 2, 18, 6),
        (3, 2, 18, 6),
        (4, 100_000, 99_990, 99_990),
        (5, 2, 0, 0),
    ]
    assert Counter(rows(mix.texts(input_df).where("source = 'a'"), "text")) == {
        ("x y",): 3,
        ("p q",): 6,
    }


def test_job_assigns_weights_in_source_name_order(spark, small):
    result_pdf = jobs.source_mixing(spark, small).toPandas()
    source_totals = result_pdf.groupby("source").agg(
        {"target": "first", "taken": "sum"}
    )
    weights = np.resize([1, 2, 3], len(source_totals))
    assert source_totals.target.tolist() == pytest.approx(
        weights / weights.sum() * result_pdf["size"].sum()
    )
    assert (source_totals.taken - source_totals.target).abs().max() <= 0.5
