"""Substring deduplication: remove long word sequences that occur in an earlier document, using seed-and-extend.

For every window of `min_words` words, winnowing selects the n-gram with the minimum hash as its anchor. Identical
windows select identical anchors, and adjacent windows usually share one, so a quarter of the positions is enough to
find every duplicate. Each occurrence of an anchor is a seed. It is paired only with the earliest document containing
that anchor, and extended in both directions while the two texts match.

A seed can miss a duplicate when the earliest document has the anchor in a different context but two later documents
share the whole window. The few windows around seeds that no extension covers are therefore joined in a second pass,
using the whole window as the anchor. No earlier document can cover a window's first occurrence, so it is always
included in this pass and no duplicate is missed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from cohortmap.llm.batches import (
    flatten_list_array,
    map_text_chunks,
    offsets,
    ragged_indices,
    text_udf,
)
from cohortmap.llm.documents import (
    KEY_TYPE,
    select_text_columns,
    with_excerpts,
    join_document_results,
)
from cohortmap.llm.words import TokenizedTexts, window_hashes
from cohortmap.operators.joins import find_hot_keys, lookup_join
from cohortmap.sources.workspace import materialize, prompt_shuffle_cleanup

_ANCHORS_SCHEMA = "anchor long, doc_id long, start int"
_EXTENDED_RUNS_SCHEMA = (
    f"key {KEY_TYPE}, start int, end int, source_id long, anchor long"
)


def find_repeated_spans(
    documents: DataFrame, min_words: int = 13, anchor_words: int = 7
) -> DataFrame:
    """Find the maximal spans covered by windows of `min_words` words that also occur under a smaller `doc_id`.

    Returns `doc_id`, `key`, the zero-based word range [`start`, `end`), and `source_id`, the earliest document that
    contains any of the span's windows. Words are split on ASCII whitespace and compared without normalization. Repeats
    within a document, or between rows with the same id, are ignored. Rows with a null id cannot be ordered and are
    excluded.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must be from 1 to min_words")
    texts = select_text_columns(documents).filter("doc_id IS NOT NULL")
    max_anchor_offset = min_words - anchor_words
    with prompt_shuffle_cleanup(documents.sparkSession):
        anchors = map_text_chunks(
            texts,
            partial(_winnow, min_words=min_words, anchor_words=anchor_words),
            _ANCHORS_SCHEMA,
        )
        seeds = _with_earliest_occurrence(anchors).filter(
            "doc_id != source_id OR start != source_start"
        )
        # Seeds on the same alignment diagonal (same document pair and shift) are extended together.
        diagonals = seeds.selectExpr(
            "doc_id",
            "nullif(source_id, doc_id) AS source_id",
            "if(source_id = doc_id, 0, source_start - start) AS shift",
            f"greatest(start - {max_anchor_offset}, 0) AS start",
            f"start + {min_words} AS end",
        )
        runs = materialize(_merge_spans(diagonals, ["doc_id", "source_id", "shift"]))
        extend = partial(_extend_runs, min_words=min_words)
        extended_runs = materialize(
            map_text_chunks(
                _with_run_and_source_text(runs, texts), extend, _EXTENDED_RUNS_SCHEMA
            )
        )

        uncovered_windows = extended_runs.filter("source_id IS NULL").select(
            "key.doc_id", "key", "start", "end", "anchor"
        )
        second_pass_matches = (
            _with_earliest_occurrence(uncovered_windows)
            .filter("source_id < doc_id")
            .select(extended_runs.columns)
        )
        matches = extended_runs.filter("source_id IS NOT NULL").union(
            second_pass_matches
        )
        spans = _merge_spans(matches, ["key"], F.min("source_id").alias("source_id"))
        return materialize(spans.select("key.doc_id", "*"))


def remove_repeated_spans(
    documents: DataFrame, min_words: int = 13, anchor_words: int = 7
) -> DataFrame:
    """Remove the spans found by `find_repeated_spans`. All spans are detected on the input, before any removal.

    Returns every row with all its columns, the deduplicated `text`, and the counts `n_words` (before removal) and
    `n_removed`, which overwrite existing columns of the same name. Whitespace outside the removed spans is preserved,
    and null text stays null. There is no limit on text length, and empty input produces empty output.
    """
    spans = find_repeated_spans(documents, min_words, anchor_words)
    spans_by_document = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )
    remove_spans_udf = text_udf(
        _remove_spans, "struct<text: string, n_words: long, n_removed: long>"
    )
    joined = join_document_results(documents, spans_by_document, "left")
    joined = joined.withColumn(
        "cut",
        remove_spans_udf(
            col("document.text").cast("string"), "spans.start", "spans.end"
        ),
    )
    document = col("document")
    for column in ("text", "n_words", "n_removed"):
        document = document.withField(column, col("cut")[column])
    return joined.select(document.alias("document")).select("document.*")


def _winnow(documents: pa.RecordBatch, min_words: int, anchor_words: int) -> dict:
    words = TokenizedTexts(documents["text"])
    hashes = window_hashes(words.hashes(), anchor_words)
    text_idx, position = ragged_indices(words.counts)
    ngrams_per_window = min_words - anchor_words + 1
    min_hash_offsets = sliding_window_view(
        np.pad(hashes, (0, ngrams_per_window)), ngrams_per_window
    ).argmin(axis=1)
    window_starts = np.flatnonzero(position + min_words <= words.counts[text_idx])
    is_anchor = np.zeros(len(hashes), bool)
    is_anchor[window_starts + min_hash_offsets[window_starts]] = True
    return {
        "anchor": hashes[is_anchor].view(np.int64),
        "doc_id": documents["doc_id"].take(text_idx[is_anchor]),
        "start": position[is_anchor],
    }


def _with_earliest_occurrence(anchors: DataFrame) -> DataFrame:
    """Keep anchors found in multiple documents, adding the earliest occurrence as `source_id` and `source_start`."""
    shared_anchors = materialize(
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("start", "doc_id").alias("source_start"),
            F.max("doc_id").alias("latest_id"),
            count("*").alias("count"),
        )
        .filter("source_id < latest_id")
        .drop("latest_id")
    )
    return lookup_join(
        anchors,
        shared_anchors.drop("count"),
        "anchor",
        hot=lambda: find_hot_keys(shared_anchors, "anchor"),
    )


def _merge_spans(spans: DataFrame, keys: list[str], *aggregations: Column) -> DataFrame:
    """Merge overlapping or adjacent spans within each key."""
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("is_apart", col("start") > max_previous_end)
        .withColumn("stretch", count_if("is_apart").over(window))
        .groupBy(*keys, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregations)
        .drop("stretch")
    )


def _with_run_and_source_text(runs: DataFrame, texts: DataFrame) -> DataFrame:
    """Add each run's words as `text`, and the source passage beginning at `source_start` as `source_text`.

    The aligned source range is rounded outward to a grid finer than its length. This bounds the number of distinct
    passages per source, however many documents quote it, and each passage is extracted only once.
    """
    grid_size = expr("shiftleft(1, greatest(int(log2(end - start)) - 1, 0))")
    source_start = expr("greatest(start + shift, 0)")
    source_end = expr("end + shift")
    passage_key = [
        col("source_id"),
        source_start - source_start % grid_size,
        source_end + pmod(-source_end, grid_size),
    ]
    passages = (
        runs.filter("source_id IS NOT NULL")
        .select(passage_key)
        .toDF("doc_id", "start", "end")
        .distinct()
    )
    passages = with_excerpts(passages, texts, "doc_id").select(
        xxhash64("doc_id", "start", "end").alias("passage"),
        col("text").alias("source_text"),
    )
    runs = runs.withColumns(
        {"passage": xxhash64(*passage_key), "source_start": passage_key[1]}
    )
    return with_excerpts(
        lookup_join(runs, passages, "passage", "left").drop("passage"), texts, "doc_id"
    )


def _extend_runs(runs: pa.RecordBatch, min_words: int) -> dict:
    """Extend runs to the nearest mismatch. Return matches of at least `min_words` words and uncovered window hashes."""
    words = TokenizedTexts(runs["text"])
    source_words = TokenizedTexts(runs["source_text"])
    run_start, shift, source_start = (
        runs[column].to_numpy() for column in ("start", "shift", "source_start")
    )
    hashes = words.hashes()
    run_idx, position = ragged_indices(words.counts)
    source_position = position + (run_start + shift - source_start)[run_idx]
    is_match = (source_position >= 0) & (source_position < source_words.counts[run_idx])
    is_match[is_match] = (
        hashes[is_match]
        == source_words.hashes()[
            (source_words.bounds[run_idx] + source_position)[is_match]
        ]
    )

    match_starts = np.flatnonzero(is_match & ((position == 0) | ~np.roll(is_match, 1)))
    inclusive_ends = np.flatnonzero(
        is_match & ((position == words.counts[run_idx] - 1) | ~np.roll(is_match, -1))
    )
    lengths = inclusive_ends - match_starts + 1
    match_starts = match_starts[lengths >= min_words]
    lengths = lengths[lengths >= min_words]

    window_starts = np.flatnonzero(position + min_words <= words.counts[run_idx])
    match_prefix_sums = offsets(is_match)
    window_starts = window_starts[
        match_prefix_sums[window_starts + min_words] - match_prefix_sums[window_starts]
        < min_words
    ]

    span_starts = np.r_[match_starts, window_starts]
    lengths = np.r_[lengths, np.full(len(window_starts), min_words)]
    is_repeat = np.arange(len(span_starts)) < len(match_starts)
    return {
        "key": runs["key"].take(run_idx[span_starts]),
        "start": run_start[run_idx[span_starts]] + position[span_starts],
        "end": run_start[run_idx[span_starts]] + position[span_starts] + lengths,
        "source_id": runs["source_id"].take(
            pa.array(run_idx[span_starts], mask=~is_repeat)
        ),
        "anchor": pa.array(
            window_hashes(hashes, min_words)[span_starts].view(np.int64), mask=is_repeat
        ),
    }


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.StructArray:
    """Remove word spans and their trailing whitespace. The spans must be sorted."""
    words = TokenizedTexts(texts)
    (span_starts, span_counts), (span_ends, _) = flatten_list_array(
        starts
    ), flatten_list_array(ends)
    span_bounds = offsets(span_counts)
    cleaned_texts = []
    for text_idx in range(len(texts)):
        text_start = words.text_starts[text_idx]
        text_end = words.text_starts[text_idx + 1] - 1
        word_starts = np.append(
            words.starts[words.bounds[text_idx] : words.bounds[text_idx + 1]], text_end
        )
        span_slice = slice(span_bounds[text_idx], span_bounds[text_idx + 1])
        retained_ranges = zip(
            [text_start, *word_starts[span_ends[span_slice]]],
            [*word_starts[span_starts[span_slice]], text_end],
        )
        cleaned_texts.append(
            b"".join(words.data[start:stop] for start, stop in retained_ranges)
        )
    cleaned_texts = pa.array(
        cleaned_texts, pa.binary(), mask=np.asarray(texts.is_null())
    ).view(pa.string())
    removed_counts = np.diff(offsets(span_ends - span_starts)[span_bounds])
    return pa.StructArray.from_arrays(
        [cleaned_texts, words.counts, removed_counts], ["text", "n_words", "n_removed"]
    )
