"""A positional inverted index with phrase and proximity search.

The index is a table split into segments of a few megabytes of text, which keeps posting lists short even for the most
frequent terms. Each row holds the `positions` of one `term` in one `segment`, as word offsets across the segment's
documents. The empty term is a sentinel: its positions mark the start of each document and the end of the last one, and
its row lists the segment's `documents`.

A word is a sequence of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from cohortmap.frames import union_all
from cohortmap.llm.batches import (
    as_lists,
    flatten_list_array,
    map_text_chunks,
    pieces,
    ragged_indices,
)
from cohortmap.llm.documents import KEY_TYPE, document_key, select_text_columns
from cohortmap.llm.words import NON_ALPHANUMERIC, TokenizedTexts
from cohortmap.sources.workspace import materialize, write_result

_POSTINGS_SCHEMA = (
    f"segment long, term string, positions array<int>, documents array<{KEY_TYPE}>"
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def build_index(
    documents: DataFrame, output_dir: str | None = None, segment_bytes: int = 8 << 20
) -> DataFrame:
    """Write the postings for all documents without a shuffle, and return the written table.

    If `output_dir` is given, the index is saved there as `postings` for later searches. Each row is indexed as a
    separate document, including duplicates and rows without an id. A null text has no words.
    """
    numbered_docs = select_text_columns(documents).select(
        monotonically_increasing_id().alias("row_no"), document_key(), "text"
    )
    postings = map_text_chunks(
        numbered_docs, _build_segment_postings, _POSTINGS_SCHEMA, segment_bytes
    )
    return (
        write_result(postings, output_dir, "postings")
        if output_dir
        else materialize(postings)
    )


def _build_segment_postings(segment: pa.RecordBatch) -> dict:
    words = TokenizedTexts(segment["text"], NON_ALPHANUMERIC, lower=True)
    terms = words.strings().dictionary_encode()
    term_ids = terms.indices.to_numpy().astype(np.int64)
    positions = np.sort(_encode_postings(term_ids, np.arange(len(term_ids)))).astype(
        np.int32
    )
    counts = np.r_[len(words.bounds), np.bincount(term_ids)]
    return {
        "segment": np.full(len(counts), segment["row_no"][0].as_py()),
        "term": pa.concat_arrays([pa.array([""], pa.large_string()), terms.dictionary]),
        "positions": as_lists(np.r_[words.bounds.astype(np.int32), positions], counts),
        "documents": as_lists(
            segment["key"], np.r_[len(segment), np.zeros(len(terms.dictionary), int)]
        ),
    }


def _encode_postings(term_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack each term id and position into one integer that sorts by term, then position."""
    return (term_ids << 32) + positions


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return one row per indexed document, with a unique `row_no`, `doc_id`, `key` and `n_words`."""
    documents_expr = "transform(documents, (key, n) -> struct(segment + n, key, bigint(positions[n + 1] - positions[n])))"
    documents = (
        index.filter("term = ''")
        .select(inline(expr(documents_expr)))
        .toDF("row_no", "key", "n_words")
    )
    return documents.select("row_no", "key.doc_id", "key", "n_words")


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    slop: int = 0,
    block_bytes: int = 4 << 20,
    merge: bool = False,
) -> DataFrame:
    """Find all occurrences of each sliding window of the query `items`, which have `item_id` and `text` columns.

    A window is `window_words` consecutive words; a shorter item forms one window, and an item with no words has none.
    A window matches where a document contains its words in order, with at most `slop` intervening words in total.
    Returns the document's `row_no` and `doc_id`, the `item_id`, the window's word offset in the item as `item_start`,
    and the word range [`start`, `end`) of the shortest match from each start position. Items are deduplicated.

    If `merge` is set, overlapping matches of the same item are merged locally, keeping the minimum `item_start`. The
    result covers the same words, but a quoted passage yields roughly one row instead of one per word.

    Items are broadcast in blocks of about `block_bytes`, and the index is scanned once per block.
    """
    if window_words < 1 or slop < 0:
        raise ValueError("window_words must be at least 1, and slop at least 0")
    items = items.select("item_id", col("text").cast("string")).distinct()
    row_bytes = octet_length(concat_ws(" ", "item_id", "text"))
    num_blocks = 1 + (items.agg(F.sum(row_bytes)).first()[0] or 0) // block_bytes
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        _search_index(index, items.filter(block_id == block), window_words, slop, merge)
        for block in range(num_blocks)
    )


def _search_index(
    index: DataFrame, items: DataFrame, window_words: int, slop: int, merge: bool
) -> DataFrame:
    """Group the posting lists of the query terms by segment and intersect them within each segment."""
    spark = index.sparkSession
    items_table = items.toArrow()
    words = TokenizedTexts(items_table["text"], NON_ALPHANUMERIC, lower=True)
    terms = words.strings().cast(pa.string()).dictionary_encode()
    broadcast_items = spark.sparkContext.broadcast(
        (items_table["item_id"].combine_chunks(), terms, words.bounds)
    )

    def search_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search_segment(
            pa.Table.from_batches(list(batches)),
            *broadcast_items.value,
            window_words,
            slop,
            merge,
        )

    query_terms = spark.createDataFrame(
        pa.table({"term": pa.concat_arrays([pa.array([""]), terms.dictionary])})
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    return (
        index.join(broadcast(query_terms), "term", "left_semi")
        .groupBy("segment")
        .applyInArrow(
            search_group,
            f"row_no long, doc_id long, item_id {id_type}, item_start long, start long, end long",
        )
    )


class _QueryWindows(NamedTuple):
    """Term ids and their offsets within the window, one row per window. Short windows repeat their last word."""

    terms: np.ndarray
    steps: np.ndarray


def _search_segment(
    rows: pa.Table,
    item_ids: pa.Array,
    item_terms: pa.DictionaryArray,
    item_bounds: np.ndarray,
    window_words: int,
    slop: int,
    merge: bool,
) -> Iterator[pa.RecordBatch]:
    sentinel_row = rows.filter(pc.equal(rows["term"], ""))
    document_bounds, _ = flatten_list_array(sentinel_row["positions"])
    doc_ids = sentinel_row["documents"][0].values.field("doc_id")

    rows = rows.filter(pc.not_equal(rows["term"], ""))
    term_ids = np.asarray(pc.index_in(rows["term"], item_terms.dictionary), np.int64)
    positions, counts = flatten_list_array(rows["positions"])
    postings = np.r_[
        np.sort(_encode_postings(np.repeat(term_ids, counts), positions)),
        np.iinfo(np.int64).max,
    ]
    term_freqs = np.zeros(len(item_terms.dictionary), np.int64)
    term_freqs[term_ids] = counts

    item_lengths = np.diff(item_bounds)
    item_idx, item_start = ragged_indices(
        np.maximum(item_lengths - window_words + 1, np.minimum(item_lengths, 1))
    )
    first_word = item_bounds[item_idx] + item_start
    window_sizes = np.minimum(item_lengths[item_idx], window_words)
    query_term_ids = item_terms.indices.to_numpy().astype(np.int64)
    missing_cumsum = np.r_[0, np.cumsum(term_freqs[query_term_ids] == 0)]
    candidates = np.flatnonzero(
        missing_cumsum[first_word] == missing_cumsum[first_word + window_sizes]
    )
    term_offsets = np.minimum(
        np.arange(window_words), window_sizes[candidates, None] - 1
    )
    terms = query_term_ids[first_word[candidates, None] + term_offsets]

    for batch in pieces(
        term_freqs[terms].min(axis=1) * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        windows = _QueryWindows(terms[batch], term_offsets[batch])
        window_idx, start = _intersect_postings(postings, term_freqs, windows, slop)
        end = _find_match_ends(postings, windows, window_idx, start)
        window_idx = candidates[batch][window_idx]
        doc_idx = np.searchsorted(document_bounds, start, "right") - 1
        is_match = (end - start <= window_sizes[window_idx] + slop) & (
            end <= document_bounds[doc_idx + 1]
        )
        window_idx = window_idx[is_match]
        start = start[is_match]
        end = end[is_match]
        if merge:
            window_idx, start, end = _merge_overlapping_matches(
                item_idx[window_idx], window_idx, start, end
            )
        doc_idx = np.searchsorted(document_bounds, start, "right") - 1
        yield pa.record_batch(
            {
                "row_no": sentinel_row["segment"][0].as_py() + doc_idx,
                "doc_id": doc_ids.take(doc_idx),
                "item_id": item_ids.take(item_idx[window_idx]),
                "item_start": item_start[window_idx],
                "start": start - document_bounds[doc_idx],
                "end": end - document_bounds[doc_idx],
            }
        )


def _merge_overlapping_matches(
    item_idx: np.ndarray, window_idx: np.ndarray, start: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each item's overlapping matches, returning the minimum window index, start and end of each merged range.

    Adjacent matches that do not overlap are not merged, since they may belong to different documents.
    """
    order = np.argsort(_encode_postings(item_idx, start))
    item_idx, window_idx, start, end = (
        values[order] for values in (item_idx, window_idx, start, end)
    )
    prev_max_end = np.maximum.accumulate(np.r_[0, _encode_postings(item_idx, end)])[:-1]
    group_starts = np.flatnonzero(_encode_postings(item_idx, start) >= prev_max_end)
    return (
        np.minimum.reduceat(window_idx, group_starts),
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )


def _next_position(
    postings: np.ndarray, term_ids: np.ndarray, min_positions: np.ndarray
) -> np.ndarray:
    """Return each term's first position at or after `min_positions`, or a value past any segment's end if none."""
    positions = postings[
        np.searchsorted(postings, _encode_postings(term_ids, min_positions))
    ] - _encode_postings(term_ids, 0)
    return np.minimum(positions, np.iinfo(np.int32).max)


def _intersect_postings(
    postings: np.ndarray, term_freqs: np.ndarray, windows: _QueryWindows, slop: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices and start positions where every term occurs at its offset, allowing for `slop`.

    Candidate starts are generated from each window's rarest term, then filtered by the other terms in order of
    increasing frequency.
    """
    freq_order = np.argsort(term_freqs[windows.terms], axis=1)
    terms, term_offsets = (
        np.take_along_axis(matrix, freq_order, axis=1) for matrix in windows
    )
    window_idx, posting_idx = ragged_indices(term_freqs[terms[:, 0]])
    list_start = _encode_postings(terms[:, 0], 0)
    latest_start = (
        postings[np.searchsorted(postings, list_start)[window_idx] + posting_idx]
        - (list_start + term_offsets[:, 0])[window_idx]
    )
    candidates = np.unique(
        _encode_postings(
            window_idx[:, None],
            np.maximum(latest_start[:, None] - np.arange(slop + 1), 0),
        )
    )
    window_idx, start = np.divmod(candidates, 1 << 32)
    for rank in range(terms.shape[1]):
        offset = term_offsets[window_idx, rank]
        gap = _next_position(postings, terms[window_idx, rank], start + offset) - (
            start + offset
        )
        is_present = gap <= np.where(offset == 0, 0, slop)
        window_idx = window_idx[is_present]
        start = start[is_present]
    return window_idx, start


def _find_match_ends(
    postings: np.ndarray,
    windows: _QueryWindows,
    window_idx: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Return the exclusive end of the match from each start, greedily matching each term at its earliest position."""
    position = start
    for column in range(1, windows.terms.shape[1]):
        advance = (
            windows.steps[window_idx, column] - windows.steps[window_idx, column - 1]
        )
        position = _next_position(
            postings, windows.terms[window_idx, column], position + advance
        )
    return position + 1
