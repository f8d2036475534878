"""Document keys, and helpers for joining per-document results back to the source rows."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    crc32,
    inline,
    struct,
    xxhash64,
)

from cohortmap.llm.batches import as_lists, flatten_list_array, ragged_indices, text_udf
from cohortmap.llm.words import TokenizedTexts

KEY_TYPE = "struct<doc_id: long, text_hash: long>"


def select_text_columns(
    documents_df: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Select only the columns an operator reads, to avoid name collisions with its intermediate columns."""
    return documents_df.select(
        col("doc_id").cast("long"), col("text").cast("string"), *extra_columns
    )


def document_key() -> Column:
    """Build a non-null join key from the id and a text hash, which distinguishes rows with duplicate or null ids.

    The type exactly matches that of a key read from storage. Otherwise a join would cast it and lose its partitioning.
    """
    return (
        struct("doc_id", xxhash64(col("text").cast("string")))
        .cast(KEY_TYPE)
        .alias("key")
    )


def join_document_results(
    documents_df: DataFrame, results_df: DataFrame, how: str
) -> DataFrame:
    """Pack each row into a `document` struct and join it to the per-document results on `key`.

    Results grow with the corpus, so use a sort-merge join and never broadcast them, even if their files look small.
    """
    packed_df = documents_df.select(document_key(), struct("*").alias("document"))
    return packed_df.join(results_df.hint("merge"), "key", how)


def in_fold(num_folds: int, fold: int) -> Column:
    """Test whether the CRC-32 of the id's decimal string, modulo `num_folds`, is `fold`. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def with_excerpts(
    spans_df: DataFrame, documents_df: DataFrame, join_column: str
) -> DataFrame:
    """Add each span's `text`, covering the 0-based word range [`start`, `end`), and its document's `key`.

    `join_column` is the column of `spans_df` that identifies the document: `doc_id` or `key`. Spans are grouped by
    document before the join, so a long text is read only once regardless of how many spans it has.
    """
    join_key = document_key() if join_column == "key" else col("doc_id")
    span_columns = [column for column in spans_df.columns if column != "key"]
    grouped_spans_df = spans_df.groupBy(col(join_column).alias("owner")).agg(
        collect_list(struct(*span_columns)).alias("spans")
    )
    joined_df = (
        select_text_columns(documents_df, join_key.alias("owner"))
        .join(grouped_spans_df, "owner")
        .select("owner", document_key(), "text", "spans")
        .dropDuplicates(["owner", "key"])
    )
    excerpts = text_udf(_extract_excerpts, "array<string>")(
        "text", "spans.start", "spans.end"
    )
    return (
        joined_df.select("key", "spans", excerpts.alias("text"))
        .select("key", inline(arrays_zip("spans", "text")))
        .select("key", "spans.*", "text")
    )


def _extract_excerpts(
    texts: pa.Array, starts: pa.ListArray, ends: pa.ListArray
) -> pa.ListArray:
    words = TokenizedTexts(texts)
    (flat_starts, counts), (flat_ends, _) = flatten_list_array(
        starts
    ), flatten_list_array(ends)
    text_indices, _ = ragged_indices(counts)
    spans = zip(
        words.bounds[text_indices] + flat_starts,
        np.minimum(
            words.bounds[text_indices] + flat_ends, words.bounds[text_indices + 1]
        )
        - 1,
    )
    excerpts = [
        words.data[words.starts[first] : words.ends[last]] if first <= last else b""
        for first, last in spans
    ]
    return as_lists(pa.array(excerpts, pa.binary()).view(pa.string()), counts)
