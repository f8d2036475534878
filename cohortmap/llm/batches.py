"""Helpers for running NumPy code on size-bounded chunks inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Spark sizes batches by row count, but intermediate arrays grow with the text and take about 20x its size.
CHUNK_BYTES = 1 << 20


def pieces(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into consecutive chunks whose total size, excluding each chunk's last row, is below `max_size`."""
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // max_size
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    return [slice(start, end) for start, end in pairwise(bounds)]


def _get_text_chunk_slices(texts: pa.Array, max_bytes: int) -> list[slice]:
    return pieces(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def text_udf(func: Callable[..., pa.Array], return_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` on chunks of its input columns. The first column must be the text."""

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[chunk] for column in columns))
            for chunk in _get_text_chunk_slices(columns[0], CHUNK_BYTES)
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_chunks, return_type)


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Mapping]], schema: str
) -> DataFrame:
    """Map each record batch to zero or more batches, which `func` returns as mappings of column name to array."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for columns in func(batch):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of about `chunk_bytes` of `text` to one output batch. Individual texts are never split."""
    return map_batches(
        df,
        lambda batch: (
            func(batch[chunk])
            for chunk in _get_text_chunk_slices(batch["text"], chunk_bytes)
        ),
        schema,
    )


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within that segment, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(counts)), counts)
    return segment_ids, np.arange(len(segment_ids)) - offsets(counts)[segment_ids]


def as_lists(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets(counts), values)


def flatten_list_array(
    lists: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Null lists are treated as empty."""
    return np.asarray(pc.list_flatten(lists)), np.asarray(
        pc.list_value_length(lists).fill_null(0), np.int64
    )


def to_utf8_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
