"""Executor-side shapefile ingestion: split file sets into chunks and decode them.

This module has no imports from the rest of the package, so it can be shipped to executors with the job.
"""

import struct
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Constants from the shapefile and dBASE III format specifications.
_SHAPE_TYPE_NULL = 0
_SHAPE_TYPE_POLYGON = 5
_SHP_HEADER_BYTES = 100
_SHX_ENTRY_BYTES = 8
_DBF_DESCRIPTOR_BYTES = 32
_DBF_HEADER_TERMINATOR = 0x0D
_DBF_DELETED_FLAG = ord("*")

_INDEX_BYTES_PER_READ = 1 << 20


def _iter_record_offsets(shp: bytes, offset: int = 0) -> Iterator[int]:
    while offset < len(shp):
        yield offset
        offset += 8 + 2 * struct.unpack_from(">I", shp, offset + 4)[0]


def _parse_shapes(file_stem: str, shp: bytes) -> Iterator[list[np.ndarray] | None]:
    """Yield each record's rings as arrays of (x, y), or None for a null shape."""
    for offset in _iter_record_offsets(shp):
        (shape_type,) = struct.unpack_from("<i", shp, offset + 8)
        if shape_type == _SHAPE_TYPE_NULL:
            yield None
        elif shape_type == _SHAPE_TYPE_POLYGON:
            num_rings, num_points = struct.unpack_from("<II", shp, offset + 44)
            ring_starts = np.frombuffer(shp, "<i4", num_rings, offset + 52)
            xy = np.frombuffer(
                shp, "<f8", 2 * num_points, offset + 52 + 4 * num_rings
            ).reshape(-1, 2)
            yield np.split(xy, ring_starts[1:]) if num_rings else None
        else:
            raise ValueError(
                f"{file_stem}.shp holds a shape of type {shape_type}, which is neither polygon nor null"
            )


def _parse_dbf_records(
    dbf: bytes, encoding: str
) -> Iterator[list[tuple[str, str | None]] | None]:
    """Yield each record's fields as (name, trimmed value) pairs, or None for a deleted record."""
    header_bytes, record_bytes = struct.unpack_from("<HH", dbf, 8)
    field_slices, field_offset = {}, 1
    for offset in range(_DBF_DESCRIPTOR_BYTES, header_bytes, _DBF_DESCRIPTOR_BYTES):
        if dbf[offset] == _DBF_HEADER_TERMINATOR:
            break
        field_slices[dbf[offset : offset + 11].split(b"\0")[0].decode(encoding)] = (
            slice(field_offset, field_offset + dbf[offset + 16])
        )
        field_offset += dbf[offset + 16]
    for offset in range(header_bytes, len(dbf), record_bytes):
        record = dbf[offset : offset + record_bytes]
        if record[0] == _DBF_DELETED_FLAG:
            yield None
        else:
            values = (
                record[field_slice].decode(encoding, "replace").strip(" \0")
                for field_slice in field_slices.values()
            )
            yield [(name, value or None) for name, value in zip(field_slices, values)]


def _parse_encoding(cpg: bytes | None) -> str:
    name = cpg.decode("ascii").strip() if cpg else ""
    return f"cp{name}" if name.isdigit() else name or "utf-8"


def _build_geometry_array(shapes: list[list[np.ndarray] | None]) -> pa.Array:
    """Build a nested Arrow list array from offsets to avoid creating a Python object per point."""

    def build_offsets(groups) -> pa.Array:
        return pa.array(np.cumsum([0, *map(len, groups)]), pa.int32())

    rings = [ring for shape in shapes for ring in shape or ()]
    xy = np.concatenate([np.empty((0, 2)), *rings])
    points = pa.StructArray.from_arrays([xy[:, 0], xy[:, 1]], ["x", "y"])
    return pa.ListArray.from_arrays(
        build_offsets([shape or () for shape in shapes]),
        pa.ListArray.from_arrays(build_offsets(rings), points),
        mask=pa.array([shape is None for shape in shapes], pa.bool_()),
    )


@contextmanager
def _wrap_read_errors(file_stem: str) -> Iterator[None]:
    try:
        yield
    except (struct.error, LookupError, ValueError) as exc:
        raise ValueError(f"Cannot read shapefile {file_stem}: {exc}") from exc


def _split_into_chunks(
    file_stem: str, shp: bytes, dbf: bytes | None, cpg: bytes | None, portion_bytes: int
) -> Iterator[dict]:
    """Yield chunks of shapes and their attributes, each with a copy of the .dbf header. Only lengths are parsed."""
    if dbf is None:
        raise ValueError(f"{file_stem}.shp has no {file_stem}.dbf")
    with _wrap_read_errors(file_stem):
        offsets = [*_iter_record_offsets(shp, _SHP_HEADER_BYTES), len(shp)]
        encoding = _parse_encoding(cpg)
        num_records, header_bytes, record_bytes = struct.unpack_from("<IHH", dbf, 4)
        num_records = min(
            num_records, (len(dbf) - header_bytes) // max(record_bytes, 1)
        )
    if num_records != len(offsets) - 1:
        raise ValueError(
            f"{file_stem}.shp has {len(offsets) - 1} records, but its .dbf has {num_records}"
        )
    chunk_starts = np.flatnonzero(
        np.diff(np.array(offsets[:-1]) // portion_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*chunk_starts, num_records]):
        yield {
            "file_stem": [file_stem],
            "records_before": pa.array([start], pa.int32()),
            "shp": [shp[offsets[start] : offsets[end]]],
            "dbf": [
                dbf[:header_bytes]
                + dbf[
                    header_bytes
                    + start * record_bytes : header_bytes
                    + end * record_bytes
                ]
            ],
            "encoding": [encoding],
        }


def _parse_chunk(
    file_stem: str, records_before: int, shp: bytes, dbf: bytes, encoding: str
) -> pa.RecordBatch:
    with _wrap_read_errors(file_stem):
        shapes = list(_parse_shapes(file_stem, shp))
        attributes = list(_parse_dbf_records(dbf, encoding))
    active_indices = [i for i, fields in enumerate(attributes) if fields is not None]
    return pa.record_batch(
        {
            "file_stem": pa.array([file_stem] * len(active_indices), pa.string()),
            "record_no": pa.array(
                [records_before + i + 1 for i in active_indices], pa.int32()
            ),
            "attributes": pa.array(
                [attributes[i] for i in active_indices],
                pa.map_(pa.string(), pa.string()),
            ),
            "geometry": _build_geometry_array([shapes[i] for i in active_indices]),
        }
    )


def _iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    )


def split_file_sets(
    batches: Iterator[pa.RecordBatch], portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split (`file_stem`, `shp`, `dbf`, `cpg`) rows into chunks with about `portion_bytes` of shape data each."""
    for file_set in _iter_batch_rows(batches):
        yield from map(
            pa.record_batch, _split_into_chunks(**file_set, portion_bytes=portion_bytes)
        )


def decode_portions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode chunks into one row per non-deleted record."""
    return (_parse_chunk(**chunk) for chunk in _iter_batch_rows(batches))


def _read_shx_offsets(store: FileSystem, path: str) -> Iterator[int]:
    with store.open_input_file(path) as shx:
        shx.read(_SHP_HEADER_BYTES)
        while entries := shx.read(_INDEX_BYTES_PER_READ):
            yield from (
                2 * word_offset
                for (word_offset,) in struct.iter_unpack(">I4x", entries)
            )


def _scan_shp_offsets(store: FileSystem, path: str) -> Iterator[int]:
    """Yield the record offsets of a .shp file with no usable index, reading only the record headers."""
    with store.open_input_file(path) as shp:
        offset, file_size = _SHP_HEADER_BYTES, shp.size()
        while offset < file_size:
            yield offset
            offset += 8 + 2 * struct.unpack(">4xI", shp.read_at(8, offset))[0]


def _iter_chunk_boundaries(
    starts: Iterable[int], end: int, record_bytes: int, portion_bytes: int
) -> Iterator[tuple[int, int]]:
    """Yield (record index, .shp byte offset) at the start of each chunk and at the end of the last one."""
    num_records, next_boundary = 0, 0
    for offset in starts:
        if (total_bytes := offset + num_records * record_bytes) >= next_boundary:
            yield num_records, offset
            next_boundary = total_bytes + portion_bytes
        num_records += 1
    yield num_records, end


def _plan_byte_ranges(
    store: FileSystem,
    portion_bytes: int,
    file_stem: str,
    shp: str,
    shx: str | None,
    dbf: str | None,
    cpg: str | None,
) -> Iterator[dict]:
    if dbf is None:
        raise ValueError(f"{file_stem}.shp has no {file_stem}.dbf")
    with _wrap_read_errors(file_stem), store.open_input_file(dbf) as dbf_file:
        num_records, header_bytes, record_bytes = struct.unpack(
            "<4xIHH", dbf_file.read(12)
        )
        num_records = min(
            num_records, (dbf_file.size() - header_bytes) // max(record_bytes, 1)
        )
        encoding = _parse_encoding(
            cpg and _read(store, cpg, (0, store.get_file_info(cpg).size))
        )
        is_indexed = (
            shx
            and store.get_file_info(shx).size
            == _SHP_HEADER_BYTES + num_records * _SHX_ENTRY_BYTES
        )
        offsets = (
            _read_shx_offsets(store, shx)
            if is_indexed
            else _scan_shp_offsets(store, shp)
        )
        boundaries = list(
            _iter_chunk_boundaries(
                offsets, store.get_file_info(shp).size, record_bytes, portion_bytes
            )
        )
        if boundaries[0][1] > _SHP_HEADER_BYTES:
            raise ValueError("its .shx does not match its .shp")
    if num_records != boundaries[-1][0]:
        raise ValueError(
            f"{file_stem}.shp has {boundaries[-1][0]} records, but its .dbf has {num_records}"
        )
    for (start_record, start_offset), (end_record, end_offset) in pairwise(boundaries):
        yield {
            "file_stem": [file_stem],
            "records_before": [start_record],
            "records": [end_record - start_record],
            "shp": [shp],
            "shp_span": [[start_offset, end_offset]],
            "dbf": [dbf],
            "dbf_spans": [
                [
                    [0, header_bytes],
                    [
                        header_bytes + i * record_bytes
                        for i in (start_record, end_record)
                    ],
                ]
            ],
            "encoding": [encoding],
        }


def _read(store: FileSystem, path: str, *byte_ranges: tuple[int, int]) -> bytes:
    with store.open_input_file(path) as file:
        return b"".join(
            file.read_at(end - start, start)
            for start, end in byte_ranges
            if end > start
        )


def plan_ranges(
    batches: Iterator[pa.RecordBatch], store: FileSystem, portion_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Turn rows of `file_stem` and component file paths into byte ranges totaling about `portion_bytes` per chunk."""
    for paths in _iter_batch_rows(batches):
        yield from map(
            pa.record_batch, _plan_byte_ranges(store, portion_bytes, **paths)
        )


def decode_ranges(
    batches: Iterator[pa.RecordBatch], store: FileSystem
) -> Iterator[pa.RecordBatch]:
    """Read byte ranges and decode them into one row per non-deleted record."""
    for chunk in _iter_batch_rows(batches):
        with _wrap_read_errors(chunk["file_stem"]):
            shp, dbf = _read(store, chunk["shp"], chunk["shp_span"]), _read(
                store, chunk["dbf"], *chunk["dbf_spans"]
            )
            if sum(1 for _ in _iter_record_offsets(shp)) != chunk["records"]:
                raise ValueError("its .shx does not match its .shp")
        yield _parse_chunk(
            chunk["file_stem"], chunk["records_before"], shp, dbf, chunk["encoding"]
        )
