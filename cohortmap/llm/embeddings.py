"""Find near-duplicate vectors by cosine similarity, using quantized codes to select candidates for exact verification.

1. Deduplicate identical vectors and store each distinct vector with its binary code.
2. Partition each label into cells using random projections around its centroid. A vector is assigned to the cell of
   its highest-scoring direction and to all cells within a margin of it, so that near duplicates share a cell. Each
   pair is compared only in the first cell it shares.
3. Shuffle only the codes to the cells. A cell that is too large for one task is split into blocks, and each pair of
   blocks forms a tile. Within a tile, similarity estimates and their confidence bounds prune nearly all pairs.
4. Fetch full vectors only for the candidate pairs and compute their exact similarity. Each tile returns per-vector
   link counts and a spanning forest, never the pairs themselves.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    when,
    xxhash64,
)

from cohortmap.llm import binary_codes
from cohortmap.llm.batches import (
    to_utf8_bytes,
    as_lists,
    flatten_list_array,
    map_batches,
    ragged_indices,
)
from cohortmap.llm.components import with_components
from cohortmap.operators.joins import lookup_join
from cohortmap.sources.workspace import materialize

_MAX_DIRECTIONS = 1024
_VECTOR_BATCH_SIZE = 2048

# In standard errors: the margin for assigning additional cells, and the width of an estimate's confidence bound. A pair
# exactly at the threshold shares no cell about once in 100,000, and is wrongly pruned less than once in 10 million.
_CELL_MARGIN, _CONFIDENCE = 4, 6

_TILE_KEY = ["space", "cell", "first_block", "second_block"]
_TILE_KEY_SCHEMA = "space long, cell long, first_block int, second_block int"
_ENCODED_SCHEMA = "node long, copies long, space long, cells array<long>, signs binary, factor float, levels binary, step float"


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    cell_size: int = 512,
    block_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link rows that have the same `label` and an `embedding` cosine similarity of at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (the number of other rows linked to it) and `component_id`
    (the smallest id in its connected component). Every link meets the threshold in double precision.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros or contains a null,
    infinite or NaN value. Vectors of different lengths are never linked. Rows with duplicate or null ids are treated
    like any other row, and empty input produces empty output.

    Each cell is the primary cell for about `cell_size` vectors, and a task holds at most two blocks.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be from -1 to 1")
    vectors = vectors.select(col("vec_id").cast("long"), "label", "embedding")
    is_valid = expr(
        """label IS NOT NULL AND exists(embedding, x -> x != 0)
        AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('inf'))"""
    ).eqNullSafe(True)
    content_hash = concat_ws(
        "/", *[xxhash64(lit(salt), "label", "embedding") for salt in range(2)]
    ).alias("content")
    hashed_rows = materialize(
        vectors.select("vec_id", when(is_valid, content_hash).alias("content"))
    )

    distinct_vectors = (
        vectors.filter(is_valid)
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"))
    )
    node_id = monotonically_increasing_id()
    space_key = xxhash64("label", size("embedding"))
    distinct_vectors = materialize(
        distinct_vectors.select(
            node_id.alias("node"),
            content_hash,
            space_key.alias("space"),
            "embedding",
            "copies",
        )
    )

    with_centroids = lookup_join(
        distinct_vectors.drop("content"),
        materialize(_compute_centroids(distinct_vectors)),
        "space",
    )
    encode = partial(
        _encode_vectors, threshold=threshold, cell_size=cell_size, seed=seed
    )
    encoded = materialize(map_batches(with_centroids, encode, _ENCODED_SCHEMA))
    edges = _find_similarity_edges(
        encoded, distinct_vectors.select("node", "embedding"), threshold, block_size
    )

    link_counts = distinct_vectors.join(
        edges.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    link_counts = link_counts.selectExpr(
        "content", "node", "copies - 1 + zeroifnull(links) AS n_links"
    )
    valid_rows = materialize(
        lookup_join(
            hashed_rows.filter("content IS NOT NULL"), link_counts, "content"
        ).drop("content")
    )
    components = with_components(
        valid_rows, edges.filter("node != parent").select("node", "parent"), "vec_id"
    )
    invalid_rows = hashed_rows.filter("content IS NULL").selectExpr(
        "vec_id", "0L", "vec_id AS component_id"
    )
    return components.select("vec_id", "n_links", "component_id").union(invalid_rows)


def _compute_centroids(distinct_vectors: DataFrame) -> DataFrame:
    """Return the vector `count` and the mean unit vector (`centre`) of each `space`.

    Real embeddings are concentrated in a narrow cone. Without centring, they would all fall into the same few cells.
    """

    def compute_partial_sums(batch: pa.RecordBatch) -> Iterator[dict]:
        for rows in _split_batch_by_group(
            batch, flatten_list_array(batch["embedding"])[1]
        ):
            spaces, row_space_idx = np.unique(rows["space"], return_inverse=True)
            vectors = _get_unit_vectors(rows)
            totals = np.zeros((len(spaces), vectors.shape[1]))
            np.add.at(totals, row_space_idx, vectors)
            space_idx, axis = np.indices(totals.shape).reshape(2, -1)
            yield {
                "space": spaces[space_idx],
                "axis": axis,
                "total": totals.ravel(),
                "count": np.bincount(row_space_idx)[space_idx],
            }

    return (
        map_batches(
            distinct_vectors.select("space", "embedding"),
            compute_partial_sums,
            "space long, axis int, total double, count long",
        )
        .groupBy("space", "axis")
        .agg(
            expr("round(sum(total) / sum(count), 4) AS mean"),
            F.sum("count").alias("count"),
        )
        .groupBy("space", "count")
        .agg(expr("sort_array(collect_list(struct(axis, mean))).mean AS centre"))
    )


def _find_similarity_edges(
    encoded: DataFrame, embeddings: DataFrame, threshold: float, block_size: int
) -> DataFrame:
    """Return each linked `node` per tile, with its `links` count and the smallest node connected to it as `parent`."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _find_candidate_pairs(tile, threshold)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, threshold)

    cell_assignments = encoded.withColumn("cell", explode("cells")).withColumn(
        "cell_key", xxhash64("space", "cell")
    )
    cell_sizes = cell_assignments.groupBy("cell_key").count().filter("count > 1")
    tiles = (
        lookup_join(cell_assignments, cell_sizes, "cell_key")
        .withColumn("blocks", ceil(col("count") / block_size).cast("int"))
        .withColumn("block", pmod(F.hash("node"), "blocks"))
        .withColumn("facing", explode(expr("sequence(0, blocks - 1)")))
        .withColumns(
            {
                "first_block": least("block", "facing"),
                "second_block": greatest("block", "facing"),
            }
        )
        .drop("cell_key", "count", "blocks", "facing")
    )
    candidates = tiles.groupBy(_TILE_KEY).applyInArrow(
        find_candidates, f"{_TILE_KEY_SCHEMA}, node long, copies long, partners binary"
    )
    with_embeddings = candidates.join(embeddings, "node")
    return materialize(
        with_embeddings.groupBy(_TILE_KEY).applyInArrow(
            verify_candidates, "node long, parent long, links long"
        )
    )


def _split_batch_by_group(
    batch: pa.RecordBatch, group_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices of bounded size whose rows all have the same group key."""
    for key in np.unique(group_keys):
        group = batch.filter(group_keys == key)
        yield from (
            group.slice(start, _VECTOR_BATCH_SIZE)
            for start in range(0, len(group), _VECTOR_BATCH_SIZE)
        )


def _encode_vectors(
    batch: pa.RecordBatch, threshold: float, cell_size: int, seed: int
) -> Iterator[dict]:
    dims = flatten_list_array(batch["embedding"])[1]
    rotations = {
        dim: binary_codes.random_rotation_matrix(dim, seed)
        for dim in np.unique(dims).tolist()
    }
    for rows in _split_batch_by_group(
        batch, (dims << 40) + (batch["count"].to_numpy() - 1) // cell_size
    ):
        vectors = _get_unit_vectors(rows)
        cell_count = math.ceil(rows["count"][0].as_py() / cell_size)
        codes = binary_codes.encode(vectors @ rotations[vectors.shape[1]], seed)
        centred = vectors - flatten_list_array(rows["centre"])[0].reshape(vectors.shape)
        yield {
            **{column: rows[column] for column in ("node", "copies", "space")},
            "cells": assign_cells(centred, cell_count, threshold, seed),
            "signs": list(map(bytes, codes.signs)),
            "factor": codes.factor,
            "levels": list(map(bytes, codes.levels)),
            "step": codes.step,
        }


def _get_unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return binary_codes.l2_normalize(
        flatten_list_array(rows["embedding"])[0].reshape(len(rows), -1)
    )


def assign_cells(
    vectors: np.ndarray, cell_count: int, threshold: float, seed: int
) -> pa.ListArray:
    """Assign each unit vector, centred on any common point, to one or more of about `cell_count` cells.

    Very large cell counts use several rounds of partitioning. Two vectors are meant to share the cell that scores
    highest for their midpoint. With Gaussian directions, the gap between that cell's score and either vector's best
    score has a standard error of at most sqrt(1 - threshold).
    """
    n_rounds = max(math.ceil(math.log(cell_count, _MAX_DIRECTIONS)), 1)
    n_directions = math.ceil(cell_count ** (1 / n_rounds))
    vector_idx = np.arange(len(vectors))
    cell_ids = np.zeros(len(vectors), np.int64)
    for round_idx in range(n_rounds):
        scores = (
            vectors
            @ np.random.default_rng([seed, 2, round_idx])
            .normal(size=(n_directions, vectors.shape[1]))
            .T
        )
        is_close = (
            scores
            >= scores.max(axis=1, keepdims=True)
            - _CELL_MARGIN * math.sqrt(1 - threshold)
            - 1e-9
        )
        assignment_idx, direction_idx = np.nonzero(is_close[vector_idx])
        vector_idx = vector_idx[assignment_idx]
        cell_ids = cell_ids[assignment_idx] * n_directions + direction_idx
    return as_lists(cell_ids, np.bincount(vector_idx, minlength=len(vectors)))


def _find_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    """Return the vectors in pairs that may reach the threshold, each with a `partners` bitmap over the returned rows."""
    tile = tile.sort_by("node")
    block_ids = tile["block"].to_numpy()
    left, right = (
        np.flatnonzero(block_ids == tile[side][0].as_py())
        for side in ("first_block", "second_block")
    )
    left_codes = _get_quantized_vectors(tile, left)
    right_codes = _get_quantized_vectors(tile, right)
    lower_bounds = threshold - binary_codes.error_bound(
        left_codes, right_codes, threshold, _CONFIDENCE
    )
    is_candidate = (
        binary_codes.estimate_inner_products(left_codes, right_codes)
        >= lower_bounds[:, None]
    )
    if tile["first_block"][0] == tile["second_block"][0]:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left, right = left[row_mask], right[col_mask]
    is_candidate = is_candidate[np.ix_(row_mask, col_mask)] & ~_shares_earlier_cell(
        tile, left, right
    )

    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    candidate_idx = np.union1d(left[row_mask], right[col_mask])
    adjacency = np.zeros((len(candidate_idx), len(candidate_idx)), bool)
    adjacency[
        np.ix_(
            candidate_idx.searchsorted(left[row_mask]),
            candidate_idx.searchsorted(right[col_mask]),
        )
    ] = is_candidate[np.ix_(row_mask, col_mask)]
    bitmaps = pa.array(map(bytes, np.packbits(adjacency, axis=1)), pa.binary())
    return (
        tile.select([*_TILE_KEY, "node", "copies"])
        .take(candidate_idx)
        .append_column("partners", bitmaps)
    )


def _get_quantized_vectors(
    tile: pa.Table, row_idx: np.ndarray
) -> binary_codes.QuantizedVectors:
    signs, levels = (
        np.frombuffer(b"".join(to_utf8_bytes(tile[column])), dtype).reshape(
            len(tile), -1
        )[row_idx]
        for column, dtype in (("signs", np.uint8), ("levels", np.int8))
    )
    return binary_codes.QuantizedVectors(
        signs,
        tile["factor"].to_numpy()[row_idx],
        levels,
        tile["step"].to_numpy()[row_idx],
    )


def _shares_earlier_cell(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the (left, right) row pairs that share a cell with a lower id than this tile's cell."""
    cells, counts = flatten_list_array(tile["cells"])
    row_idx = ragged_indices(counts)[0]
    is_relevant = (cells < tile["cell"][0].as_py()) & np.isin(
        row_idx, np.r_[left, right]
    )
    earlier_cells, member_counts = np.unique_counts(cells[is_relevant])
    shared_cells = np.sort(earlier_cells[member_counts > 1])
    is_relevant &= np.isin(cells, shared_cells)
    membership = np.zeros((len(tile), len(shared_cells)), np.float32)
    membership[row_idx[is_relevant], shared_cells.searchsorted(cells[is_relevant])] = 1
    return membership[left] @ membership[right].T > 0


def _verify_candidate_pairs(tile: pa.Table, threshold: float) -> pa.Table:
    tile = tile.sort_by("node")
    vectors = _get_unit_vectors(tile)
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    link_counts = np.zeros(len(tile), np.int64)
    parent = np.arange(len(tile))
    for row, bitmap in enumerate(to_utf8_bytes(tile["partners"])):
        neighbours = np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))
        neighbours = neighbours[vectors[neighbours] @ vectors[row] >= threshold]
        link_counts[row] += copies[neighbours].sum()
        link_counts[neighbours] += copies[row]
        if (parent[neighbours] != parent[row]).any():
            roots = np.append(parent[neighbours], parent[row])
            parent[np.isin(parent, roots)] = roots.min()
    return pa.table(
        {"node": nodes, "parent": nodes[parent], "links": link_counts}
    ).filter(link_counts > 0)
