"""Near-duplicate detection with SimHash, using a similarity join on a binary trie of fingerprints.

Pairs of trie nodes are traversed together, and a pair is pruned once the Hamming distance between its prefixes
exceeds the threshold. Pairs with a large node are expanded with Spark joins. Once both nodes are small, a single
task finishes the traversal locally.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    shiftrightunsigned,
    sort_array,
    struct,
)

from cohortmap.frames import union_all
from cohortmap.llm.batches import (
    to_utf8_bytes,
    flatten_list_array,
    map_batches,
    offsets,
    pieces,
    text_udf,
)
from cohortmap.llm.components import EDGE_SCHEMA, spanning_forest, with_components
from cohortmap.llm.documents import (
    document_key,
    select_text_columns,
    join_document_results,
)
from cohortmap.operators.joins import lookup_join
from cohortmap.sources.workspace import materialize

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16
_NODE_PAIR_BATCH_SIZE = 1 << 15

# Number of trie levels Spark descends before recomputing node sizes.
_BITS_PER_STEP = 4


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash fingerprint: the bitwise majority of its shingles' XXH64 hashes.

    A shingle is `shingle_words` ASCII-lowercased words joined by spaces; repeated shingles count each time. A shorter
    text forms a single shingle. A text that is null or has no words gets fingerprint zero.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_fingerprint(text.lower().split(), shingle_words)
                for text in to_utf8_bytes(texts)
            ],
            pa.int64(),
        )

    return text_udf(compute_fingerprints, "long")(text)


def _compute_fingerprint(words: list[bytes], shingle_words: int) -> int:
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for batch_start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(
            hashes[batch_start : batch_start + _SHINGLE_BATCH_SIZE].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    node_size: int = 50_000,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row: `doc_id`, `key`, `fingerprint`, the group's minimum fingerprint as `root`, and its
    minimum id as `component_id`. Texts without words have fingerprint zero and are linked like any other. Rows with a
    null or duplicate id are grouped by their own text; a group with only null ids has a null `component_id`. Tied bits
    resolve to 0, texts are never truncated, and empty input produces empty output.
    """
    fingerprint = simhash("text", shingle_words)
    fingerprints = materialize(
        select_text_columns(documents).select(
            "doc_id", document_key(), fingerprint.alias("node")
        )
    )
    edges = find_hamming_edges(
        fingerprints.select(col("node").alias("fingerprint")), max_distance, node_size
    )
    return with_components(fingerprints, edges, "doc_id").selectExpr(
        "doc_id", "key", "node AS fingerprint", "root", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each SimHash group, preserving all columns."""
    groups = group_by_simhash(documents, shingle_words, max_distance)
    representative_keys = (
        groups.filter("doc_id <=> component_id")
        .groupBy("root")
        .agg(F.min("key").alias("key"))
    )
    return (
        join_document_results(documents, representative_keys, "inner")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, node_size: int
) -> DataFrame:
    """Return edges (`node`, `parent`) with the same connected components as all pairs within `max_distance` bits.

    Nothing can be pruned near the root of a trie. By the pigeonhole principle, however, two near fingerprints match in
    at least one of `max_distance + 1` bit blocks. Each block therefore gets its own trie, with fingerprints rotated to
    put that block first, and traversal starts below the block with each node paired only with itself. No task receives
    a node with more than `node_size` leaves.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS or node_size < 1:
        raise ValueError("max_distance must be from 0 to 63, and node_size at least 1")
    block_bits = depth = _FINGERPRINT_BITS // (max_distance + 1)
    rotations = array(
        *[lit(block_bits * trie_idx) for trie_idx in range(max_distance + 1)]
    )
    leaves = materialize(fingerprints.select("fingerprint").distinct()).withColumn(
        "turn", explode(rotations)
    )
    leaves = leaves.withColumn(
        "path",
        expr("shiftleft(fingerprint, turn) | shiftrightunsigned(fingerprint, -turn)"),
    )

    nodes = _count_leaves_per_node(leaves, depth)
    pairs = nodes.filter("leaves > 1").selectExpr(
        "node AS one", "node AS other", "leaves AS largest"
    )
    edge_dfs = []
    while True:
        pairs = materialize(pairs)
        small_pairs = pairs.filter(col("largest") <= node_size)
        large_pairs = pairs.filter(col("largest") > node_size)
        traverse = partial(
            _traverse_node_pairs,
            depth=depth,
            max_distance=max_distance,
            node_size=node_size,
        )
        edge_dfs.append(
            map_batches(
                _with_leaf_paths(
                    small_pairs, _below(leaves, small_pairs, depth), depth
                ),
                traverse,
                EDGE_SCHEMA,
            )
        )
        if large_pairs.isEmpty():
            return union_all(edge_dfs)
        leaves = materialize(_below(leaves, large_pairs, depth))
        pairs = _expand_child_pairs(large_pairs, leaves, depth, max_distance)
        depth = min(depth + _BITS_PER_STEP, _FINGERPRINT_BITS)


def _path_prefix(depth: int) -> Column:
    return shiftrightunsigned("path", _FINGERPRINT_BITS - depth)


def _node_id(depth: int) -> Column:
    """Return the id of a leaf's ancestor node at `depth`."""
    return concat_ws("/", "turn", F.hex(_path_prefix(depth))).alias("node")


def _count_leaves_per_node(
    leaves: DataFrame, depth: int, *extra_keys: Column
) -> DataFrame:
    return leaves.groupBy(_node_id(depth), *extra_keys).agg(count("*").alias("leaves"))


def _below(leaves: DataFrame, pairs: DataFrame, depth: int) -> DataFrame:
    """Filter `leaves` to the descendants of any node in `pairs`."""
    paired_nodes = pairs.select(explode(array("one", "other")).alias("node")).distinct()
    return lookup_join(
        leaves.select("*", _node_id(depth)), paired_nodes, "node", "left_semi"
    ).drop("node")


def _expand_child_pairs(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    """Descend one step and return the descendant pairs whose prefixes are still within `max_distance` bits."""
    child_depth = min(depth + _BITS_PER_STEP, _FINGERPRINT_BITS)
    children = _count_leaves_per_node(
        leaves,
        child_depth,
        _node_id(depth).alias("parent"),
        _path_prefix(child_depth).alias("prefix"),
    )
    for side in ("one", "other"):
        pairs = pairs.join(
            children.select(
                col("parent").alias(side), struct("*").alias(f"{side}_child")
            ),
            side,
        )
    return (
        pairs.filter("one != other OR one_child.node <= other_child.node")
        .filter(
            expr("bit_count(one_child.prefix ^ other_child.prefix)") <= max_distance
        )
        .selectExpr(
            "one_child.node AS one",
            "other_child.node AS other",
            "greatest(one_child.leaves, other_child.leaves) AS largest",
        )
    )


def _with_leaf_paths(pairs: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    """Collect each pair's leaves: `paths` for the first node, `other_paths` for the second (null for self-pairs)."""
    node_paths = leaves.groupBy(_node_id(depth), "turn").agg(
        sort_array(collect_list("path")).alias("paths")
    )
    self_pairs = node_paths.join(
        pairs.filter("one = other").selectExpr("one AS node"), "node", "left_semi"
    )
    cross_pairs = (
        pairs.filter("one != other")
        .join(node_paths.withColumnRenamed("node", "one"), "one")
        .join(node_paths.selectExpr("node AS other", "paths AS other_paths"), "other")
    )
    return union_all([self_pairs, cross_pairs]).select("turn", "paths", "other_paths")


def _traverse_node_pairs(
    batch: pa.RecordBatch, depth: int, max_distance: int, node_size: int
) -> Iterator[dict]:
    """Yield a spanning forest of the near-duplicate leaf pairs for each chunk of node pairs in the batch."""
    sizes = (
        flatten_list_array(batch["paths"])[1]
        + flatten_list_array(batch["other_paths"])[1]
    )
    for chunk in pieces(sizes, node_size):
        (left_paths, left_counts), (right_paths, right_counts) = (
            flatten_list_array(batch[side][chunk]) for side in ("paths", "other_paths")
        )
        paths = np.concatenate([left_paths, right_paths]).view(np.uint64)
        counts = np.concatenate([left_counts, right_counts])
        rotation = np.repeat(
            np.tile(batch["turn"][chunk].to_numpy(), 2), counts
        ).astype(np.uint64)
        fingerprints = (
            (paths >> rotation) | (paths << (-rotation % _FINGERPRINT_BITS))
        ).view(np.int64)
        left_ranges, right_ranges = np.split(
            np.stack([offsets(counts)[:-1], offsets(counts)[1:]]), 2, axis=1
        )
        node_pairs = np.concatenate(
            [left_ranges, np.where(right_counts > 0, right_ranges, left_ranges)]
        )
        forest = spanning_forest(fingerprints[:0], fingerprints[:0])
        for left, right in find_near_leaf_pairs(paths, node_pairs, depth, max_distance):
            left = fingerprints[left]
            right = fingerprints[right]
            forest = spanning_forest(
                np.r_[forest["node"], left], np.r_[forest["parent"], right]
            )
        yield forest


def find_near_leaf_pairs(
    paths: np.ndarray, node_pairs: np.ndarray, depth: int, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Traverse node pairs and yield the indices into `paths` of leaf pairs within `max_distance` bits.

    A node is a sorted range of `paths` that share their first `depth` bits. Each column of `node_pairs` holds the
    start and end indices of two nodes. Traversal is depth-first in batches of limited size to bound memory usage.
    """
    prefix_sums_by_bit: dict[int, np.ndarray] = {}
    stack = [(depth, node_pairs)]
    while stack:
        depth, (left_start, left_end, right_start, right_end) = stack.pop()
        is_leaf_pair = (left_end - left_start == 1) & (right_end - right_start == 1)
        distance = np.bitwise_count(paths[left_start] ^ paths[right_start])
        is_match = (
            is_leaf_pair & (left_start != right_start) & (distance <= max_distance)
        )
        if is_match.any():
            yield left_start[is_match], right_start[is_match]
        if is_leaf_pair.all():
            continue
        bit = _FINGERPRINT_BITS - 1 - depth
        if bit not in prefix_sums_by_bit:
            prefix_sums_by_bit[bit] = offsets((paths >> bit) & 1).astype(np.int32)
        left_children = _get_child_ranges(
            left_start[~is_leaf_pair], left_end[~is_leaf_pair], prefix_sums_by_bit[bit]
        )
        right_children = _get_child_ranges(
            right_start[~is_leaf_pair],
            right_end[~is_leaf_pair],
            prefix_sums_by_bit[bit],
        )
        child_pairs = np.concatenate(
            [
                np.stack([*left, *right])
                for left in left_children
                for right in right_children
            ],
            axis=1,
        )
        child_pairs = child_pairs[
            :,
            (child_pairs[0] < child_pairs[1])
            & (child_pairs[2] < child_pairs[3])
            & (child_pairs[0] <= child_pairs[2]),
        ]
        prefix_distance = np.bitwise_count(
            (paths[child_pairs[0]] ^ paths[child_pairs[2]]) >> bit
        )
        child_pairs = child_pairs[:, prefix_distance <= max_distance]
        for batch_start in range(0, child_pairs.shape[1], _NODE_PAIR_BATCH_SIZE):
            stack.append(
                (
                    depth + 1,
                    child_pairs[:, batch_start : batch_start + _NODE_PAIR_BATCH_SIZE],
                )
            )


def _get_child_ranges(
    start: np.ndarray, end: np.ndarray, bit_prefix_sums: np.ndarray
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Split each node's index range into the child ranges whose next bit is 0 and 1."""
    middle = end - (bit_prefix_sums[end] - bit_prefix_sums[start])
    return [(start, middle), (middle, end)]
