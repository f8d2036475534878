import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import lit, xxhash64

from cohortmap.frames import create_small_dataframe
from cohortmap.llm import jobs
from cohortmap.llm.simhash import (
    drop_near_duplicates,
    find_hamming_edges,
    find_near_leaf_pairs,
    simhash,
    group_by_simhash,
)
from tests.llm.corpus import (
    documents,
    find_connected_components,
    generate_text,
    with_colliding_columns,
)
from tests.support.compare import rows

UINT64_MASK = 2**64 - 1


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(seed: int) -> list[int]:
    rng = random.Random(seed)
    centers = [0, UINT64_MASK, *(rng.getrandbits(64) for _ in range(20))]
    fingerprints = {
        center ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for center in centers * 15
    }
    return sorted(
        fingerprints | {centers[5] ^ rng.getrandbits(7) << 20 for _ in range(80)}
    )


def brute_force_near_pairs(fingerprints: list[int], max_distance: int) -> set[tuple]:
    return {
        pair
        for pair in combinations(sorted(fingerprints), 2)
        if ((pair[0] ^ pair[1]) & UINT64_MASK).bit_count() <= max_distance
    }


def test_simhash_is_bitwise_majority_of_shingle_hashes(spark):
    texts = [
        None,
        "",
        " \n",
        "One",
        "one  TWO",
        "É é\xa0x y z",
        "a b c d",
        "a b c " * 9,
        generate_text(1, 70_000),
    ]
    actual = rows(
        documents(spark, list(enumerate(texts))).select("doc_id", simhash("text"))
    )
    assert [value & UINT64_MASK for _, value in actual] == list(
        map(slow_fingerprint, texts)
    )
    assert actual[4][1] == spark.range(1).select(xxhash64(lit("one two"))).first()[0]


@pytest.mark.parametrize("distance", [0, 1, 3, 6])
def test_traversal_from_root_finds_each_near_pair_once(distance):
    fingerprints = generate_clustered_fingerprints(distance)
    root_pair = np.array([[0], [len(fingerprints)], [0], [len(fingerprints)]])
    pair_batches = find_near_leaf_pairs(
        np.array(fingerprints, np.uint64), root_pair, 0, distance
    )
    actual = [
        (fingerprints[i], fingerprints[j])
        for left, right in pair_batches
        for i, j in zip(left, right)
    ]
    assert sorted(actual) == sorted(brute_force_near_pairs(fingerprints, distance))


@pytest.mark.parametrize(
    "distance, node_size", [(3, 50_000), (3, 40), (0, 40), (5, 50_000)]
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, distance, node_size):
    fingerprints = (
        np.array(generate_clustered_fingerprints(7), np.uint64).view(np.int64).tolist()
    )
    df = create_small_dataframe(
        spark, [(value,) for value in fingerprints * 2], "fingerprint long"
    )
    edges = rows(find_hamming_edges(df, distance, node_size))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_near_pairs(fingerprints, distance)
    )


def test_simhash_dedup_job_matches_brute_force(spark, tiny):
    texts = rows(spark.read.parquet(f"{tiny}/documents.parquet"), "doc_id", "text")
    fingerprints = {doc_id: slow_fingerprint(text) for doc_id, text in texts}
    near_pairs = [
        (left, right)
        for left, right in combinations(fingerprints, 2)
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 3
    ]
    component_ids = find_connected_components(fingerprints, near_pairs)
    assert near_pairs and rows(jobs.simhash_dedup(spark, tiny)) == [
        (n, f"{fingerprints[n]:016x}", component_ids[n]) for n in fingerprints
    ]


EDGE_CASE_ROWS = [
    (4, None),
    (2, ""),
    (7, generate_text(1)),
    (7, generate_text(1)),
    (None, generate_text(1)),
    (7, generate_text(2)),
    (None, generate_text(3)),
]


def test_rows_with_null_or_duplicate_ids_are_grouped_by_text(spark):
    grouped_df = group_by_simhash(
        with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert rows(grouped_df, "doc_id", "component_id") == [
        (None, None),
        (None, 7),
        (2, 2),
        (4, 2),
        (7, 7),
        (7, 7),
        (7, 7),
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, without_broadcast
):
    input_df = with_colliding_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert set(rows(deduplicated_df, "doc_id", "text")) == {
        (None, generate_text(3)),
        (2, ""),
        (7, generate_text(1)),
        (7, generate_text(2)),
    }
    assert deduplicated_df.count() == 4
