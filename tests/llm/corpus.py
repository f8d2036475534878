"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortmap.frames import create_small_dataframe

# Column names that the operators use internally for intermediate results.
COLLIDING_COLUMNS = """key document row row_no site size node root count spans start end lines removed cut owner name
score turn block slot _key""".split()


def generate_text(seed: int, num_words: int = 60, vocab_size: int = 100_000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(
    spark: SparkSession, rows: Sequence[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows = [(*row, "web")[:3] for row in rows]
    return create_small_dataframe(
        spark, rows, "doc_id long, text string, source string"
    ).repartition(num_partitions)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, "with.dot"]}
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
