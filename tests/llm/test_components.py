import random

import pytest

from cohortmap.frames import create_small_dataframe
from cohortmap.llm.components import EDGE_SCHEMA, find_component_roots
from tests.llm.corpus import find_connected_components
from tests.support.compare import rows, session_setting


def test_finds_components_of_path_star_and_random_graphs_across_partitions(spark):
    rng = random.Random(1)
    shuffled_nodes = rng.sample(range(1_000, 1_200), 200)
    edges = [(n, n + 1) for n in range(200)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2_999, n) for n in range(2_000, 2_300)] + [(5, 5), (-7, -7)]
    edges += [
        (rng.randrange(-500, -100), rng.randrange(-500, -100)) for _ in range(250)
    ]
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        actual = rows(
            find_component_roots(create_small_dataframe(spark, edges, EDGE_SCHEMA))
        )
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


@pytest.mark.parametrize("edges", [[], [(3, 3)]])
def test_returns_no_rows_for_empty_graph_or_self_loop(spark, edges):
    assert find_component_roots(
        create_small_dataframe(spark, edges, EDGE_SCHEMA)
    ).isEmpty()
