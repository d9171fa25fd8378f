from __future__ import annotations

import random
from itertools import pairwise

from tests.support import assert_rows_equal, frame
from weirhouse.operators.graphs import connected_components, find_roots


def test_connected_components_handles_chain_star_and_ring_graphs(spark):
    node_ids = random.Random(7).sample(range(1_000), 420)
    chain = node_ids[:300]
    star = node_ids[300:400]
    ring = node_ids[400:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*ring, ring[0]]),
    ]
    edges += [edges[0], edges[0][::-1], (2_000, 2_000), (chain[5], None)]
    result_df = connected_components(frame(spark, "a int, b int", edges))
    assert_rows_equal(
        result_df,
        [
            (node, min(component))
            for component in (chain, star, ring)
            for node in component
        ],
    )


def test_connected_components_returns_no_rows_without_edges(spark):
    assert_rows_equal(connected_components(frame(spark, "a string, b string", [])), [])


def test_find_roots_handles_deep_chains_orphans_and_cycles(spark):
    chain = [(n, n - 1 if n else None, 0, n) for n in range(70)]
    orphans = [(100, 999, 100, 0), (101, 100, 100, 1)]
    cyclic = [
        (200, 200),
        (201, 200),
        (210, 211),
        (211, 212),
        (212, 210),
        (213, 212),
        (214, 213),
    ]
    expected = [
        *chain,
        *orphans,
        *((node, parent, None, None) for node, parent in cyclic),
    ]
    nodes_df = frame(spark, "node int, parent int", [row[:2] for row in expected])
    result_df = find_roots(nodes_df, "node", "parent").select(
        "node", "parent", "root", "depth"
    )
    assert_rows_equal(result_df, expected)
