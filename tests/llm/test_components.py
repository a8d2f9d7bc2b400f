"""Test connected components against a reference that merges sets one edge at a time."""

import random

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import reference_components
from tests.made_up import create_df
from tillroll.llm.components import connected_components


def make_test_graphs() -> dict[str, list[tuple]]:
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(300), 300)
    return {
        "none": [],
        "shuffled chain": list(zip(shuffled_nodes, shuffled_nodes[1:40])),
        "hub, loops and repeats": [(299, node) for node in range(100, 300)] * 2
        + [(5, 5), (1, 2), (2, 1)],
        "sparse": [(rng.randrange(300), rng.randrange(300)) for _ in range(130)],
    }


@pytest.mark.parametrize("name", make_test_graphs())
def test_components_match_reference_across_partitions(spark, name, monkeypatch):
    monkeypatch.setattr("tillroll.llm.components.LINKS_PER_CONTRACTION", 5)
    edges = make_test_graphs()[name]
    expected = [
        (node, min(component))
        for node, component in enumerate(reference_components(300, edges))
        if min(component) < node
    ]
    edges_df = create_df(spark, edges, "node bigint, parent bigint").repartition(8)
    assert_same_rows(connected_components(edges_df), expected)
