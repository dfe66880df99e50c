import random

import pytest

from staycast.llm.components import connected_components
from tests.comparison import assert_same_rows
from tests.llm.corpus import reference_connected_components, table


@pytest.mark.parametrize("links_per_task", [150, 10**6], ids=["many tasks", "one task"])
def test_matches_reference_on_chain_star_and_random_graphs(spark, links_per_task):
    rng = random.Random(0)
    chain = rng.sample(range(-100, 100), 120)
    edges = [*zip(chain, chain[1:]), *((300, leaf) for leaf in range(200, 400))]
    edges += [(rng.randrange(400, 700), rng.randrange(400, 700)) for _ in range(170)]
    degenerate_edges = [*edges[:20], (800, 800), (None, 801), (None, None)]
    result_df = connected_components(
        table(spark, edges + degenerate_edges, "a long, b long"), links_per_task
    )
    expected = reference_connected_components(range(-100, 700), edges)
    assert_same_rows(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_empty_input_returns_no_rows(spark):
    assert connected_components(table(spark, [], "a long, b long")).isEmpty()
