"""Test connected components against a brute-force reference that merges overlapping sets."""

import random

from quayside.operators.components import component_labels, find_connected_components
from tests.comparison import assert_same_rows, make_df


def brute_force_components(edges: list[tuple]) -> list[tuple]:
    edges = [edge for edge in edges if None not in edge]
    components: list[set] = []
    for shared_value in {shared_value for _, shared_value in edges}:
        members = {member for member, value in edges if value == shared_value}
        overlapping = [component for component in components if component & members]
        components = [
            component for component in components if not component & members
        ] + [members.union(*overlapping)]
    return [
        (member, min(component), len(component))
        for component in components
        for member in component
    ]


def test_components_match_reference_for_chains_stars_and_isolated_nodes():
    rng = random.Random(9)
    names = [f"chain{n}" for n in rng.sample(range(1_000), 60)]
    edges = [(name, n + step) for n, name in enumerate(names) for step in (0, 1)]
    edges += [(f"star{n}", 500) for n in range(40)] + [
        ("busy", 600 + n) for n in range(40)
    ]
    edges += [(f"any{rng.randrange(60)}", 700 + rng.randrange(60)) for _ in range(70)]
    edges += [
        ("😀", 900),
        ("\uffff", 900),
        ("", 901),
        ("", 901),
        (None, 500),
        ("nowhere", None),
    ]
    components_df = find_connected_components(
        make_df(edges, "name string, value int"), "name", "value"
    )
    assert_same_rows(components_df, brute_force_components(edges))
    # A size estimate that grows with every iteration would stall the planner on larger graphs.
    assert (
        components_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 10**100
    )


def test_graph_with_only_self_loops_has_no_labels():
    labels_df = component_labels(make_df([(1, 1)], "node int, other int"))
    assert labels_df.columns == ["node", "label"] and labels_df.isEmpty()
