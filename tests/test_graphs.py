"""Tests for parent chains and lineage, checked against pure-Python reference graph traversals."""

import random
from collections import defaultdict

import pytest

from lakelayers.operators import lineage, skew
from lakelayers.operators.integrity import resolve_parent_chains
from lakelayers.operators.lineage import find_shortest_paths
from lakelayers.tables.files import Location
from lakelayers.tables.scratch import create_scratch_folder
from tests.helpers import to_multiset, table


def reference_parent_chain(parents, start):
    node, depth = start, 0
    while parents[node] in parents:
        node, depth = parents[node], depth + 1
        if depth > len(parents):
            return (start, "cyclic", None, None)
    return (start, "rooted" if parents[node] is None else "orphaned", node, depth)


def reference_shortest_paths(edges, sources):
    successors = defaultdict(set)
    for upstream, downstream in edges:
        successors[upstream].add(downstream)
    for source in sources:
        visited, frontier, hops = {source}, {source}, 0
        while (
            frontier := {node for current in frontier for node in successors[current]}
            - visited
        ):
            visited, hops = visited | frontier, hops + 1
            yield from ((source, node, hops) for node in frontier)


def random_parent_graph():
    choice = random.Random(3).choice
    return {node: choice([None, -1, *range(300)]) for node in range(300)}


@pytest.mark.parametrize(
    "parents",
    [
        pytest.param(
            {0: None} | {node: node - 1 for node in range(1, 130)},
            id="a long rooted chain",
        ),
        pytest.param(
            {node: node - 1 for node in range(16)} | {20: 20, 21: 22, 22: 21, 23: 22},
            id="orphans and cycles",
        ),
        pytest.param(random_parent_graph(), id="a tangle"),
        pytest.param({}, id="nothing"),
    ],
)
def test_parent_chains(spark, parents):
    df = table(spark, "node int, parent int", *parents.items(), (None, 0))
    assert to_multiset(resolve_parent_chains(df, "node", "parent")) == to_multiset(
        reference_parent_chain(parents, node) for node in parents
    )


@pytest.mark.parametrize(
    ("sources", "hubs"),
    [(None, False), (None, True), ([0, 35, 105, 999], False), ([], False)],
)
def test_shortest_paths(spark, monkeypatch, sources, hubs):
    if hubs:
        monkeypatch.setattr(skew, "ROWS_PER_SHARD", 4)
    choice = random.Random(5).choice
    edges = [(node, node + 1) for node in range(70)] + [
        (3, 9),
        (3, 9),
        (40, 30),
        (7, 7),
    ]
    edges += [(choice(range(100, 140)), choice(range(100, 140))) for _ in range(70)]
    sources_df = None if sources is None else table(spark, "name int", *zip(sources))
    paths_df = find_shortest_paths(
        table(spark, "upstream int, downstream int", *edges), sources_df
    )
    assert to_multiset(paths_df) == to_multiset(
        reference_shortest_paths(edges, range(140) if sources is None else sources)
    )


@pytest.mark.parametrize("reached", [False, True])
def test_shortest_paths_from_sources_generate_only_reachable_pairs(
    spark, monkeypatch, reached
):
    edges = [
        (-1, -2),
        *((node, 0) for node in range(1, 1501)),
        *((0, node) for node in range(2000, 3500)),
    ]
    edges += [(-2, node) for node in range(1, 1501) if reached]
    join_results = []
    monkeypatch.setattr(
        lineage,
        "hub_join",
        lambda *args: join_results.append(skew.hub_join(*args)) or join_results[-1],
    )
    paths_df = find_shortest_paths(
        table(spark, "upstream int, downstream int", *edges),
        table(spark, "name int", (-1,)),
    )
    assert paths_df.count() == (3002 if reached else 1)
    assert sum(df.count() for df in join_results) == (4500 if reached else 0)


def test_iterations_are_materialized_to_shared_storage_not_cached_on_executors(spark):
    edges_df = table(spark, "upstream int, downstream int", (1, 2), (2, 3), (3, None))
    scratch_root = (
        Location(spark, create_scratch_folder(spark)).qualified().rpartition("/")[0]
    )
    for result_df in (
        find_shortest_paths(edges_df),
        resolve_parent_chains(edges_df, "upstream", "downstream"),
    ):
        assert {
            Location(spark, file).qualified().startswith(scratch_root)
            for file in result_df.inputFiles()
        } == {True}
    assert not spark.sparkContext._jsc.getPersistentRDDs()
