"""Tests comparing connected components and shortest distances with a pure-Python breadth-first search."""

from collections import defaultdict
from random import Random

import pytest

from tests.comparison import assert_same_rows, collect_sorted_rows
from txrisk.operators import graph


@pytest.fixture(scope="module")
def memberships():
    """Return (member, group) pairs for a long shuffled chain, a short chain, a high-degree group and isolated members."""
    chain = Random(5).sample(range(100, 400), 300)
    rows = [
        (member, f"link {i + offset}")
        for i, member in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [(2**62 + i, f"short {i + offset}") for i in range(7) for offset in (0, 1)]
    rows += [(member, "kiosk") for member in range(-30, 30)] + [
        (29, "home"),
        (30, "home"),
        (30, "home"),
    ]
    return rows + [(50, None), (51, None), (52, "own")]


def search(memberships, start):
    adjacency = defaultdict(set)
    for member, group in memberships:
        if group is not None:
            adjacency[member].add(group)
            adjacency[group].add(member)
    distances, queue = {start: 0}, [start]
    for node in queue:
        for neighbor in adjacency[node] - distances.keys():
            distances[neighbor] = distances[node] + 1
            queue.append(neighbor)
    return {
        node: distance // 2
        for node, distance in distances.items()
        if isinstance(node, int)
    }


def brute_force_nearest_sources(memberships, sources):
    candidates_by_member = defaultdict(list)
    for source in sources:
        for member, hops in search(memberships, source).items():
            candidates_by_member[member].append((hops, source))
    return [
        (member, *min(candidates))
        for member, candidates in candidates_by_member.items()
    ]


def make_shared_memberships_df(spark, memberships):
    return graph.find_shared_memberships(
        spark.createDataFrame(memberships, "member bigint, group string")
    )


def make_members_df(spark, member_ids):
    return spark.createDataFrame([(member,) for member in member_ids], "member bigint")


def test_connected_components_match_bfs(spark, memberships, hot_keys):
    components = defaultdict(set)
    for member, component in collect_sorted_rows(
        graph.find_connected_components(make_shared_memberships_df(spark, memberships))
    ):
        components[component].add(member)
    assert sorted(map(sorted, components.values())) == [
        sorted(search(memberships, start)) for start in (0, 100, 2**62)
    ]


def test_shortest_distances_match_bfs_on_long_chains(spark, memberships, hot_keys):
    sources = [100, 101, 3, -4, 52, 2**62 + 1]
    distances_df = graph.compute_shortest_distances(
        make_shared_memberships_df(spark, memberships), make_members_df(spark, sources)
    )
    assert_same_rows(distances_df, brute_force_nearest_sources(memberships, sources))


def test_shortest_distances_handle_cycles_and_paths_of_different_lengths(spark):
    def make_cycle(start_id, size):
        return [
            (start_id + i, f"{start_id} {(i + offset) % size}")
            for i in range(size)
            for offset in (0, 1)
        ]

    memberships = [
        *make_cycle(0, 9),
        *make_cycle(20, 3),
        *((member, "kiosk") for member in (2, 7, 40, 41)),
    ]
    distances_df = graph.compute_shortest_distances(
        make_shared_memberships_df(spark, memberships), make_members_df(spark, [3])
    )
    assert_same_rows(distances_df, brute_force_nearest_sources(memberships, [3]))
