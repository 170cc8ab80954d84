"""Graph operators for members linked by shared groups, such as users linked by shared devices.

The operators work on ``(member, group)`` rows and never generate all pairs of a group's members. Each iteration is
materialized to shared scratch storage, which truncates lineage and limits the cost of a lost executor to one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from txrisk.operators.records import union_all
from txrisk.operators.skew import salted_join, profile_keys
from txrisk.storage.scratch import (
    broadcast_if_small,
    materialize,
    materialize_with_count,
)

_MAX_UNMERGED_FRONTIERS = 16


def find_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return the distinct memberships of groups with multiple members, adding each group's minimum member as ``hub``."""
    distinct_df = materialize(
        memberships.filter(col("group").isNotNull())
        .select("member", "group")
        .distinct()
    )
    [group_profile] = profile_keys(distinct_df, ["group"], identity=["member", "group"])
    hubs = distinct_df.groupBy("group").agg(
        F.min("member").alias("hub"), count("*").alias("members")
    )
    return materialize(
        salted_join(
            distinct_df,
            hubs.filter(col("members") > 1).drop("members"),
            group_profile,
            "member",
            how="inner",
        )
    )


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Label each ``member`` from :func:`find_shared_memberships` with its minimum connected member as ``component``."""
    labels = find_min_reachable_nodes(
        memberships.select(col("member").alias("a"), col("hub").alias("b"))
    )
    roots = labels.select(col("into").alias("node"), "into").distinct()
    return labels.unionByName(roots).select(
        col("node").alias("member"), col("into").alias("component")
    )


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the undirected ``(a, b)`` edges to its component's minimum node, as ``into``.

    Each iteration points every node at its minimum neighbour, flattens the trees by pointer jumping, and keeps the
    edges between trees. Two iterations at least halve the node count, so even hubs and long chains converge quickly.
    """
    labels = None
    while True:
        oriented_edges = edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, edge_count = materialize_with_count(
            oriented_edges.filter(col("a") != col("b")).distinct()
        )
        if not edge_count:
            return edges.toDF("node", "into") if labels is None else labels
        merges = _compress_paths(
            *materialize_with_count(
                edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("into"))
            )
        )
        labels = merges if labels is None else compose_merges(labels, merges)
        edges = relabel_nodes(
            relabel_nodes(edges, "a", broadcast_if_small(merges, edge_count)),
            "b",
            broadcast_if_small(merges, edge_count),
        )


def compose_merges(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Compose two ``(node, into)`` mappings, applying ``earlier`` and then ``later``."""
    return relabel_nodes(earlier, "into", later).unionByName(later)


def relabel_nodes(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its merge target, if it has one."""
    targets = merges.select(col("node").alias(column), col("into").alias("_target"))
    return (
        df.join(targets, column, "left")
        .withColumn(column, coalesce("_target", column))
        .select(*df.columns)
    )


def compute_shortest_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``member`` with the ``hops`` to its nearest ``source``, breaking ties by minimum source.

    Members and groups form a bipartite graph. Chains of degree-2 nodes are contracted by pointer doubling before the
    search, so a chain takes a logarithmic number of iterations rather than one per hop.
    """
    dtypes = dict(memberships.dtypes)
    member_node = struct("member", lit(None).cast(dtypes["group"]).alias("group"))
    group_node = struct(lit(None).cast(dtypes["member"]).alias("member"), "group")
    initial_path = struct(lit(0).alias("steps"), col("member").alias("source"))
    source_paths, frontier_size = materialize_with_count(
        sources.select(member_node.alias("node"), initial_path.alias("way")).distinct()
    )
    edges = memberships.select(
        member_node.alias("node"), group_node.alias("next")
    ).union(memberships.select(group_node, member_node))
    node_degrees = edges.groupBy("node").agg(
        count("*").alias("arcs"),
        F.min("next").alias("one"),
        F.max("next").alias("other"),
    )
    contracted_edges = _contract_chains(
        edges,
        node_degrees.filter(col("arcs") == 2)
        .join(source_paths, "node", "left_anti")
        .drop("arcs"),
    )

    def extend_paths(weighted_edges: DataFrame, paths: DataFrame) -> DataFrame:
        extended_path = col("way").withField("steps", col("way.steps") + col("steps"))
        return (
            weighted_edges.join(paths.toDF("end", "way"), "end")
            .groupBy("node")
            .agg(F.min(extended_path).alias("way"))
        )

    frontier, frontiers = source_paths, [source_paths]
    while frontier_size:
        known_paths = union_all(frontiers).toDF("known", "known_way")
        is_dominated = (col("node") == col("known")) & (col("known_way") <= col("way"))
        candidate_paths = extend_paths(
            contracted_edges, broadcast_if_small(frontier, frontier_size)
        )
        frontier, frontier_size = materialize_with_count(
            candidate_paths.join(known_paths, is_dominated, "left_anti")
        )
        frontiers = (
            [materialize(union_all(frontiers)), frontier]
            if len(frontiers) == _MAX_UNMERGED_FRONTIERS
            else [*frontiers, frontier]
        )
    shortest_paths = (
        union_all(frontiers)
        .filter(col("node.group").isNull())
        .groupBy("node.member")
        .agg(F.min("way").alias("way"))
    )
    return shortest_paths.select(
        "member", (col("way.steps") / 2).cast("int").alias("hops"), "way.source"
    )


def _compress_paths(parents: DataFrame, row_count: int) -> DataFrame:
    """Point every node directly at its root, given a forest of ``row_count`` ``(node, into)`` parent pointers."""
    while True:
        children = broadcast_if_small(
            parents.select(col("node").alias("into")), row_count
        )
        if parents.join(children, "into", "left_semi").isEmpty():
            return parents
        parents = materialize(
            relabel_nodes(parents, "into", broadcast_if_small(parents, row_count))
        )


def _contract_chains(edges: DataFrame, chain_nodes: DataFrame) -> DataFrame:
    """Follow each edge from ``node`` to the first non-chain node, returned as ``end`` with its distance in ``steps``.

    ``chain_nodes`` holds the degree-2 nodes to contract, with their neighbours in ``one`` and ``other``. Edges on a
    cycle made up only of chain nodes have no endpoint and are dropped.
    """
    next_hop = (
        when(col("one") == col("node"), col("other"))
        .otherwise(col("one"))
        .alias("onward")
    )
    paths = edges.join(chain_nodes.toDF("next", "one", "other"), "next", "left")
    paths = materialize(
        paths.select(
            "node", "next", col("next").alias("end"), next_hop, lit(1).alias("steps")
        )
    )
    is_active = col("onward").isNotNull()
    previous_count = 0
    while (active_count := paths.filter(is_active).count()) not in (0, previous_count):
        continuations = paths.toDF("end", "onward", "far_end", "far_onward", "more")
        joined_df = paths.filter(is_active).join(continuations, ["end", "onward"])
        extended_paths = joined_df.select(
            "node", "next", "far_end", "far_onward", col("steps") + col("more")
        )
        paths = materialize(paths.filter(~is_active).union(extended_paths))
        previous_count = active_count
    return paths.filter(~is_active).select("node", "end", "steps")
