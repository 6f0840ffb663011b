"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020).

In each iteration, every node selects the node with the minimum hash within two hops as its leader,
and the graph is contracted onto those leaders. A star collapses in one iteration and a path shrinks
by a constant factor, so the iteration count is logarithmic in the length of the longest path.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionworth.operators.skew import KeySample, aggregate_for_skew_join, salted_join
from sessionworth.sources.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return ``(node, leader)`` for every node with a ``(node, neighbour)`` edge to another node.

    Edges are undirected. Two nodes share a leader if and only if a path connects them.
    """
    edges = materialize(
        input_edges.filter("node <> neighbour")
        .selectExpr("stack(2, node, neighbour, neighbour, node) AS (node, neighbour)")
        .distinct()
    )
    leader_mappings: list[DataFrame] = []
    while edge_count := edges.count():
        sample = KeySample.of(edges, edge_count)
        leader_mappings.append(
            materialize(_select_leaders(edges, sample, seed=len(leader_mappings)))
        )
        edges = materialize(_contract_edges(edges, leader_mappings[-1], sample))

    components = (
        leader_mappings.pop() if leader_mappings else edges.toDF("node", "leader")
    )
    for leaders in reversed(leader_mappings):
        sample = KeySample.of(leaders.select("leader"))
        joined_df = salted_join(
            leaders,
            components.toDF("leader", "last_leader"),
            "leader",
            sample,
            spread_by=["node"],
        )
        components = joined_df.selectExpr(
            "node", "coalesce(last_leader, leader) AS leader"
        )
    return components


def _select_leaders(edges: DataFrame, sample: KeySample, seed: int) -> DataFrame:
    def build_rank_key(column: str) -> Column:
        return F.expr(
            f"named_struct('rank', xxhash64({seed}, {column}), 'id', {column})"
        )

    min_rank = F.min(
        F.least(build_rank_key("node"), build_rank_key("neighbour"))
    ).alias("best")
    one_hop_minima = aggregate_for_skew_join(edges, "node", min_rank)
    return (
        salted_join(edges, one_hop_minima, "node", sample, spread_by=["neighbour"])
        .groupBy("neighbour")
        .agg(F.expr("min(best).id"))
        .toDF("node", "leader")
    )


def _contract_edges(
    edges: DataFrame, leaders: DataFrame, sample: KeySample
) -> DataFrame:
    source_leaders = leaders.toDF("node", "source")
    target_leaders = leaders.toDF("neighbour", "target")
    edges = salted_join(edges, source_leaders, "node", sample, spread_by=["neighbour"])
    edges = salted_join(edges, target_leaders, "neighbour", sample, spread_by=["node"])
    contracted_edges = edges.filter("source <> target").selectExpr(
        "source AS node", "target AS neighbour"
    )
    return contracted_edges.distinct()
