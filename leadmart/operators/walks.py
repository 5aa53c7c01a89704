"""Reachability over pointer chains of any length."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, isnotnull

from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table


def find_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each `node` reachable by following `next` from the `is_start` node of its `group`.

    Nodes must be unique. `next` is null or a node in the same group, and chains may merge or form
    cycles. Pointer jumping doubles the traversed distance and the jump length in each iteration,
    so no group has to fit in one task. A group drops out once an iteration finds no new nodes.
    """
    state = edges.selectExpr(
        "group", "node", "next", "is_start AS walked", "is_start AS is_new"
    )
    frontiers = []
    while True:
        state = scratch_table(state)
        frontiers.append(state.where("is_new").select("node"))
        if frontiers[-1].isEmpty():
            return reduce(DataFrame.union, frontiers)
        active_groups = state.where("is_new").select("group").distinct()
        state = _double_pointers(
            join_dimension(state, active_groups, ["group"], "left_semi")
        )


def _double_pointers(state: DataFrame) -> DataFrame:
    edges = state.where(isnotnull("next"))
    successors = edges.selectExpr("node AS next", "next AS beyond")
    jumps = join_dimension(edges, successors, ["next"], "inner").selectExpr(
        "node", "beyond"
    )
    reached_nodes = edges.where("walked").selectExpr(
        "next AS node", "walked AS is_reached"
    )
    was_visited = count_if("walked") > 0
    is_reached = count_if("is_reached") > 0
    return (
        state.unionByName(jumps, allowMissingColumns=True)
        .unionByName(reached_nodes, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.max("group").alias("group"),
            F.max("beyond").alias("next"),
            (was_visited | is_reached).alias("walked"),
            (is_reached & ~was_visited).alias("is_new"),
        )
    )
