"""Connected components in a logarithmic number of iterations, regardless of graph diameter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize, scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of the undirected edges (`a`, `b`) with its `component` ID.

    Uses randomised contraction (Boegeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into its neighbour with the smallest hash.
    Reseeding the hash each time shrinks even a long path by a constant fraction, and converged
    components drop out. The component ID is an arbitrary but deterministic member node.
    """
    edges = scratch_table(edges.select("a", "b"))
    merges: list[DataFrame] = []
    while not merges or not edges.isEmpty():
        merges.append(materialize(_merge_targets(edges, seed=len(merges))))
        edges = scratch_table(_contract(edges, merges[-1]))

    labels = merges.pop()
    while merges:
        roots = labels.select(
            F.col("node").alias("component"), F.col("component").alias("_final")
        )
        labels = join_dimension(merges.pop(), roots, ["component"]).select(
            "node", coalesce("_final", "component").alias("component")
        )
    return labels


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed = (
        struct(xxhash64(lit(seed), col), F.col(col).alias("node")) for col in "ab"
    )
    return (
        edges.select(
            explode(array("a", "b")).alias("node"), least(*hashed).alias("lowest")
        )
        .groupBy("node")
        .agg(F.min("lowest")["node"].alias("component"))
    )


def _contract(edges: DataFrame, merge_targets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        edges = join_dimension(
            edges, merge_targets.toDF(endpoint, f"new_{endpoint}"), [endpoint]
        )
    return (
        edges.where(F.col("new_a") != F.col("new_b"))
        .select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        .distinct()
    )
