"""Entity resolution for people with multiple contact ids in the CRM."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    regexp_replace,
    struct,
    when,
)

from leadmart.functions.text import normalize_text
from leadmart.operators.graphs import connected_components
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize
from leadmart.operators.ranking import top_n_per_key

MAX_LEADS_PER_KEY = 20
MIN_PHONE_DIGITS = 7


def email_key() -> Column:
    """Return the trimmed, lowercased email, or null if it has no @."""
    return when(col("email").contains("@"), normalize_text("email"))


def phone_key() -> Column:
    """Return the phone number's digits, or null if there are too few to identify a person."""
    digits = regexp_replace("phone", "[^0-9]+", "")
    return when(length(digits) >= MIN_PHONE_DIGITS, digits)


def cluster_duplicates(
    contacts: DataFrame, max_per_key: int = MAX_LEADS_PER_KEY
) -> DataFrame:
    """Cluster duplicate contacts and return each contact's `cluster_id` and `cluster_size`.

    Contacts are matched transitively on email or phone. A match key shared by more than
    `max_per_key` contacts is treated as a placeholder and ignored. The cluster id is the id of
    the cluster's earliest-created contact.
    """
    nodes = materialize(
        contacts.select(
            struct("createdat", "id").alias("node"),
            array_compact(array(email_key(), phone_key())).alias("keys"),
        )
    )
    components = materialize(
        connected_components(_build_match_edges(nodes, max_per_key))
    )
    clusters = components.groupBy("component").agg(
        F.min("node")["id"].alias("cluster_id"), count("*").alias("cluster_size")
    )
    members = join_dimension(components, clusters, ["component"]).withColumn(
        "contact_id", col("node.id")
    )
    return (
        nodes.select(col("node.id").alias("contact_id"))
        .join(members, "contact_id", "left")
        .select(
            "contact_id",
            coalesce("cluster_id", "contact_id").alias("cluster_id"),
            coalesce("cluster_size", lit(1)).alias("cluster_size"),
        )
    )


def _build_match_edges(nodes: DataFrame, max_per_key: int) -> DataFrame:
    """Build edges from the earliest contact for each match key to the others sharing that key.

    `max_per_key + 1` contacts are enough to detect a placeholder key, so its remaining contacts
    do not need to be shuffled.
    """
    node_keys = nodes.select("node", explode("keys").alias("key"))
    key_window = Window.partitionBy("key").orderBy("node")
    unbounded_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        top_n_per_key(node_keys, ["key"], [col("node")], max_per_key + 1, "rank")
        .select(
            first("node").over(unbounded_window).alias("a"),
            col("node").alias("b"),
            count("*").over(unbounded_window).alias("holders"),
        )
        .where((col("holders") <= max_per_key) & (col("a") != col("b")))
    )
