"""Helpers for joining the owners table without fan-out from duplicate owner ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    concat_ws,
    explode,
    get,
    isnull,
    lit,
    when,
)

from leadmart.operators.joins import flag_key_exists, join_dimension
from leadmart.operators.ranking import first_per_key

# Default values reported for a lead whose owner is missing or unknown.
PLACEHOLDER_OWNER = {
    "owner_id": "dummy_owner_id",
    "owner_name": "dummy_owner_name",
    "team_name": "dummy_team_name",
}


def placeholder_owner(spark: SparkSession) -> DataFrame:
    """Return the placeholder owner as a single-row DataFrame."""
    columns = (lit(value).alias(name) for name, value in PLACEHOLDER_OWNER.items())
    return spark.range(1).select(*columns)


def with_known_owner(df: DataFrame, owners: DataFrame, owner_column: str) -> DataFrame:
    """Add a `known_owner` flag indicating whether the owner id exists in the owners table."""
    owner_ids = owners.select(col("id").alias(owner_column))
    return flag_key_exists(df, owner_ids, owner_column, "known_owner").select(
        *df.columns, "known_owner"
    )


def build_owner_directory(owners: DataFrame) -> DataFrame:
    """Deduplicate owners by id, keeping the first row ordered by name and primary team."""
    has_name = col("firstname").isNotNull() | col("lastname").isNotNull()
    owner_details = owners.select(
        col("id").alias("owner_id"),
        when(has_name, concat_ws(" ", "firstname", "lastname")).alias("owner_name"),
        get("teams", 0).alias("team_name"),
    )
    order_by = [asc_nulls_last("owner_name"), asc_nulls_last("team_name")]
    return first_per_key(owner_details, ["owner_id"], order_by)


def get_team_memberships(owners: DataFrame) -> DataFrame:
    """Collect the distinct `team_names` across all rows for each owner id."""
    return (
        owners.select(
            col("id").alias("contact_owner_id"), explode("teams").alias("team_name")
        )
        .groupBy("contact_owner_id")
        .agg(collect_set("team_name").alias("team_names"))
    )


def leads_with_owners(leads: DataFrame, owners: DataFrame) -> DataFrame:
    """Join each lead to exactly one owner and team name, using the placeholder if unmatched."""
    directory = build_owner_directory(owners).withColumn(
        "crm_owner_id", col("owner_id")
    )
    assignments = leads.selectExpr("contact_id", "contact_owner_id AS crm_owner_id")
    is_placeholder = isnull("owner_id")
    return join_dimension(assignments, directory, ["crm_owner_id"]).select(
        *assignments.columns,
        *(
            when(is_placeholder, placeholder).otherwise(col(name)).alias(name)
            for name, placeholder in PLACEHOLDER_OWNER.items()
        ),
        is_placeholder.alias("is_placeholder"),
    )
