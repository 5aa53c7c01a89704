"""Campaign and ad click attribution based on each contact's full history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    struct,
    when,
    year,
)

from leadmart.contacts.history import deduplicate_versions
from leadmart.functions.sketches import distinct_sketch
from leadmart.functions.text import is_filled, struct_of
from leadmart.functions.times import utc_date
from leadmart.leads.staging import is_customer
from leadmart.operators.gathering import partition_non_hot_keys
from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import materialize


def click_conversions(raw: DataFrame) -> DataFrame:
    """Return one conversion per ad click id, dated when any of its contacts first became a customer.

    Later stage changes do not reverse a conversion. `contacts` counts all customers with the click.
    """
    customers = deduplicate_versions(raw).where(
        is_customer("lifecyclestage") & is_filled("gclid")
    )
    first_version = F.min(struct("updatedat", "id", "utm_campaign"))
    return (
        customers.groupBy("gclid")
        .agg(first_version.alias("first"), count_distinct("id").alias("contacts"))
        .selectExpr(
            "gclid",
            "first.id AS contact_id",
            "first.updatedat AS converted_at",
            "first.utm_campaign",
            "contacts",
        )
    )


def touch_attribution(raw: DataFrame) -> DataFrame:
    """Attribute leads and customers to campaigns using first-touch, last-touch and linear models.

    A touch is a contact version with a campaign. Customer status comes from the latest version.

    Versions of non-hot contacts are shuffled once, and all steps up to the campaign aggregation run
    in that stage. Versions of hot contacts stay distributed to avoid skew and are joined to their
    per-contact aggregates.
    """
    versions = raw.withColumn("says_customer", is_customer("lifecyclestage"))
    non_hot_intervals, hot_intervals = map(
        _campaign_touch_intervals, partition_non_hot_keys(versions, "id", "updatedat")
    )
    is_touch = col("utm_campaign").isNotNull()
    customer_flag = col("is_customer")
    contact_aggs = {
        "first_touch_at": F.min(when(is_touch, col("first_at"))),
        "last_touch_at": F.max(when(is_touch, col("last_at"))),
        "campaigns": count("utm_campaign"),
        "is_customer": max_by("ends_as_customer", "last_at"),
    }
    contact_window = Window.partitionBy("id")
    non_hot_intervals = non_hot_intervals.withColumns(
        {name: expr.over(contact_window) for name, expr in contact_aggs.items()}
    )
    hot_intervals = materialize(hot_intervals)
    hot_contacts = hot_intervals.groupBy("id").agg(
        *(expr.alias(name) for name, expr in contact_aggs.items())
    )

    is_first_touch = col("first_at") == col("first_touch_at")
    is_last_touch = col("last_at") == col("last_touch_at")
    return (
        non_hot_intervals.unionByName(
            join_dimension(hot_intervals, hot_contacts, ["id"])
        )
        .where(is_touch)
        .groupBy("utm_campaign")
        .agg(
            count_if(is_first_touch).alias("first_touch_leads"),
            count_if(is_last_touch).alias("last_touch_leads"),
            count_if(is_first_touch & customer_flag).alias("first_touch_customers"),
            count_if(is_last_touch & customer_flag).alias("last_touch_customers"),
            F.sum(customer_flag.cast("int") / col("campaigns")).alias(
                "shared_customers"
            ),
        )
    )


def _campaign_touch_intervals(versions: DataFrame) -> DataFrame:
    """Return the first and last timestamps and final customer status per contact and campaign.

    Versions with a null campaign form their own group.
    """
    # A struct forces a sort-based aggregation, whose sort the per-contact window then reuses.
    latest_version = F.max(
        struct_of(last_at="updatedat", ends_as_customer="says_customer")
    )
    return (
        deduplicate_versions(versions)
        .groupBy("id", "utm_campaign")
        .agg(F.min("updatedat").alias("first_at"), latest_version.alias("last"))
        .select("id", "utm_campaign", "first_at", "last.*")
    )


def campaign_reach(raw: DataFrame) -> DataFrame:
    """Estimate distinct contacts per campaign and year, with overall totals under a null year.

    Each row is added to one HyperLogLog sketch. A campaign's yearly sketches are then merged, so a
    contact seen in several years counts once overall, and the ids themselves are never shuffled.
    """
    group_keys = ["utm_campaign", "activity_year"]
    yearly_sketches = (
        raw.where(col("utm_campaign").isNotNull() & col("updatedat").isNotNull())
        .withColumn("activity_year", year(utc_date("updatedat")))
        .groupBy(*group_keys)
        .agg(count("*").alias("rows"), distinct_sketch("id").alias("sketch"))
    )
    return yearly_sketches.groupingSets(
        [group_keys, ["utm_campaign"]], *group_keys
    ).agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_contacts"),
    )
