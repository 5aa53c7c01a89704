"""Raw log checks and maintenance: duplicates, late arrivals, constraint violations and hot keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from leadmart.functions.text import quoted, struct_of
from leadmart.functions.times import elapsed_hours, utc_date
from leadmart.ingest.columns import LOAD_METADATA_COLUMNS
from leadmart.operators.gathering import partition_non_hot_keys
from leadmart.operators.joins import flag_key_exists
from leadmart.operators.timeline import Timeline, max_before

COPY_COUNT = "_copies"
FIRST_LOADED = "_first_loaded_at"

_SKETCH_GROUPS = 256


def get_distinct_traffic_sources(raw: DataFrame) -> DataFrame:
    """Return the distinct unnormalized traffic sources across all versions, including null."""
    return raw.select("source_traffic").distinct()


def get_distinct_created_dates(raw: DataFrame) -> DataFrame:
    """Return each distinct UTC creation `date` across all versions, descending with nulls last."""
    return (
        raw.select(utc_date("createdat").alias("date")).distinct().orderBy(desc("date"))
    )


def without_copies(raw: DataFrame) -> DataFrame:
    """Deduplicate rows that differ only in their load metadata.

    Each row keeps the metadata of the last duplicate loaded, so every contact's latest version is
    unchanged. `COPY_COUNT` and `FIRST_LOADED` hold the group's row count and earliest load time.

    A contact's versions share most of their values, so they compress better when shuffled to the
    same partition. Hot keys are instead aggregated map-side and partitioned by row content.
    """
    non_hot_key_rows, hot_key_rows = partition_non_hot_keys(raw, "id", "updatedat")
    return _merge_duplicates(non_hot_key_rows).union(_merge_duplicates(hot_key_rows))


def _merge_duplicates(raw: DataFrame) -> DataFrame:
    metadata_columns = [name for name in LOAD_METADATA_COLUMNS if name in raw.columns]
    data_columns = [
        quoted(name) for name in raw.columns if name not in metadata_columns
    ]
    # The struct makes Spark aggregate with a single sort; hash aggregation would hold the
    # repartitioned rows in two hash tables.
    latest_metadata = max_by(struct(*metadata_columns), "load_seq")
    return (
        raw.groupBy(*data_columns)
        .agg(
            *(latest_metadata[name].alias(name) for name in metadata_columns),
            count("*").alias(COPY_COUNT),
            F.min("loaded_at").alias(FIRST_LOADED),
        )
        .selectExpr(*map(quoted, raw.columns), COPY_COUNT, FIRST_LOADED)
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Count undated, replayed and out-of-order rows per load date, and report the maximum delay.

    A row is replayed if the same contact and update time were already loaded. It is out of order
    if it is not replayed and a later version of its contact was already loaded.
    """
    arrivals = raw.select("id", "load_seq", "updatedat", "loaded_at")
    is_first_load = col("is_debut")
    dated_count = F.sum(when(isnotnull("updatedat"), col("rows")).otherwise(0))
    return (
        Timeline.of(arrivals, "id", ["load_seq"], keep_highest="loaded_at")
        .scan(newest=max_before("updatedat"))
        .transform(_count_versions_by_load_day)
        .rows()
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("loaded"),
            (F.sum("rows") - dated_count).alias("undated"),
            (dated_count - count_if(is_first_load)).alias("replayed"),
            count_if(is_first_load & col("came_behind")).alias("out_of_order"),
            F.max(when(is_first_load, col("delay"))).alias("max_delay_hours"),
        )
    )


def source_checks(raw: DataFrame, owners: DataFrame) -> DataFrame:
    """Validate the sources against the models' assumptions and count the violations.

    Each check runs at its own grain and reads only the columns it needs.
    """
    created = col("createdat")
    updated = col("updatedat")
    status = col("hs_lead_status")
    flagged_rows = flag_key_exists(
        raw, owners.selectExpr("id AS crm_owner_id"), "crm_owner_id", "known_owner"
    )
    row_checks = _summarize_checks(
        flagged_rows,
        created_missing=created.isNull(),
        updated_missing=updated.isNull(),
        updated_before_created=updated < created,
        owner_unknown=when(isnotnull("crm_owner_id"), ~col("known_owner")),
    )
    contacts = raw.groupBy("id").agg(_differs(created).alias("differs"))
    # Wrap the status in a struct so that null counts as a distinct value.
    versions = (
        raw.where(updated.isNotNull())
        .groupBy("id", updated)
        .agg(_differs(struct(status)).alias("differs"))
    )
    return (
        row_checks.union(_summarize_checks(contacts, created_unstable=col("differs")))
        .union(_summarize_checks(versions, status_conflict=col("differs")))
        .union(
            _summarize_checks(
                owners.groupBy("id").count(), owner_repeated=col("count") > 1
            )
        )
        .withColumn("passed", col("failed") == 0)
    )


def find_frequent_contacts(raw: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every contact with at least `min_share` of all rows, and none below half that share.

    Frequent-item sketches find them in one pass without shuffling the ids. Regardless of row
    order, the error in each count is less than a tenth of `min_share` times the total row count.
    """
    max_items_tracked = round(30 / min_share)
    top_k = round(2 / min_share)
    sketches = raw.groupBy(spark_partition_id() % _SKETCH_GROUPS).agg(
        expr(f"approx_top_k_accumulate(id, {max_items_tracked})").alias("sketch"),
        count("*").alias("rows"),
    )
    # Spark cannot combine zero sketches; a constant grouping key avoids that on empty input.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_contacts = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (id, approx_rows)",
        "total_rows",
    )
    return top_contacts.where(
        col("approx_rows") >= col("total_rows") * min_share * 0.75
    )


def _count_versions_by_load_day(arrivals: DataFrame) -> DataFrame:
    """Count rows per version and load date; `is_debut` flags a dated version's first load date."""
    load_day_rank = row_number().over(
        Window.partitionBy("id", "updatedat").orderBy("first_seq")
    )
    return (
        arrivals.groupBy("id", "updatedat", utc_date("loaded_at").alias("load_date"))
        .agg(
            count("*").alias("rows"),
            F.min("load_seq").alias("first_seq"),
            min_by(col("newest") > col("updatedat"), "load_seq").alias("came_behind"),
            min_by(elapsed_hours("updatedat", "loaded_at"), "load_seq").alias("delay"),
        )
        .withColumn("is_debut", isnotnull("updatedat") & (load_day_rank == 1))
    )


def _summarize_checks(df: DataFrame, **violations: Column) -> DataFrame:
    """Return one summary row per check.

    An input row fails a check if its violation condition is true, and is skipped if it is null.
    """
    results = (
        struct_of(
            check_name=lit(name), checked=count(condition), failed=count_if(condition)
        )
        for name, condition in violations.items()
    )
    return df.select(inline(array(*results)))


def _differs(value: Column) -> Column:
    """Return whether a group has more than one distinct non-null value."""
    return ~F.min(value).eqNullSafe(F.max(value))
