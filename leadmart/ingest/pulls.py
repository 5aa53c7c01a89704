"""Audit reports for pulls, the sequences of paginated API requests that fetch records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
    zeroifnull,
)

from leadmart.functions.times import timestamp_literal, iso_time
from leadmart.ingest.pages import explode_records, parse_landed_records, parse_pages
from leadmart.operators.joins import flag_key_exists, join_dimension
from leadmart.operators.lineage import materialize
from leadmart.operators.ranking import first_per_key
from leadmart.operators.timeline import Timeline, max_before
from leadmart.operators.walks import find_reachable_nodes


def page_cursors(pages: DataFrame) -> DataFrame:
    """Return each page's next cursor, its latest update time and its pull's running watermark.

    The last row of an interrupted pull gives the cursor and watermark to resume from.
    """
    update_times = transform("results", lambda record: iso_time(record["updatedAt"]))
    summaries = parse_pages(pages).select(
        "page_id",
        "pull_id",
        col("results").isNotNull().alias("readable"),
        zeroifnull(array_size("results")).alias("record_count"),
        "next_after",
        col("next_after").isNotNull().alias("has_more"),
        array_max(update_times).alias("page_mark"),
    )
    return (
        Timeline.of(summaries, "pull_id", ["page_id"], sample_from=pages)
        .scan(earlier_mark=max_before("page_mark"))
        .rows()
        .select(
            *summaries.columns,
            greatest("earlier_mark", "page_mark").alias("running_mark"),
        )
    )


def summarize_pulls(pages: DataFrame) -> DataFrame:
    """Count each pull's pages and its received, accepted, rejected and duplicate records."""
    is_first_in_page = zeroifnull("record_no") == 0
    is_valid = col("is_valid")
    count_exprs = {
        "pages": count_if(is_first_in_page),
        "unreadable_pages": count_if("unreadable"),
        "received": count("record_no"),
        "accepted": count_if(is_valid),
    }
    # Pages without records and invalid records are grouped under a null contact in each pull.
    versions = (
        explode_records(parse_pages(pages).withColumn("unreadable", isnull("results")))
        .groupBy("pull_id", when(is_valid, col("id")).alias("contact"), "updatedat")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return versions.groupBy("pull_id").agg(
        *(F.sum(name).alias(name) for name in count_exprs),
        (F.sum("received") - F.sum("accepted")).alias("rejected"),
        count_distinct("contact").alias("contacts"),
        (F.sum("accepted") - count("contact")).alias("repeats"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.max("last_fetched_at").alias("last_fetched_at"),
    )


def trace_cursor_chains(pages: DataFrame) -> DataFrame:
    """Traverse each pull's cursors from its first page and classify it as complete, broken or loop.

    If a request has several readable responses, the latest one is used. `resume_after` is the
    cursor with no matching page, and `pages_stranded` counts the unreachable pages.
    """
    readable_pages = parse_pages(pages).where(col("results").isNotNull())
    latest_pages = materialize(
        first_per_key(
            readable_pages.withColumn("records", size("results")),
            ["pull_id", "request_after"],
            [desc("page_id")],
        ).selectExpr(
            "pull_id", "page_id AS node", "request_after", "next_after", "records"
        )
    )
    next_pages = latest_pages.selectExpr(
        "pull_id", "request_after AS next_after", "node AS next"
    )
    edges = join_dimension(
        latest_pages, next_pages, ["pull_id", "next_after"]
    ).withColumns({"group": col("pull_id"), "is_start": isnull("request_after")})

    is_reachable = col("walked")
    is_last = is_reachable & isnull("next")
    chain_stats = (
        flag_key_exists(edges, find_reachable_nodes(edges), "node", "walked")
        .unionByName(pages.select("pull_id"), allowMissingColumns=True)
        .groupBy("pull_id")
        .agg(
            count_if(is_last).alias("last_pages"),
            count_if(is_reachable).alias("pages_walked"),
            F.sum(when(is_reachable, col("records")).otherwise(0)).alias(
                "records_walked"
            ),
            F.max(when(is_last, col("next_after"))).alias("resume_after"),
            count_if(~is_reachable).alias("pages_stranded"),
        )
    )
    outcome = (
        when((col("pages_walked") == 0) | isnotnull("resume_after"), "broken")
        .when(col("last_pages") > 0, "complete")
        .otherwise("loop")
    )
    return chain_stats.select(
        "pull_id",
        outcome.alias("outcome"),
        "pages_walked",
        "records_walked",
        "resume_after",
        "pages_stranded",
    )


def missed_versions(
    pages: DataFrame, versions: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Find landed versions that are older than the watermark but missing from the raw table.

    No incremental load would ever pick these up. The result is empty if there is no watermark.
    """
    is_before_watermark = (
        col("updatedat") < timestamp_literal(watermark) if watermark else lit(False)
    )
    version_keys = ["id", "updatedat"]
    landed_versions = (
        parse_landed_records(pages)
        .where(is_before_watermark & col("is_valid"))
        .groupBy(*version_keys)
        .agg(count("*").alias("copies"), F.min("page_id").alias("first_page_id"))
    )
    stored_versions = (
        versions.where(is_before_watermark).select(*version_keys).distinct()
    )
    missing_versions = landed_versions.join(stored_versions, version_keys, "left_anti")
    contacts = versions.groupBy("id").agg(
        F.max("updatedat").alias("latest_stored"), lit(True).alias("stored")
    )
    is_outdated = coalesce(col("latest_stored") > col("updatedat"), lit(False))
    return join_dimension(missing_versions, contacts, ["id"]).select(
        *version_keys,
        "copies",
        "first_page_id",
        isnotnull("stored").alias("known_contact"),
        (~is_outdated).alias("newer_than_table"),
    )
