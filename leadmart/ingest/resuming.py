"""Load each pull by following its pagination cursors, resuming across runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    isnull,
    when,
)

from leadmart.functions.text import is_filled
from leadmart.ingest.columns import RECORD_COLUMNS
from leadmart.ingest.pages import ALL_PROPERTIES, fault
from leadmart.ingest.quarantine import accepted, quarantine_rejected, validate_pages
from leadmart.operators.joins import flag_key_exists, join_dimension
from leadmart.operators.lineage import scratch_table
from leadmart.operators.ranking import first_per_key
from leadmart.operators.sizing import create_local_df
from leadmart.operators.walks import find_reachable_nodes
from leadmart.sources.warehouse import Warehouse

RECORDS_TABLE = "pulled_contacts"
QUARANTINE_TABLE = "pulled_contact_quarantine"
REQUESTS_TABLE = "answered_requests"
CURSORS_TABLE = "pull_cursors"

_REQUESTS_SCHEMA = "request struct<pull_id: bigint, after: string>"
_CURSORS_SCHEMA = (
    "pull_id bigint, finished boolean, saved_cursor string, saved_mark timestamp"
)


def resume_pulls(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Resume every unfinished pull from its saved cursor, or start from its first page.

    If a request has several readable responses, the latest one is loaded. A pull pauses when no
    page matches its cursor, and finishes when there is no next cursor or it points to an already
    loaded page. Records with an id are appended with all their properties, in the same commit as
    the new cursors. Processed requests and finished pulls are filtered out before parsing.

    Returns one row per pull with this run's `pages_loaded` and `records_loaded` and the saved state.
    """
    with warehouse.atomic() as txn:
        saved_cursors = _read_or_empty(txn, CURSORS_TABLE, _CURSORS_SCHEMA)
        processed_requests = _read_or_empty(txn, REQUESTS_TABLE, _REQUESTS_SCHEMA)
        # A struct join key is null-safe, so first requests match despite their null cursors.
        pages = pages.withColumn(
            "request", expr("struct(pull_id, request_after AS after)")
        )
        unfinished_pull_pages = join_dimension(
            pages.drop("body"),
            saved_cursors.where("finished"),
            ["pull_id"],
            "left_anti",
        )
        pending_pages = join_dimension(
            unfinished_pull_pages, processed_requests, ["request"], "left_anti"
        )
        pending_ids = scratch_table(pending_pages.select("page_id"))
        recent_pages = pages.where(
            col("page_id") >= pending_ids.agg(F.min("page_id")).first()[0]
        )
        validated = scratch_table(
            validate_pages(
                join_dimension(recent_pages, pending_ids, ["page_id"], "left_semi"),
                ALL_PROPERTIES,
                lambda record: when(~is_filled(record["id"]), fault("missing_id")),
                keep=["pull_id", "request"],
            )
        )

        reachable_pages = _find_reachable_pages(
            validated, saved_cursors, processed_requests
        )
        validated = flag_key_exists(validated, reachable_pages, "page_id", "is_reached")
        quarantine_rejected(
            txn.table(QUARANTINE_TABLE), validated.where("is_reached OR NOT readable")
        )
        records = accepted(validated).where("is_reached")
        loaded_records = txn.table(RECORDS_TABLE).append(
            records.select("pull_id", *RECORD_COLUMNS, "properties")
        )
        txn.table(REQUESTS_TABLE).append(reachable_pages.select("request"))
        report = _build_pull_report(
            pages, saved_cursors, reachable_pages, loaded_records
        )
        return txn.table(CURSORS_TABLE).replace(
            report, hidden=["pages_loaded", "records_loaded"]
        )


def _read_or_empty(warehouse: Warehouse, table_name: str, schema: str) -> DataFrame:
    table = warehouse.stored(table_name)
    return table.read() if table else create_local_df(warehouse.spark, [], schema)


def _find_reachable_pages(
    validated: DataFrame, saved_cursors: DataFrame, processed_requests: DataFrame
) -> DataFrame:
    """Return the pages to load, with `waits_for` set to the next cursor if no page matches it."""
    pages = validated.where("readable AND coalesce(record_no, 0) = 0")
    latest_pages = scratch_table(
        first_per_key(pages, ["request"], [desc("page_id")]).selectExpr(
            "pull_id",
            "page_id",
            "request",
            "struct(pull_id, next_after AS after) AS onward",
        )
    )
    next_pages = latest_pages.where("request.after IS NOT NULL").selectExpr(
        "request AS onward", "page_id AS next"
    )
    edges = scratch_table(
        join_dimension(
            join_dimension(latest_pages, next_pages, ["onward"]),
            saved_cursors,
            ["pull_id"],
        ).selectExpr(
            "*",
            "pull_id AS group",
            "page_id AS node",
            "request.after <=> saved_cursor AS is_start",
        )
    )
    reachable_pages = edges.join(find_reachable_nodes(edges), "node", "left_semi")
    pending_cursor = when(isnull("next") & ~col("leads_back"), col("onward.after"))
    return scratch_table(
        flag_key_exists(
            reachable_pages, processed_requests.toDF("onward"), "onward", "leads_back"
        ).select("pull_id", "page_id", "request", pending_cursor.alias("waits_for"))
    )


def _build_pull_report(
    pages: DataFrame,
    saved_cursors: DataFrame,
    reachable_pages: DataFrame,
    loaded_records: DataFrame,
) -> DataFrame:
    combined = pages.select("pull_id")
    for df in (
        saved_cursors,
        reachable_pages,
        loaded_records.select("pull_id", "record_no", "updatedat"),
    ):
        combined = combined.unionByName(df, allowMissingColumns=True)
    has_advanced = count("page_id") > 0
    pending_cursor = F.max("waits_for")
    return combined.groupBy("pull_id").agg(
        count("page_id").alias("pages_loaded"),
        count("record_no").alias("records_loaded"),
        ((count_if("finished") > 0) | (has_advanced & pending_cursor.isNull())).alias(
            "finished"
        ),
        when(has_advanced, pending_cursor)
        .otherwise(F.max("saved_cursor"))
        .alias("saved_cursor"),
        greatest(F.max("saved_mark"), F.max("updatedat")).alias("saved_mark"),
    )
