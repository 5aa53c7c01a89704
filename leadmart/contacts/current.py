"""Select the latest version of each contact and maintain the current contacts table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from leadmart.functions.text import quoted
from leadmart.ingest.columns import CORE_COLUMNS, POSITION_COLUMNS, get_text_columns
from leadmart.ingest.raw_table import raw_rows, validate_for_raw_table
from leadmart.ingest.stamps import LAST_LOAD_SEQ_KEY, with_load_metadata
from leadmart.operators.lineage import scratch_table
from leadmart.sources.tables import Precedence, Table

# Order by update time descending (nulls last), breaking ties by latest arrival.
LATEST_VERSION_ORDER = Precedence("id", {"updatedat": "desc", "load_seq": "desc"})
LATEST_RECORD_ORDER = Precedence(
    "id", {"updatedat": "desc", "page_id": "desc", "record_no": "desc"}
)


def filter_complete_versions(versions: DataFrame) -> DataFrame:
    """Drop incomplete versions, meaning those with a null `createdat`."""
    return versions.where(col("createdat").isNotNull())


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full row of each contact's latest complete version, with core columns first.

    Incomplete versions are dropped first, so an older one is used if the latest is incomplete.
    Columns added to the raw table later pass through.
    """
    latest = LATEST_VERSION_ORDER.winners(filter_complete_versions(versions))
    other_columns = [
        quoted(name) for name in versions.columns if name.lower() not in CORE_COLUMNS
    ]
    return latest.selectExpr(*CORE_COLUMNS, *other_columns)


def merge_landed_records(contacts: Table, pages: DataFrame) -> DataFrame:
    """Upsert each contact's latest landed record into the table, and return the merged table.

    `merge_action` is "inserted" for a new contact, "updated" if the record is at least as recent
    as the existing row, "stale" if it is older and therefore ignored, and "untouched" otherwise.
    Records whose values are unchanged are not written.
    """
    columns = get_text_columns(contacts.schema)
    landed = filter_complete_versions(raw_rows(validate_for_raw_table(pages, columns)))
    values = struct(
        *(quoted(name) for name in landed.columns if name not in POSITION_COLUMNS)
    )
    existing = contacts.read().select("id", values.alias("_stored"))
    # Inside a struct, null sorts before any timestamp and compares equal to itself.
    action = (
        when(isnull("_stored"), "inserted")
        .when(struct("updatedat") < struct("_stored.updatedat"), "stale")
        .otherwise("updated")
    )
    changes = scratch_table(
        LATEST_RECORD_ORDER.winners(landed)
        .join(existing, "id", "left")
        .withColumns(
            {"merge_action": action, "_differs": ~values.eqNullSafe(col("_stored"))}
        )
        .drop("_stored")
    )
    upserts = changes.where("merge_action != 'stale' AND _differs").drop(
        "merge_action", "_differs"
    )
    if not upserts.isEmpty():
        upserts_with_metadata, last_load_seq = with_load_metadata(upserts, contacts)
        contacts.upsert(
            upserts_with_metadata,
            LATEST_VERSION_ORDER,
            notes={LAST_LOAD_SEQ_KEY: last_load_seq},
        )
    return (
        contacts.read()
        .join(changes.select("id", "merge_action"), "id", "left")
        .withColumn("merge_action", coalesce("merge_action", lit("untouched")))
    )
