"""Track which landed pages a load has processed, so that it parses each page once.

Each load keeps a progress table of `page_id` and `pending_from`, committed atomically with the
loaded data. `pending_from` is null for a fully processed page; otherwise the page's records at or
after that timestamp were deferred to a later run.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, lit

from leadmart.operators.joins import join_dimension
from leadmart.operators.lineage import scratch_table
from leadmart.sources.tables import Table


def get_unprocessed_pages(pages: DataFrame, progress_table: Table) -> DataFrame:
    """Return pages that are not fully processed, with `pending_from` set if partially loaded.

    Only `page_id` is read from files that precede the first unprocessed page.
    """
    if not progress_table.exists:
        return pages.withColumn("pending_from", lit(None).cast("timestamp"))
    progress_by_page = progress_table.read().groupBy("page_id")
    page_states = progress_by_page.agg(
        F.max("pending_from").alias("pending_from"),
        bool_or(isnull("pending_from")).alias("settled"),
    )
    unprocessed = scratch_table(
        pages.select("page_id")
        .join(page_states, "page_id", "left")
        .where("settled IS NOT TRUE")
    )
    recent_pages = pages.where(
        col("page_id") >= unprocessed.agg(F.min("page_id")).first()[0]
    )
    return join_dimension(
        recent_pages, unprocessed.drop("settled"), ["page_id"], "inner"
    )


def mark_pages_processed(
    progress_table: Table, pages: DataFrame, but: DataFrame | None = None
) -> None:
    """Mark pages as fully processed, except those listed in `but` with a new `pending_from`."""
    page_ids = pages.select("page_id")
    if but is None:
        progress_table.append(
            page_ids.withColumn("pending_from", lit(None).cast("timestamp"))
        )
    else:
        progress_table.append(page_ids.join(but, "page_id", "left"))
