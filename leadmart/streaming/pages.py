"""Streaming ingestion of contact pages into the raw table."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from leadmart.ingest.raw_table import (
    RAW_TABLE,
    append_records,
    listed_properties,
    parse_records,
)
from leadmart.sources.declared import SourceError
from leadmart.sources.tables import Batch
from leadmart.sources.warehouse import Warehouse
from leadmart.streaming.runner import TriggerConfig, run_stream


def stream_pages(
    warehouse: Warehouse,
    pace: TriggerConfig,
    after_batch: Callable[[], object] | None = None,
) -> None:
    """Append valid records from new page files exactly once, using the current property catalogue.

    An empty catalogue would drop all property values. In that case the stream does not start or,
    if already running, fails without committing the batch. The next run then processes those
    pages.
    """

    def load_properties() -> list[str]:
        return listed_properties(warehouse.read("contact_properties"))

    def write_batch(pages: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        properties = load_properties()
        if not properties:
            raise SourceError(
                "The property catalogue is empty; restart once it is back."
            )
        append_records(txn, *parse_records(txn, pages, properties), batch)

    if load_properties():
        pages = warehouse.sources.stream("contact_pages", pace.reader(warehouse.spark))
        run_stream(
            warehouse, RAW_TABLE, pages, write_batch, pace, after_batch=after_batch
        )
