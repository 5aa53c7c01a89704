"""Checkpoint state for resuming incremental loads."""

import logging
import re
from datetime import datetime

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unix_micros

from leadmart.functions.times import from_micros, iso_time
from leadmart.operators.sizing import create_local_df
from leadmart.sources.schemas import SCHEMAS
from leadmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STATE_SOURCE = "pull_state"
CURSOR_LOAD = "contacts"
SLICED_LOAD = "contacts_search"

# Spark error messages that indicate a malformed file.
_MALFORMED_ERROR_PATTERN = re.compile(
    "is not a Parquet file|PARQUET_COLUMN_DATA_TYPE_MISMATCH|MALFORMED_RECORD_IN_PARSING"
)


class PullState:
    """The high-water mark and cursor of one incremental load.

    Each load is initialized from its row in the state source and then uses its own table, so loads
    never overwrite each other's state. If the source is missing or malformed, there is no
    high-water mark and a full load runs. Any other read error fails the run, since continuing
    would overwrite an existing high-water mark.
    """

    def __init__(self, warehouse: Warehouse, key: str):
        self._warehouse = warehouse
        self._key = key
        self._table_name = f"{STATE_SOURCE}_{key}"
        state_table = warehouse.stored(self._table_name)
        self.mark, self.cursor = (
            self._find(state_table.read()) if state_table else self._initial()
        )

    def advance(
        self, high_water_mark: datetime | None, cursor: str | None = None
    ) -> None:
        """Save the state, which must not precede the data write. The mark never decreases."""
        self.mark, self.cursor = (
            max(filter(None, [self.mark, high_water_mark]), default=None),
            cursor,
        )
        mark_iso = self.mark and self.mark.isoformat(timespec="microseconds").replace(
            "+00:00", "Z"
        )
        state_df = create_local_df(
            self._warehouse.spark,
            [(self._key, cursor, mark_iso)],
            SCHEMAS[STATE_SOURCE],
        )
        self._warehouse.table(self._table_name).replace(state_df)
        log.info("The mark of %s is now %s", self._key, mark_iso)

    def _initial(self) -> tuple[datetime | None, str | None]:
        sources = self._warehouse.sources
        try:
            if sources.has(STATE_SOURCE):
                return self._find(sources.read(STATE_SOURCE))
        except (PySparkException, Py4JJavaError) as error:
            if not _MALFORMED_ERROR_PATTERN.search(str(error)):
                raise
        log.warning(
            "The source %s is absent or malformed; going on without a mark",
            STATE_SOURCE,
        )
        return None, None

    def _find(self, states: DataFrame) -> tuple[datetime | None, str | None]:
        state_df = states.where(col("state_key") == self._key)
        row = state_df.select(
            unix_micros(iso_time("high_water")), "after_cursor"
        ).first()
        return (from_micros(row[0]), row[1]) if row else (None, None)
