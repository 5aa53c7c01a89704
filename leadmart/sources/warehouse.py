"""Name-based access to a job's sources, tables and exports."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from leadmart.functions.text import escape_glob
from leadmart.session import shared_folder
from leadmart.sources.declared import Sources
from leadmart.sources.files import Folder, unique_name
from leadmart.sources.schemas import SCHEMAS
from leadmart.sources.tables import Table
from leadmart.sources.text_formats import CSV_OPTIONS

log = logging.getLogger(__name__)


class Warehouse:
    """A read-only source directory and an output directory for derived tables and exports.

    Without `warehouse_dir`, outputs go to a new directory in the cluster's shared scratch space.
    The job then runs in isolation: it starts from the sources and does not affect later runs.
    """

    def __init__(
        self, spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
    ):
        self.spark = spark
        self.sources = Sources(spark, source_dir)
        self._root = warehouse_dir

    def path(self, *segments: str) -> str:
        """Return a path inside the output directory."""
        if self._root is None:
            self._root = f"{shared_folder(self.spark)}/leadmart-{unique_name()}"
            log.info("No warehouse folder was given; writing to %s", self._root)
        return "/".join([str(self._root).rstrip("/"), *segments])

    def read(self, name: str, all_columns: bool = False) -> DataFrame:
        """Read the named table if it exists, falling back to the declared source."""
        table = self.stored(name)
        return table.read() if table else self.sources.read(name, all_columns)

    def table(self, name: str) -> Table:
        """Open a table, which need not exist yet."""
        return Table(self.spark, self.path("tables", name))

    def stored(self, name: str) -> Table | None:
        """Return the named table, or None if it has not been written."""
        if self._root is None:
            return None
        table = self.table(name)
        return table if table.exists else None

    @contextmanager
    def atomic(self) -> Iterator["Draft"]:
        """Yield a transaction whose writes are committed atomically if the block succeeds."""
        txn = Draft(self)
        yield txn
        txn.publish()

    def continued_schema(self, name: str) -> StructType:
        """Return the schema of the table that extends a declared source, even before it exists."""
        if table := self.stored(name):
            return table.schema
        if self.sources.has(name):
            return self.sources.stored_schema(name)
        return StructType.fromDDL(SCHEMAS[name])

    def continued_table(self, name: str) -> Table:
        """Open the table that extends a declared source, seeding it from the source if new."""
        table = self.table(name)
        if table.exists:
            return table
        path, file_format = (
            self.sources.locate(name) if self.sources.has(name) else (None, None)
        )
        if file_format in (None, "parquet"):
            table.create(self.continued_schema(name), attached=path)
        else:
            table.replace(self.sources.read(name))
        return table

    def continued_stream(self, name: str, reader: DataStreamReader) -> DataFrame:
        """Stream a declared source's files and all files written to the table that extends it.

        Delivery is at least once. Rows are redelivered if the table is compacted, or if a load
        wrote them, stopped before committing and was retried.
        """
        schema = self.continued_schema(name)
        data_glob = f"{escape_glob(self.path('tables', name, 'data'))}/*"
        table_stream = reader.load(data_glob, "parquet", schema)
        if not self.sources.has(name):
            return table_stream
        return table_stream.union(self.sources.stream(name, reader, schema))

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write `df` as CSV with a header to a new timestamped directory and return its path."""
        export_dir = self.path("exports", name, unique_name())
        writer = df.write.options(**CSV_OPTIONS, timeZone="UTC")
        writer.csv(export_dir, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        log.info("Exported %s to %s", name, export_dir)
        return export_dir


class Draft(Warehouse):
    """A warehouse transaction that reads its own writes; others see them only after `publish`."""

    def __init__(self, warehouse: Warehouse):
        super().__init__(
            warehouse.spark, warehouse.sources.folder.path, warehouse.path()
        )
        self._switch = f"_switches/{unique_name()}"
        self._tables: dict[str, Table] = {}

    def table(self, name: str) -> Table:
        """Open a table, including this transaction's uncommitted changes."""
        if name not in self._tables:
            self._tables[name] = Table(
                self.spark, self.path("tables", name), self._switch
            )
        return self._tables[name]

    def written(self) -> dict[str, Table]:
        """Return the tables modified in this transaction."""
        return {
            name: t
            for name, t in self._tables.items()
            if t.commit.switch == self._switch
        }

    def publish(self) -> None:
        """Check for write conflicts, then commit all writes by creating a single marker file."""
        for name, table in self.written().items():
            if table.is_overtaken:
                raise FileExistsError(
                    f"Another run wrote to the table {name} meanwhile."
                )
        if self.written():
            Folder(self.spark, self.path("tables")).publish_text(self._switch, "")
