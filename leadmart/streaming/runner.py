"""Micro-batch stream execution with exactly-once table writes.

Spark's checkpoint records which files make up each batch before the batch runs, and replays
that batch after a restart. All of a batch's table writes go into one atomic commit, which also
records the batch ID, so a replayed batch is detected and skipped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from leadmart.operators.sizing import create_local_df
from leadmart.sources.tables import Batch, Table
from leadmart.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, Warehouse, Batch | None], object]

# Spark's default state store is on-heap and runs out of memory as state grows without a watermark.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch size and trigger interval (for example, "1 minute") for a stream.

    Without `every`, the stream processes all available files and then stops. Each batch adds a
    directory to its tables, and the small ones are compacted every `merge_every` batches.

    Spark tracks each file name for `max_file_age` and skips files that are older than that on
    arrival. The default is effectively unlimited; reduce it for streams with very many files.
    """

    files_per_batch: int = 10_000
    every: str | None = None
    merge_every: int = 32
    max_file_age: str = "36500d"

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the configured batch size and file age limits."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=self.max_file_age
        )


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    warehouse: Warehouse,
    table_name: str,
    stream_df: DataFrame,
    write_batch: BatchWriter,
    pace: TriggerConfig,
    output_mode: str = "append",
    after_batch: Callable[[], object] | None = None,
) -> Table:
    """Run `write_batch` in a transaction for each micro-batch, then return the target table.

    `write_batch` must pass the batch along when writing `table_name`, and may write other tables.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(query_id, batch_id)
        with warehouse.atomic() as txn:
            if txn.table(table_name).has_taken(batch):
                # Spark only updates a stream's state if its batch is computed.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(batch_df, txn, batch)
        if after_batch:
            after_batch()
        if (batch_id + 1) % pace.merge_every == 0:
            for modified_table in txn.written():
                warehouse.table(modified_table).merge_parts(keep=pace.merge_every)

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    with _default_settings(stream_df.sparkSession, _ROCKSDB_STATE_CONFIG):
        query = (
            stream_df.writeStream.outputMode(output_mode)
            .option("checkpointLocation", warehouse.path("checkpoints", table_name))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()

    if not warehouse.stored(table_name):
        with warehouse.atomic() as txn:
            write_batch(
                create_local_df(warehouse.spark, [], stream_df.schema), txn, None
            )
    return warehouse.table(table_name)


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily set missing session configs so that a stream can copy them at startup."""
    missing_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
