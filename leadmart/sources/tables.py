"""Parquet tables with atomic writes, backed by a commit log.

Spark's overwrite mode clears a directory before writing, and its append mode exposes files one at a
time. Instead, each write here goes to a new directory and then publishes a numbered commit file
with the table's data directories and schema. Readers use the latest commit. Nothing is overwritten
or deleted, so a run that fails before committing leaves the table unchanged, and in-flight readers
keep a consistent snapshot. Each table supports one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    desc_nulls_last,
    lit,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from leadmart.functions.text import escape_glob
from leadmart.operators.ranges import get_shuffle_partitions
from leadmart.operators.ranking import first_per_key
from leadmart.sources.buckets import read_bucketed, write_bucketed
from leadmart.sources.files import Folder, unique_name

_FILE_MODIFIED_AT = "_metadata.file_modification_time"


class Batch(NamedTuple):
    """A micro-batch identifier. Tables track the last committed batch for each stream."""

    stream_id: str
    number: int


class Precedence(NamedTuple):
    """Deduplication rule: keep the first row per `key` by `order` (column to "asc" or "desc")."""

    key: str
    order: Mapping[str, str]

    def winners(self, rows: DataFrame) -> DataFrame:
        """Return the top-ranked row for each key. Null sorts as the lowest value."""
        sort_funcs = {"asc": asc_nulls_first, "desc": desc_nulls_last}
        order_by = [
            sort_funcs[direction](column) for column, direction in self.order.items()
        ]
        return first_per_key(rows, [self.key], order_by)


@dataclass(frozen=True)
class Commit:
    """Metadata for one table version. Number 0 means the table does not exist yet.

    Only `attached` files modified after the `absorbed_until` watermark are read. Upsert tables
    have a `precedence`, and `buckets` is the number of hash buckets on its key.
    `notes` holds metadata for the next writer and is cleared by any subsequent write.
    A commit with a `switch` is visible only once that marker file exists next to the table.
    """

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    parts: Sequence[str] = ()
    attached: str | None = None
    absorbed_until: int | None = None
    precedence: Precedence | None = None
    buckets: int = 0
    batches: dict[str, int] = field(default_factory=dict)
    notes: dict[str, int] = field(default_factory=dict)
    switch: str | None = None


class Table:
    """A directory-backed table. An instance sees the version it opened, plus its own writes.

    Tables that share a `switch` commit together atomically when that marker file is created.
    """

    def __init__(self, spark: SparkSession, path: str, switch: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._switch = switch
        self._commit_files = self._count_commit_files()
        self.commit = self._latest_commit()

    @property
    def exists(self) -> bool:
        """Whether the table has any commit, including a schema-only one."""
        return self.commit.number > 0

    @property
    def schema(self) -> StructType:
        """The table schema, which is empty if the table does not exist."""
        return self.commit.schema

    @property
    def is_overtaken(self) -> bool:
        """Whether this instance is stale because another writer has committed."""
        return self.folder.has(_commit_file(self._commit_files + 1))

    def has_taken(self, batch: Batch) -> bool:
        """Return whether the micro-batch was already committed and is being replayed."""
        return batch.number <= self.commit.batches.get(batch.stream_id, -1)

    def read(self) -> DataFrame:
        """Read the table. Columns added after a row was written are null for that row."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been written to {self.folder.path}.")
        if self.commit.attached is None:
            return self._rows_of(self.commit.parts)
        rows = self._attached_rows().to(self.schema)
        return (
            rows.union(self._rows_of(self.commit.parts)) if self.commit.parts else rows
        )

    def create(self, schema: StructType, attached: str | None = None) -> None:
        """Create the table, either empty or referencing read-only `attached` Parquet in place."""
        if self.exists:
            raise FileExistsError(f"There already is a table in {self.folder.path}.")
        self._publish(None, schema, attached=attached)

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        notes: dict[str, int] | None = None,
    ) -> DataFrame:
        """Append rows, adding any new columns to the schema, and return the rows as written."""
        schema = _merge_schemas(self.schema, rows.schema)
        part = self._write(rows)
        self._publish(batch, schema, notes, parts=[*self.commit.parts, part])
        return self._scan(schema, [part])

    def upsert(
        self,
        rows: DataFrame,
        precedence: Precedence,
        batch: Batch | None = None,
        notes: dict[str, int] | None = None,
    ) -> None:
        """Upsert rows by key. A row that ranks below the existing row for its key has no effect.

        This is merge-on-read: only the incoming rows are written. Rows are bucketed by key, so
        readers can deduplicate and join on the key without shuffling the stored data.
        """
        schema = _merge_schemas(self.schema, rows.schema)
        part = unique_name()
        num_buckets = self.commit.buckets or get_shuffle_partitions(rows)
        deduplicated = precedence.winners(rows)
        write_bucketed(deduplicated, self.path_of(part), precedence.key, num_buckets)
        parts = [*self.commit.parts, part]
        self._publish(
            batch,
            schema,
            notes,
            parts=parts,
            precedence=precedence,
            buckets=num_buckets,
        )

    def replace(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        *,
        hidden: Sequence[str] = (),
        partition_by: Sequence[str] = (),
        absorbed_until: int | None = None,
    ) -> DataFrame:
        """Replace the table's contents with `rows` and return them as written.

        `hidden` columns are written and returned, but excluded from the table schema. Use
        `partition_by` only for tables that are never appended to. Attached files modified after
        `absorbed_until` remain part of the table; see `last_attached`.
        """
        part = self._write(rows, partition_by)
        schema = StructType(
            [column for column in rows.schema if column.name not in hidden]
        )
        self._publish(
            batch, schema, parts=[part], absorbed_until=absorbed_until, precedence=None
        )
        return self._scan(rows.schema, [part])

    def last_attached(self) -> int | None:
        """Return the latest modification time of the attached files, in epoch microseconds.

        Call this before reading the files.
        """
        if self.commit.attached is None:
            return None
        mtimes = self._attached_rows().select(
            unix_micros(_FILE_MODIFIED_AT).alias("landed")
        )
        return mtimes.agg(
            coalesce(F.max("landed"), lit(self.commit.absorbed_until))
        ).first()[0]

    def merge_parts(self, keep: int = 1) -> None:
        """Compact the smallest parts into one so that `keep` remain, without changing the data."""
        if len(self.commit.parts) <= keep:
            return
        by_size = sorted(
            self.commit.parts, key=lambda part: -self.folder.size_of(f"data/{part}")
        )
        retained_parts = by_size[: keep - 1]
        rows = self._rows_of(by_size[keep - 1 :])
        if precedence := self.commit.precedence:
            part = unique_name()
            write_bucketed(
                rows, self.path_of(part), precedence.key, self.commit.buckets
            )
        else:
            part = self._write(rows)
        self._publish(
            None, self.schema, self.commit.notes, parts=[*retained_parts, part]
        )

    def path_of(self, part: str) -> str:
        """Return the data directory for one of the commit's `parts`."""
        return self.folder.child(f"data/{part}")

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data directories, safe to delete once no job uses them."""
        parts = self.folder.matches("data/*")
        return [self.path_of(part) for part in parts if part not in self.commit.parts]

    def _attached_rows(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(
            escape_glob(self.commit.attached)
        )
        if self.commit.absorbed_until is None:
            return rows
        return rows.where(
            col(_FILE_MODIFIED_AT) > timestamp_micros(lit(self.commit.absorbed_until))
        )

    def _rows_of(self, parts: Sequence[str]) -> DataFrame:
        precedence = self.commit.precedence
        num_buckets = self.commit.buckets
        if precedence is None:
            return self._scan(self.schema, parts)
        data_dir = self.folder.child("data")
        return precedence.winners(
            read_bucketed(
                self.spark, data_dir, parts, self.schema, precedence.key, num_buckets
            )
        )

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        paths = (escape_glob(self.path_of(part)) for part in parts)
        return self.spark.read.schema(schema).parquet(*paths)

    def _write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = unique_name()
        rows.write.partitionBy(*partition_by).parquet(self.path_of(part))
        return part

    def _count_commit_files(self) -> int:
        """Count the consecutively numbered commits by exponential search, without listing them."""

        def is_missing(version: int) -> bool:
            return not self.folder.has(_commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _latest_commit(self) -> Commit:
        for version in range(self._commit_files, 0, -1):
            payload = json.loads(self.folder.read_text(_commit_file(version)))
            if payload["switch"] is None or self.folder.has(f"../{payload['switch']}"):
                payload["schema"] = StructType.fromJson(payload["schema"])
                payload["precedence"] = payload["precedence"] and Precedence(
                    *payload["precedence"]
                )
                return Commit(**payload)
        return Commit()

    def _publish(
        self,
        batch: Batch | None,
        schema: StructType,
        notes: dict | None = None,
        **changes,
    ) -> None:
        commit = replace(
            self.commit,
            number=self._commit_files + 1,
            schema=schema.toNullable(),
            batches=self.commit.batches
            | ({batch.stream_id: batch.number} if batch else {}),
            notes=notes or {},
            switch=self._switch,
            **changes,
        )
        commit_json = json.dumps({**vars(commit), "schema": commit.schema.jsonValue()})
        self.folder.publish_text(_commit_file(commit.number), commit_json)
        self.commit, self._commit_files = commit, commit.number


def _commit_file(version: int) -> str:
    return f"commits/{version:012d}.json"


def _merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Append new columns to the stored schema. Existing columns are never dropped or retyped."""
    types = {column.name.lower(): column.dataType.simpleString() for column in stored}
    new_columns = []
    for column in incoming:
        stored_type = types.get(column.name.lower())
        new_type = column.dataType.simpleString()
        if stored_type is None:
            new_columns.append(column)
        elif stored_type != new_type:
            raise TypeError(
                f"Column {column.name} is stored as {stored_type}, not {new_type}."
            )
    return StructType([*stored, *new_columns])
