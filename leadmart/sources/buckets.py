"""Bucketed Parquet I/O, for joining and ranking by key without a shuffle.

Spark only tracks bucketing in its catalog, so the directories are temporarily registered as an
external table while a read is planned or a write runs. Dropping the table keeps the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadmart.functions.text import escape_glob, quoted, sql_text


def write_bucketed(df: DataFrame, folder: str, key: str, num_buckets: int) -> None:
    """Write `df` to a new directory, with one file per non-empty bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            df.repartition(num_buckets, key)
            .write.format("parquet")
            .bucketBy(num_buckets, key)
        )
        # Spark resolves the output path again after writing and must not treat it as a glob.
        writer.options(path=folder, __globPaths__=False).saveAsTable(name)


def read_bucketed(
    spark: SparkSession,
    parent_dir: str,
    subdirs: Sequence[str],
    schema: StructType,
    key: str,
    num_buckets: int,
) -> DataFrame:
    """Read identically bucketed `write_bucketed` outputs as one table, with one task per bucket."""
    pattern = f"{escape_glob(parent_dir)}/{{{','.join(subdirs)}}}"
    columns_ddl = ", ".join(
        f"{quoted(c.name)} {c.dataType.simpleString()}" for c in schema
    )
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({columns_ddl}) USING parquet"
            f" CLUSTERED BY ({quoted(key)}) INTO {num_buckets} BUCKETS LOCATION {sql_text(pattern)}"
        )
        return spark.table(name).to(schema)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.leadmart_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
