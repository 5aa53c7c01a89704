"""Materialization of intermediate results to storage that survives executor loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from leadmart.functions.text import escape_glob
from leadmart.session import shared_folder, temporary_setting

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the cluster's shared folder, truncating its lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    return rows.checkpoint()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path inside the cluster's shared folder."""
    return f"{shared_folder(spark)}/leadmart-scratch-{uuid.uuid4().hex}"


def scratch_table(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as Parquet so that Spark has accurate size statistics.

    A checkpoint from `materialize` inherits its plan's size estimate, which may be far too high to
    broadcast. In a loop, every join multiplies that estimate until computing it stalls the job.
    Parquet also allows column pruning, and Spark cleans up the upstream shuffle files as soon as
    the table is written.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark)
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
