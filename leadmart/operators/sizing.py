"""Size checks for data that is broadcast or collected to the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_BYTES = 8 << 20


class TooManyRowsError(ValueError):
    """Raised when a result that must be small, such as a column list, exceeds its row limit."""


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame, based on input files without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, growth_factor: int = 1) -> bool:
    """Check whether the estimated size times `growth_factor` is within the broadcast threshold."""
    return estimated_bytes(rows) * growth_factor <= BROADCAST_BYTES


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising `TooManyRowsError` rather than truncating above `limit`."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise TooManyRowsError(f"Found more than {limit:,} {description}.")
    return collected


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from local rows that has a known size and needs no Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
