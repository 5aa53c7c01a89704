"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, numbered from 1 in `rank_col`.

    Spark plans a row number filter as a partial window group limit before the shuffle. Each map
    task therefore emits at most `n` rows per key, so even a heavily skewed key sends few rows to
    its reducer. Column pruning still applies to the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order`."""
    return top_n_per_key(df, keys, order, 1, "_rank").drop("_rank")
