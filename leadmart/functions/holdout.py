"""Deterministic, hash-based train/test splitting.

A row's split depends only on a hash of its key. Unlike a random split, it is stable across
repartitioning, task retries and new data, and it assigns duplicate keys to the same split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import concat, conv, lit, md5, substring, when

from leadmart.functions.text import ColumnOrName, as_column

SEED = 42
TEST_PERCENT = 20


def hash_bucket(key: ColumnOrName, num_buckets: int, seed: int = SEED) -> Column:
    """Return the first eight hex digits of MD5("<seed>:<key>") as an int modulo `num_buckets`."""
    digest = md5(concat(lit(f"{seed}:"), as_column(key).cast("string")))
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % num_buckets).cast(
        "int"
    )


def split_name(
    key: ColumnOrName, test_percent: int = TEST_PERCENT, seed: int = SEED
) -> Column:
    """Return "test" for about `test_percent` percent of keys and "train" for the rest."""
    return when(hash_bucket(key, 100, seed) < test_percent, "test").otherwise("train")
