"""Document keys, and helpers for joining operator results back to documents.

Ids may be null or duplicated, so documents are identified by the composite `KEY`: the id plus a
hash of the text. Operators compute narrow tables on that key and never see the caller's other
columns, which prevents column name collisions.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnull,
    length,
    lit,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadmart.functions.text import ColumnOrName, as_column
from leadmart.llm.batches import to_record_batch, slice_by_weight, byte_lengths
from leadmart.llm.shipping import ship_package

KEY = ("doc_id", "text_hash")

# Approximate bytes of text processed in Python at a time. A larger document gets its own slice.
SLICE_BYTES = 2 << 20

# A key is hot if it has more than 1 / MAX_HOT_KEYS of all rows, which bounds the hot key count.
MAX_HOT_KEYS = 10_000


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """Coalesce null text to an empty string, the convention throughout this package."""
    return coalesce(as_column(text), lit(""))


def select_keyed_texts(docs_df: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Select the `KEY` columns and the text, followed by `extra_columns`."""
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
        *extra_columns,
    )


def join_results(
    docs_df: DataFrame, results_df: DataFrame, *extra_keys: str, how: str = "left"
) -> DataFrame:
    """Join results that have one row per `KEY` to the documents, nested in a `doc` struct."""
    doc = col("doc")
    key_conditions = [
        doc[name].eqNullSafe(col(name)) for name in ("doc_id", *extra_keys)
    ]
    hash_condition = xxhash64(text_or_empty(doc["text"])) == col("text_hash")
    return docs_df.select(struct("*").alias("doc")).join(
        results_df, reduce(and_, key_conditions, hash_condition), how
    )


def deduplicate_docs(joined_df: DataFrame) -> DataFrame:
    """Deduplicate joined documents by `KEY`, keeping the row whose non-text columns sort first.

    The window's partition key matches Spark's null-safe join key, to avoid reshuffling the texts.
    """
    window = Window.partitionBy(
        "text_hash", coalesce("doc_id", lit(0)), isnull("doc_id")
    )
    row_number = F.row_number().over(
        window.orderBy(col("doc").dropFields("text").cast("string"))
    )
    return joined_df.withColumn("copy_no", row_number).where("copy_no = 1")


def replace_text(joined_df: DataFrame, new_text: Column) -> DataFrame:
    """Replace non-null texts and flatten the `doc` struct, recomputing `n_chars` if present."""
    doc_schema = joined_df.schema["doc"].dataType
    updated_df = joined_df.select(
        "doc", when(col("doc.text").isNotNull(), new_text).alias("text")
    )
    doc = col("doc").withField("text", col("text"))
    if "n_chars" in doc_schema.names:
        doc = doc.withField(
            "n_chars", length("text").cast(doc_schema["n_chars"].dataType)
        )
    return updated_df.select(doc.alias("doc")).select("doc.*")


def make_text_udf(func: Callable[..., dict], schema_ddl: str) -> Callable[..., Column]:
    """Wrap a function on Arrow arrays as a UDF that returns a struct described by `schema_ddl`.

    `func` receives non-null texts, then any additional columns, in slices of bounded size. It
    returns an array or a list for each field.
    """
    ship_package(SparkSession.active())
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        results = [
            to_record_batch(
                func(*(column[row_slice] for column in columns)), arrow_schema
            ).to_struct_array()
            for row_slice in slice_by_weight(byte_lengths(columns[0]), SLICE_BYTES)
        ]
        return (
            pa.concat_arrays(results)
            if results
            else pa.array([], pa.struct(arrow_schema))
        )

    return arrow_udf(apply_in_slices, spark_schema)


def join_skewed(
    fact_df: DataFrame, dim_df: DataFrame, join_key: str, how: str
) -> DataFrame:
    """Join materialised fact and dimension tables on a skewed key.

    The dimension's `n_rows` column holds the fact row count per key. Hot keys (fewer than
    `MAX_HOT_KEYS`) use a broadcast join, so only the fact rows of the other keys are shuffled.
    """
    hot_dim_df = dim_df.where(col("n_rows") > fact_df.count() / MAX_HOT_KEYS)
    remaining_df = fact_df.join(
        broadcast(hot_dim_df.select(join_key)), join_key, "left_anti"
    )
    return fact_df.join(broadcast(hot_dim_df), join_key).unionByName(
        remaining_df.join(dim_df, join_key, how)
    )
