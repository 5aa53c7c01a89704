"""Profile the values, usage and types of the properties in landed records.

All records are included, even duplicates and those without an id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    hll_sketch_estimate,
    length,
    lit,
    posexplode_outer,
    try_divide,
    unix_millis,
    when,
    zeroifnull,
)

from leadmart.functions.sketches import distinct_sketch
from leadmart.functions.text import is_filled
from leadmart.functions.times import parse_epoch_millis, format_iso_timestamp, iso_time
from leadmart.ingest.pages import (
    ALL_PROPERTIES,
    MODIFIED_PROPERTY,
    parse_landed_records,
    build_properties_schema,
    value_json_type,
)
from leadmart.operators.joins import flag_key_exists
from leadmart.operators.lineage import materialize

_JSON_TYPES = ("null", "boolean", "integer", "float", "string")


def explode_properties(pages: DataFrame, mark_bare_values: bool = False) -> DataFrame:
    """Return one row per record and property key, indexed by `entry_no`, including null values.

    A record without properties yields one row with a null `property_name`.
    """
    entry = posexplode_outer("properties").alias(
        "entry_no", "property_name", "property_value"
    )
    records = parse_landed_records(pages, ALL_PROPERTIES, mark_bare_values)
    return records.select("page_id", "record_no", "id", entry)


def get_property_names(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return every `property_name` in the catalogue or landed records, without deduplicating."""
    landed_names = explode_properties(pages).select("property_name")
    return landed_names.union(catalogue.select("property_name")).dropna()


def get_property_values(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return one row per non-null value, so any property can be queried without a schema change."""
    values = explode_properties(pages).where(col("property_value").isNotNull())
    return flag_key_exists(values, catalogue, "property_name", "listed").select(
        "page_id", "record_no", "property_name", "id", "property_value", "listed"
    )


def property_usage(pages: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Count how often each property is present and populated, to find unused or unlisted ones."""
    catalogue_names = catalogue.select("property_name", lit(True).alias("listed"))
    is_first_entry = col("page_id").isNotNull() & (zeroifnull("entry_no") == 0)
    usage = materialize(
        explode_properties(pages)
        .unionByName(catalogue_names, allowMissingColumns=True)
        .groupBy("property_name")
        .agg(
            (count("listed") > 0).alias("listed"),
            count("page_id").alias("records_with_key"),
            count_if(is_filled("property_value")).alias("records_filled"),
            count_if(is_first_entry).alias("records_opened"),
            F.min("page_id").alias("first_page_id"),
            F.max("page_id").alias("last_page_id"),
        )
    )
    total_records = usage.agg(F.sum("records_opened")).scalar()
    return usage.where(col("property_name").isNotNull()).select(
        "property_name",
        "listed",
        "records_with_key",
        "records_filled",
        try_divide("records_filled", total_records).alias("fill_rate"),
        "first_page_id",
        "last_page_id",
    )


def profile_page_schemas(pages: DataFrame) -> DataFrame:
    """Infer each page's column types from its first record and count type mismatches."""
    column_types = lit(["STRING", "INT64", "FLOAT64"])
    json_type = col("kind")
    type_index = (
        when(json_type.isin("boolean", "integer"), 1)
        .when(json_type == "float", 2)
        .otherwise(0)
    )
    type_counts = (
        count_if((json_type != "null") & (type_index == i)) for i in range(3)
    )
    matching_count = get("values_by_type", "first_type")
    return (
        _get_typed_entries(pages)
        .groupBy("page_id", "property_name")
        .agg(
            F.max(when(col("record_no") == 0, type_index)).alias("first_type"),
            count_if(json_type != "null").alias("values"),
            array(*type_counts).alias("values_by_type"),
        )
        .where(col("first_type").isNotNull())
        .select(
            "page_id",
            "property_name",
            get(column_types, "first_type").alias("column_type"),
            (col("values") - matching_count).cast("int").alias("disagreeing"),
        )
    )


def profile_property_types(pages: DataFrame) -> DataFrame:
    """Count each property's values by JSON type and infer the narrowest compatible column type."""
    type_counts = (
        count_if(col("kind") == json_type).alias(f"n_{json_type}")
        for json_type in _JSON_TYPES
    )
    column_type = (
        when(col("n_string") > 0, "STRING")
        .when(col("n_float") > 0, "FLOAT64")
        .when(col("n_integer") + col("n_boolean") > 0, "INT64")
        .otherwise("STRING")
    )
    counts_by_property = (
        _get_typed_entries(pages).groupBy("property_name").agg(*type_counts)
    )
    return counts_by_property.withColumn("column_type", column_type)


def estimate_property_cardinality(pages: DataFrame) -> DataFrame:
    """Estimate distinct counts to distinguish categorical properties from free-text ones."""
    return (
        explode_properties(pages)
        .where(col("property_value").isNotNull())
        .groupBy("property_name")
        .agg(
            count("*").alias("value_count"),
            F.max(length("property_value")).alias("max_length"),
            hll_sketch_estimate(distinct_sketch("property_value")).alias(
                "approx_distinct"
            ),
        )
    )


def normalize_record_timestamps(pages: DataFrame) -> DataFrame:
    """Parse each record's timestamps and add its modified time in epoch millis and ISO format."""
    modified_text = col("properties")[MODIFIED_PROPERTY]
    source_format = (
        when(~is_filled(modified_text), "none")
        .when(col("from_epoch").isNotNull(), "epoch")
        .when(col("modified_at").isNotNull(), "iso")
        .otherwise("bad")
    )
    return (
        parse_landed_records(pages, build_properties_schema([MODIFIED_PROPERTY]))
        .withColumn("from_epoch", parse_epoch_millis(modified_text))
        .withColumn("modified_at", coalesce("from_epoch", iso_time(modified_text)))
        .select(
            "page_id",
            "record_no",
            "createdat",
            "updatedat",
            source_format.alias("modified_form"),
            "modified_at",
            unix_millis("modified_at").alias("modified_ms"),
            format_iso_timestamp("modified_at").alias("modified_iso"),
        )
    )


def _get_typed_entries(pages: DataFrame) -> DataFrame:
    entries = explode_properties(pages, mark_bare_values=True).dropna(
        subset="property_name"
    )
    return entries.withColumn("kind", value_json_type(col("property_value")))
