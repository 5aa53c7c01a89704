"""Job entry points for the scheduler."""

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from leadmart.ingest.incremental import load_since_watermark
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.plans.models import (
    TABLES,
    build_model,
    build_tables,
    column_profile,
    table_summary,
)
from leadmart.sources.named import register_source, register_table, read_named
from leadmart.sources.warehouse import Warehouse


def build_all_models(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    select: str | None = None,
    strict: bool = False,
    calendar: bool = False,
) -> DataFrame:
    """Build all models from the declared sources and summarize the two materialized tables.

    With `select`, build only that model and return its rows instead. A strict build fails on a
    malformed count or activity timestamp without replacing any table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    if select is not None:
        return build_model(warehouse, select, strict, calendar)
    tables = build_tables(warehouse, strict=strict, calendar=calendar)
    return reduce(
        DataFrame.union, (table_summary(name, df) for name, df in tables.items())
    )


def daily_refresh(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    until: datetime | None = None,
    strict: bool = False,
    calendar: bool = False,
) -> DataFrame:
    """Load contacts incrementally, rebuild both tables and return the marketing table.

    The job is idempotent and safe to rerun after a failure at any point. If a count or activity
    timestamp is malformed, a strict run keeps the loaded records but replaces neither table.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    load_since_watermark(warehouse, until)
    return build_tables(warehouse, strict=strict, calendar=calendar)[
        "marketing_performance"
    ]


def publish_named_tables(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    source_schema: str | None = None,
    target_schema: str = "leadmart",
    strict: bool = False,
    calendar: bool = False,
) -> DataFrame:
    """Build both tables from catalog sources, register them and return their column profiles.

    Without `source_schema`, the file sources are first registered in `<target_schema>_sources`.
    The target tables are repointed only after the build commits, so a failed run leaves them as is.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    if source_schema is None:
        source_schema = f"{target_schema}_sources"
        for name in (RAW_TABLE, "owners"):
            register_source(warehouse, source_schema, name)
    read = partial(read_named, spark, source_schema)
    for name in build_tables(warehouse, strict=strict, calendar=calendar, read=read):
        register_table(warehouse, target_schema, name)
    profiles = (
        column_profile(name, spark.table(f"{target_schema}.{name}")) for name in TABLES
    )
    return reduce(DataFrame.union, profiles)
