"""Warehouse models and their dependencies.

    contact_versions -> clean_contacts -> staged_leads -> marketing_performance
                     |                                 -> team_performance <- owners
                     -> distinct_traffic_sources
                     -> distinct_created_dates

Only the marketing and team models are materialized. The others are views that Spark inlines.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, inline, lit, zeroifnull

from leadmart.contacts.current import get_latest_versions
from leadmart.contacts.health import (
    get_distinct_created_dates,
    get_distinct_traffic_sources,
)
from leadmart.functions.text import struct_of
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.leads import checks
from leadmart.leads.staging import stage_leads
from leadmart.marketing.campaigns import CAMPAIGN_INPUTS, marketing_performance
from leadmart.operators.lineage import scratch_table
from leadmart.sources.warehouse import Warehouse
from leadmart.teams.owners import placeholder_owner
from leadmart.teams.performance import TEAM_INPUTS, team_performance

VIEWS = (
    "clean_contacts",
    "staged_leads",
    "distinct_traffic_sources",
    "distinct_created_dates",
    "placeholder_owner",
)

# Materialized models, mapped to their total, converted and lost lead count columns.
TABLES = {
    "marketing_performance": ("num_leads", "num_contacts_converted", "num_lost_leads"),
    "team_performance": ("total_leads", "leads_converted", "leads_lost"),
}

_NUMERIC_TYPES = ("int", "bigint", "double")


def build_model(
    warehouse: Warehouse, name: str, strict: bool = False, calendar: bool = False
) -> DataFrame:
    """Build and return one model. A materialized model is rewritten through `build_tables`."""
    if name in TABLES:
        return build_tables(warehouse, [name], strict, calendar)[name]
    match name:
        case "clean_contacts":
            return get_latest_versions(warehouse.read(RAW_TABLE, all_columns=True))
        case "staged_leads":
            contacts = get_latest_versions(warehouse.read(RAW_TABLE))
            if strict:
                checks.require_no_malformed_values(checks.malformed_values(contacts))
            return stage_leads(contacts)
        case "distinct_traffic_sources":
            return get_distinct_traffic_sources(warehouse.read(RAW_TABLE))
        case "distinct_created_dates":
            return get_distinct_created_dates(warehouse.read(RAW_TABLE))
        case "placeholder_owner":
            return placeholder_owner(warehouse.spark)
    raise LookupError(
        f"{name!r} is not a model; these are {', '.join([*VIEWS, *TABLES])}."
    )


def build_tables(
    warehouse: Warehouse,
    names: Sequence[str] = tuple(TABLES),
    strict: bool = False,
    calendar: bool = False,
    read: Callable[[str], DataFrame] | None = None,
) -> dict[str, DataFrame]:
    """Rebuild materialized models in one atomic commit and return the written tables by name.

    The contact log is deduplicated once, so all models use the same snapshot. A malformed count or
    activity timestamp fails a `strict` build; otherwise it is reported and set to null. With
    `calendar`, the team table counts calendar days instead of 24-hour periods. `read` overrides
    the source reader.
    """
    read = read or warehouse.read
    owners = read("owners") if "team_performance" in names else None
    contacts = get_latest_versions(read(RAW_TABLE))
    if strict:
        checks.require_no_malformed_values(checks.malformed_values(contacts))
    leads = stage_leads(
        checks.with_malformed_count(contacts), keep=[checks.MALFORMED_COUNT]
    )
    input_columns = dict.fromkeys(
        [*CAMPAIGN_INPUTS, *TEAM_INPUTS, checks.MALFORMED_COUNT]
    )
    leads = scratch_table(leads.select(*input_columns))
    checks.report_malformed(leads)
    builders = {
        "marketing_performance": lambda: marketing_performance(leads),
        "team_performance": lambda: team_performance(leads, owners, calendar),
    }
    with warehouse.atomic() as transaction:
        return {
            name: transaction.table(name).replace(builders[name]()) for name in names
        }


def register_views(warehouse: Warehouse) -> None:
    """Register every view and every built table as a temp view named after its model."""
    for name in VIEWS:
        build_model(warehouse, name).createOrReplaceTempView(name)
    for name in TABLES:
        if table := warehouse.stored(name):
            table.read().createOrReplaceTempView(name)


def table_summary(name: str, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return a materialized model's row count and lead and outcome totals, optionally grouped."""
    column_aliases = zip(TABLES[name], ("leads", "converted", "lost"), strict=True)
    sums = (zeroifnull(F.sum(column)).alias(alias) for column, alias in column_aliases)
    summary = df.groupBy(*by).agg(count("*").alias("row_count"), *sums)
    return summary.select(lit(name).alias("table_name"), "*")


def column_profile(name: str, df: DataFrame) -> DataFrame:
    """Return each column's position, type, row and non-null counts and, if numeric, its sum."""
    profiles = (
        struct_of(
            table_name=lit(name),
            column_name=lit(column),
            column_no=lit(position),
            data_type=lit(data_type),
            row_count=count("*"),
            filled=count(column),
            total=(F.sum(column) if data_type in _NUMERIC_TYPES else lit(None)).cast(
                "double"
            ),
        )
        for position, (column, data_type) in enumerate(df.dtypes)
    )
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
