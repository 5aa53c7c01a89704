"""Incremental updates to the marketing and team tables as contact versions arrive.

Each changed lead is subtracted from its old group's totals and added to its new group's. Leads
and totals are hash-bucketed by key, so only the current batch's rows are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from leadmart.contacts.current import filter_complete_versions
from leadmart.ingest.raw_table import RAW_TABLE
from leadmart.leads.checks import (
    MALFORMED_COUNT,
    report_malformed,
    with_malformed_count,
)
from leadmart.leads.staging import stage_leads
from leadmart.marketing import campaigns
from leadmart.operators.lineage import scratch_table
from leadmart.sources.tables import Batch, Precedence, Table
from leadmart.sources.warehouse import Warehouse
from leadmart.streaming.runner import TriggerConfig, run_stream
from leadmart.teams import performance

LATEST_LEAD = Precedence("contact_id", {"updated_at": "desc", "load_seq": "desc"})
LATEST_TOTALS = Precedence("group", {"revision": "desc"})


class IncrementalModel(NamedTuple):
    """A table derived from additive aggregates over leads.

    `contributions` maps leads to their grouping `keys` and the measures to sum, and `finish`
    builds the output table from the totals.
    """

    inputs: Sequence[str]
    keys: Sequence[str]
    lead_count: str
    contributions: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame, Warehouse], DataFrame]


MARKETING = IncrementalModel(
    campaigns.CAMPAIGN_INPUTS,
    campaigns.CAMPAIGN_KEYS,
    "num_leads",
    campaigns.campaign_contributions,
    lambda totals, _: campaigns.campaign_rates(totals),
)
TEAMS = IncrementalModel(
    performance.TEAM_INPUTS,
    performance.TEAM_KEYS,
    "total_leads",
    performance.team_contributions,
    lambda totals, warehouse: performance.compute_team_rates(
        totals, warehouse.read("owners")
    ),
)


def stream_models(
    warehouse: Warehouse,
    name: str,
    models: Mapping[str, IncrementalModel],
    pace: TriggerConfig,
) -> dict[str, DataFrame]:
    """Stream the raw table, upsert its leads into the table `name`, and overwrite the model tables.

    All tables are committed atomically after each batch. Returns each model table's final rows.
    """
    input_columns = [column for model in models.values() for column in model.inputs]
    columns = dict.fromkeys(["contact_id", *LATEST_LEAD.order, *input_columns])

    def write_batch(batch_df: DataFrame, txn: Warehouse, batch: Batch | None) -> None:
        leads = txn.table(name)
        updates = scratch_table(LATEST_LEAD.winners(batch_df))
        report_malformed(updates)
        updates = updates.drop(MALFORMED_COUNT)
        before = (
            scratch_table(get_matching_rows(leads, updates))
            if leads.exists
            else updates.limit(0)
        )
        after = LATEST_LEAD.winners(before.unionByName(updates))
        for table_name, model in models.items():
            totals = _update_group_totals(
                txn.table(f"{table_name}_totals"), model, before, after
            )
            txn.table(table_name).replace(model.finish(totals, txn))
        leads.upsert(updates, LATEST_LEAD, batch)

    versions = warehouse.continued_stream(RAW_TABLE, pace.reader(warehouse.spark))
    checked_versions = with_malformed_count(filter_complete_versions(versions))
    staged = stage_leads(checked_versions, keep=["load_seq", MALFORMED_COUNT])
    run_stream(
        warehouse, name, staged.select(*columns, MALFORMED_COUNT), write_batch, pace
    )
    return {table_name: warehouse.table(table_name).read() for table_name in models}


def get_matching_rows(table: Table, updates: DataFrame) -> DataFrame:
    """Return the rows of `table` whose upsert key appears in `updates`."""
    join_key = table.commit.precedence.key
    return table.read().join(updates.select(join_key), join_key, "left_semi")


def _update_group_totals(
    totals: Table, model: IncrementalModel, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Upsert totals for the groups affected by changed leads and return all non-empty groups."""
    added = model.contributions(after)
    removed = model.contributions(before)
    measures = [column for column in added.columns if column not in model.keys]
    group_key = struct(*model.keys).alias("group")
    sums = [F.sum(m).alias(m) for m in measures]
    deltas = added.select(group_key, *measures).union(
        removed.select(group_key, *(-col(measure) for measure in measures))
    )
    updates = deltas.groupBy("group").agg(*sums)
    if totals.exists:
        updates = scratch_table(updates)
        previous_totals = get_matching_rows(totals, updates).drop("revision")
        updates = updates.unionByName(previous_totals).groupBy("group").agg(*sums)
    revision = lit(totals.commit.number).cast("bigint")
    totals.upsert(updates.withColumn("revision", revision), LATEST_TOTALS)
    return totals.read().where(col(model.lead_count) > 0).select("group.*", *measures)
