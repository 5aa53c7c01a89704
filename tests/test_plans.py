"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from leadmart.ingest.quarantine import rejected, validate_pages
from leadmart.leads.staging import get_current_leads
from leadmart.marketing.campaigns import marketing_performance
from leadmart.sources.declared import Sources
from leadmart.teams.performance import team_performance
from tests.support import JOBS, get_executed_plan


@pytest.fixture
def read(spark, sample_dir):
    return Sources(spark, sample_dir).read


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def test_marketing_performance_uses_one_pruned_scan_and_two_shuffles(read):
    plan = get_executed_plan(
        marketing_performance(get_current_leads(read("contact_versions")))
    )
    assert plan.count("FileScan") == 1 and count_shuffles(plan) == 2
    assert "PushedFilters: [IsNotNull(createdat)]" in plan
    assert "message" not in plan and "firstname" not in plan


def test_contact_versions_are_partially_deduplicated_before_shuffle(read):
    plan = get_executed_plan(get_current_leads(read("contact_versions")))
    assert re.search(
        r"Exchange hashpartitioning\(id.*\n.*WindowGroupLimit .*Partial", plan
    )


def test_owners_are_broadcast_joined_once(read):
    plan = get_executed_plan(
        team_performance(get_current_leads(read("contact_versions")), read("owners"))
    )
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1
    assert count_shuffles(plan) == 2


def test_time_range_filter_is_pushed_down(spark, sample_dir):
    plan = get_executed_plan(JOBS["slice_volumes"](spark, sample_dir))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(hs_lastmodifieddate", plan)


def test_filters_do_not_reparse_pages(read):
    plan = get_executed_plan(rejected(validate_pages(read("contact_pages"))))
    assert plan.count('{"frame":[') == 1 and count_shuffles(plan) == 0


@pytest.mark.parametrize("name", ["landed_property_values", "normalize_timestamps"])
def test_flattening_does_not_shuffle_records(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert count_shuffles(plan.partition("BroadcastQueryStage")[0]) == 0


@pytest.mark.parametrize(
    "name",
    [
        "case_lead_at_opening",
        "contacts_as_of",
        "daily_open_backlog",
        "lead_arrival_by_hour",
        "settlement_benchmarks",
        "suggest_lookup_entries",
        "top_campaign_keywords",
    ],
)
def test_plan_has_no_cross_join_single_partition_or_python_udf(spark, sample_dir, name):
    plan = get_executed_plan(JOBS[name](spark, sample_dir))
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|Pandas", plan)
