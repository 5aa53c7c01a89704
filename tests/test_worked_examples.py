"""Test each report on a small synthetic dataset against manually calculated expected rows."""

from datetime import date

import pytest

from leadmart.sources.schemas import DEFECT_FLAGS
from tests.support import (
    JOBS,
    assert_same_rows,
    at,
    catalogue,
    collect_dicts,
    write_sources,
    page,
    collect_tuples,
    version,
)

JAN_1, JAN_2, JAN_3, JAN_4, JAN_5 = (at(f"2024-01-0{day}") for day in range(1, 6))
NOON = at("2024-01-03T12:00")
ONE_PM = at("2024-01-03T13:00")
B_CREATED = at("2024-02-01T10:00")
B_RETAINED = at("2024-02-02T09:00")
NEW_YEAR = at("2025-01-01")
FETCHED = at("2025-05-02")
MAY_2023 = date(2023, 5, 1)
JUNE_2023 = date(2023, 6, 1)
NO_OWNER = "dummy_owner_id", "dummy_owner_name", "dummy_team_name", True


def make_contact_log():
    """Build the version history for three contacts.

    Contact a is retained and has one duplicate and one late-arriving version, b is retained
    and then lost, and c has missing timestamps.
    """

    def make_properties(status, owner, campaign, **extra):
        return {
            "hs_lead_status": status,
            "crm_owner_id": owner,
            "utm_campaign": campaign,
        } | extra

    contact_a = {
        "crm_team_id": "t1",
        "source_traffic": "Google Ads",
        "loaded_at": JAN_5,
    }
    contact_b = {"crm_team_id": "t2", "source_traffic": "fb", "createdat": B_CREATED}
    new = make_properties("New", "o1", "spring", **contact_a)
    retained = make_properties(
        "Retained",
        "o2",
        "summer",
        lifecyclestage="customer",
        utm_term=" Lemon ",
        **contact_a,
    )
    retained |= {
        "hs_email_open": "4",
        "hs_email_click": "1",
        "num_contacted_notes": "2",
    }
    retained |= {"hs_last_sales_activity_date": "2024-01-02T23:00:00-02:00"}
    lost = make_properties(
        "Lost", "gone", "summer", utm_term="lemon", num_notes="1.5", **contact_b
    )
    return [
        version("a", "2024-01-02", 1, **new | {"loaded_at": JAN_3}),
        version("a", "2024-01-04", 3, **retained),
        version("a", "2024-01-02", 4, **new),
        version("a", "2024-01-03", 5, **new, phone="1"),
        version(
            "b",
            "2024-02-02T09:00",
            6,
            **make_properties("Retained", "o1", "spring", **contact_b),
        ),
        version("b", "2025-01-01", 7, **lost),
        version("c", None, 8),
        version("c", "2024-06-01", 9, createdat=None, source_traffic=""),
    ]


def make_landed_pages():
    """Build the raw API response pages.

    They contain a stale version of contact a, a new contact d ingested twice, a failed request
    and a record with an empty ID.
    """

    def make_api_record(contact_id, updated_at, **properties):
        timestamps = {"createdAt": "2024-01-01", "updatedAt": updated_at}
        return {"id": contact_id, **timestamps, "properties": properties}

    contact_a = make_api_record(
        "a", "2024-01-03T14:00:00+02:00", hs_lastmodifieddate="1704283200000", miles=10
    )
    contact_d = make_api_record(
        "d", "2024-01-03T13:00:00Z", miles=2.5, utm_campaign="autumn"
    )
    empty_id_record = make_api_record(
        "", "junk", miles=None, hs_lastmodifieddate="soon"
    )
    failed_page = page(2, request_after="n", http_status=500)
    return [
        page(1, contact_a, contact_d, after="n"),
        failed_page,
        page(3, contact_d, empty_id_record, request_after="n"),
    ]


def make_vehicle(entry, make, model, year, **values):
    vehicle = {"vehicle_entry": entry, "make": make, "model": model, "model_year": year}
    return vehicle | dict.fromkeys(DEFECT_FLAGS, 0) | values


@pytest.fixture(scope="module")
def business(spark, tmp_path_factory):
    settlements = [
        make_vehicle(
            " arvo one", "Avro", "One", 2020, settled_on=MAY_2023, amount=1000
        ),
        make_vehicle(
            "Arvo One", "Arvo", "One", 2022, engine=1, settled_on=JUNE_2023, amount=3000
        ),
        make_vehicle("Arvo Ones", "Arvo", "Ones", 2021, amount=2000),
        make_vehicle("Zephyr Glide", None, "Glide", 2021, settled_on=JUNE_2023),
    ]
    open_cases = [
        make_vehicle(
            "Arvo One", "Arvo", "One", 2021, engine=1, contact_id="a", opened_at=JAN_3
        ),
        make_vehicle(None, "Arvo", "One", None, contact_id="a", opened_at=JAN_1),
        make_vehicle("Arvo Ones", None, None, 2020, opened_at=JAN_5),
        make_vehicle("ARVO ONE", None, None, 2020, contact_id="b", opened_at=NEW_YEAR),
    ]
    coefficient_sets = {
        "encoded": {
            "Intercept": 1000,
            "cat__Make_Arvo": 500,
            "remainder__Engine": 1000,
        },
        "plain": {"Intercept": -2000, "Year": 2, "Make_nan": 7},
    }
    source_dir = str(tmp_path_factory.mktemp("business"))
    write_sources(
        source_dir,
        contact_versions=make_contact_log(),
        contact_pages=make_landed_pages(),
        contact_properties=catalogue("utm_campaign", "unused"),
        pull_state=[{"state_key": "contacts", "high_water": "2024-06-01"}],
        owners=[
            {
                "id": "o1",
                "firstname": "Ann",
                "lastname": "Lee",
                "teams": ["North", "South"],
            },
            {"id": "o2", "lastname": "Roe", "teams": ["South"]},
            {"id": "o2", "firstname": "Zed", "lastname": "Roe", "teams": ["West"]},
        ],
        settlements=[
            case | {"row_id": n, "case_id": 10 + n}
            for n, case in enumerate(settlements, 1)
        ],
        open_cases=[case | {"case_id": n} for n, case in enumerate(open_cases, 1)],
        vehicle_lookup=[
            {"line_no": 1, "original_entry": "Arvo One", "make": "Arvo", "model": "One"}
        ],
        coefficient_sets=[
            {"set_name": name, "feature": feature, "coefficient": value}
            for name, coefficients in coefficient_sets.items()
            for feature, value in coefficients.items()
        ],
    )
    return source_dir


_TEAM_1 = JAN_1, 0, "Monday", "t1", "o2", "Google", 1, 1, 0, 1.0, 0.0, 3.0, 2.0
_TEAM_2 = (
    B_CREATED,
    10,
    "Thursday",
    "t2",
    "gone",
    "Facebook",
    1,
    0,
    1,
    0.0,
    1.0,
    334.0,
    None,
)

EXPECTED = {
    "page_cursors": [
        (1, 1, True, 2, "n", True, ONE_PM, ONE_PM),
        (2, 1, False, 0, None, False, None, ONE_PM),
        (3, 1, True, 2, None, False, ONE_PM, ONE_PM),
    ],
    "pull_load_counts": [(1, 3, 1, 4, 3, 1, 2, 1, FETCHED, FETCHED)],
    "missed_versions": [
        ("a", NOON, 1, 1, True, False),
        ("d", ONE_PM, 2, 1, False, True),
    ],
    "landed_property_values": [
        (1, 0, "hs_lastmodifieddate", "a", "1704283200000", False),
        (1, 0, "miles", "a", "10", False),
        (1, 1, "miles", "d", "2.5", False),
        (1, 1, "utm_campaign", "d", "autumn", True),
        (3, 0, "miles", "d", "2.5", False),
        (3, 0, "utm_campaign", "d", "autumn", True),
        (3, 1, "hs_lastmodifieddate", "", "soon", False),
    ],
    "property_usage": [
        ("hs_lastmodifieddate", False, 2, 2, 0.5, 1, 3),
        ("miles", False, 4, 3, 0.75, 1, 3),
        ("utm_campaign", True, 2, 2, 0.5, 1, 3),
        ("unused", True, 0, 0, 0.0, None, None),
    ],
    "infer_page_schemas": [
        (1, "hs_lastmodifieddate", "STRING", 0),
        (1, "miles", "INT64", 1),
        (3, "miles", "FLOAT64", 0),
        (3, "utm_campaign", "STRING", 0),
    ],
    "infer_property_types": [
        ("hs_lastmodifieddate", 0, 0, 0, 0, 2, "STRING"),
        ("miles", 1, 0, 1, 2, 0, "FLOAT64"),
        ("utm_campaign", 0, 0, 0, 0, 2, "STRING"),
    ],
    "normalize_timestamps": [
        (
            1,
            0,
            JAN_1,
            NOON,
            "epoch",
            NOON,
            1704283200000,
            "2024-01-03T12:00:00.000000Z",
        ),
        (1, 1, JAN_1, ONE_PM, "none", None, None, None),
        (3, 0, JAN_1, ONE_PM, "none", None, None, None),
        (3, 1, JAN_1, None, "bad", None, None, None),
    ],
    "distinct_traffic_sources": [(None,), ("",), ("Google Ads",), ("fb",)],
    "distinct_created_dates": [(None,), (JAN_1.date(),), (B_CREATED.date(),)],
    "late_arrivals": [
        (JAN_3.date(), 1, 0, 0, 0, 24),
        (JAN_5.date(), 3, 0, 1, 1, 48),
        (NEW_YEAR.date(), 4, 1, 0, 0, 8007),
    ],
    "source_checks": [
        ("created_missing", 8, 1, False),
        ("updated_missing", 8, 1, False),
        ("updated_before_created", 6, 0, True),
        ("owner_unknown", 6, 1, False),
        ("created_unstable", 3, 0, True),
        ("status_conflict", 6, 0, True),
        ("owner_repeated", 2, 1, False),
    ],
    "contacts_as_of": [
        (
            NEW_YEAR,
            "a",
            JAN_1,
            JAN_4,
            "Retained",
            "customer",
            "o2",
            "t1",
            "summer",
            False,
        ),
        (
            NEW_YEAR,
            "b",
            B_CREATED,
            B_RETAINED,
            "Retained",
            None,
            "o1",
            "t2",
            "spring",
            True,
        ),
    ],
    "lead_status_history": [
        ("a", JAN_2, JAN_4, 1, "New", None, "o1", 2, False),
        ("a", JAN_4, None, 2, "Retained", "customer", "o2", 1, True),
        ("b", B_RETAINED, NEW_YEAR, 1, "Retained", None, "o1", 1, False),
        ("b", NEW_YEAR, None, 2, "Lost", None, "gone", 1, True),
    ],
    "contact_change_log": [
        ("a", JAN_3, "phone", None, "1", JAN_2),
        ("a", JAN_4, "phone", "1", None, JAN_3),
        ("a", JAN_4, "hs_lead_status", "New", "Retained", JAN_3),
        ("b", NEW_YEAR, "hs_lead_status", "Retained", "Lost", B_RETAINED),
    ],
    "status_transitions": [
        ("New", "Retained", 1, 1, 1.0, 48.0),
        ("Retained", "Lost", 1, 1, 1.0, 8007.0),
    ],
    "owner_handovers": [
        ("o1", "o2", 1, 1, 0.5, 48.0),
        ("o1", "gone", 1, 1, 0.5, 8007.0),
    ],
    "case_lead_at_opening": [
        (1, "a", JAN_3, JAN_3, "o1", "t1", "spring", "New"),
        (2, "a", JAN_1, None, None, None, None, None),
        (3, None, JAN_5, None, None, None, None, None),
        (4, "b", NEW_YEAR, NEW_YEAR, "gone", "t2", "summer", "Lost"),
    ],
    "malformed_lead_values": [("b", "num_notes", "1.5", "integer")],
    "lead_durations": [
        ("a", 3, 3, 2, 2),
        ("b", 334, 335, None, None),
        ("c", *[None] * 4),
    ],
    "channel_funnel": [
        ("Google", 1, 1, 1, 1, 1, 1, 0, 1, 1.0, 1.0),
        ("Facebook", 1, 0, 0, 0, 0, 0, 1, 0, 0.0, 0.0),
        (None, 1, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0),
    ],
    "traffic_channel_audit": [
        ("Google Ads", "Google", 1, 1 / 3, 1),
        ("fb", "Facebook", 1, 1 / 3, 1),
        (None, None, 1, 1 / 3, 0),
    ],
    "monthly_cohort_conversion": [
        ("summer", date(2024, 1, 1), 1, 1, 0, 1.0, 1, 1, 1.0),
        ("summer", date(2024, 2, 1), 1, 0, 1, 0.0, 0, 2, 0.5),
    ],
    "top_campaign_keywords": [("summer", "lemon", 1, 2, 1, 0.5, 1.0)],
    "campaign_case_value": [
        ("summer", 2, 2, 3, 3, 5000.0, 2500.0),
        (None, 1, 0, 0, 0, 0.0, 0.0),
    ],
    "first_and_last_touch": [("spring", 2, 0, 1, 0, 0.5), ("summer", 0, 2, 0, 1, 0.5)],
    "leads_with_owners": [
        ("a", "o2", "o2", "Roe", "South", False),
        ("b", "gone", *NO_OWNER),
        ("c", None, *NO_OWNER),
    ],
    "owner_scorecard": [
        ("t1", "o2", 1, 1, 0, 1.0, 0.0, 2.0, 1.0, 1, True),
        ("t2", "gone", 1, 0, 1, 0.0, 1.0, None, 0.0, 1, False),
    ],
    "named_team_performance": [
        ("North", 1, 0, 0, 0, 0, None),
        ("South", 2, 1, 1, 0, 1, 1.0),
        ("West", 1, 1, 1, 0, 1, 1.0),
        (None, 0, 2, 0, 1, 0, 0.0),
    ],
    "lead_arrival_by_hour": [
        ("t1", "Monday", 0, 1, 1, 0, 1.0, 1.0),
        ("t2", "Monday", 0, 0, 0, 0, None, 0.0),
        ("t2", "Thursday", 10, 1, 0, 1, 0.0, 1.0),
    ],
    "time_to_retention": [("t1", 1, 3.0, 3, 3, 0), ("t2", 1, 0.0, 0, 0, 1)],
    "daily_open_backlog": [
        ("t1", JAN_2.date(), 1, 1),
        ("t1", JAN_3.date(), 1, 0),
        ("t1", JAN_4.date(), 0, -1),
    ],
    "suggest_lookup_entries": [
        ("arvo ones", 2, "arvo one", 1, "Arvo", "One"),
        ("zephyr glide", 1, None, None, None, None),
    ],
    "missing_value_report": [
        ("settled_on", 1, 1, 0.25, 4, 2),
        ("make", 1, 0, 0.25, 4, 2),
        ("amount", 1, 0, 0.25, 4, 2),
    ],
    "encode_features": [
        (1, 10, [1, 2, 3], [1.0, 1.0, 2020.0], 1000.0),
        (2, 10, [0, 2, 3, 5], [1.0, 1.0, 2022.0, 1.0], 3000.0),
    ],
    "single_feature_fits": [
        ("model_year", 3, 1000.0, -2019000.0, 1.0),
        ("engine", 3, 1500.0, 1500.0, 0.75),
        ("hvac", 3, 0.0, 2000.0, None),
    ],
    "backtest_coefficient_sets": [
        ("encoded", 2023, 2, 2, -250.0, 250.0, 125000**0.5),
        ("encoded", None, 1, 1, -500.0, 500.0, 500.0),
        ("plain", 2023, 2, 2, 42.0, 998.0, ((1040**2 + 956**2) / 2) ** 0.5),
        ("plain", None, 1, 1, 42.0, 42.0, 42.0),
    ],
    "settlement_benchmarks": [
        ("model", "Arvo", "One", 2, 2000.0, 1000.0, 1000.0, 3000.0),
        ("model", "Arvo", "Ones", 1, 2000.0, 2000.0, 2000.0, 2000.0),
        ("make", "Arvo", None, 3, 2000.0, 1000.0, 2000.0, 3000.0),
        ("all", None, None, 3, 2000.0, 1000.0, 2000.0, 3000.0),
    ],
    "comparable_settlements": [
        (1, 1, 2, JUNE_2023, 3000.0, 1),
        (1, 2, 1, MAY_2023, 1000.0, 2),
        (4, 1, 1, MAY_2023, 1000.0, 0),
        (4, 2, 2, JUNE_2023, 3000.0, 3),
    ],
    "stream_warehouse": [
        ("marketing_performance", "Google", 1, 1, 1, 0),
        ("marketing_performance", "Facebook", 1, 1, 0, 1),
        ("marketing_performance", None, 1, 1, 0, 0),
        ("team_performance", "Google", 2, 2, 2, 0),
        ("team_performance", "Facebook", 1, 1, 0, 1),
    ],
    "stream_team_performance": [
        (*_TEAM_1, ["South"], None, "Roe"),
        (*_TEAM_1, ["West"], "Zed", "Roe"),
        (*_TEAM_2, None, None, None),
    ],
    "stream_first_conversions": [
        ("a", JAN_4, "o2", "t1", "summer", True),
        ("b", B_RETAINED, "o1", "t2", "spring", True),
    ],
    "stream_score_cases": [
        (1, True, "Arvo", "One", 2042.0),
        (2, False, "Arvo", "One", None),
        (3, False, None, None, 2047.0),
        (4, True, "Arvo", "One", 2040.0),
    ],
}

# For larger outputs, EXPECTED lists only the representative rows selected by these filters.
ROW_FILTERS = {
    "contact_change_log": "property_name IN ('phone', 'hs_lead_status')",
    "lead_arrival_by_hour": "total_leads > 0 OR (day = 'Monday' AND hour = 0)",
    "daily_open_backlog": "open_leads != 0 OR net_change != 0",
    "missing_value_report": "missing > 0",
    "single_feature_fits": "column_name IN ('model_year', 'engine', 'hvac')",
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, business, name):
    result_df = JOBS[name](spark, business).where(ROW_FILTERS.get(name, "true"))
    expected = [
        dict(zip(result_df.columns, row, strict=True)) for row in EXPECTED[name]
    ]
    assert_same_rows(collect_dicts(result_df), expected)


@pytest.mark.parametrize(
    ("name", "count"),
    [
        ("slice_volumes", "row_count"),
        ("split_crowded_slices", "row_count"),
        ("stream_slice_volumes", "modifications"),
    ],
)
def test_slice_exceeds_search_limit_at_10_001_rows(spark, source_dir, name, count):
    timestamps = [at("2020-01-07T23:59:59")] * 10_000 + [at("2020-01-08")] * 10_001
    rows = [
        version(str(n), None, n, hs_lastmodifieddate=ts)
        for n, ts in enumerate(timestamps)
    ]
    write_sources(source_dir, contact_versions=rows)
    slices_df = JOBS[name](spark, source_dir).where(f"{count} > 0")
    if "row_cap" in slices_df.columns:
        slices_df = slices_df.where("row_cap = 10000")
    assert collect_tuples(slices_df, count, "over_cap") == [
        (10_000, False),
        (10_001, True),
    ]
