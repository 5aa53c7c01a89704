"""Test approximate and model-based jobs against exact results or held-out data."""

import random

import pytest

from leadmart.ingest.expected_sql import EXACT_PROPERTY_CARDINALITY
from leadmart.marketing.expected_sql import EXACT_CAMPAIGN_REACH
from leadmart.sql_fragments import LEADS, hash_bucket, parse_bigint
from leadmart.teams.expected_sql import RESPONSE_HOURS
from tests.support import (
    JOBS,
    read_csv_export,
    write_sources,
    run_sql,
    collect_tuples,
    version,
)


@pytest.fixture(params=["largest", "awkward"])
def folder(request, data_dir, awkward_dir):
    return awkward_dir if request.param == "awkward" else str(data_dir / "sf0.1")


def query_exact_rows(folder, sql):
    return [tuple(row.values()) for row in run_sql(folder, sql).to_pylist()]


def assert_close_counts(estimated, exact):
    """Assert that the key columns match and the counts in the last column are within 5% or 2."""
    estimated, exact = (
        {row[:-1]: row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert min(estimated.values()) >= 1


def test_campaign_reach(spark, folder):
    estimated = collect_tuples(JOBS["approx_campaign_reach"](spark, folder))
    assert_close_counts(estimated, query_exact_rows(folder, EXACT_CAMPAIGN_REACH))


def test_property_cardinality(spark, folder):
    estimated = collect_tuples(JOBS["approx_property_cardinality"](spark, folder))
    assert_close_counts(estimated, query_exact_rows(folder, EXACT_PROPERTY_CARDINALITY))


def test_busiest_contacts(spark, folder):
    exact = dict(
        query_exact_rows(
            folder, "SELECT id, count(*) FROM contact_versions GROUP BY id"
        )
    )
    total = sum(exact.values())
    estimated = collect_tuples(JOBS["approx_busiest_contacts"](spark, folder))
    assert {row[0] for row in estimated} >= {
        key for key in exact if exact[key] >= total * 0.002
    }
    for contact, approx_rows, total_rows in estimated:
        assert total_rows == total
        assert exact[contact] >= total * 0.001
        assert abs(approx_rows - exact[contact]) <= total * 0.001


def test_response_quantiles(spark, folder):
    by_team = run_sql(folder, RESPONSE_HOURS).to_pandas().groupby("team_id")
    hours = {team: leads.hours.to_numpy() for team, leads in by_team}
    estimated = collect_tuples(JOBS["approx_response_quantiles"](spark, folder))
    assert [row[:2] for row in estimated] == sorted(
        (team, len(hours[team])) for team in hours
    )
    for team, lead_count, *quantiles in estimated:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in hours[team]
            assert (hours[team] <= value).sum() >= (
                probability - 0.005
            ) * lead_count - 1
            assert (hours[team] < value).sum() <= (probability + 0.005) * lead_count + 1


def area_under_curve(labels, scores):
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels == 1].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / n_positives / (len(labels) - n_positives)


def test_lead_scores_outperform_qualified_score_on_holdout(spark, data_dir):
    folder = str(data_dir / "sf0.1")
    baseline_sql = f"""WITH {LEADS}
        SELECT id AS contact_id, coalesce({parse_bigint("qualified_score")}, 50) AS score,
            hs_lead_status AS status, {hash_bucket("id", 100)} < 20 AS is_held_out
        FROM leads"""
    leads = run_sql(folder, baseline_sql).to_pandas()
    scores = (
        JOBS["lead_conversion_scores"](spark, folder).toArrow().to_pandas().merge(leads)
    )
    assert len(scores) == len(leads) and scores.probability.between(0, 1).all()
    assert scores.label.equals(scores.status.map({"Retained": 1, "Lost": 0}))
    assert (scores.lead_set == "open").equals(scores.label.isna())
    assert (scores.lead_set == "test").equals(scores.label.notna() & scores.is_held_out)

    test = scores[scores.lead_set == "test"]
    assert len(test) >= 1000
    assert test.probability.mean() == pytest.approx(test.label.mean(), abs=0.03)
    assert area_under_curve(test.label, test.probability) > area_under_curve(
        test.label, test.score
    )


@pytest.mark.parametrize(
    "statuses", [["New"], ["Lost", None], ["Lost", "Retained", "New"]]
)
def test_leads_with_identical_features_get_same_probability(
    spark, source_dir, statuses
):
    rows = [
        version(str(i), "2025-01-01", i, hs_lead_status=status, num_notes=status)
        for i, status in enumerate(statuses * 10)
    ]
    write_sources(source_dir, contact_versions=rows)
    scores = JOBS["lead_conversion_scores"](spark, source_dir)
    [(probability,)] = set(collect_tuples(scores, "probability"))
    assert 0 < probability < 1


def test_vehicle_discovery_groups_spelling_variants_and_excludes_known_vehicles(
    spark, source_dir, warehouse_dir
):
    # Synthetic vehicles and typos: (raw entry, entered make, entered model, case count).
    known = [("Arvo Meridian", "Arvo", "Meridian", 30), ("Belk K69", "Belk", "K69", 9)]
    known_but_misspelt = [
        ("Arvo Meridain", "Arvo", "Meridian", 2),
        ("2019 Arvo Meridian", "Avro", "Meridian", 1),
        ("Arvo Meridian", "Arvo", "Meridian 4D", 4),
    ]
    new = [
        ("Arvo Tramontane", "Arvo", "Tramontane", 12),
        ("2021 ARVO Tramontane", "ARVO", "TRAMONTANE", 1),
        ("Arvo Tramnotane", None, None, 1),
        ("Tramontane - stalls when cold", "Arvo", "Tramontane", 1),
        ("Belk K89", "Belk", "K89", 5),
        ("Corvane Halcyon", "Corvane", "Halcyon", 2),
    ]
    vehicles = [
        {"vehicle_entry": entry, "make": make, "model": model}
        for entry, make, model, case_count in [
            *known,
            *known_but_misspelt,
            *new,
            (" ", "", None, 3),
        ]
        for _ in range(case_count)
    ]
    random.Random(0).shuffle(vehicles)
    write_sources(
        source_dir,
        settlements=vehicles[:40],
        open_cases=vehicles[40:],
        vehicle_lookup=[
            {"line_no": line_no, "original_entry": entry, "make": make, "model": model}
            for line_no, (entry, make, model, _) in enumerate(known)
        ],
    )
    discovered = JOBS["discover_new_vehicles"](spark, source_dir, warehouse_dir)
    assert collect_tuples(
        discovered, "original_entry", "make", "model", "vehicle_cases"
    ) == [
        ("2021 arvo tramontane", "Arvo", "Tramontane", 15),
        ("arvo tramnotane", "Arvo", "Tramontane", 15),
        ("arvo tramontane", "Arvo", "Tramontane", 15),
        ("belk k89", "Belk", "K89", 5),
        ("corvane halcyon", "Corvane", "Halcyon", 2),
        ("tramontane - stalls when cold", "Arvo", "Tramontane", 15),
    ]
    assert read_csv_export(warehouse_dir, "lookup_additions")[0][0] == [
        "Original Entry",
        "Make",
        "Model",
    ]


def test_vehicle_discovery_ignores_surrounding_text(spark, source_dir):
    # Synthetic vehicles: (raw entry, entered make, entered model, case count).
    vehicle_entries = [
        ("Belk - Tundrix", "Belk", "Tundrix", 40),
        ("Belk - Tundrix - smokes", None, None, 1),
        ("Belk - Solano", None, None, 12),
        ("Dray Pilgrim 2021", "Dray", "Pilgrim", 40),
        ("2020 Dray 2000", "Dray", "2000", 5),
        ("Quorra Vantis", None, None, 40),
        ("Great Northern Motor Works Heron", None, None, 2),
        ("Belk K69 - see the file", None, None, 30),
        ("not known", None, None, 20),
        ("not known", "Belk", "K69", 3),
        ("some words", None, None, 2),
    ]
    known = [
        ("Belk", "K69"),
        ("Dray", "Nomad"),
        ("Great Northern Motor Works", "Egret"),
    ]
    write_sources(
        source_dir,
        open_cases=[],
        settlements=[
            {"vehicle_entry": entry, "make": make, "model": model}
            for entry, make, model, case_count in vehicle_entries
            for _ in range(case_count)
        ],
        vehicle_lookup=[
            {
                "line_no": n,
                "original_entry": f"{make} {model}",
                "make": make,
                "model": model,
            }
            for n, (make, model) in enumerate(known)
        ],
    )
    discovered = JOBS["discover_new_vehicles"](spark, source_dir)
    assert set(collect_tuples(discovered, "make", "model", "vehicle_cases")) == {
        ("Belk", "Tundrix", 41),
        ("Belk", "Solano", 12),
        ("Dray", "Pilgrim", 40),
        ("Dray", "2000", 5),
        ("Quorra", "Vantis", 40),
        ("Great Northern Motor Works", "Heron", 2),
    }


def test_lead_scoring_raises_if_fit_does_not_converge(spark, sample_dir, monkeypatch):
    monkeypatch.setattr("leadmart.leads.scoring._MAX_PASSES", 3)
    with pytest.raises(RuntimeError, match="did not converge"):
        JOBS["lead_conversion_scores"](spark, sample_dir)


def test_discovered_vehicles_match_held_out_cases(spark, data_dir, source_dir):
    folder = str(data_dir / "sf0.1")
    tables = {
        name: run_sql(folder, f"FROM {name}")
        for name in ("settlements", "vehicle_lookup")
    }
    write_sources(source_dir, open_cases=[], **tables)
    discovered = JOBS["discover_new_vehicles"](spark, source_dir).toArrow().to_pandas()
    holdout_sql = """SELECT lower(trim(vehicle_entry)) AS original_entry, make || model AS typed
        FROM open_cases WHERE make <> '' AND model <> ''"""
    matched = run_sql(folder, holdout_sql).to_pandas().merge(discovered)
    assert len(matched) > 300
    assert (matched.make + matched.model == matched.typed).mean() > 0.8
    known = tables["vehicle_lookup"].to_pandas()
    assert discovered.merge(known, on=["make", "model"]).empty
