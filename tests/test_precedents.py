"""Tests for nearest-neighbor search over settled cases. All vehicles and cases are synthetic."""

import itertools
import random
from datetime import date

import pytest

from leadmart.estimator import jobs, precedents
from leadmart.estimator.expected_sql import COMPARABLE_SETTLEMENTS
from leadmart.operators import sizing
from leadmart.session import temporary_setting
from leadmart.sources.schemas import MAIN_FLAGS
from tests.support import (
    assert_matches_sql,
    frame,
    write_sources,
    collect_task_metrics,
    collect_tuples,
)


def make_vehicle(model, year, flags=(0,) * len(MAIN_FLAGS), **values):
    defects = dict(zip(MAIN_FLAGS, flags, strict=True))
    return {"make": "Acme", "model": model, "model_year": year} | defects | values


def test_task_memory_grows_sublinearly_with_profiles_per_vehicle(spark):
    def measure_peak_task_bytes(years):
        profiles = list(
            itertools.product(years, itertools.product((0, 1), repeat=len(MAIN_FLAGS)))
        )
        open_cases = [
            make_vehicle("Van", *profile, case_id=n)
            for n, profile in enumerate(profiles)
        ]
        settlements = [
            make_vehicle("Van", *profile, row_id=n, amount=1.0)
            for n, profile in enumerate(profiles * 5)
        ]
        input_dfs = frame(spark, "open_cases", open_cases), frame(
            spark, "settlements", settlements
        )
        task_metrics = collect_task_metrics(
            spark, lambda: precedents.comparable_settlements(*input_dfs).collect()
        )
        return max(
            task.peakExecutionMemory() + task.memoryBytesSpilled()
            for task in task_metrics
        )

    with temporary_setting(spark, "spark.sql.shuffle.partitions", "2"):
        assert measure_peak_task_bytes(
            range(2010, 2025)
        ) < 1.5 * measure_peak_task_bytes(range(2020, 2025))


@pytest.mark.parametrize("broadcast_bytes", [sizing.BROADCAST_BYTES, -1])
def test_precedents_match_brute_force_with_ties_nulls_and_outliers(
    spark, source_dir, monkeypatch, broadcast_bytes
):
    rng = random.Random(0)

    def make_random_case(**values):
        [model] = rng.choices(["Van", "Cab", "Bus", "", None], [80, 14, 1, 3, 2])
        year = rng.choice([*range(2018, 2024)] * 3 + [19, -(2**31), 2**31 - 1, None])
        flags = rng.choices([0, 1, 2, -1, None], [85, 12, 1, 1, 1], k=len(MAIN_FLAGS))
        return make_vehicle(model, year, flags, **values)

    settlements = [
        make_random_case(
            row_id=n,
            case_id=rng.choice([None, n, n, n // 4]),
            settled_on=rng.choice([None, date(2024, 1, 1), date(2024, 1, 2)]),
            amount=rng.choice([float(n)] * 9 + [None, float("nan")]),
        )
        for n in range(600)
    ]
    open_cases = [
        *(make_random_case(case_id=n) for n in range(300)),
        make_vehicle("New", 2024, case_id=300),
    ]
    write_sources(
        source_dir, open_cases=open_cases, settlements=settlements, vehicle_lookup=[]
    )
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", broadcast_bytes)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = jobs.comparable_settlements(spark, source_dir).toArrow()
    assert_matches_sql(actual, source_dir, COMPARABLE_SETTLEMENTS)


@pytest.mark.parametrize("count", [1, 2, 9])
def test_open_cases_with_duplicate_or_null_ids_each_get_precedents(spark, count):
    open_cases = [
        make_vehicle("Van", 2020, case_id=case_id) for case_id in (None, 7, 7)
    ]
    years = {1: 1990, 2: 2021, 3: 2019}
    settlements = [
        make_vehicle("Van", year, row_id=row_id, amount=1.0)
        for row_id, year in years.items()
    ]
    result_df = precedents.comparable_settlements(
        frame(spark, "open_cases", open_cases),
        frame(spark, "settlements", settlements),
        count,
    )
    expected_matches = [(1, 2, 1), (2, 3, 1), (3, 1, 30)][:count]
    assert collect_tuples(result_df, "case_id", "match_rank", "row_id", "distance") == [
        *((None, *match) for match in expected_matches),
        *((7, *match) for match in sorted(expected_matches * 2)),
    ]
