"""Test the estimators against a dense least-squares reference fitted on the same rows."""

import hashlib
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from leadmart.estimator import jobs
from leadmart.estimator.expected_sql import IMPORT_SETTLEMENT_CSV
from leadmart.estimator.features import STANDARD_NUMERICS, WIDE_NUMERICS
from leadmart.estimator.fitting import fit
from leadmart.sources.schemas import NUMERIC_TITLES
from leadmart.vehicles.expected_sql import NORMALIZE_VEHICLES
from tests.support import (
    assert_same_rows,
    collect_dicts,
    read_csv_export,
    write_sources,
    run_sql,
    read_source_table,
    collect_tuples,
)


class DenseFit:
    """Reference least-squares fit on a dense design matrix of one-hot and numeric features."""

    def __init__(
        self, cases, numerics=STANDARD_NUMERICS, penalty=0, levels=("make", "model")
    ):
        self.numerics = list(numerics)
        self.levels = [
            (name, value) for name in levels for value in sorted(set(cases[name]))
        ]
        matrix = self.matrix(cases)
        amounts = cases.amount.to_numpy()
        means = matrix.mean(axis=0)
        n_features = matrix.shape[1]
        augmented_matrix = np.vstack(
            [matrix - means, np.sqrt(penalty) * np.eye(n_features)]
        )
        targets = np.pad(amounts - amounts.mean(), (0, n_features))
        self.weights = np.linalg.lstsq(augmented_matrix, targets, rcond=1e-10)[0]
        self.intercept = amounts.mean() - means @ self.weights

    def matrix(self, cases):
        indicators = [cases[name] == value for name, value in self.levels]
        return np.column_stack([*indicators, cases[self.numerics]]).astype(float)

    def predict(self, cases):
        return self.intercept + self.matrix(cases) @ self.weights

    def named(self, level_prefix="cat__", numeric_prefix="remainder__"):
        names = [f"{level_prefix}{name.title()}_{value}" for name, value in self.levels]
        names += [numeric_prefix + NUMERIC_TITLES[name] for name in self.numerics]
        return {
            "Intercept": self.intercept,
            **dict(zip(names, self.weights, strict=True)),
        }


def bucket(keys, n_buckets):
    digests = (hashlib.md5(f"42:{key}".encode()).hexdigest() for key in keys)
    return np.array([int(digest[:8], 16) % n_buckets for digest in digests])


def approx_coefficients(result):
    return pytest.approx(
        dict(collect_tuples(result, "feature", "coefficient")), abs=1e-4, rel=1e-9
    )


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def paid(folder):
    settlements = read_source_table(folder, "settlements").to_pandas()
    return settlements[np.isfinite(settlements.amount)]


@pytest.fixture(scope="module")
def complete(paid):
    cases = paid[(paid != "").all(axis=1)].dropna().astype({"case_id": int})
    return cases.assign(
        is_test=bucket(cases.case_id, 100) < 20, fold=bucket(cases.case_id, 5)
    )


@pytest.fixture(scope="module")
def trained(complete):
    return DenseFit(complete[~complete.is_test])


def test_fit_matches_minimum_norm_least_squares_solution(
    spark, folder, trained, warehouse_dir
):
    result = jobs.fit_settlement_estimator(spark, folder, warehouse_dir)
    assert trained.named() == approx_coefficients(result)
    assert collect_tuples(result, "feature_no", "feature") == list(
        enumerate(trained.named())
    )

    [[header, *csv_rows]] = read_csv_export(warehouse_dir, "settlement_estimator")
    assert header == ["Feature", "Coefficient"]
    assert [feature for feature, _ in csv_rows] == list(trained.named())
    assert {
        feature: float(value) for feature, value in csv_rows
    } == approx_coefficients(result)


def test_wide_fit_encodes_missing_make_and_model_as_categories(
    spark, folder, paid, warehouse_dir
):
    cases = paid.dropna(subset=list(WIDE_NUMERICS)).fillna(
        {"make": "nan", "model": "nan"}
    )
    result = jobs.fit_estimator_missing_levels(spark, folder, warehouse_dir)
    assert DenseFit(cases, WIDE_NUMERICS).named("", "") == approx_coefficients(result)
    [csv_rows] = read_csv_export(warehouse_dir, "wide_estimator")
    assert (csv_rows[1][0], csv_rows[-1][0]) == ("Year", "Intercept")


def test_normalized_fit_uses_canonical_vehicle_names(spark, folder, paid):
    vehicles = run_sql(folder, NORMALIZE_VEHICLES).to_pandas()[
        ["row_id", "make", "model"]
    ]
    cases = paid[["row_id", *STANDARD_NUMERICS, "amount"]].merge(vehicles).dropna()
    assert DenseFit(cases).named() == approx_coefficients(
        jobs.fit_estimator_normalized(spark, folder)
    )


def test_fit_from_exports_uses_complete_training_rows(spark, folder):
    lines = read_source_table(folder, "settlement_csv").to_pandas()
    cases = run_sql(folder, IMPORT_SETTLEMENT_CSV).to_pandas().merge(lines)
    cases = cases[(cases.line_status == "ok") & (bucket(cases.line_text, 100) >= 20)]
    assert DenseFit(cases).named() == approx_coefficients(
        jobs.fit_estimator_from_exports(spark, folder)
    )


def test_fits_separate_estimator_per_make(spark, folder, complete):
    expected = [
        {
            "make": make,
            "feature": feature,
            "coefficient": float(value),
            "cases": len(cases),
        }
        for make, cases in complete.groupby("make")
        for feature, value in DenseFit(cases, levels=["model"]).named().items()
    ]
    assert_same_rows(
        collect_dicts(jobs.fit_estimator_per_make(spark, folder)),
        expected,
        tolerance=1e-4,
    )


def test_reports_metrics_for_train_and_test_splits(spark, folder, complete, trained):
    expected = []
    for is_test, cases in complete.groupby("is_test"):
        errors = trained.predict(cases) - cases.amount
        known_level_counts = trained.matrix(cases)[:, : len(trained.levels)].sum(axis=1)
        expected.append(
            {
                "split_name": "test" if is_test else "train",
                "cases": len(cases),
                "unseen_cases": int((known_level_counts < 2).sum()),
                "mae": float(errors.abs().mean()),
                "rmse": float(np.sqrt((errors**2).mean())),
                "r2": float(1 - (errors**2).mean() / cases.amount.var(ddof=0)),
            }
        )
    assert_same_rows(collect_dicts(jobs.evaluate_estimator(spark, folder)), expected)


def test_open_cases_get_prediction_intervals_with_or_without_retraining(
    spark, folder, complete, trained, source_dir, warehouse_dir
):
    held_out = complete[complete.is_test]
    errors = np.abs(trained.predict(held_out) - held_out.amount)
    margin = np.quantile(errors, 0.9, method="inverted_cdf")
    cases = read_source_table(folder, "open_cases").to_pandas()
    predicted = trained.predict(cases)
    intervals = cases[["case_id"]].assign(
        middle=predicted, low=predicted - margin, high=predicted + margin
    )
    expected = intervals.replace({np.nan: None}).to_dict("records")
    estimates = jobs.estimate_open_cases(spark, folder, warehouse_dir)
    assert_same_rows(collect_dicts(estimates), expected, tolerance=1e-4)

    write_sources(source_dir, open_cases=read_source_table(folder, "open_cases"))
    estimates = jobs.estimate_open_cases(spark, source_dir, warehouse_dir, train=False)
    assert_same_rows(collect_dicts(estimates), expected, tolerance=1e-4)


def test_cross_validation_uses_out_of_fold_predictions(spark, folder, complete):
    expected = []
    for penalty in (1, 3, 10, 30, 100):
        errors = pd.concat(
            DenseFit(complete[complete.fold != fold], penalty=penalty).predict(held_out)
            - held_out.amount
            for fold, held_out in complete.groupby("fold")
        )
        rmse = float(np.sqrt((errors**2).mean()))
        mae = float(errors.abs().mean())
        expected.append(
            {"penalty": penalty, "cases": len(errors), "rmse": rmse, "mae": mae}
        )
    best_rmse = min(row["rmse"] for row in expected)
    expected = [row | {"is_best": row["rmse"] == best_rmse} for row in expected]
    assert_same_rows(
        collect_dicts(jobs.cross_validate_estimator(spark, folder)), expected
    )


def test_robust_fit_minimizes_regularized_huber_loss(spark, folder, complete):
    dense_fit = DenseFit(complete)
    amounts = complete.amount.to_numpy()
    matrix = np.column_stack([np.ones(len(complete)), dense_fit.matrix(complete)])
    penalties = np.diag([0] + [1] * len(dense_fit.weights))

    def objective(coefficients):
        errors = np.abs(matrix @ coefficients - amounts)
        huber_losses = np.where(errors <= 2500, errors**2 / 2, 2500 * (errors - 1250))
        return huber_losses.sum() + coefficients @ penalties @ coefficients / 2

    optimum = np.zeros(matrix.shape[1])
    for _ in range(150):
        weighted = matrix.T * (
            2500 / np.maximum(np.abs(matrix @ optimum - amounts), 2500)
        )
        optimum = np.linalg.solve(weighted @ matrix + penalties, weighted @ amounts)
    gradient = (
        matrix.T @ np.clip(matrix @ optimum - amounts, -2500, 2500)
        + penalties @ optimum
    )
    assert np.abs(gradient).max() < 1

    actual = dict(collect_tuples(jobs.fit_estimator_robust(spark, folder)))
    assert actual.keys() == dense_fit.named().keys()
    assert (
        objective(np.array([actual[name] for name in dense_fit.named()]))
        < objective(optimum) * 1.00001
    )


def test_published_coefficients_plus_drift_match_least_squares_fit(spark, folder, paid):
    drift = (
        jobs.coefficient_drift(spark, folder).toArrow().to_pandas().set_index("feature")
    )
    for set_name, numerics in {
        "encoded": STANDARD_NUMERICS,
        "plain": WIDE_NUMERICS,
    }.items():
        set_drift = drift[drift.set_name == set_name]
        published_features = set_drift.published.dropna().index
        null_levels = {
            name: "nan"
            for name in ("make", "model")
            if f"{name.title()}_nan" in published_features
        }
        cases = paid.fillna(null_levels).dropna(subset=["make", "model", *numerics])
        dense_fit = DenseFit(cases, numerics)
        assert set(set_drift.refitted.dropna().index) == set(dense_fit.named("", ""))
        intercept, *weights = set_drift.refitted[list(dense_fit.named("", ""))]
        estimates = intercept + dense_fit.matrix(cases) @ weights
        assert estimates == pytest.approx(dense_fit.predict(cases), abs=1e-4)
    published = read_source_table(folder, "coefficient_sets").to_pandas()
    case_coefficients = published[published.feature != "Colour"]
    assert drift.published.sum() == pytest.approx(case_coefficients.coefficient.sum())
    np.testing.assert_array_equal(drift.change, drift.refitted - drift.published)


def test_drift_is_zero_when_published_coefficients_fit_exactly(spark, source_dir):
    makes = {"A": 300, "B": -100, "Absent": -200}
    models = {"x": 40, "y": 10, "z": -50}
    published = {"Intercept": -3000, "remainder__Year": 2}
    published |= {f"cat__Make_{name}": effect for name, effect in makes.items()}
    published |= {f"cat__Model_{name}": effect for name, effect in models.items()}
    cases = [
        {"make": make, "model": model, "model_year": year}
        | {"amount": -3000 + 2 * year + makes.get(make, 999) + models[model]}
        for make, model in [("A", "x"), ("A", "y"), ("B", "z"), (None, "x")]
        for year in (2018, 2021)
    ]
    rows = [
        {"set_name": "encoded", "feature": f, "coefficient": c}
        for f, c in published.items()
    ]
    write_sources(source_dir, settlements=cases, coefficient_sets=rows)
    changes = dict(
        collect_tuples(jobs.coefficient_drift(spark, source_dir), "feature", "change")
    )
    assert changes.pop("Make_Absent") is None
    assert list(changes.values()) == pytest.approx([0] * 7, abs=1e-6)


def test_train_and_test_partitions_preserve_rows_and_columns(
    spark, folder, complete, warehouse_dir
):
    jobs.holdout_split(spark, folder, warehouse_dir)
    for is_test, cases in complete.groupby("is_test"):
        [partition_dir] = Path(warehouse_dir).rglob(
            "split_name=test" if is_test else "split_name=train"
        )
        split_df = spark.read.parquet(str(partition_dir))
        assert set(split_df.columns) >= set(
            read_source_table(folder, "settlements").column_names
        )
        assert collect_tuples(split_df, "row_id") == list(zip(sorted(cases.row_id)))


def test_fit_from_csv_drops_rows_with_null_markers(spark, folder, complete, source_dir):
    settlements = (
        read_source_table(folder, "settlements")
        .to_pandas()
        .astype({"case_id": "Int64"})
    )
    headers = NUMERIC_TITLES | {"make": "Make", "model": "Model", "amount": "Amount"}
    settlements.rename(columns=headers).to_csv(
        f"{source_dir}/settlements.multiline.csv", index=False
    )
    cases = complete[
        ~complete.is_test & ~complete.isin(["N/A", "n/a", "nan"]).any(axis=1)
    ]
    assert DenseFit(cases).named() == approx_coefficients(
        jobs.fit_settlement_estimator(spark, source_dir)
    )


def test_fits_singleton_category_exactly_among_a_million_rows(spark):
    cases = spark.range(1_000_000).selectExpr(
        "if(id = 0, 'Rare', if(id % 3 = 0, 'Arvo', 'Belk')) AS make",
        "if(id = 0, 'Solo', concat(make, id % 5)) AS model",
        "1995 + id % 31 AS model_year",
        "id % 2 AS engine",
        "engine AS brakes",
        "1 AS hvac",
        "if(id = 0, 9e5, 2e4) + 300 * (model_year - 1995) + 800 * engine AS amount",
    )
    model = fit(cases, ["model_year", "engine", "brakes", "hvac"])
    slopes = {"model_year": 300, "engine": 400, "brakes": 400, "hvac": 0}
    assert model.slopes == pytest.approx(slopes, abs=1e-6)
    assert model.makes["Rare"] == pytest.approx(model.models["Solo"])
    assert model.intercept + 2 * model.makes["Rare"] + 300 * 1995 == pytest.approx(
        9e5, abs=1e-3
    )
    assert sum(model.makes.values()) == pytest.approx(0, abs=1e-4)
    assert sum(model.models.values()) == pytest.approx(0, abs=1e-4)
