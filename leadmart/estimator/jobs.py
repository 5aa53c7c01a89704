"""Jobs for settlement data preparation and estimator training, evaluation and scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from leadmart.estimator import evaluation, fitting, precedents, sheets
from leadmart.estimator.features import (
    STANDARD_NUMERICS,
    WIDE_NUMERICS,
    filter_cases_with_values,
    filter_complete_cases,
    encode_cases,
    get_encoded_coefficients,
    get_plain_coefficients,
    with_holdout_split,
)
from leadmart.estimator.publishing import (
    estimate_with_range,
    export_coefficients,
    load_estimator,
    save_estimator,
)
from leadmart.estimator.scoring import estimate_by_set, load_published_models
from leadmart.functions.holdout import split_name
from leadmart.operators.lineage import materialize
from leadmart.sources.warehouse import Warehouse
from leadmart.vehicles.lookup_table import standardize_vehicles


def import_settlement_csv(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Read settlement CSV exports into a typed table, and quarantine the malformed lines."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    lines = materialize(sheets.parse_export_lines(warehouse.read("settlement_csv")))
    is_usable = col("line_status").isin(*sheets.USABLE_STATUSES)
    malformed = warehouse.table("settlement_line_quarantine").replace(
        lines.where(~is_usable).drop(*sheets.FIELDS)
    )
    imported = warehouse.table("imported_settlements").replace(
        lines.where(is_usable).select("line_id", "line_status", *sheets.FIELDS)
    )
    malformed_statuses = malformed.select("line_id", "line_status")
    return imported.unionByName(malformed_statuses, allowMissingColumns=True)


def missing_value_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report, per column, the missing values that exclude rows from training."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return sheets.summarize_missing_values(
        warehouse.read("settlements", all_columns=True)
    )


def holdout_split(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the complete settlements to train (about 80%) and test partitions."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cases = with_holdout_split(_read_complete_settlements(warehouse))
    split = warehouse.table("settlement_split").replace(
        cases, partition_by=["split_name"]
    )
    return split.select("row_id", "case_id", "amount", "split_bucket", "split_name")


def encode_features(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Encode the complete settlements as sparse feature vectors, and save the feature names."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    encoded, feature_names = encode_cases(_read_complete_settlements(warehouse))
    warehouse.table("feature_names").replace(feature_names.coalesce(1))
    return encoded


def fit_settlement_estimator(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the estimator on the training split of the complete cases and export its coefficients."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model = fitting.fit(
        _filter_split(
            with_holdout_split(_read_complete_settlements(warehouse)), "train"
        )
    )
    return export_coefficients(
        warehouse, "settlement_estimator", get_encoded_coefficients(model)
    )


def fit_estimator_from_exports(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and export the estimator directly from the complete lines of the CSV exports.

    Lines have no case ID, so the 20% holdout is keyed on the line text.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    lines = warehouse.read("settlement_csv").where(split_name("line_text") == "train")
    model = fitting.fit(
        sheets.parse_export_lines(lines).where(col("line_status") == "ok")
    )
    return export_coefficients(
        warehouse, "export_estimator", get_encoded_coefficients(model)
    )


def fit_estimator_missing_levels(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and export the estimator with all defect flags and levels for null make and model."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model = fitting.fit_with_missing_levels(
        warehouse.read("settlements"), WIDE_NUMERICS
    )
    exported = export_coefficients(
        warehouse, "wide_estimator", get_plain_coefficients(model)
    )
    return exported.drop("feature_no")


def fit_estimator_normalized(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit on standardized vehicles so spelling variants share a coefficient, then export."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    cases = standardize_vehicles(
        warehouse.read("settlements"), warehouse.read("vehicle_lookup")
    )
    model = fitting.fit(
        filter_cases_with_values(cases, ["make", "model", *STANDARD_NUMERICS])
    )
    exported = export_coefficients(
        warehouse, "normalized_estimator", get_encoded_coefficients(model)
    )
    return exported.drop("feature_no")


def fit_estimator_per_make(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit a separate estimator for every make."""
    return fitting.fit_per_make(
        _read_complete_settlements(Warehouse(spark, source_dir, warehouse_dir))
    )


def fit_estimator_robust(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit and export an estimator that is robust to a few outliers or mistyped amounts."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model = fitting.fit_robust(_read_complete_settlements(warehouse))
    exported = export_coefficients(
        warehouse, "robust_estimator", get_encoded_coefficients(model)
    )
    return exported.drop("feature_no")


def evaluate_estimator(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Fit the estimator and compute its error metrics on the train and test splits."""
    cases = with_holdout_split(
        _read_complete_settlements(Warehouse(spark, source_dir, warehouse_dir))
    )
    return evaluation.evaluate_by_split(
        cases, fitting.fit(_filter_split(cases, "train"))
    )


def cross_validate_estimator(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Select the regularization strength by five-fold cross-validation."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    return evaluation.cross_validate(_read_complete_settlements(warehouse))


def single_feature_fits(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Regress the amount on the year and on each defect flag separately, for feature selection."""
    settlements = Warehouse(spark, source_dir, warehouse_dir).read("settlements")
    return evaluation.single_feature_fits(settlements)


def backtest_coefficient_sets(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backtest the published coefficient sets against actual settlement amounts, by year."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    return evaluation.backtest(
        read("settlements"), load_published_models(read("coefficient_sets"))
    )


def coefficient_drift(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report how each published coefficient would change if refitted on current data."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    published_models = load_published_models(read("coefficient_sets"))
    return evaluation.coefficient_drift(read("settlements"), published_models)


def settlement_benchmarks(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize settlement amounts per standardized model, per make and overall."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    cases = standardize_vehicles(read("settlements"), read("vehicle_lookup"))
    return evaluation.settlement_benchmarks(cases)


def comparable_settlements(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find each open case's five most similar settlements for the same standardized vehicle."""
    read = Warehouse(spark, source_dir, warehouse_dir).read
    open_cases = standardize_vehicles(read("open_cases"), read("vehicle_lookup"))
    settlements = standardize_vehicles(read("settlements"), read("vehicle_lookup"))
    return precedents.comparable_settlements(open_cases, settlements)


def score_open_cases(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Score every open case with each published coefficient set and save the estimates."""
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    published_models = load_published_models(warehouse.read("coefficient_sets"))
    estimates = estimate_by_set(warehouse.read("open_cases"), published_models).select(
        "case_id", "set_name", "estimate", "known_make", "known_model"
    )
    return warehouse.table("published_estimates").replace(estimates)


def estimate_open_cases(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    *,
    train: bool = True
) -> DataFrame:
    """Train the estimator and save each open case's estimate with a 90% prediction interval.

    If `train` is False, reuse the estimator saved by an earlier run in the same warehouse.
    """
    warehouse = Warehouse(spark, source_dir, warehouse_dir)
    model_table = warehouse.table("saved_estimator")
    if train:
        cases = with_holdout_split(_read_complete_settlements(warehouse))
        model = fitting.fit(_filter_split(cases, "train"))
        save_estimator(
            model_table,
            model,
            evaluation.compute_error_margin(_filter_split(cases, "test"), model),
        )
    estimates = estimate_with_range(
        warehouse.read("open_cases"), *load_estimator(model_table)
    )
    return warehouse.table("case_estimates").replace(estimates)


def _read_complete_settlements(warehouse: Warehouse) -> DataFrame:
    return filter_complete_cases(warehouse.read("settlements", all_columns=True))


def _filter_split(cases: DataFrame, split: str) -> DataFrame:
    return cases.where(col("split_name") == split)
