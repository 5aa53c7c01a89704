"""Publish fitted coefficients as a human-readable CSV file and as a table for later scoring."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from leadmart.estimator.features import (
    NamedCoefficients,
    create_coefficient_df,
    get_encoded_coefficients,
    model_from_coefficients,
)
from leadmart.estimator.moments import MAX_VEHICLES
from leadmart.estimator.scoring import estimate
from leadmart.estimator.solver import LinearModel
from leadmart.operators.sizing import collect_at_most
from leadmart.sources.tables import Table
from leadmart.sources.warehouse import Warehouse


def export_coefficients(
    warehouse: Warehouse, name: str, named_coefficients: NamedCoefficients
) -> DataFrame:
    """Export coefficients in their order as one file with the header Feature,Coefficient."""
    coefficients = create_coefficient_df(warehouse.spark, named_coefficients)
    ordered = coefficients.coalesce(1).sortWithinPartitions("feature_no")
    warehouse.export_csv(
        name, ordered.drop("feature_no").toDF("Feature", "Coefficient")
    )
    return coefficients


def save_estimator(
    table: Table, model: LinearModel | None, margin: float | None
) -> None:
    """Save a model and its error margin in one table so that they stay consistent."""
    coefficients = create_coefficient_df(table.spark, get_encoded_coefficients(model))
    table.replace(
        coefficients.withColumn("margin", lit(margin).cast("double")).coalesce(1)
    )


def load_estimator(table: Table) -> tuple[LinearModel | None, float | None]:
    """Load the model and error margin written by `save_estimator`."""
    rows = collect_at_most(table.read(), MAX_VEHICLES, "saved coefficients")
    if not rows:
        return None, None
    return (
        model_from_coefficients([(row.feature, row.coefficient) for row in rows]),
        rows[0].margin,
    )


def estimate_with_range(
    cases: DataFrame, model: LinearModel | None, margin: float | None
) -> DataFrame:
    """Return each case's estimate with bounds of +/- `margin`; the bounds are null without one."""
    return estimate(cases, model).select(
        "case_id",
        "estimate",
        (col("estimate") - margin).alias("estimate_low"),
        (col("estimate") + margin).alias("estimate_high"),
    )
