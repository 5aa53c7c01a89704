"""Estimator training: ordinary least squares, per-make and robust regression.

All fits predict the amount from an intercept, one-hot encoded make and model, and a set of
numeric columns. Unless stated otherwise, the input must have no missing values in these columns.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from leadmart.estimator.features import (
    MISSING_LEVEL,
    STANDARD_NUMERICS,
    filter_cases_with_values,
    get_encoded_coefficients,
)
from leadmart.estimator.moments import compute_moments, collect_moments
from leadmart.estimator.scoring import estimate
from leadmart.estimator.solver import LinearModel, solve
from leadmart.operators.lineage import materialize
from leadmart.operators.sizing import create_local_df

log = logging.getLogger(__name__)

OUTLIER_THRESHOLD = 2500.0

_ROBUST_PENALTY = 1.0
_CONVERGENCE_TOLERANCE = 1e-7
_MAX_PASSES = 500


def fit(
    cases: DataFrame, numeric_cols: Sequence[str] = STANDARD_NUMERICS
) -> LinearModel | None:
    """Fit a minimum-norm least-squares model in one pass; return None for empty input.

    The make coefficients sum to 0, as do the model coefficients, and a constant feature gets 0.
    """
    return solve(collect_moments(compute_moments(cases, numeric_cols)), numeric_cols)


def fit_with_missing_levels(
    settlements: DataFrame, numeric_cols: Sequence[str]
) -> LinearModel | None:
    """Fit on rows with an amount and all `numeric_cols`; a null make or model is its own level."""
    cases = filter_cases_with_values(settlements, numeric_cols)
    return fit(cases.fillna(MISSING_LEVEL, ["make", "model"]), numeric_cols)


def fit_per_make(
    cases: DataFrame, numeric_cols: Sequence[str] = STANDARD_NUMERICS
) -> DataFrame:
    """Fit each make separately and return rows of `make`, `feature`, `coefficient` and `cases`."""
    moments = compute_moments(
        cases.withColumn("fit_of", col("make")), numeric_cols, by=["fit_of"]
    )
    moments_by_make = defaultdict(list)
    for row in collect_moments(moments):
        moments_by_make[row["fit_of"]].append(row)
    rows = []
    for make, make_moments in moments_by_make.items():
        case_count = round(
            sum(row["sums"][0] for row in make_moments if row["term"] == 0)
        )
        model = replace(solve(make_moments, numeric_cols), makes={})
        rows += [
            (make, *coefficient, case_count)
            for coefficient in get_encoded_coefficients(model)
        ]
    schema = "make string, feature string, coefficient double, cases bigint"
    return create_local_df(cases.sparkSession, rows, schema)


def fit_robust(
    cases: DataFrame,
    numeric_cols: Sequence[str] = STANDARD_NUMERICS,
    threshold: float = OUTLIER_THRESHOLD,
) -> LinearModel | None:
    """Fit a Huber regression with an L2 penalty; return None for empty input.

    The loss is half the squared residual up to `threshold` and linear beyond it. The penalty is
    half the sum of squared coefficients. Iteratively reweighted least squares (IRLS) downweights
    large residuals until convergence; no iteration increases the objective.
    """
    case_counts = materialize(
        cases.groupBy("make", "model", *numeric_cols, "amount").count()
    )
    abs_error = F.abs(col("amount") - col("estimate"))
    clipped = least(col("error"), lit(threshold))
    huber_loss = F.sum(col("count") * clipped * (col("error") - clipped / 2)).alias(
        "cost"
    )
    weight = col("count") * threshold / greatest(col("error"), lit(threshold))

    moments = collect_moments(
        compute_moments(case_counts, numeric_cols, weight=col("count"))
    )
    model = solve(moments, numeric_cols, _ROBUST_PENALTY)
    prev_objective = math.inf
    if model is None:
        return None
    for _ in range(_MAX_PASSES):
        residuals = estimate(case_counts, model).withColumn("error", abs_error)
        moments = collect_moments(
            compute_moments(residuals, numeric_cols, weight=weight, extra=[huber_loss])
        )
        objective = sum(
            row["cost"] for row in moments if row["term"] == 0
        ) + _compute_l2_penalty(model)
        log.info("Robust objective: %.9g", objective)
        model = solve(moments, numeric_cols, _ROBUST_PENALTY)
        if prev_objective - objective <= _CONVERGENCE_TOLERANCE * objective:
            return model
        prev_objective = objective
    raise RuntimeError(f"The robust fit did not settle within {_MAX_PASSES} passes.")


def _compute_l2_penalty(model: LinearModel) -> float:
    coefficients = [
        *model.makes.values(),
        *model.models.values(),
        *model.slopes.values(),
    ]
    return _ROBUST_PENALTY * sum(value * value for value in coefficients) / 2
