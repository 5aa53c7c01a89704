"""Model evaluation: holdout metrics, cross-validation, backtesting and per-feature analysis."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    lit,
    sequence,
    sqrt,
    try_divide,
    var_pop,
    when,
    year,
    zeroifnull,
)

from leadmart.estimator.features import (
    MISSING_LEVEL,
    STANDARD_NUMERICS,
    WIDE_NUMERICS,
    filter_cases_with_values,
    get_plain_coefficients,
)
from leadmart.estimator.moments import compute_moments, collect_moments
from leadmart.estimator.scoring import estimate, estimate_by_set, estimate_with_models
from leadmart.estimator.solver import LinearModel, solve
from leadmart.functions.holdout import hash_bucket
from leadmart.operators.lineage import materialize
from leadmart.operators.quantiles import exact_quantiles
from leadmart.operators.sizing import create_local_df

PENALTIES = (1, 3, 10, 30, 100)
NUM_FOLDS = 5
COVERAGE_PERCENT = 90


def evaluate_by_split(cases: DataFrame, model: LinearModel | None) -> DataFrame:
    """Return error metrics for each `split_name`, or no rows if `model` is None.

    `unseen_cases` counts cases whose make or model was not seen in training. `r2` is null for
    constant amounts.
    """
    r2 = 1 - try_divide(avg(_error() * _error()), var_pop("amount"))
    return (
        estimate(cases, model)
        .where(lit(model is not None))
        .groupBy("split_name")
        .agg(
            count("*").alias("cases"),
            count_if(~col("known_make") | ~col("known_model")).alias("unseen_cases"),
            _mae(),
            _rmse(),
            when(_has_variance("amount"), r2).alias("r2"),
        )
    )


def compute_error_margin(
    holdout: DataFrame,
    model: LinearModel | None,
    coverage_percent: int = COVERAGE_PERCENT,
) -> float | None:
    """Return the smallest error margin that covers `coverage_percent` of the holdout amounts."""
    errors = materialize(
        estimate(holdout, model).select(F.abs(_error()).alias("error"))
    )
    quantile_row = exact_quantiles(
        errors, [], "error", {"margin": coverage_percent}
    ).first()
    return quantile_row.margin if quantile_row else None


def cross_validate(
    cases: DataFrame,
    penalties: Sequence[int] = PENALTIES,
    num_folds: int = NUM_FOLDS,
    numeric_columns: Sequence[str] = STANDARD_NUMERICS,
) -> DataFrame:
    """Run k-fold cross-validation and return error metrics for each ridge penalty.

    This takes two passes over the cases regardless of the number of penalties and folds: one to
    compute the per-fold moments used to fit all models, and one to evaluate them. `is_best` marks
    the lowest `rmse`; ties go to the larger penalty.
    """
    cases = cases.withColumn("fold", hash_bucket("case_id", num_folds))
    moments = [
        row.asDict()
        for row in collect_moments(compute_moments(cases, numeric_columns, by=["fold"]))
    ]
    models = [
        solve([row for row in moments if row["fold"] != fold], numeric_columns, penalty)
        for fold in range(num_folds)
        for penalty in penalties
    ]
    fold_offset = col("fold") * len(penalties)
    model_indices = sequence(fold_offset, fold_offset + (len(penalties) - 1))
    metrics = (
        estimate_with_models(cases, models, model_indices)
        .groupBy(
            get(lit(list(penalties)), col("model_no") % len(penalties)).alias("penalty")
        )
        .agg(count("estimate").alias("cases"), _rmse(), _mae())
    )
    results = {row.penalty: row for row in metrics.take(len(penalties)) if row.cases}
    best_penalty = min(
        results, key=lambda penalty: (results[penalty].rmse, -penalty), default=None
    )
    rows = [
        (*results.get(penalty, (penalty, 0, None, None)), penalty == best_penalty)
        for penalty in penalties
    ]
    schema = "penalty int, cases bigint, rmse double, mae double, is_best boolean"
    return create_local_df(cases.sparkSession, rows, schema)


def backtest(
    settlements: DataFrame, published_models: Mapping[str, LinearModel]
) -> DataFrame:
    """Return each coefficient set's error metrics against actual amounts, by settlement year."""
    return (
        estimate_by_set(filter_cases_with_values(settlements), published_models)
        .groupBy("set_name", year("settled_on").alias("settled_year"))
        .agg(
            count("*").alias("cases"),
            count("estimate").alias("scored"),
            avg(_error()).alias("mean_error"),
            _mae(),
            _rmse(),
        )
    )


def coefficient_drift(
    settlements: DataFrame, published_models: Mapping[str, LinearModel]
) -> DataFrame:
    """Find the smallest `change` that makes each set a least-squares fit of current settlements.

    Different coefficients can give the same estimates, so two independent fits can differ without
    any drift. Instead, each set's residuals are fitted using its own year and flag features, with
    all sets in one pass. Cases with a null make or model are included only for sets that have a
    missing-value level for them.

    `refitted` is null for a level absent from the cases, `published` is null for one absent from
    the set, and `change` is null for both. Features that map to no case attribute are omitted.
    """
    numeric_columns = [
        c
        for c in WIDE_NUMERICS
        if any(c in model.slopes for model in published_models.values())
    ]

    def set_matches(predicate: Callable[[LinearModel], bool]) -> Column:
        return col("set_name").isin(
            [name for name, model in published_models.items() if predicate(model)]
        )

    def zero_if_unused(column: str) -> Column:
        return when(
            set_matches(lambda model: column in model.slopes), col(column)
        ).otherwise(0)

    residuals = (
        estimate_by_set(filter_cases_with_values(settlements), published_models)
        .where(isnotnull("estimate"))
        .where(
            isnotnull("make") | set_matches(lambda model: MISSING_LEVEL in model.makes)
        )
        .where(
            isnotnull("model")
            | set_matches(lambda model: MISSING_LEVEL in model.models)
        )
        .fillna(MISSING_LEVEL, ["make", "model"])
        .withColumn("amount", col("amount") - col("estimate"))
        .withColumns({column: zero_if_unused(column) for column in numeric_columns})
    )
    moments = collect_moments(
        compute_moments(residuals, numeric_columns, by=["set_name"])
    )

    rows = []
    for set_name, model in published_models.items():
        residual_fit = solve(
            [row for row in moments if row.set_name == set_name], numeric_columns
        )
        residual_fit = residual_fit and replace(
            residual_fit, slopes={c: residual_fit.slopes[c] for c in model.slopes}
        )
        old_coefs = dict(get_plain_coefficients(model))
        new_coefs = {
            name: old_coefs.get(name, 0.0) + delta
            for name, delta in get_plain_coefficients(residual_fit)
        }
        rows += [
            (set_name, feature, old_coefs.get(feature), new_coefs.get(feature))
            for feature in old_coefs | new_coefs
        ]
    schema = "set_name string, feature string, published double, refitted double"
    comparison = create_local_df(settlements.sparkSession, rows, schema)
    return comparison.withColumn("change", col("refitted") - col("published"))


def single_feature_fits(
    settlements: DataFrame, columns: Sequence[str] = WIDE_NUMERICS
) -> DataFrame:
    """Fit a univariate least-squares regression of the amount on each column to screen features.

    A constant column gets a zero slope and the mean amount as its intercept. An all-null column
    still gets a row. Cases with identical feature values are pre-aggregated before unpivoting.
    """
    aggregations = {
        "cases": count("*"),
        "amount": avg("amount"),
        "scatter": var_pop("amount"),
        "lowest": F.min("amount"),
        "highest": F.max("amount"),
    }
    unpivoted = (
        filter_cases_with_values(settlements)
        .groupBy(*columns)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .unpivot(list(aggregations), list(columns), "column_name", "value")
        .where(col("value").isNotNull())
    )

    def weighted_mean(values: Column) -> Column:
        return F.sum(col("cases") * values) / F.sum("cases")

    def covariance(x: Column, y: Column) -> Column:
        return weighted_mean(x * y) - weighted_mean(x) * weighted_mean(y)

    value = col("value").cast("double")
    amount = col("amount")
    fitted_slope = try_divide(covariance(value, amount), covariance(value, value))
    slope = when(_has_variance("value"), fitted_slope).when(count("value") > 0, 0.0)
    variance = weighted_mean(col("scatter")) + covariance(amount, amount)
    r2 = try_divide(slope * covariance(value, amount), variance)
    all_features = create_local_df(
        settlements.sparkSession, zip(columns), "column_name string"
    )
    return (
        unpivoted.unionByName(all_features, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("cases")).alias("cases"),
            slope.alias("slope"),
            (weighted_mean(amount) - slope * weighted_mean(value)).alias("intercept"),
            when(
                _has_variance("value") & (F.min("lowest") < F.max("highest")), r2
            ).alias("r2"),
        )
    )


def settlement_benchmarks(settlements: DataFrame) -> DataFrame:
    """Return the mean and exact quantiles of the amount at each `grain`: model, make and overall."""
    grains = F.expr(
        "stack(3, 'model', make, model, 'make', make, NULL, 'all', NULL, NULL)"
    )
    keys = ["grain", "make", "model"]
    cases = materialize(
        filter_cases_with_values(settlements).select("make", "model", "amount")
    )
    amounts = cases.select(grains.alias(*keys), "amount")
    percentiles = {"p10_amount": 10, "median_amount": 50, "p90_amount": 90}
    benchmarks = exact_quantiles(amounts, keys, "amount", percentiles)
    return benchmarks.withColumnsRenamed({"count": "cases", "mean": "mean_amount"})


def _error() -> Column:
    return col("estimate") - col("amount")


def _mae() -> Column:
    return avg(F.abs(_error())).alias("mae")


def _rmse() -> Column:
    return sqrt(avg(_error() * _error())).alias("rmse")


def _has_variance(column: str) -> Column:
    return F.min(column) < F.max(column)
