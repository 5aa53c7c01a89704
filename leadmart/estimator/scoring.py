"""Estimate settlement amounts from published or newly fitted coefficients.

An unseen make or model contributes 0. An estimate is null if a year or
flag that the estimator uses is null.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, get, lit, zeroifnull

from leadmart.estimator.features import MISSING_LEVEL, model_from_coefficients
from leadmart.estimator.moments import MAX_VEHICLES
from leadmart.estimator.solver import LinearModel
from leadmart.operators.joins import join_dimension
from leadmart.operators.sizing import collect_at_most, create_local_df


def load_published_models(
    coefficients: DataFrame, only: str | None = None
) -> dict[str, LinearModel]:
    """Load models from rows of `set_name`, `feature` and `coefficient`; `only` selects one set."""
    if only is not None:
        coefficients = coefficients.where(col("set_name") == only)
    coefficient_sets = defaultdict(list)
    for row in collect_at_most(coefficients, MAX_VEHICLES, "published coefficients"):
        coefficient_sets[row.set_name].append((row.feature, row.coefficient))
    if only is not None and not coefficient_sets:
        raise LookupError(f"There is no coefficient set named {only!r}.")
    return {
        name: model_from_coefficients(coefficient_sets[name])
        for name in sorted(coefficient_sets)
    }


def estimate(cases: DataFrame, model: LinearModel | None) -> DataFrame:
    """Add `estimate`, `known_make` and `known_model`. Without a model, all estimates are null."""
    return estimate_with_models(cases, [model], lit([0])).drop("model_no")


def estimate_by_set(
    cases: DataFrame, published_models: Mapping[str, LinearModel]
) -> DataFrame:
    """Score every case once per `set_name`, treating a null make or model as the "nan" level."""
    model_indices = lit(list(range(len(published_models)))).cast("array<int>")
    scored = estimate_with_models(
        cases, list(published_models.values()), model_indices, MISSING_LEVEL
    )
    set_name = get(lit(list(published_models)).cast("array<string>"), "model_no")
    return scored.withColumn("set_name", set_name).drop("model_no")


def estimate_with_models(
    cases: DataFrame,
    models: Sequence[LinearModel | None],
    model_indices: Column,
    missing_level: str | None = None,
) -> DataFrame:
    """Return one scored row per case and `model_no` in that case's `model_indices` array.

    Make and model effects each take a single join, regardless of the number of `models`.
    """
    make_effects = [model.makes if model else {} for model in models]
    model_effects = [model.models if model else {} for model in models]
    scored = _with_effects(cases, "make", make_effects, missing_level)
    scored = _with_effects(scored, "model", model_effects, missing_level)
    make_effect = get("_make_effects", "model_no")
    model_effect = get("_model_effects", "model_no")
    return (
        scored.withColumn("model_no", explode(model_indices))
        .withColumns(
            {
                "estimate": _numeric_contribution(models)
                + zeroifnull(make_effect)
                + zeroifnull(model_effect),
                "known_make": make_effect.isNotNull(),
                "known_model": model_effect.isNotNull(),
            }
        )
        .drop("_make_effects", "_model_effects")
    )


def _with_effects(
    cases: DataFrame,
    column: str,
    effect_maps: Sequence[Mapping[str, float]],
    missing_level: str | None,
) -> DataFrame:
    """Add an array column holding the effect of the case's make or model for each estimator."""
    rows = [
        (level, [effects.get(level) for effects in effect_maps])
        for level in set().union(*effect_maps)
    ]
    lookup = create_local_df(
        cases.sparkSession, rows, f"_level string, _{column}_effects array<double>"
    )
    keyed_cases = cases.withColumn("_level", coalesce(column, lit(missing_level)))
    return join_dimension(keyed_cases, lookup, ["_level"]).drop("_level")


def _numeric_contribution(models: Sequence[LinearModel | None]) -> Column:
    """Sum the intercept and each slope times its feature value, using the row's `model_no`."""

    def build_lookup_sql(values: Iterable[float | None]) -> str:
        literals = ("NULL" if value is None else f"{value!r}D" for value in values)
        return f"get(CAST(array({', '.join(literals)}) AS array<double>), model_no)"

    slope_maps = [model.slopes if model else {} for model in models]
    terms = [build_lookup_sql(model.intercept if model else None for model in models)]
    for column in sorted(set().union(*slope_maps)):
        slope = build_lookup_sql(slopes.get(column) for slopes in slope_maps)
        terms.append(f"if({slope} IS NULL, 0D, {slope} * {column})")
    return expr(" + ".join(terms))
