"""Training data selection, feature naming and feature encoding for the estimator."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from leadmart.estimator.moments import MAX_VEHICLES
from leadmart.estimator.solver import LinearModel
from leadmart.functions.holdout import hash_bucket, split_name
from leadmart.functions.numbers import is_finite
from leadmart.functions.text import quoted
from leadmart.operators.joins import join_dimension
from leadmart.operators.sizing import collect_at_most, create_local_df
from leadmart.sources.schemas import MAIN_FLAGS, NUMERIC_TITLES

STANDARD_NUMERICS = ("model_year", *MAIN_FLAGS)
WIDE_NUMERICS = tuple(NUMERIC_TITLES)

INTERCEPT = "Intercept"
MISSING_LEVEL = "nan"
LEVEL_PREFIXES = {"make": "Make_", "model": "Model_"}
# Name prefixes for one-hot and numeric features in encoded coefficient tables.
INDICATOR_PREFIX = "cat__"
NUMERIC_PREFIX = "remainder__"

NamedCoefficients = list[tuple[str, float]]


def is_missing_sql(column: StructField) -> str:
    """Build a SQL predicate matching null, empty, NaN or infinite values, but not spaces or 0."""
    name = quoted(column.name)
    if isinstance(column.dataType, StringType):
        return f"({name} IS NULL OR {name} = '')"
    if isinstance(column.dataType, DoubleType | FloatType):
        return f"({name} IS NULL OR abs({name}) >= double('inf'))"
    return f"({name} IS NULL)"


def filter_complete_cases(settlements: DataFrame) -> DataFrame:
    """Keep rows with no missing value in any column, including non-feature columns."""
    return settlements.where(
        f"NOT ({' OR '.join(map(is_missing_sql, settlements.schema))})"
    )


def filter_cases_with_values(
    settlements: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Keep rows with a finite amount and a value in each of the given columns."""
    return settlements.where(is_finite("amount")).dropna(subset=["amount", *columns])


def with_holdout_split(cases: DataFrame) -> DataFrame:
    """Add `split_bucket` and `split_name`, holding out about 20% of case IDs for testing."""
    return cases.withColumns(
        {
            "split_bucket": hash_bucket("case_id", 100),
            "split_name": split_name("case_id"),
        }
    )


def get_encoded_feature_names(
    makes: Iterable[str], models: Iterable[str], numeric_cols: Iterable[str]
) -> list[str]:
    """Return the ordered feature names of an encoded coefficient table."""
    return [
        *(INDICATOR_PREFIX + LEVEL_PREFIXES["make"] + make for make in makes),
        *(INDICATOR_PREFIX + LEVEL_PREFIXES["model"] + model for model in models),
        *(NUMERIC_PREFIX + NUMERIC_TITLES[name] for name in numeric_cols),
    ]


def get_encoded_coefficients(model: LinearModel | None) -> NamedCoefficients:
    """Return the intercept, then the make, model and numeric coefficients with encoded names."""
    if model is None:
        return []
    names = get_encoded_feature_names(model.makes, model.models, model.slopes)
    values = [*model.makes.values(), *model.models.values(), *model.slopes.values()]
    return [(INTERCEPT, model.intercept), *zip(names, values, strict=True)]


def get_plain_coefficients(model: LinearModel | None) -> NamedCoefficients:
    """Return coefficients with plain names, in the order year, makes, models, flags, intercept."""
    if model is None:
        return []
    slopes = [(NUMERIC_TITLES[name], slope) for name, slope in model.slopes.items()]
    makes = (
        (LEVEL_PREFIXES["make"] + make, effect) for make, effect in model.makes.items()
    )
    models = (
        (LEVEL_PREFIXES["model"] + name, effect)
        for name, effect in model.models.items()
    )
    return [*slopes[:1], *makes, *models, *slopes[1:], (INTERCEPT, model.intercept)]


def model_from_coefficients(coefficients: NamedCoefficients) -> LinearModel:
    """Build a model from coefficients with either encoded or plain feature names.

    Features other than make, model, year, flags and the intercept are ignored.
    """
    by_name: dict[str, float] = defaultdict(float)
    for feature, value in coefficients:
        by_name[re.sub(f"^({INDICATOR_PREFIX}|{NUMERIC_PREFIX})", "", feature)] += value
    makes, models = (
        {
            name.removeprefix(prefix): by_name[name]
            for name in by_name
            if name.startswith(prefix)
        }
        for prefix in LEVEL_PREFIXES.values()
    )
    slopes = {
        column: by_name[title]
        for column, title in NUMERIC_TITLES.items()
        if title in by_name
    }
    return LinearModel(by_name[INTERCEPT], makes, models, slopes)


def create_coefficient_df(
    spark: SparkSession, coefficients: NamedCoefficients
) -> DataFrame:
    """Create a DataFrame of `feature`, `feature_no` and `coefficient`, indexed in input order."""
    rows = [
        (feature, index, value) for index, (feature, value) in enumerate(coefficients)
    ]
    return create_local_df(
        spark, rows, "feature string, feature_no int, coefficient double"
    )


def encode_cases(
    cases: DataFrame, numeric_cols: Sequence[str] = STANDARD_NUMERICS
) -> tuple[DataFrame, DataFrame]:
    """Encode complete cases as sparse vectors, and return them with an index-to-name lookup.

    Features are indexed from 0: makes, then models, each in code-point order, and then the
    numeric columns. Each row holds the indices and values of its non-zero features.
    """
    spark = cases.sparkSession
    vehicles = collect_at_most(
        cases.select("make", "model").distinct(), MAX_VEHICLES, "vehicles"
    )
    levels = {
        column: sorted({row[column] for row in vehicles}) for column in LEVEL_PREFIXES
    }
    names = get_encoded_feature_names(levels["make"], levels["model"], numeric_cols)

    offset = 0
    for column, values in levels.items():
        schema = f"{column}_no int, {column} string"
        cases = join_dimension(
            cases, create_local_df(spark, enumerate(values, offset), schema), [column]
        )
        offset += len(values)
    sentinel = -1
    numeric_indices = (
        when(col(column) != 0, index).otherwise(sentinel)
        for index, column in enumerate(numeric_cols, offset)
    )
    encoded = cases.select(
        "row_id",
        lit(len(names)).alias("feature_count"),
        array_remove(array("make_no", "model_no", *numeric_indices), sentinel).alias(
            "feature_nos"
        ),
        array_remove(array(lit(1.0), lit(1.0), *numeric_cols), 0.0).alias(
            "feature_values"
        ),
        "amount",
    )
    return encoded, create_local_df(
        spark, enumerate(names), "feature_no int, feature string"
    )
