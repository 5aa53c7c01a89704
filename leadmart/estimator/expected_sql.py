"""Expected results of the estimator jobs that fit no model, as DuckDB SQL over the source tables.

The model fits are tested against least squares on the full design matrix.
"""

from leadmart.sources.schemas import MAIN_FLAGS, NUMERIC_TITLES
from leadmart.sql_fragments import parse_double, hash_bucket, parse_bigint
from leadmart.vehicles.expected_sql import standardized

_STANDARD_NUMERICS = ("model_year", *MAIN_FLAGS)

# Maps each settlements column to its missing-value predicate.
_MISSING_CONDITIONS = {
    **{
        name: f"{name} IS NULL"
        for name in ("row_id", "case_id", "settled_on", *NUMERIC_TITLES)
    },
    **{
        name: f"coalesce({name}, '') = ''"
        for name in ("vehicle_entry", "make", "model")
    },
    "amount": "NOT coalesce(isfinite(amount), false)",
}
_COMPLETE_CASES_CTE = f"complete AS (FROM settlements WHERE NOT ({' OR '.join(_MISSING_CONDITIONS.values())}))"


def scored(cases_table: str) -> str:
    """Build the `scored` CTE, which scores every case with every coefficient set."""
    numeric_values = " ".join(
        f"WHEN '{title}' THEN {name}" for name, title in NUMERIC_TITLES.items()
    )
    return f"""products AS (
    SELECT c AS item, set_name, regexp_replace(feature, '^(cat__|remainder__)', '') AS bare,
        bare = 'Make_' || coalesce(make, 'nan') AS is_make,
        bare = 'Model_' || coalesce(model, 'nan') AS is_model,
        coefficient * CASE bare WHEN 'Intercept' THEN 1 {numeric_values}
            ELSE CAST(is_make OR is_model AS INTEGER) END AS product
    FROM {cases_table} AS c, coefficient_sets
), scored AS (
    SELECT item.*, * EXCLUDE (item) FROM (
        SELECT item, set_name,
            CASE WHEN count(product) = count(*) THEN sum(product) END AS estimate,
            bool_or(is_make) AS known_make, bool_or(is_model) AS known_model
        FROM products GROUP BY ALL
    )
)"""


_CSV_FIELD = '("([^"]|"")*"|[^",]*)'
_CSV_LINE = ",".join([_CSV_FIELD] * 10)
_CSV_VALUES = {
    "make": "texts[1]",
    "model": "texts[2]",
    **{
        name: parse_bigint(f"texts[{index}]")
        for index, name in enumerate(_STANDARD_NUMERICS, 3)
    },
    "amount": parse_double("texts[10]"),
}

IMPORT_SETTLEMENT_CSV = f"""
WITH unquoted AS (
    SELECT line_id, regexp_full_match(line_text, '{_CSV_LINE}') AS well_shaped, [
        if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        FOR field IN regexp_extract_all(line_text || ',', '{_CSV_FIELD},', 1)
    ] AS fields
    FROM settlement_csv
    WHERE line_text NOT IN (
        '', 'Make,Model,Year,Transmission,Engine,Electrical,Brakes,Structural,HVAC,Amount'
    )
), cleaned AS (
    SELECT *, [
        if(field IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, field)
        FOR field IN fields
    ] AS texts
    FROM unquoted
), typed AS (
    SELECT line_id, {", ".join(f"{value} AS {name}" for name, value in _CSV_VALUES.items())},
        {" + ".join(f"CAST({name} IS NOT NULL AS INTEGER)" for name in _CSV_VALUES)} AS n,
        CASE WHEN NOT well_shaped THEN 'bad_shape' WHEN n < list_count(texts) THEN 'bad_number'
             WHEN n < 10 THEN 'incomplete' ELSE 'ok' END AS line_status
    FROM cleaned
)
SELECT line_id, line_status,
    {", ".join(f"if(line_status LIKE 'bad%', NULL, {name}) AS {name}" for name in _CSV_VALUES)}
FROM typed
"""

MISSING_VALUE_REPORT = f"""
WITH gaps AS (
    SELECT list_distinct([
        {", ".join(f"if({condition}, '{name}', NULL)" for name, condition in _MISSING_CONDITIONS.items())}
    ]) AS lacking
    FROM settlements
)
SELECT column_name, count(*) FILTER (list_contains(lacking, column_name)) AS missing,
    count(*) FILTER (lacking = [column_name]) AS sole_cause,
    missing / nullif(count(lacking), 0) AS missing_rate, count(lacking) AS total_rows,
    count(*) FILTER (len(lacking) = 0) AS complete_rows
FROM (SELECT unnest({list(_MISSING_CONDITIONS)}) AS column_name) LEFT JOIN gaps ON true GROUP BY column_name
"""

HOLDOUT_SPLIT = f"""
WITH {_COMPLETE_CASES_CTE}
SELECT row_id, case_id, amount, CAST({hash_bucket("case_id", 100)} AS INTEGER) AS split_bucket,
    if(split_bucket < 20, 'test', 'train') AS split_name
FROM complete
"""

ENCODE_FEATURES = f"""
WITH {_COMPLETE_CASES_CTE}, numbered AS (
    SELECT row_id, amount, makes + models AS levels,
        [dense_rank() OVER (ORDER BY make) - 1, makes + dense_rank() OVER (ORDER BY model) - 1]
            || range(levels, levels + 7) AS numbers,
        [1, 1, {", ".join(_STANDARD_NUMERICS)}] AS amounts
    FROM complete,
        (SELECT count(DISTINCT make) AS makes, count(DISTINCT model) AS models FROM complete)
)
SELECT row_id, CAST(levels + 7 AS INTEGER) AS feature_count,
    CAST(list_where(numbers, [value <> 0 FOR value IN amounts]) AS INTEGER[]) AS feature_nos,
    CAST([value FOR value IN amounts IF value <> 0] AS DOUBLE[]) AS feature_values, amount
FROM numbered
"""

SCORE_OPEN_CASES = f"""
WITH {scored("open_cases")}
SELECT case_id, set_name, estimate, known_make, known_model FROM scored
"""

BACKTEST_COEFFICIENT_SETS = f"""
WITH {scored("settlements")}
SELECT set_name, CAST(year(settled_on) AS INTEGER) AS settled_year, count(*) AS cases,
    count(estimate) AS scored, avg(estimate - amount) AS mean_error,
    avg(abs(estimate - amount)) AS mae, sqrt(avg((estimate - amount) ** 2)) AS rmse
FROM scored WHERE isfinite(amount) GROUP BY ALL
"""

SETTLEMENT_BENCHMARKS = f"""
WITH {standardized("settlements")}
SELECT CASE grouping(make, model) WHEN 0 THEN 'model' WHEN 1 THEN 'make' ELSE 'all' END AS grain,
    make, model, count(*) AS cases, avg(amount) AS mean_amount,
    list_sort(list(amount))[(count(*) * 10 + 99) // 100] AS p10_amount,
    list_sort(list(amount))[(count(*) * 50 + 99) // 100] AS median_amount,
    list_sort(list(amount))[(count(*) * 90 + 99) // 100] AS p90_amount
FROM standardized WHERE isfinite(amount) GROUP BY ROLLUP (make, model) HAVING count(*) > 0
"""

SINGLE_FEATURE_FITS = "UNION ALL".join(f"""
SELECT '{name}' AS column_name, count(*) AS cases,
    CASE WHEN min({name}) = max({name}) THEN 0 ELSE regr_slope(amount, {name}) END AS slope,
    if(min({name}) = max({name}), avg(amount), regr_intercept(amount, {name})) AS intercept,
    if(min({name}) < max({name}) AND min(amount) < max(amount),
        corr(amount, {name}) ** 2, NULL) AS r2
FROM settlements WHERE {name} IS NOT NULL AND isfinite(amount)
""" for name in NUMERIC_TITLES)

_HAS_ALL_FEATURES = " AND ".join(
    f"{name} IS NOT NULL" for name in ("make", "model", *_STANDARD_NUMERICS)
)

COMPARABLE_SETTLEMENTS = f"""
WITH still_open AS (
    WITH {standardized("open_cases")} FROM standardized WHERE {_HAS_ALL_FEATURES}
), settled AS (
    WITH {standardized("settlements")} FROM standardized WHERE {_HAS_ALL_FEATURES} AND isfinite(amount)
    QUALIFY case_id IS NULL OR row_number() OVER (PARTITION BY case_id ORDER BY row_id) = 1
), pairs AS (
    SELECT o.case_id, row_id, settled_on, amount, abs(o.model_year::BIGINT - s.model_year)
        + {" + ".join(f"(o.{flag} <> s.{flag})::INTEGER" for flag in MAIN_FLAGS)} AS distance
    FROM still_open AS o JOIN settled AS s USING (make, model)
)
SELECT case_id, CAST(row_number() OVER (
        PARTITION BY case_id ORDER BY distance, settled_on DESC NULLS LAST, row_id
    ) AS INTEGER) AS match_rank, row_id, settled_on, amount, distance
FROM pairs QUALIFY match_rank <= 5
"""
