"""Solve for linear regression coefficients from sufficient statistics aggregated in Spark.

The cost depends on the number of makes and models, not on the number of cases. Every case has
exactly one model, so the model coefficients are eliminated in closed form, leaving a reduced
system over the makes and the numeric columns.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Features are centered on these values before summing, which keeps squared years small and exact.
ORIGINS = {"model_year": 2000}

MAX_MATRIX_ENTRIES = 100_000_000

_RANK_TOLERANCE = 1e-11
_ROUNDING_TOLERANCE = 1e-13


@dataclass(frozen=True)
class LinearModel:
    """Fitted coefficients: prediction = intercept + make effect + model effect + slopes @ values."""

    intercept: float
    makes: dict[str, float]
    models: dict[str, float]
    slopes: dict[str, float]


def solve(
    moments: Sequence, numeric_columns: Sequence[str], l2_penalty: float = 0
) -> LinearModel | None:
    """Fit a least-squares model, applying `l2_penalty` to all coefficients except the intercept.

    `moments` are rows from `compute_moments`; rows with the same keys are summed. The one-hot
    make and model columns are collinear, so the unregularized solution is not unique and the
    minimum-norm solution is returned. Return None if there are no cases.
    """
    vehicle_rows = [row for row in moments if row["term"] == 0]
    if not vehicle_rows:
        return None
    makes, make_idx = _encode_levels([row["make"] for row in vehicle_rows])
    models, model_idx = _encode_levels([row["model"] for row in vehicle_rows])
    if len(makes) * max(len(makes), len(models)) > MAX_MATRIX_ENTRIES:
        raise ValueError(
            f"{len(makes):,} makes are too many to fit; standardize them first."
        )
    sums = np.array([row["sums"] for row in vehicle_rows])
    products = np.zeros((len(numeric_columns), len(numeric_columns) + 1))
    for row in moments:
        if row["term"] > 0:
            products[row["term"] - 1] += row["sums"][1:]

    scatter, means, sizes = _compute_within_model_scatter(
        make_idx, model_idx, sums, products
    )
    if l2_penalty > 0:
        shrinkage = sizes / (sizes + l2_penalty)
        system = scatter + (means.T * (shrinkage * l2_penalty))[:-1] @ means
        ridge = l2_penalty * np.diag([0.0] + [1.0] * (len(system) - 1))
        shared_coefs = np.linalg.solve(system[:, :-1] + ridge, system[:, -1])
    else:
        shrinkage = 1.0
        shared_coefs = _solve_min_norm(scatter, means)
    model_effects = shrinkage * (means[:, -1] - means[:, :-1] @ shared_coefs)

    intercept, make_effects, slopes = np.split(shared_coefs, [1, 1 + len(makes)])
    origins = [ORIGINS.get(name, 0) for name in numeric_columns]
    return LinearModel(
        intercept=float(intercept[0] - slopes @ origins),
        makes=dict(zip(makes, make_effects.tolist(), strict=True)),
        models=dict(zip(models, model_effects.tolist(), strict=True)),
        slopes=dict(zip(numeric_columns, slopes.tolist(), strict=True)),
    )


def _encode_levels(values: list[str]) -> tuple[list[str], np.ndarray]:
    """Return the distinct levels in code-point order and the level index of each value."""
    level_to_index = {level: index for index, level in enumerate(sorted(set(values)))}
    return list(level_to_index), np.array([level_to_index[value] for value in values])


def _compute_within_model_scatter(
    make_idx: np.ndarray, model_idx: np.ndarray, sums: np.ndarray, products: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normal equations after demeaning by model, the model means and the group sizes.

    The column order is intercept, makes, numeric columns, amount. There is no row for amount.
    """
    weights, totals = sums[:, 0], sums[:, 1:]
    counts = np.zeros((model_idx.max() + 1, make_idx.max() + 1))
    np.add.at(counts, (model_idx, make_idx), weights)
    sizes = counts.sum(axis=1)
    make_shares = counts / sizes[:, None]
    value_means = _sum_by(model_idx, totals) / sizes[:, None]

    # Derive the diagonal from the off-diagonal row sums to avoid cancellation between large counts.
    overlap = counts.T @ make_shares
    np.fill_diagonal(overlap, 0)
    make_scatter = np.diag(overlap.sum(axis=1)) - overlap
    cross_scatter = _sum_by(
        make_idx, totals - weights[:, None] * value_means[model_idx]
    )
    value_scatter = products - (value_means.T * sizes)[:-1] @ value_means

    # Zero out columns that are constant within every model; their scatter is only rounding error.
    constant_idx = np.flatnonzero(
        np.diag(value_scatter) <= _ROUNDING_TOLERANCE * np.diag(products)
    )
    cross_scatter[:, constant_idx] = value_scatter[:, constant_idx] = value_scatter[
        constant_idx
    ] = 0

    scatter = np.block(
        [[make_scatter, cross_scatter], [cross_scatter.T[:-1], value_scatter]]
    )
    means = np.column_stack([np.ones(len(sizes)), make_shares, value_means])
    return np.pad(scatter, (1, 0)), means, sizes


def _solve_min_norm(scatter: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Return the minimum-norm solution, including the eliminated model effects in the norm."""
    diagonal = np.diag(scatter)
    scale = 1 / np.sqrt(np.where(diagonal > 0, diagonal, 1))
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[:, :-1] * np.outer(scale, scale))
    eigenvectors *= scale[:, None]
    is_identified = eigenvalues > _RANK_TOLERANCE
    identified_basis = eigenvectors[:, is_identified]
    null_basis = eigenvectors[:, ~is_identified]
    solution = identified_basis @ (
        identified_basis.T @ scatter[:, -1] / eigenvalues[is_identified]
    )

    # Adding a null-space vector changes the coefficients but not the fitted values.
    null_basis = null_basis / np.linalg.norm(null_basis, axis=0)
    coefficients = np.concatenate(
        [solution[1:], means[:, -1] - means[:, :-1] @ solution]
    )
    coef_deltas = np.vstack([null_basis[1:], -means[:, :-1] @ null_basis])
    return (
        solution
        - null_basis @ np.linalg.lstsq(coef_deltas, coefficients, rcond=None)[0]
    )


def _sum_by(group_idx: np.ndarray, values: np.ndarray) -> np.ndarray:
    totals = np.zeros((group_idx.max() + 1, values.shape[1]))
    np.add.at(totals, group_idx, values)
    return totals
