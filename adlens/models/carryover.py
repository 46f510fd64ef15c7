"""Regress a daily time series on a platform's adstock. Inputs have only one row per date.

The adstock decay rate and the residual autocorrelation are both unknown, and ignoring either greatly understates
uncertainty. The model is therefore fitted by generalized least squares over a grid of both, and the fits are
averaged, weighted by their restricted likelihoods.
"""

import math
from collections.abc import Mapping
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

_AUTOCORRELATION_GRID = (0.0, 0.15, 0.3, 0.45, 0.6, 0.75, 0.85, 0.95)
_COLLINEARITY_TOLERANCE = 1e-7


class Estimate(NamedTuple):
    """A platform's incremental conversions, with standard error, degrees of freedom and most likely decay."""

    conversions: float
    error: float
    freedom: int
    decay_pct: int

    def margin(self, confidence: float) -> float:
        """Return the half-width of a two-sided interval, using Wallace's approximation of the Student's t quantile."""
        z = (
            NormalDist().inv_cdf((1 + confidence) / 2)
            * (8 * self.freedom + 3)
            / (8 * self.freedom + 1)
        )
        return self.error * math.sqrt(self.freedom * math.expm1(z * z / self.freedom))


def compute_adstock(days: np.ndarray, spend: np.ndarray, decay: float) -> np.ndarray:
    """Return each day's spend plus geometrically decayed earlier spend. ``days`` must be ascending day numbers."""
    adstock = spend.astype(float)
    for i, elapsed_days in enumerate(np.diff(days), start=1):
        adstock[i] += adstock[i - 1] * decay**elapsed_days
    return adstock


def estimate_halo(
    days: np.ndarray,
    conversions: np.ndarray,
    expected: np.ndarray,
    adstocks: Mapping[int, np.ndarray],
    controls: np.ndarray,
) -> Estimate | None:
    """Regress the lift ``conversions / expected`` on ``controls`` and each of ``adstocks`` (keyed by decay) in turn.

    Return None if no degrees of freedom remain, or if every adstock series is collinear with the controls.
    """
    series = np.column_stack([conversions / expected, *adstocks.values()])
    fits = []
    for autocorrelation in _AUTOCORRELATION_GRID:
        rho = np.append(0, autocorrelation ** np.diff(days))
        whitened, covariates = (
            _whiten(columns * np.sqrt(expected)[:, None], rho)
            for columns in (series, controls)
        )
        basis = _orthonormal_basis(covariates)
        lift, *regressors = (whitened - basis @ (basis.T @ whitened)).T
        dof = len(days) - basis.shape[1] - 1
        log_det = (
            np.log1p(-(rho**2)).sum() / 2
            + np.log(np.linalg.svd(basis.T @ covariates, compute_uv=False)).sum()
        )
        lift_ss, *sums_of_squares = (whitened**2).sum(axis=0)
        for (decay_pct, adstock), regressor, total_ss in zip(
            adstocks.items(), regressors, sums_of_squares, strict=True
        ):
            if (
                dof < 1
                or (regressor_ss := regressor @ regressor)
                <= _COLLINEARITY_TOLERANCE**2 * total_ss
            ):
                continue
            coefficient = regressor @ lift / regressor_ss
            # Without a floor, a perfect fit would make floating-point error look like a significant effect.
            residual_ss = max(
                ((lift - coefficient * regressor) ** 2).sum(), 1e-18 * lift_ss, 1e-24
            )
            effect_scale = adstock @ expected
            log_likelihood = (
                -log_det
                - np.log(regressor_ss / (adstock @ adstock)) / 2
                - dof / 2 * np.log(residual_ss)
            )
            variance = residual_ss / dof / regressor_ss * effect_scale**2
            fits.append(
                (log_likelihood, coefficient * effect_scale, variance, decay_pct, dof)
            )
    if not fits:
        return None

    log_likelihoods, effects, variances, decay_pcts, dofs = np.transpose(fits)
    weights = np.exp(log_likelihoods - log_likelihoods.max())
    mean = np.average(effects, weights=weights)
    std_error = math.sqrt(
        np.average(variances + (effects - mean) ** 2, weights=weights)
    )
    return Estimate(
        float(mean), std_error, int(dofs.min()), int(decay_pcts[weights.argmax()])
    )


def _whiten(columns: np.ndarray, rho: np.ndarray) -> np.ndarray:
    """Remove AR(1) autocorrelation, where ``rho`` is each row's noise correlation with the previous row."""
    return (columns - rho[:, None] * np.roll(columns, 1, axis=0)) / np.sqrt(
        1 - rho**2
    )[:, None]


def _orthonormal_basis(columns: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(columns, axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        columns[:, norms > 0] / norms[norms > 0], full_matrices=False
    )
    return left_vectors[:, singular_values > _COLLINEARITY_TOLERANCE]
