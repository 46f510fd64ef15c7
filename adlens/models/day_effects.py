"""Estimate each date's effect on conversions, controlling for campaign mix.

The model is ``conversions = spend * campaign rate * day effect``, fitted to match the marginal totals of
every campaign and every date. Iterative proportional fitting (IPF) converges, but needs dozens to hundreds
of iterations when campaigns overlap little. Newton's method reaches the same fit in about five, and its
Hessian has just one row and column per date.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate, create_local_dataframe
from adlens.functions.metrics import aggregate_delivery
from adlens.schemas import CAMPAIGN_KEY
from adlens.session import materialize

# Caps the size of the dense campaign-by-date block that a task multiplies at a time.
_BLOCK_CELLS = 2_000_000


def day_effects_net_of_mix(
    fact: DataFrame, tolerance: float = 1e-8, max_passes: int = 400
) -> DataFrame:
    """Return daily totals over campaigns with positive spend, with a ``day_effect`` normalized to a mean of 1."""
    daily_df = aggregate_delivery(fact, [*CAMPAIGN_KEY, "date"]).filter(
        "spend_micros > 0"
    )
    campaigns = aggregate(
        daily_df,
        CAMPAIGN_KEY,
        "sum(conversions) AS total",
        "collect_list(struct(unix_date(date) AS day, spend_micros, conversions)) AS history",
    )
    campaigns = materialize(campaigns.select("total", "history"))

    # Only one row per date is collected to the driver.
    agg_exprs = (
        "count(*) AS campaigns",
        "sum(spend_micros) / 1e6 AS spend",
        "sum(conversions) AS conversions",
    )
    daily_rows = sorted(
        aggregate(
            campaigns.selectExpr("inline(history)"), ["day"], *agg_exprs
        ).collect()
    )

    effects = [None] * len(daily_rows)
    if any(row.conversions for row in daily_rows):
        epoch_days, observed = np.array(
            [(row.day, row.conversions) for row in daily_rows]
        ).T
        spend_df = campaigns.filter("total != 0").selectExpr(
            "total", "history.day", "history.spend_micros"
        )
        fitted = _fit_effects(
            spend_df, epoch_days, observed.astype(float), tolerance, max_passes
        )
        effects = (fitted / fitted.mean()).tolist()

    report_df = create_local_dataframe(
        fact.sparkSession,
        [(*row, effect) for row, effect in zip(daily_rows, effects, strict=True)],
        "day int, campaigns bigint, spend double, conversions bigint, day_effect double",
    )
    return report_df.selectExpr("date_from_unix_date(day) AS date", "* EXCEPT (day)")


def _fit_effects(
    campaigns: DataFrame,
    epoch_days: np.ndarray,
    observed: np.ndarray,
    tolerance: float,
    max_passes: int,
) -> np.ndarray:
    effects = np.ones(len(epoch_days))
    for iteration in range(max_passes):
        fitted, coupling = _compute_fitted_totals(campaigns, epoch_days, effects)
        updated = effects * np.divide(
            observed, fitted, out=np.zeros_like(fitted), where=fitted != 0
        )
        nonzero = observed != 0
        if iteration > 0 and (observed >= 0).all() and (fitted[nonzero] > 0).all():
            step, is_connected = _newton_step(
                observed[nonzero], fitted[nonzero], coupling[np.ix_(nonzero, nonzero)]
            )
            # The relative scale of periods with no campaign in common is set only by where IPF converges.
            # Newton's method preserves that scale, so defer it until IPF has stabilized.
            if is_connected or np.ptp(step) < 1e-4 or iteration > max_passes // 2:
                updated[nonzero] = effects[nonzero] * np.exp(step)
        max_change = np.abs(updated / updated.mean() - effects / effects.mean()).max()
        effects = updated
        if max_change < tolerance:
            return effects
    raise RuntimeError(f"The day effects did not settle within {max_passes} passes.")


def _newton_step(
    observed: np.ndarray, fitted: np.ndarray, coupling: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return the damped Newton step in log effects and whether shared campaigns connect all dates."""
    scale = np.sqrt(fitted)
    hessian = np.eye(len(fitted)) - coupling / np.outer(scale, scale)
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    identifiable = eigenvalues > 1e-12
    eigenvectors = eigenvectors[:, identifiable]
    step = (
        eigenvectors
        @ (eigenvectors.T @ ((observed - fitted) / scale) / eigenvalues[identifiable])
        / scale
    )
    # Damping guarantees that every step improves a log-sum-exp likelihood (Sun and Tran-Dinh, 2019).
    step_range = np.ptp(step)
    return (
        step * (np.log1p(step_range) / step_range if step_range else 1),
        (~identifiable).sum() <= 1,
    )


def _compute_fitted_totals(
    campaigns: DataFrame, epoch_days: np.ndarray, effects: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate each campaign's conversions to its dates in proportion to spend times effect, in one pass.

    Returns the fitted conversions per date and a coupling matrix that holds, for each pair of dates, the sum
    over campaigns of conversions times both dates' shares.
    """
    num_dates = len(epoch_days)
    block_rows = max(1, _BLOCK_CELLS // num_dates)

    # Nested so that it is pickled by value and executors do not need this package installed.
    def accumulate_coupling(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coupling = np.zeros((num_dates, num_dates))
        for batch in batches:
            for start in range(0, batch.num_rows, block_rows):
                totals, days, spends = batch.slice(start, block_rows).columns
                row_indices = np.repeat(
                    np.arange(len(totals)), days.value_lengths().to_numpy()
                )
                col_indices = np.searchsorted(epoch_days, days.flatten().to_numpy())
                weights = np.zeros((len(totals), num_dates))
                weights[row_indices, col_indices] = (
                    spends.flatten().to_numpy() * effects[col_indices]
                )
                row_sums = weights.sum(axis=1, keepdims=True)
                shares = np.divide(
                    weights, row_sums, out=np.zeros_like(weights), where=row_sums != 0
                )
                coupling += (shares.T * totals.to_numpy()) @ shares
        flat_indices = np.flatnonzero(coupling)
        yield pa.record_batch(
            {"cell": flat_indices, "amount": coupling.ravel()[flat_indices]}
        )

    partial_sums_df = campaigns.mapInArrow(
        accumulate_coupling, "cell bigint, amount double"
    )
    cell_sums = aggregate(partial_sums_df, ["cell"], "sum(amount) AS amount").toArrow()
    coupling = np.zeros((num_dates, num_dates))
    coupling.flat[cell_sums["cell"].to_numpy()] = cell_sums["amount"].to_numpy()
    # Each campaign's shares sum to 1, so the row sums are the fitted conversions per date.
    return coupling.sum(axis=1), coupling
