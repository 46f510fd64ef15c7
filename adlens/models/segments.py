"""Campaign segmentation with k-means clustering.

Initialization determines both cluster quality and the number of iterations. The initial centres are the best
of several runs on a fixed-size histogram of all campaigns, after which two or three passes over the full
dataset are enough. No sampling is used, so the result does not depend on how the data is partitioned.
"""

import numpy as np
from pyspark.sql import DataFrame

from adlens.functions.frames import aggregate
from adlens.functions.metrics import summarize
from adlens.schemas import CAMPAIGN_KEY, DELIVERY_METRICS
from adlens.session import materialize

FEATURES = ("ctr", "cpc", "cvr")

_SCALED_FEATURES = tuple(f"z_{feature}" for feature in FEATURES)
_CENTROID_EXPR = (
    f"array({', '.join(f'round(avg({col}), 9)' for col in _SCALED_FEATURES)})"
)

# Bins are 0.2 standard deviations wide and outliers are clipped to the edge bins, giving at most 41**3 bins.
_GRID_CELL_EXPRS = [
    f"least(greatest(floor({col} * 5), -20), 20)" for col in _SCALED_FEATURES
]


def campaign_segments(
    fact: DataFrame,
    segments: int = 4,
    unsettled_share: float = 0.005,
    max_passes: int = 100,
) -> DataFrame:
    """Cluster campaigns whose four delivery metrics are all positive by standardized log CTR, CPC and CVR.

    Iteration stops once at most ``unsettled_share`` of the campaigns would be reassigned to another ``segment``.
    """
    valid_df = summarize(fact, CAMPAIGN_KEY).filter(
        " AND ".join(f"{metric} > 0" for metric in DELIVERY_METRICS)
    )
    scaled_df = _standardize(materialize(valid_df.selectExpr(*CAMPAIGN_KEY, *FEATURES)))

    histogram_df = aggregate(
        scaled_df, _GRID_CELL_EXPRS, f"{_CENTROID_EXPR} AS mean", "count(*) AS weight"
    )
    bins = np.array(
        sorted(
            (*row.mean, row.weight)
            for row in histogram_df.select("mean", "weight").collect()
        )
    )
    if not len(bins):
        return scaled_df.selectExpr(*CAMPAIGN_KEY, *FEATURES, "0 AS segment")
    centres = _initialize_centres(bins[:, :-1], bins[:, -1], segments)
    centres = _refine_centres(scaled_df, centres, segments, unsettled_share, max_passes)
    return scaled_df.selectExpr(
        *CAMPAIGN_KEY, *FEATURES, f"{_nearest_centre_expr(centres)}.segment AS segment"
    )


def _standardize(campaigns: DataFrame) -> DataFrame:
    moments = campaigns.selectExpr(
        *(
            f"struct(avg(ln({f})), if(min({f}) < max({f}), stddev_pop(ln({f})), 0))"
            for f in FEATURES
        )
    ).first()
    # Round to 12 significant digits so that floating-point summation order does not affect the result.
    z_score_exprs = (
        (
            f"(ln({feature}) - {mean:.12g}D) / {stddev:.12g}D AS {col}"
            if stddev
            else f"0D AS {col}"
        )
        for feature, col, (mean, stddev) in zip(
            FEATURES, _SCALED_FEATURES, moments, strict=True
        )
    )
    return campaigns.selectExpr("*", *z_score_exprs)


def _nearest_centre_expr(centres: list[list[float]]) -> str:
    """Build a SQL struct of the squared ``distance`` to the nearest centre and that centre's ``segment``."""
    candidates = []
    for segment_id, centre in enumerate(centres):
        distance = " + ".join(
            f"pow({col} - {x!r}D, 2)"
            for col, x in zip(_SCALED_FEATURES, centre, strict=True)
        )
        candidates.append(f"struct({distance} AS distance, {segment_id} AS segment)")
    return f"array_min(array({', '.join(candidates)}))"


def _initialize_centres(
    bins: np.ndarray, weights: np.ndarray, segments: int, num_runs: int = 16
) -> list[list[float]]:
    """Return the lowest-inertia centres from several weighted k-means++ runs on the histogram."""
    rng = np.random.default_rng(0)

    def sq_distances(centres: np.ndarray) -> np.ndarray:
        return np.stack([((bins - centre) ** 2).sum(axis=1) for centre in centres])

    def run_kmeans() -> np.ndarray:
        centres = rng.choice(bins, size=1, p=weights / weights.sum())
        while (
            len(centres) < segments
            and (seed_weights := weights * sq_distances(centres).min(axis=0)).any()
        ):
            centres = np.vstack(
                [centres, rng.choice(bins, p=seed_weights / seed_weights.sum())]
            )
        for _ in range(100):
            labels = sq_distances(centres).argmin(axis=0)
            means = np.array(
                [
                    np.average(bins, axis=0, weights=weights * (labels == n))
                    for n in np.unique(labels)
                ]
            )
            if np.array_equal(means, centres):
                break
            centres = means
        return centres

    best = min(
        (run_kmeans() for _ in range(num_runs)),
        key=lambda centres: weights @ sq_distances(centres).min(axis=0),
    )
    return sorted(best.tolist())


def _refine_centres(
    scaled_df: DataFrame,
    centres: list[list[float]],
    segments: int,
    unsettled_share: float,
    max_passes: int,
) -> list[list[float]]:
    """Run Lloyd's algorithm on the full dataset, counting reassignments in each pass to check for convergence."""
    previous = None
    for _ in range(max_passes):
        assigned_df = scaled_df.selectExpr(
            *_SCALED_FEATURES,
            f"{_nearest_centre_expr(centres)} AS now",
            f"{_nearest_centre_expr(previous or centres)} AS before",
        )
        clusters = aggregate(
            assigned_df,
            ["now.segment AS segment"],
            f"{_CENTROID_EXPR} AS mean",
            "count(*) AS members",
            "count_if(now.segment != before.segment) AS moved",
            f"max(struct(now.distance, {', '.join(_SCALED_FEATURES)})) AS farthest",
        ).collect()
        if previous and sum(c.moved for c in clusters) <= unsettled_share * sum(
            c.members for c in clusters
        ):
            return previous

        previous = centres
        centres = [cluster.mean for cluster in sorted(clusters)]
        distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        if len(centres) < segments and distance > 1e-16:
            previous = None
            centres = [*centres, farthest_point]
    raise RuntimeError(f"The segments did not settle within {max_passes} passes.")
