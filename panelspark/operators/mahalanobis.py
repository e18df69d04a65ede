"""Covariate transforms that make Mahalanobis distance Euclidean and scale calipers to width 1."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr

from panelspark.errors import InvalidInputError
from panelspark.functions.numeric import linear_map
from panelspark.operators.bounded import MAX_AXIS_LENGTH, collect_bounded

# Maximum difference within a matched pair, in standard deviations: global, per covariate, or None for no limit.
Caliper = float | Mapping[str, float] | None

_SINGULARITY_TOLERANCE = 1e-12
_MIN_CALIPER_WIDTH = 1e-100


@dataclass(frozen=True)
class Moments:
    """Sample size, means, standard deviations and the pooled covariance of the treatment and control groups."""

    covariates: tuple[str, ...]
    size: int
    n_groups: int
    mean: np.ndarray
    deviation: np.ndarray
    pooled: np.ndarray

    def position(self) -> Column:
        """Whiten the covariates with the pooled covariance, using its pseudo-inverse if it is singular."""
        return self._linear(_whitening_matrix(self.pooled))

    def standardized(self) -> Column:
        """Scale the covariates to mean 0 and standard deviation 1. Constant covariates map to 0."""
        return self._linear(
            np.diag(1 / np.where(self.deviation > 0, self.deviation, np.inf))
        )

    def gauge(self, caliper: Caliper) -> Column:
        """Centre each covariate and divide it by its caliper width. Covariates without a caliper map to 0."""
        widths = (
            caliper
            if isinstance(caliper, Mapping)
            else dict.fromkeys(self.covariates, caliper)
        )
        if unknown := set(widths) - set(self.covariates):
            raise InvalidInputError(
                f"Calipers name {sorted(unknown)}, which are not among {self.covariates}"
            )
        scales = [
            0 if widths.get(name) is None else 1 / caliper_width(widths[name], stddev)
            for name, stddev in zip(self.covariates, self.deviation)
        ]
        return self._linear(np.diag(scales))

    def _linear(self, matrix: np.ndarray) -> Column:
        centred = [
            f"(`{name}` - {mean!r}D)"
            for name, mean in zip(self.covariates, self.mean.tolist())
        ]
        return linear_map(centred, matrix)


def caliper_width(caliper: float, stddev: float) -> float:
    """Convert a caliper to its variable's units. A zero width becomes a tiny one that only allows exact matches."""
    return max(caliper * stddev, _MIN_CALIPER_WIDTH)


def compute_sample_moments(
    df: DataFrame, sample_col: str, group_col: str, covariates: Sequence[str]
) -> dict[object, Moments]:
    """Compute the moments of a small number of samples in one aggregation. ``group_col`` is the treatment indicator."""
    n_covariates = len(covariates)
    mean_sql = ", ".join(f"avg(`{name}`)" for name in covariates)
    covariance_sql = ", ".join(
        f"covar_pop(`{min(a, b)}`, `{max(a, b)}`)"
        for a in covariates
        for b in covariates
    )
    summary = df.groupBy(sample_col, group_col).agg(
        count("*"), expr(f"array({mean_sql})"), expr(f"array({covariance_sql})")
    )

    stats_by_sample = defaultdict(list)
    for name, _, *statistics in sorted(
        collect_bounded(summary, MAX_AXIS_LENGTH, "samples and groups")
    ):
        stats_by_sample[name].append(statistics)

    moments = {}
    for name, statistics in stats_by_sample.items():
        sizes, group_means, covariances = (np.array(part) for part in zip(*statistics))
        size = int(sizes.sum())
        mean = sizes @ group_means / size
        within_scatter = (sizes @ covariances).reshape(n_covariates, n_covariates)
        stddev = np.sqrt(
            (within_scatter.diagonal() + sizes @ np.square(group_means - mean))
            / max(size - 1, 1)
        )
        stddev[stddev <= _SINGULARITY_TOLERANCE * np.abs(mean)] = 0
        moments[name] = Moments(
            tuple(covariates),
            size,
            len(sizes),
            mean,
            stddev,
            within_scatter / max(size - 2, 1),
        )
    return moments


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a square matrix W such that ``W @ W.T`` is the pseudo-inverse. Rank detection is scale-invariant."""
    scale = np.sqrt(covariance.diagonal())
    scale = np.where(scale > 0, scale, 1)
    eigenvalues, eigenvectors = np.linalg.eigh(covariance / np.outer(scale, scale))
    is_near_zero = eigenvalues <= _SINGULARITY_TOLERANCE * eigenvalues.max()
    if not is_near_zero.any():
        return eigenvectors / np.sqrt(eigenvalues) / scale[:, None]
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    return eigenvectors / np.sqrt(
        np.where(is_near_zero | (eigenvalues <= 0), np.inf, eigenvalues)
    )
