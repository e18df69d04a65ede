"""Brute-force reference implementations for tables small enough to fit on one machine."""

import numpy as np
import pandas as pd

from panelspark.functions.geo import EARTH_RADIUS_KM


def all_edges(units: pd.DataFrame) -> pd.DataFrame:
    """Return all eligible seeker-target pairs within each stratum, sorted by seeker, distance and target."""
    pairs = units[units.seeker].merge(
        units[~units.seeker], on="stratum", suffixes=("", "_target")
    )
    pairs = pairs[
        [
            np.all(np.abs(np.subtract(a, b)) <= 1)
            for a, b in zip(pairs.gauge, pairs.gauge_target)
        ]
    ]
    distance = [
        np.linalg.norm(np.subtract(a, b)).round(12)
        for a, b in zip(pairs.position, pairs.position_target)
    ]
    edges = pd.DataFrame(
        {"seeker_id": pairs.id, "target_id": pairs.id_target, "distance": distance}
    )
    return edges.sort_values(["seeker_id", "distance", "target_id"])


def greedy_match(edges: pd.DataFrame) -> list[tuple]:
    pairs = {}
    for seeker_id, candidates in edges.groupby("seeker_id", sort=True):
        unmatched = candidates[~candidates.target_id.isin(pairs.values())]
        if len(unmatched):
            pairs[seeker_id] = unmatched.target_id.iloc[0]
    return sorted(pairs.items())


def min_assignment_cost(cost: np.ndarray) -> float:
    """Return the exact minimum cost of a rectangular assignment problem, using shortest augmenting paths."""
    cost = cost if cost.shape[0] <= cost.shape[1] else cost.T
    dual = np.zeros(cost.shape[1])
    col_to_row = np.full(cost.shape[1], -1)
    for row in range(cost.shape[0]):
        dist = cost[row] + dual
        predecessor = np.full(len(dual), -1)
        visited = np.zeros(len(dual), bool)
        while col_to_row[col := np.where(visited, np.inf, dist).argmin()] >= 0:
            visited[col] = True
            new_dist = (
                dist[col]
                + cost[col_to_row[col]]
                + dual
                - cost[col_to_row[col], col]
                - dual[col]
            )
            shorter = ~visited & (new_dist < dist)
            dist[shorter], predecessor[shorter] = new_dist[shorter], col
        dual[visited] += dist[col] - dist[visited]
        while predecessor[col] >= 0:
            col_to_row[col], col = col_to_row[predecessor[col]], predecessor[col]
        col_to_row[col] = row
    assigned_cols = np.flatnonzero(col_to_row >= 0)
    return cost[col_to_row[assigned_cols], assigned_cols].sum()


def distance_matrix(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.linalg.norm(left[:, None] - right[None], axis=2)


def haversine_km(left: pd.DataFrame, right: pd.DataFrame) -> np.ndarray:
    lon1, lat1 = (
        np.radians(left[axis].to_numpy())[:, None] for axis in ("longitude", "latitude")
    )
    lon2, lat2 = (
        np.radians(right[axis].to_numpy()) for axis in ("longitude", "latitude")
    )
    lon_term = np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(np.sqrt(np.minimum(np.sin((lat2 - lat1) / 2) ** 2 + lon_term, 1)))
    )


def components(edges: list[tuple]) -> set[frozenset]:
    groups: list[set] = []
    for edge in edges:
        overlapping = [group for group in groups if group & set(edge)]
        groups = [group for group in groups if group not in overlapping] + [
            set(edge).union(*overlapping)
        ]
    return {frozenset(group) for group in groups}


def whiten_covariates(covariates: np.ndarray, treated: np.ndarray) -> np.ndarray:
    """Whiten covariates so that Euclidean distances equal Mahalanobis distances under the pooled covariance."""
    centred = covariates - np.where(
        treated[:, None], covariates[treated].mean(0), covariates[~treated].mean(0)
    )
    eigvals, eigvecs = np.linalg.eigh(
        np.linalg.pinv(centred.T @ centred / (len(covariates) - 2), rcond=1e-12)
    )
    return covariates @ eigvecs * np.sqrt(np.maximum(eigvals, 0))


def logistic_probabilities(
    x: np.ndarray, y: np.ndarray, ridge: float = 0.0
) -> np.ndarray:
    """Fit a logistic regression with Newton's method and return the fitted probabilities."""
    design = np.column_stack([np.ones(len(x)), x])
    penalty = np.diag([0.0] + [ridge] * (design.shape[1] - 1))
    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-design @ beta))
        beta -= np.linalg.solve(
            design.T * (p * (1 - p)) @ design + penalty,
            design.T @ (p - y) + penalty @ beta,
        )
    return p


def fixed_effect_dummies(panel: pd.DataFrame) -> np.ndarray:
    return pd.get_dummies(panel[["unit", "period"]].astype(str)).to_numpy(float)


def two_way_regression(panel: pd.DataFrame) -> tuple[float, float]:
    """Return the two-way fixed effects coefficient of ``d`` and its standard error, clustered by unit."""
    dummies = fixed_effect_dummies(panel)
    values = panel[["d", "y"]].to_numpy(float)
    d, y = (values - dummies @ np.linalg.lstsq(dummies, values)[0]).T
    beta = d @ y / (d @ d)
    scores = pd.Series(d * (y - beta * d)).groupby(panel.unit.to_numpy()).sum()
    return beta, np.sqrt((scores**2).sum()) / (d @ d)


def poisson_regression(panel: pd.DataFrame) -> float:
    """Fit a Poisson regression with unit and period dummies by IRLS and return the coefficient of ``d``."""
    design = np.column_stack([panel.d, fixed_effect_dummies(panel)])
    y = panel.y.to_numpy(float)
    mean = y + 0.5
    for _ in range(30):
        sqrt_weights = np.sqrt(mean)
        beta = np.linalg.lstsq(
            design * sqrt_weights[:, None], sqrt_weights * (np.log(mean) + y / mean - 1)
        )[0]
        mean = np.exp(design @ beta)
    return beta[0]


def doubly_robust(cell: pd.DataFrame) -> float:
    """Return the doubly robust ATT estimate for one cell from its ``treated``, ``x`` and ``change`` columns."""
    controls = cell[~cell.treated]
    residual = cell.change - np.polyval(
        np.polyfit(controls.x, controls.change, 1), cell.x
    )
    p = logistic_probabilities(cell.x.to_numpy(), cell.treated.to_numpy(float))[
        ~cell.treated
    ]
    return residual[cell.treated].mean() - np.average(
        residual[~cell.treated], weights=p / (1 - p)
    )
