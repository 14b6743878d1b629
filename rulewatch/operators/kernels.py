"""NumPy kernels for calculations that SQL cannot express.

Spark aggregates, groups and limits the size of the input. Each kernel processes one rule's time series
or one tile of a pairwise comparison.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the kernels by value, so executors need NumPy, pandas and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def clip_outliers(
    values: np.ndarray, run_counts: np.ndarray, sigmas: float, tolerance: float
) -> tuple[int, float, float]:
    """Sigma-clip ``values`` until convergence and return the inliers' weighted count, mean and standard deviation."""
    while True:
        count = run_counts.sum()
        mean = values @ run_counts / count
        distances = np.abs(values - mean)
        stddev = np.sqrt(distances**2 @ run_counts / count)
        outliers = distances > sigmas * stddev + tolerance
        if not outliers.any():
            return count, mean, stddev
        values = values[~outliers]
        run_counts = run_counts[~outliers]


def detect_change_points(
    values: np.ndarray, min_size: int, min_shift: float
) -> list[dict]:
    """Return the segments found by binary segmentation, splitting repeatedly at the largest size-weighted mean shift."""
    segments, pending = [], [(0, len(values))]
    while pending:
        start, end = pending.pop()
        split = _find_best_split(values[start:end], min_size, min_shift)
        if split is None:
            segments.append(
                {"start": start, "size": end - start, "mean": values[start:end].mean()}
            )
        else:
            pending += [(start + split, end), (start, start + split)]
    return segments


def _find_best_split(values: np.ndarray, min_size: int, min_shift: float) -> int | None:
    if len(values) < 2 * min_size:
        return None
    left_sizes = np.arange(min_size, len(values) - min_size + 1)
    right_sizes = len(values) - left_sizes
    prefix_sums = np.cumsum(values)
    shifts = (
        prefix_sums[left_sizes - 1] / left_sizes
        - (prefix_sums[-1] - prefix_sums[left_sizes - 1]) / right_sizes
    )
    scores = left_sizes * right_sizes * shifts**2
    first_best_index = np.argmax(scores >= scores.max() * (1 - 1e-9))
    return (
        int(left_sizes[first_best_index])
        if abs(shifts[first_best_index]) > min_shift
        else None
    )


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    order = np.argsort(values)
    cumulative_weights = np.cumsum(weights[order])
    return values[
        order[np.searchsorted(cumulative_weights, cumulative_weights[-1] / 2)]
    ]


def forecast_counts(
    days: np.ndarray,
    counts: np.ndarray,
    horizon: int,
    num_recent: int,
    half_life: float,
) -> np.ndarray:
    """Forecast counts for days 0 to ``horizon - 1`` from observations at the negative offsets in ``days``.

    Log counts are modeled as a linear trend plus a weekday level plus a level shift estimated from the last
    ``num_recent`` observations. Each component is a median, so it is robust to spikes and empty loads.
    The trend and weekday levels use all observations, with weights that halve every ``half_life`` days of age.
    """
    log_counts = np.log1p(counts.astype(float))
    weekdays = days % 7
    weights = 2.0 ** ((days - days.max()) / half_life)
    weekday_indices = [np.flatnonzero(weekdays == weekday) for weekday in range(7)]
    lags = [max(len(indices) // 4, 1) for indices in weekday_indices]
    later = np.concatenate(
        [indices[lag:] for indices, lag in zip(weekday_indices, lags)]
    )
    earlier = np.concatenate(
        [indices[:-lag] for indices, lag in zip(weekday_indices, lags)]
    )
    slope = _weighted_median(
        (log_counts[later] - log_counts[earlier]) / (days[later] - days[earlier]),
        weights[later],
    )
    detrended = log_counts - slope * days
    samples = [indices if len(indices) else slice(None) for indices in weekday_indices]
    levels = np.array(
        [_weighted_median(detrended[sample], weights[sample]) for sample in samples]
    )
    shift = np.median((detrended - levels[weekdays])[-num_recent:])
    forecast_days = np.arange(horizon)
    return np.expm1(
        np.clip(
            slope * forecast_days + levels[forecast_days % 7] + shift,
            0,
            np.log(2.0**63),
        )
    )


def _build_day_matrix(tile: pa.Table, column: str | None = None) -> np.ndarray:
    """Pivot the tile into a row-by-day matrix of ``column`` values (1 if omitted), with NaN for missing days."""
    days = tile["days"].combine_chunks()
    row_indices = np.repeat(np.arange(len(tile)), days.value_lengths().to_numpy())
    unique_days, day_indices = np.unique(
        days.flatten().view(pa.int32()).to_numpy(), return_inverse=True
    )
    matrix = np.full((len(tile), len(unique_days)), np.nan)
    matrix[row_indices, day_indices] = (
        tile[column].combine_chunks().flatten().to_numpy() if column else 1.0
    )
    return matrix


def _get_tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices of the tile's two blocks and a mask that excludes self-pairs and duplicate pairs."""
    blocks = tile["block"].to_numpy()
    low_block = tile["low_block"][0].as_py()
    high_block = tile["high_block"][0].as_py()
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    return left, right, (left[:, None] < right) | (low_block != high_block)


def find_correlated_pairs(
    tile: pa.Table, min_days: int, min_correlation: float
) -> pa.Table:
    """Return the rule pairs in the tile whose ``values`` are correlated over their shared ``days``."""
    values = _build_day_matrix(tile, "values")
    left, right, pair_mask = _get_tile_sides(tile)
    rows, columns = np.nonzero(
        pair_mask
        & _screen_correlations(values[left], values[right], min_days, min_correlation)
    )
    left_indices = left[rows]
    right_indices = right[columns]
    shared_days = np.zeros(len(left_indices), dtype=np.int64)
    correlation = np.zeros(len(left_indices))
    for start in range(0, len(left_indices), 4096):
        chunk = slice(start, start + 4096)
        shared_days[chunk], correlation[chunk] = _pearson(
            values[left_indices[chunk]], values[right_indices[chunk]]
        )
    is_correlated = correlation >= min_correlation
    pairs = np.sort(
        tile["rule_id"].to_numpy()[
            np.stack([left_indices[is_correlated], right_indices[is_correlated]])
        ],
        axis=0,
    )
    return pa.table(
        {
            "rule_a": pairs[0],
            "rule_b": pairs[1],
            "shared_days": shared_days[is_correlated],
            "correlation": correlation[is_correlated],
        }
    )


def _screen_correlations(
    left: np.ndarray, right: np.ndarray, min_days: int, min_correlation: float
) -> np.ndarray:
    """Prefilter candidate pairs using matrix products, with a tolerance for floating-point error in one-pass sums."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x = np.where(has_x, left, 0.0)
    y = np.where(has_y, right, 0.0)
    count = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    squares_x = count * (x**2 @ has_y.T)
    squares_y = count * (has_x @ (y**2).T)
    denominator = np.sqrt(np.abs((squares_x - sum_x**2) * (squares_y - sum_y**2)))
    tolerance = 1e-6 * np.sqrt(squares_x * squares_y)
    return (count >= min_days) & (
        count * (x @ y.T) - sum_x * sum_y + tolerance > min_correlation * denominator
    )


def _pearson(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-wise count of shared days and Pearson correlation over them (NaN if either side is constant)."""
    shared_mask = np.isfinite(left) & np.isfinite(right)
    count = shared_mask.sum(axis=1)

    def mean_center(values: np.ndarray) -> np.ndarray:
        # Subtract the minimum first so that a constant series becomes exactly zero, with no rounding error.
        shifted = np.where(
            shared_mask,
            values - np.where(shared_mask, values, np.inf).min(axis=1, keepdims=True),
            0.0,
        )
        return np.where(
            shared_mask, shifted - (shifted.sum(axis=1) / count)[:, None], 0.0
        )

    x, y = mean_center(left), mean_center(right)
    with np.errstate(invalid="ignore"):
        return count, np.minimum(
            (x * y).sum(axis=1) / np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1)),
            1.0,
        )


def build_overlap_forest(tile: pa.Table, min_days: int, min_jaccard: float) -> pa.Table:
    """Connect nodes whose ``days`` meet the overlap and Jaccard thresholds, returning only node-to-root edges."""
    present = np.isfinite(_build_day_matrix(tile)).astype(np.float32)
    left, right, pair_mask = _get_tile_sides(tile)
    day_counts = present.sum(axis=1, dtype=float)
    shared_days = present[left] @ present[right].T
    union_days = day_counts[left, None] + day_counts[right] - shared_days
    rows, columns = np.nonzero(
        pair_mask
        & (shared_days >= min_days)
        & (shared_days >= min_jaccard * union_days)
    )
    roots = smallest_connected(len(tile), left[rows], right[columns])
    non_roots = np.flatnonzero(roots != np.arange(len(tile)))
    return pa.table(
        {
            "src": tile["node"].take(non_roots),
            "dst": tile["node"].take(roots[non_roots]),
        }
    )


def label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Label each ``node`` with the smallest node in its connected ``component``. The edge list must fit in memory."""
    frames = list(batches)
    if frames:
        edges = pd.concat(frames)
        endpoints, nodes = pd.factorize(
            pd.concat([edges["src"], edges["dst"]]), sort=True
        )
        yield pd.DataFrame(
            {
                "node": nodes,
                "component": nodes[
                    smallest_connected(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )


def smallest_connected(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, using tree hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots
