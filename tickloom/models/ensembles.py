"""A random forest and gradient-boosted trees, grown level by level from histograms that can be summed across tasks.

Trees cannot extrapolate beyond the training price range, so when ``close`` is a feature they predict the change from
it. The first pass builds a fine-grained histogram of each feature, whose quantiles become the bins shared by all trees.
"""

import math
from collections.abc import Sequence

import numpy as np

from tickloom.models.learners import FitState, Rows

BINS = 32
MIN_LEAF_ROWS = 3
# L2 regularization: each leaf's mean includes this many zero-valued pseudo-rows, shrinking small leaves toward zero.
LEAF_PRIOR_ROWS = 1.0
# Percentage of training rows (the most recent) held out for validation when boosting uses early stopping.
VALIDATION_PERCENT = 20

# Grid edges in standard deviations: spaced 0.01 apart near the mean, and wider toward the tails.
_GRID = np.append(np.sinh(np.linspace(-5, 5, 1023)), np.inf)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])


class _Ensemble:
    """An ensemble of ``fit.trees`` full trees of depth ``fit.depth``. Nodes with no useful split send all rows left."""

    def start(self, fit: FitState) -> None:
        num_splits = 2**fit.depth - 1
        fit.bin_ends, fit.grown, fit.leaves = (
            None,
            0,
            np.zeros((fit.trees, num_splits + 1)),
        )
        fit.split_terms, fit.last_left_bins = np.zeros(
            (2, fit.trees, num_splits), np.int32
        )
        fit.kept_trees = fit.trees

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        if fit.bin_ends is not None:
            return self._histograms(fit, rows).ravel()
        grid_indices = np.searchsorted(_GRID[:-1], rows.design[:, :-1], side="right")
        return np.concatenate(
            [np.bincount(column, minlength=len(_GRID)) for column in grid_indices.T]
        )

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        if fit.bin_ends is not None:
            return self._grow(fit, total)
        quantiles = np.append(np.arange(1, BINS) * fit.train_rows / BINS, np.inf)
        grid_indices = [
            np.searchsorted(counts.cumsum(), quantiles)
            for counts in total.reshape(-1, len(_GRID))
        ]
        fit.bin_ends = _GRID.take(grid_indices, mode="clip")
        return False

    def predict(self, fit: FitState, rows: Rows) -> np.ndarray:
        return _base_prediction(fit, rows) + _leaf_sum(fit, rows, range(fit.kept_trees))

    def stored_form(self, fit: FitState) -> dict:
        """Serialize the base prediction as a linear term, plus the retained trees, if any, as flat arrays."""
        is_close = np.arange(len(fit.scales)) == _close_feature_index(fit)
        thresholds = fit.bin_ends[fit.split_terms, fit.last_left_bins]
        tree_arrays = {
            "split_terms": fit.split_terms,
            "cuts": thresholds,
            "leaves": fit.leaves,
        }
        serialized_trees = {
            name: values[: fit.kept_trees].ravel().tolist()
            for name, values in tree_arrays.items()
        }
        return {
            "weights": np.where(is_close, fit.scales, 0.0),
            "intercept": (
                fit.means[is_close].sum() if is_close.any() else fit.target_mean
            ),
            "tree": serialized_trees if fit.kept_trees else None,
            "kept_trees": fit.kept_trees,
        }

    def _histograms(self, fit: FitState, rows: Rows) -> np.ndarray:
        raise NotImplementedError

    def _grow(self, fit: FitState, total: np.ndarray) -> bool:
        raise NotImplementedError


class Forest(_Ensemble):
    """Random forest: averages trees fit on bootstrap samples, using a third of the features per node (Breiman, 2001).

    All trees are grown in the same passes. Bootstrap weights and feature subsets are derived by hashing indices, so the
    result is deterministic regardless of partitioning or task retries.
    """

    def _histograms(self, fit: FitState, rows: Rows) -> np.ndarray:
        residuals = rows.target - _base_prediction(fit, rows)
        candidates = self._offered(fit)
        weights = (
            np.searchsorted(_POISSON_CDF, _hash_to_uniform(tree, rows.positions))
            for tree in range(fit.trees)
        )
        return np.stack(
            [
                _histogram(fit, rows, tree, candidates[tree], residuals, w)
                for tree, w in enumerate(weights)
            ]
        )

    def _grow(self, fit: FitState, total: np.ndarray) -> bool:
        for tree, (candidates, histogram) in enumerate(
            zip(self._offered(fit), total.reshape(fit.trees, -1))
        ):
            _split_level(fit, tree, candidates, histogram, 1 / fit.trees)
        fit.grown += 1
        return fit.grown == fit.depth

    def _offered(self, fit: FitState) -> np.ndarray:
        """Return the candidate split features for each tree and node at the current level."""
        num_features = len(fit.scales)
        random_keys = _hash_to_uniform(
            fit.grown, *np.ogrid[: fit.trees, : 2**fit.grown, :num_features]
        )
        return np.sort(
            random_keys.argsort(axis=-1)[..., : -(-num_features // 3)], axis=-1
        )


class Boosted(_Ensemble):
    """Gradient boosting: each tree fits the residuals of earlier trees and is scaled by ``fit.rate`` (Friedman, 2001).

    Setting ``fit.patience`` enables early stopping, with the latest training rows held out for validation. Training
    stops once that many consecutive trees fail to reduce the absolute validation error, and keeps the trees up to the
    best iteration, possibly none. The error is aggregated with the next tree's first histogram, so only evaluating the
    last tree needs an extra pass.
    """

    def start(self, fit: FitState) -> None:
        super().start(fit)
        fit.validation_rows = (
            fit.train_rows * VALIDATION_PERCENT // 100 if fit.patience else 0
        )
        fit.least_error = np.inf

    def _histograms(self, fit: FitState, rows: Rows) -> np.ndarray:
        tree = fit.grown // fit.depth
        applied_trees, residuals = rows.memo.get("boosted") or (
            0,
            rows.target - _base_prediction(fit, rows),
        )
        residuals = residuals - _leaf_sum(fit, rows, range(applied_trees, tree))
        rows.memo["boosted"] = tree, residuals
        is_train = rows.positions <= fit.train_rows - fit.validation_rows
        histogram = _histogram(
            fit, rows, tree, self._offered(fit), residuals, is_train.astype(float)
        )
        return np.append(histogram, np.abs(residuals[~is_train]).sum())

    def _grow(self, fit: FitState, total: np.ndarray) -> bool:
        tree, level = divmod(fit.grown, fit.depth)
        if fit.validation_rows and level == 0:
            # Ignore improvements within rounding error so that early stopping does not depend on partitioning.
            if total[-1] < fit.least_error * (1 - 1e-9):
                fit.least_error, fit.kept_trees = total[-1], tree
            if tree == min(fit.trees, fit.kept_trees + fit.patience):
                return True
        _split_level(fit, tree, self._offered(fit), total[:-1], fit.rate)
        fit.grown += 1
        return fit.grown == fit.trees * fit.depth and not fit.validation_rows

    def _offered(self, fit: FitState) -> np.ndarray:
        return np.tile(np.arange(len(fit.scales)), (2 ** (fit.grown % fit.depth), 1))


def _histogram(
    fit: FitState,
    rows: Rows,
    tree: int,
    candidates: np.ndarray,
    values: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Compute the total weight and weighted sum of ``values`` per node, candidate feature and bin for one level."""
    bins = _bins(fit, rows)
    num_candidates = candidates.shape[1]
    nodes = _traverse_tree(fit, bins, tree, levels=len(candidates).bit_length() - 1)
    if num_candidates < bins.shape[1]:
        bins = np.take_along_axis(bins, candidates[nodes], axis=1)
    indices = (
        (nodes[:, None] * num_candidates + np.arange(num_candidates)) * BINS + bins
    ).ravel()
    stats = weights, weights * values
    return np.concatenate(
        [
            np.bincount(
                indices, np.repeat(stat, num_candidates), candidates.size * BINS
            )
            for stat in stats
        ]
    )


def _split_level(
    fit: FitState,
    tree: int,
    candidates: np.ndarray,
    histogram: np.ndarray,
    leaf_scale: float,
) -> None:
    """Choose the best split for each node of a level, and set the leaf values if it is the last level."""
    num_nodes = len(candidates)
    left = histogram.reshape(2, num_nodes, -1, BINS).cumsum(axis=-1)
    sizes, sums = np.stack([left, left[..., -1:] - left], axis=-1).reshape(
        2, num_nodes, -1, 2
    )
    means = sums / (sizes + LEAF_PRIOR_ROWS)
    is_valid_split = (sizes.min(axis=-1) >= MIN_LEAF_ROWS) | (sizes[..., 1] == 0)
    split_scores = np.where(is_valid_split, (sums * means).sum(axis=-1), -1.0)
    # Break ties within rounding error by taking the first split, so the choice does not depend on partitioning.
    best = (
        split_scores >= split_scores.max(axis=1, keepdims=True) * (1 - 1e-9)
    ).argmax(axis=1)
    nodes = np.arange(num_nodes)
    level = slice(num_nodes - 1, 2 * num_nodes - 1)
    fit.split_terms[tree, level] = candidates[nodes, best // BINS]
    fit.last_left_bins[tree, level] = np.where(
        sizes[nodes, best, 1] > 0, best % BINS, BINS - 1
    )
    if 2 * num_nodes == fit.leaves.shape[1]:
        fit.leaves[tree] = leaf_scale * means[nodes, best].ravel()


def _traverse_tree(
    fit: FitState, bins: np.ndarray, tree: int, levels: int
) -> np.ndarray:
    """Return the node that each row reaches after ``levels`` splits, indexed from the left of its level."""
    row_indices = np.arange(len(bins))
    nodes = np.zeros(len(bins), int)
    for _ in range(levels):
        nodes = (
            2 * nodes
            + 1
            + (
                bins[row_indices, fit.split_terms[tree, nodes]]
                > fit.last_left_bins[tree, nodes]
            )
        )
    return nodes - (2**levels - 1)


def _leaf_sum(fit: FitState, rows: Rows, trees: Sequence[int]) -> np.ndarray | int:
    return sum(
        fit.leaves[tree, _traverse_tree(fit, _bins(fit, rows), tree, fit.depth)]
        for tree in trees
    )


def _bins(fit: FitState, rows: Rows) -> np.ndarray:
    if "bins" not in rows.memo:
        # Bin with the exact thresholds that are stored, so rows follow the same path after the model is reloaded.
        columns = [
            np.searchsorted(edges[:-1], values, "right")
            for edges, values in zip(fit.bin_ends, rows.design.T)
        ]
        rows.memo["bins"] = np.column_stack(columns).astype(np.uint8)
    return rows.memo["bins"]


def _close_feature_index(fit: FitState) -> int:
    return fit.features.index("close") if "close" in fit.features else -1


def _base_prediction(fit: FitState, rows: Rows) -> np.ndarray | float:
    """Return ``close`` with the same rounding as the stored model, or the target mean if it is not a feature."""
    index = _close_feature_index(fit)
    return (
        fit.target_mean
        if index < 0
        else fit.means[index] + (rows.features[:, index] - fit.means[index])
    )


def _hash_to_uniform(*keys: np.ndarray | int) -> np.ndarray:
    """Hash each broadcast combination of ``keys`` to a value in [0, 1), using the SplitMix64 mixing function."""
    state = np.zeros(1, np.uint64)
    for key in keys:
        state = state + np.uint64(0x9E3779B97F4A7C15) * (
            np.atleast_1d(key).astype(np.uint64) + np.uint64(1)
        )
        for shift, factor in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return (state >> np.uint64(11)) / 2.0**53
