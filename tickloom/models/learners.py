"""Regressors split into an additive aggregation and a small update step, so a pair's rows can span many tasks."""

import io
from contextlib import suppress
from functools import partial
from types import SimpleNamespace
from typing import Protocol

import numpy as np

# One model's settings and training state, initialized with its job's fields and its ``features`` names. Scaling adds
# ``means``, ``scales``, ``target_mean`` and ``target_deviation``, and the learner adds its parameters. It is a plain
# namespace so that a worker can unpickle it without this package.
FitState = SimpleNamespace

# An eigenvalue above this fraction of the matrix trace is safely distinguishable from 0 despite rounding error.
_WELL_CONDITIONED_THRESHOLD = 1e-12


class Rows:
    """A possibly empty batch of examples for one pair. Only training batches have a target and positions.

    ``design`` holds the standardized ``features`` followed by an intercept column of ones. ``memo`` can cache expensive
    derived values, but is not guaranteed to persist between passes.
    """

    def __init__(
        self,
        fit: FitState,
        features: np.ndarray,
        target: np.ndarray | None = None,
        positions: np.ndarray | None = None,
    ):
        self.features = features
        self.target = target
        self.positions = positions
        self._names = fit.features
        self.design = np.column_stack(
            [(features - fit.means) / fit.scales, np.ones(len(features))]
        )
        self.memo: dict = {}

    def column(self, name: str) -> np.ndarray:
        """Return the unscaled values of one feature."""
        return self.features[:, self._names.index(name)]


class Learner(Protocol):
    """Training and prediction interface for a model type. All learned state is stored as attributes of ``fit``.

    A learner whose models can be expressed as linear terms and trees implements ``stored_form(fit)``, returning
    ``intercept``, ``weights`` and optionally ``tree``; these models are scored without Python. Otherwise the attributes
    of ``fit``, which must be numbers, strings or arrays of those, are serialized and scoring calls ``predict``.
    """

    def start(self, fit: FitState) -> None:
        """Initialize the model parameters."""

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        """Compute partial sums for a batch of training rows. The output shape must not depend on the batch."""

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        """Update the model from the sums aggregated over all training rows and return whether training is complete."""

    def predict(self, fit: FitState, rows: Rows) -> np.ndarray:
        """Return one predicted price per row."""


def serialize_fit(fit: FitState) -> bytes:
    """Serialize the fit state to a NumPy archive. Pickling is disabled, so loading a registry cannot execute code."""
    buffer, attributes = io.BytesIO(), {
        name: value for name, value in vars(fit).items() if value is not None
    }
    np.savez_compressed(buffer, allow_pickle=False, **attributes)
    return buffer.getvalue()


def deserialize_fit(state: bytes) -> FitState:
    with np.load(io.BytesIO(state)) as archive:
        values = {
            name: array if array.ndim else array.item()
            for name, array in archive.items()
        }
    return FitState(**values | {"features": tuple(values["features"].tolist())})


class Ridge:
    """Minimizes the sum of squared errors plus ``alpha`` times the squared weights. ``alpha=0`` is ordinary least squares."""

    def start(self, fit: FitState) -> None:
        fit.coefficients = np.append(
            np.zeros(len(fit.scales)), fit.target_mean if fit.fit_intercept else 0.0
        )

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        return np.append(
            rows.design.T @ rows.design,
            rows.design.T @ (rows.target - self.predict(fit, rows)),
        )

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        sums = total.reshape(-1, len(fit.coefficients))
        fit.coefficients = fit.coefficients + _penalized_step(
            fit, fit.coefficients, sums[:-1], sums[-1], fit.alpha
        )
        return True

    def predict(self, fit: FitState, rows: Rows) -> np.ndarray:
        return rows.design @ fit.coefficients

    def stored_form(self, fit: FitState) -> dict:
        return {"weights": fit.coefficients[:-1], "intercept": fit.coefficients[-1]}


class Lasso(Ridge):
    """Minimizes half the mean squared error plus ``alpha`` times the L1 norm of the weights, using coordinate descent.

    The target is measured in standard deviations, so the same ``alpha`` works at every price level.
    """

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        moments = total.reshape(-1, len(fit.coefficients)) / fit.train_rows
        gram, rhs = moments[:-1], moments[-1]
        weights = np.zeros(len(rhs))
        threshold = fit.alpha * fit.target_deviation
        for _ in range(fit.max_iter):
            previous_weights = weights.copy()
            for index in np.flatnonzero(np.diag(gram)[:-1] > 0):
                correlation = (
                    rhs[index]
                    - gram[index] @ weights
                    + gram[index, index] * weights[index]
                )
                weights[index] = (
                    np.sign(correlation)
                    * max(abs(correlation) - threshold, 0.0)
                    / gram[index, index]
                )
            if (
                np.abs(weights - previous_weights).max()
                <= fit.tol * np.abs(weights).max()
            ):
                break
        fit.coefficients = fit.coefficients + weights
        return True


class Huber(Ridge):
    """Minimizes Huber loss with a jointly estimated scale ``sigma`` (Owen, 2007), plus ``alpha`` times the squared weights.

    Each pass evaluates one proposal. It first tries a Newton step from the best iterate, which converges quickly near the
    optimum. If that does not lower the objective, the next pass falls back to a slow but safe iteratively reweighted least
    squares (IRLS) step. Training stops when that step would change predictions and scale by less than ``tol * sigma``.
    """

    # Outliers have zero curvature, so adding some damps the Newton step. Damping falls on success and rises on failure.
    FIRST_DAMPING, EASING = 0.3, 3.0

    def start(self, fit: FitState) -> None:
        super().start(fit)
        fit.least_sigma = np.finfo(float).eps * (
            np.hypot(fit.target_mean, fit.target_deviation) or 1.0
        )
        initial_rmse = np.hypot(
            fit.target_mean - fit.coefficients[-1], fit.target_deviation
        )
        fit.sigma, fit.objective = max(initial_rmse, fit.least_sigma), np.inf
        fit.proposals, fit.damping = [(fit.coefficients, fit.sigma)], self.FIRST_DAMPING

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        """Return the inlier and down-weighted outlier Gram matrices of [design, scaled residual], and the outlier count."""
        coefficients, sigma = fit.proposals[0]
        scaled_residuals = (rows.target - rows.design @ coefficients) / sigma
        is_outlier = np.abs(scaled_residuals) > fit.epsilon
        if "columns" not in rows.memo:
            rows.memo["columns"] = np.column_stack([rows.design, scaled_residuals])
        augmented = rows.memo["columns"]
        augmented[:, -1] = scaled_residuals
        outliers = augmented.compress(is_outlier, axis=0)
        outliers *= np.sqrt(fit.epsilon / np.abs(outliers[:, -1:]))
        if len(outliers):
            inliers = augmented.compress(~is_outlier, axis=0)
            inlier_gram = inliers.T @ inliers
        elif "products" in rows.memo and self._is_steady(fit):
            # Between passes with no outliers, only the residual row and column of the Gram matrix change.
            inlier_gram = rows.memo["products"]
            inlier_gram[-1] = inlier_gram[:, -1] = scaled_residuals @ augmented
        else:
            inlier_gram = rows.memo["products"] = augmented.T @ augmented
        return np.concatenate(
            [inlier_gram.ravel(), (outliers.T @ outliers).ravel(), [len(outliers)]]
        )

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        coefficients, sigma = fit.proposals.pop(0)
        was_newton = bool(fit.proposals)
        inlier_gram, outlier_gram = total[:-1].reshape(2, len(coefficients) + 1, -1)
        clipped_squares = total[-1] * fit.epsilon**2
        loss = inlier_gram[-1, -1] + 2 * outlier_gram[-1, -1] - clipped_squares
        objective = sigma * (fit.train_rows + loss) + fit.alpha * (
            coefficients[:-1] @ coefficients[:-1]
        )
        if objective < fit.objective:
            fit.coefficients, fit.sigma, fit.objective = coefficients, sigma, objective
            fit.damping /= self.EASING if was_newton else 1
        elif was_newton:
            fit.damping = min(1.0, fit.damping * self.EASING)
            return fit.passes >= fit.max_iter

        # At the optimal scale, the clipped squares of the scaled residuals sum to the row count.
        weighted_gram = (inlier_gram + outlier_gram)[:-1]
        excess = inlier_gram[-1, -1] + clipped_squares - fit.train_rows
        solve = partial(
            _penalized_step,
            fit,
            coefficients,
            penalty=fit.alpha * sigma,
            eliminate=self._is_steady(fit),
        )
        irls_step = solve(weighted_gram[:, :-1], sigma * weighted_gram[:, -1])
        irls_sigma = max(
            sigma * np.sqrt(max(1 + excess / fit.train_rows, 0)), fit.least_sigma
        )
        fit.proposals = [(coefficients + irls_step, irls_sigma)]

        prediction_change = np.sqrt(
            abs(irls_step @ weighted_gram[:, :-1] @ irls_step) / fit.train_rows
        )
        has_converged = max(prediction_change, abs(irls_sigma - sigma)) <= max(
            fit.tol * sigma, fit.least_sigma
        )
        if has_converged or fit.passes >= fit.max_iter:
            return True

        # Far from the optimal scale the objective is nearly linear, so a Newton step would overshoot.
        if 0.6 < irls_sigma / sigma < 1.6:
            hessian = inlier_gram.copy()
            hessian[:-1, :-1] += fit.damping * outlier_gram[:-1, :-1]
            hessian[-1, -1] += fit.damping * clipped_squares
            rhs = sigma * np.append(weighted_gram[:, -1], excess / 2)
            newton_step = solve(hessian, rhs)
            newton_step /= max(1, 2 * abs(newton_step[-1]) / sigma)
            fit.proposals.insert(
                0,
                (
                    coefficients + newton_step[:-1],
                    max(sigma + newton_step[-1], fit.least_sigma),
                ),
            )
        return False

    def stored_form(self, fit: FitState) -> dict:
        return super().stored_form(fit) | {
            "sigma": fit.sigma,
            "objective": fit.objective,
        }

    def _is_steady(self, fit: FitState) -> bool:
        """Return whether the optimum is guaranteed to have at least twice as many inliers as coefficients.

        Otherwise the scale can collapse and amplify rounding error, so the numerical fast paths are disabled.
        """
        return (
            fit.train_rows * (fit.epsilon**2 - 1)
            >= 2 * len(fit.coefficients) * fit.epsilon**2
        )


class Tree:
    """A regression tree, grown one level per pass from histograms of the binned features."""

    DEPTH = 5
    MIN_LEAF_ROWS = 3
    # Equal-width bins span REACH standard deviations on either side of the mean; the two edge bins include the tails.
    BINS, REACH = 64, 3.0
    BIN_ENDS = np.append(np.linspace(-REACH, REACH, BINS + 1)[1:-1], np.inf)

    def start(self, fit: FitState) -> None:
        fit.levels, fit.leaves = [], np.zeros(1)

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        bins = self._bins(rows.design)
        num_features = bins.shape[1]
        indices = (
            (self._leaf_of(fit, bins)[:, None] * num_features + np.arange(num_features))
            * self.BINS
            + bins
        ).ravel()
        histogram_size = len(fit.leaves) * num_features * self.BINS
        centered_targets = np.repeat(rows.target - fit.target_mean, num_features)
        return np.append(
            np.bincount(indices, minlength=histogram_size),
            np.bincount(indices, centered_targets, histogram_size),
        )

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        num_nodes = len(fit.leaves)
        left = total.reshape(2, num_nodes, -1, self.BINS).cumsum(axis=-1)
        counts, sums = np.stack([left, left[..., -1:] - left], axis=-1).reshape(
            2, num_nodes, -1, 2
        )
        means = sums / np.maximum(counts, 1)
        # Sending every row to the left child is always valid and represents a node that is not split.
        is_valid = (counts.min(axis=-1) >= self.MIN_LEAF_ROWS) | (counts[..., 1] == 0)
        split_scores = np.where(is_valid, (sums * means).sum(axis=-1), -1.0)
        # Break ties within rounding error by taking the first split, so the result does not depend on partitioning.
        best_split = (
            split_scores >= split_scores.max(axis=1, keepdims=True) * (1 - 1e-9)
        ).argmax(axis=1)
        is_split = counts[np.arange(num_nodes), best_split, 1] > 0
        fit.levels.append(
            (
                best_split // self.BINS,
                np.where(is_split, best_split % self.BINS, self.BINS - 1),
            )
        )
        fit.leaves = means[np.arange(num_nodes), best_split].ravel()
        return len(fit.levels) == self.DEPTH or not is_split.any()

    def predict(self, fit: FitState, rows: Rows) -> np.ndarray:
        return fit.target_mean + fit.leaves[self._leaf_of(fit, self._bins(rows.design))]

    def stored_form(self, fit: FitState) -> dict:
        features, last_left_bins = map(np.concatenate, zip(*fit.levels))
        tree_arrays = {
            "split_terms": features,
            "cuts": self.BIN_ENDS[last_left_bins],
            "leaves": fit.leaves,
        }
        tree = {name: values.tolist() for name, values in tree_arrays.items()}
        return {
            "weights": np.zeros(len(fit.scales)),
            "intercept": fit.target_mean,
            "tree": tree,
        }

    def _bins(self, design: np.ndarray) -> np.ndarray:
        # Bin with the exact thresholds that are stored, so a row follows the same path after the model is reloaded.
        return np.searchsorted(self.BIN_ENDS[:-1], design[:, :-1], side="right")

    def _leaf_of(self, fit: FitState, bins: np.ndarray) -> np.ndarray:
        node = np.zeros(len(bins), dtype=int)
        for feature, last_left_bin in fit.levels:
            node = 2 * node + (
                bins[np.arange(len(bins)), feature[node]] > last_left_bin[node]
            )
        return node


def _penalized_step(
    fit: FitState,
    coefficients: np.ndarray,
    gram: np.ndarray,
    pull: np.ndarray,
    penalty: float,
    eliminate: bool = False,
) -> np.ndarray:
    """Solve the normal equations for the update to the weights, intercept and any extra unknown, penalizing only the weights.

    Indicators are nearly collinear, so solving for the minimum-norm update keeps the weights from blowing up.
    """
    intercept_index = len(coefficients) - 1
    gram, pull = gram.copy(), pull.copy()
    np.einsum("ii->i", gram)[:intercept_index] += penalty
    pull[:intercept_index] -= penalty * coefficients[:-1]
    if fit.fit_intercept:
        return _solve_min_norm(gram, pull, eliminate)
    free_mask = np.arange(len(pull)) != intercept_index
    step = np.zeros(len(pull))
    step[free_mask] = _solve_min_norm(
        gram[free_mask][:, free_mask], pull[free_mask], eliminate
    )
    return step


def _solve_min_norm(gram: np.ndarray, pull: np.ndarray, eliminate: bool) -> np.ndarray:
    """Return the minimum-norm solution. With ``eliminate``, well-conditioned systems use much faster Gaussian elimination."""
    if eliminate:
        shifted_gram = gram.copy()
        diagonal = np.einsum("ii->i", shifted_gram)
        diagonal -= _WELL_CONDITIONED_THRESHOLD * diagonal.sum()
        with suppress(np.linalg.LinAlgError):
            # Cholesky succeeds only if every eigenvalue exceeds the diagonal shift, in which case the solution is unique.
            np.linalg.cholesky(shifted_gram)
            return np.linalg.solve(gram, pull)
    return np.linalg.lstsq(gram, pull)[0]
