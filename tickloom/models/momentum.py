"""A complete example of a custom model. The training and scoring code has no dependency on it."""

import numpy as np

from tickloom.models.learners import FitState, Rows
from tickloom.models.own import Regressor
from tickloom.models.search import NumericParam


class MomentumRidge:
    """Predicts the close plus its future change, modelled as an intercept and a weighted sum of indicators.

    Minimizes the mean squared error plus ``penalty`` times the squared weights. ``close`` must be the first feature.
    """

    def start(self, fit: FitState) -> None:
        fit.coefficients = np.zeros(len(fit.features))

    def summarize(self, fit: FitState, rows: Rows) -> np.ndarray:
        inputs = rows.design[:, 1:]
        return inputs.T @ np.column_stack([inputs, rows.target - rows.column("close")])

    def update(self, fit: FitState, total: np.ndarray) -> bool:
        moments = total / fit.train_rows
        penalties = np.append(np.full(len(moments) - 1, fit.penalty), 0.0)
        fit.coefficients = np.linalg.solve(
            moments[:, :-1] + np.diag(penalties), moments[:, -1]
        )
        return True

    def predict(self, fit: FitState, rows: Rows) -> np.ndarray:
        return rows.column("close") + rows.design[:, 1:] @ fit.coefficients


MOMENTUM = Regressor(
    "momentum_ridge",
    MomentumRidge(),
    features=("close", "rsi_14", "macd_7", "macdhist_7"),
    space=(NumericParam("penalty", 0.0001, 100.0, default=1.0),),
)
