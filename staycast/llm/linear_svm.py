"""Linear support vector machine (SVM) training on a bounded set of sparse examples."""

from collections.abc import Sequence

import numpy as np

# The indices and values of an example's nonzero features.
SparseRow = tuple[np.ndarray, np.ndarray]

_TOLERANCE = 0.05
_MAX_EPOCHS = 50


def fit_svm(
    rows: Sequence[SparseRow], labels: np.ndarray, width: int, cost: float
) -> np.ndarray:
    """Return the weights that minimise |w|^2 / 2 + cost * (sum of squared hinge losses).

    Labels must be +1 or -1. Uses dual coordinate descent (Hsieh et al., ICML 2008).
    """
    weights = np.zeros(width, np.float32)
    duals = [0.0] * len(rows)
    ridge, labels = 0.5 / cost, labels.tolist()
    hessian_diag = [float(values @ values) + ridge for _, values in rows]
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_violation = 0.0
        for i in rng.permutation(len(rows)).tolist():
            indices, values = rows[i]
            gradient = (
                labels[i] * float(weights.take(indices) @ values) - 1 + ridge * duals[i]
            )
            step = max(-gradient / hessian_diag[i], -duals[i])
            if step:
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_violation = max(max_violation, abs(step) * hessian_diag[i])
        if max_violation < _TOLERANCE:
            break
    return weights
