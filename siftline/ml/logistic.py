"""L2-regularized logistic regression, fitted to full convergence so that its weights can be reported."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siftline.errors import VerificationError
from siftline.ml.features import FEATURES

_MAX_NEWTON_STEPS = 25
# Newton's method converges quadratically, so a step this small leaves an error of about 1e-10.
_STEP_TOLERANCE = 1e-5


def fit_logistic(train_df: DataFrame, label: str, num_rows: int) -> np.ndarray:
    """Return the intercept and weights minimizing the summed loss plus half the squared weights on sparse ``features``.

    Spark's solver stops once changes in the loss fall below double precision, which leaves the weights of rare
    categories accurate to only a few digits. Gradient-based Newton steps refine that solution. Each step is solved by
    conjugate gradients, which need only Hessian-vector products rather than the full matrix, so the same method works
    for any number of features. Raises ``VerificationError`` if the steps do not converge.
    """
    # Spark averages the loss, so the penalty is divided by the number of rows.
    solver = LogisticRegression(
        labelCol=label,
        regParam=1 / num_rows,
        standardization=False,
        tol=1e-12,
        maxIter=1_000,
    )
    model = solver.fit(train_df)
    weights = np.append(model.intercept, model.coefficients.toArray())
    penalty = np.minimum(np.arange(len(weights)), 1.0)
    inputs = train_df.select(
        F.unwrap_udt(FEATURES).alias("vector"), F.col(label).alias("label")
    ).selectExpr(
        "array_prepend(vector.indices, -1) AS terms",
        "array_prepend(vector.values, 1D) AS values",
        "label",
    )
    for _ in range(_MAX_NEWTON_STEPS):
        gradient, diagonal, _ = _compute_loss_derivatives(inputs, weights, weights)
        step, converged = _solve_conjugate_gradient(
            lambda direction: _compute_loss_derivatives(inputs, weights, direction)[2]
            + penalty * direction,
            diagonal + penalty,
            gradient + penalty * weights,
        )
        weights = weights - step
        if converged and np.abs(step).max() < _STEP_TOLERANCE:
            return weights
    raise VerificationError(
        f"The logistic weights did not converge in {_MAX_NEWTON_STEPS} Newton steps"
    )


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Solve ``matvec(x) = rhs`` with the matrix's ``diagonal`` as preconditioner, and return ``(x, converged)``."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    tolerance = max(_STEP_TOLERANCE * np.abs(direction).max(), _STEP_TOLERANCE**2)
    for _ in range(2 * len(rhs) + 1):
        if np.abs(residual / diagonal).max() <= tolerance:
            return solution, True
        product = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    return solution, False


def _compute_loss_derivatives(
    inputs: DataFrame, weights: np.ndarray, direction: np.ndarray
) -> np.ndarray:
    """Return the summed loss's gradient, Hessian diagonal, and Hessian-vector product with ``direction``.

    Each task computes partial sums, which Spark aggregates. Only three values per weight are collected to the driver.
    """
    names = ["gradient", "diagonal", "product"]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(names), len(weights)))
        for batch in batches:
            row = pc.list_parent_indices(batch["terms"]).to_numpy()
            term = batch["terms"].flatten().to_numpy() + 1
            value = batch["values"].flatten().to_numpy()
            probs = 0.5 + 0.5 * np.tanh(np.bincount(row, value * weights[term]) / 2)
            residuals = (probs - batch["label"].to_numpy())[row]
            curvature = (probs * (1 - probs))[row]
            projection = np.bincount(row, value * direction[term])[row]
            for total, factor in zip(
                sums, [residuals, curvature * value, curvature * projection]
            ):
                np.add.at(total, term, value * factor)
        yield pa.record_batch(
            {"term": np.arange(len(weights)), **dict(zip(names, sums))}
        ).filter(sums.any(axis=0))

    partial_sums = inputs.mapInArrow(
        sum_partition, "term bigint, gradient double, diagonal double, product double"
    )
    term, *totals = (
        column.to_numpy()
        for column in partial_sums.groupBy("term").sum(*names).toArrow().columns
    )
    derivatives = np.zeros((len(names), len(weights)))
    derivatives[:, term] = totals
    return derivatives
