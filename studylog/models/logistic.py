"""Global and per-group logistic regression."""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studylog.functions.memory import sigmoid
from studylog.models import ConvergenceError
from studylog.operators.stacking import union_all
from studylog.scratch import stage_and_aggregate
from studylog.session import pickle_module_by_value

pickle_module_by_value(__name__)

INTERCEPT = "intercept"

# Safety limits: fits normally converge much sooner. Reaching one raises `ConvergenceError`.
MAX_NEWTON_STEPS = 200
MAX_ITERATIONS = 5_000


def fit_logistic(
    rows: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    tolerance: float = 1e-9,
) -> tuple[dict[str, float] | None, int]:
    """Fit a logistic regression, minimising summed log loss plus half the squared feature weights.

    Rows with identical features and label are pre-aggregated, so the solver iterates over distinct
    cases only. It stops once an iteration's relative loss improvement is below ``tolerance``.

    Returns:
        A tuple of the weights by name (intercept first) and the row count. The weights are None
        unless both classes are present.
    """
    case_counts, stats = stage_and_aggregate(
        rows.groupBy(
            label.cast("double").alias("label"),
            *(value.alias(name) for name, value in features.items()),
        ).count(),
        lowest=F.min("label"),
        highest=F.max("label"),
        n_rows=F.sum("count"),
    )
    n_rows = stats["n_rows"] or 0
    if stats["lowest"] == stats["highest"]:
        return None, n_rows
    # MLlib averages the loss, so the penalty is divided by the number of rows as well.
    estimator = LogisticRegression(
        weightCol="count",
        regParam=1 / n_rows,
        standardization=False,
        tol=tolerance,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(
        case_counts.withColumn("features", array_to_vector(F.array(*features)))
    )
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ConvergenceError(
            f"The weights have not settled in {MAX_ITERATIONS} passes."
        )
    weights = [model.intercept, *model.coefficients.toArray().tolist()]
    return dict(zip([INTERCEPT, *features], weights)), n_rows


def weighted_sum(features: Sequence[str]) -> Column:
    """Return the dot product of the feature columns and the ``weights`` array column."""
    return sum(F.col(name) * F.col("weights")[i] for i, name in enumerate(features))


def fit_logistic_by_group(
    case_counts: DataFrame,
    key: str,
    features: Sequence[str],
    prior: Sequence[float],
    prior_strength: float | Sequence[float],
    tolerance: float = 0.05,
) -> DataFrame:
    """Fit separate ``weights`` for all groups in parallel, using Newton's method.

    Each step is a single aggregation of gradients and Hessians, so large groups are distributed
    across tasks and only a small matrix per group is sent to Python.

    Args:
        case_counts: The key, the features, a fixed log-odds ``offset``, ``n_cases`` and
            ``n_passed``.
        key: The grouping column.
        features: The feature columns; include a constant column for an intercept.
        prior: The initial weights, also used as the shrinkage target.
        prior_strength: The L2 penalty coefficient on half the squared distance from the prior,
            as a scalar or one value per feature.
        tolerance: A group has converged once a step changes no weight by more than this.
            The remaining error is roughly the square of this value.
    """
    strengths = np.broadcast_to(prior_strength, len(features)).astype(float).tolist()
    initial_state = {
        "weights": F.lit([float(weight) for weight in prior]),
        "step": F.lit([0.0] * len(features)),
        "loss": F.lit(float("inf")),
    }
    active_cases = case_counts.withColumns(initial_state)
    converged_dfs = []
    is_active = F.exists("step", lambda step: F.abs(step) > tolerance)
    for _ in range(MAX_NEWTON_STEPS):
        groups, stats = stage_and_aggregate(
            _update_weights(active_cases, key, features, prior, strengths),
            n_moving=F.count_if(is_active),
        )
        active_groups = groups.where(is_active).select(key, *initial_state)
        converged_dfs.append(groups.where(~is_active).select(key, "weights"))
        if not stats.n_moving:
            return union_all(converged_dfs)
        active_cases = case_counts.join(active_groups, key)
    raise ConvergenceError(
        f"The weights of {stats.n_moving} group(s) have not settled."
    )


def _update_weights(
    case_counts: DataFrame,
    key: str,
    features: Sequence[str],
    prior: Sequence[float],
    strengths: list[float],
) -> DataFrame:
    """Return each group's next ``weights``, the ``step`` taken and the ``loss`` before that step.

    If the previous step increased the loss, backtrack by halving it instead of taking a new one.
    """
    probability = F.col("chance")
    log_odds = F.col("log_odds")
    indices = range(len(features))
    weights, last_step = (
        [F.max(F.col(name)[i]) for i in indices] for name in ("weights", "step")
    )
    feature_cols = [F.col(name) for name in features]
    gradient = [
        F.sum(F.col("surprise") * feature_cols[i])
        + strengths[i] * (prior[i] - weights[i])
        for i in indices
    ]
    hessian = [
        F.sum(F.col("spread") * feature_cols[i] * feature_cols[j])
        + (strengths[i] if i == j else 0.0)
        for i in indices
        for j in range(i + 1)
    ]
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    penalty = sum(strengths[i] * (prior[i] - weights[i]) ** 2 / 2 for i in indices)
    loss = F.sum(F.col("n_cases") * softplus - F.col("n_passed") * log_odds) + penalty
    newton_step = F.pandas_udf(_newton_steps, "array<double>")(
        F.array(*gradient), F.array(*hessian)
    )
    groups = (
        case_counts.withColumn("log_odds", F.col("offset") + weighted_sum(features))
        .withColumn("chance", sigmoid(log_odds))
        .withColumn("surprise", F.col("n_passed") - F.col("n_cases") * probability)
        .withColumn("spread", F.col("n_cases") * probability * (1 - probability))
        .groupBy(key)
        .agg(
            F.array(*weights).alias("weights"),
            F.array(*(step / 2 for step in last_step)).alias("half_step"),
            newton_step.alias("step"),
            (loss > F.max("loss") * (1 + 1e-9)).alias("overshot"),
            F.least(loss, F.max("loss")).alias("loss"),
        )
    )
    backtracked_weights = F.zip_with(
        "weights", "half_step", lambda weight, delta: weight - delta
    )
    updated_weights = F.zip_with(
        "weights", "step", lambda weight, delta: weight + delta
    )
    return groups.select(
        key,
        F.when(F.col("overshot"), backtracked_weights)
        .otherwise(updated_weights)
        .alias("weights"),
        F.when(F.col("overshot"), F.col("half_step"))
        .otherwise(F.col("step"))
        .alias("step"),
        "loss",
    )


def _newton_steps(gradients: pd.Series, lower_triangles: pd.Series) -> pd.Series:
    """Solve a batch of small symmetric systems, scaling down steps that could overshoot."""
    gradient = np.stack(gradients)
    n_features = gradient.shape[1]
    rows, columns = np.tril_indices(n_features)
    hessian = np.empty((len(gradient), n_features, n_features))
    hessian[:, rows, columns] = hessian[:, columns, rows] = np.stack(lower_triangles)
    steps = np.linalg.solve(hessian, gradient[..., None])[..., 0]
    return pd.Series(
        list(steps / np.maximum(1, np.abs(steps).max(axis=1, keepdims=True)))
    )
