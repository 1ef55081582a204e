"""Binary logistic regression fitted to full convergence, for analyses that report the coefficients themselves."""

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auscult.functions.names import quoted
from auscult.functions.sampling import uniform_draw
from auscult.operators.keyed import null_safe_join
from auscult.runtime import broadcast_if_small, cached, checkpoint, rows_per_task

# Newton's method converges quadratically near the optimum, so a step this small gives about twelve correct digits.
_TOLERANCE = 1e-6
_MAX_STEPS = 100

# Optimiser state: the best coefficients so far, their penalised loss, and the next step to try.
_SEARCH_SCHEMA = "best array<double>, best_loss double, step array<double>"

log = logging.getLogger(__name__)


def fit_unpenalised(
    df: DataFrame, feature_cols: Sequence[str], max_steps: int = 40
) -> dict[str, float]:
    """Fit ``label`` by maximum likelihood and return the 'intercept' and one coefficient per feature.

    Feature columns must not be constant.
    """
    regression = GeneralizedLinearRegression(
        family="binomial", tol=_TOLERANCE, maxIter=max_steps
    )
    with cached(df.select("label", *feature_cols)) as train_df:
        model = regression.fit(
            VectorAssembler(
                inputCols=list(feature_cols), outputCol="features"
            ).transform(train_df)
        )
    if model.summary.numIterations >= max_steps:
        log.warning(
            "a logistic fit has not converged after %d steps; a term may separate the classes",
            max_steps,
        )
    return {
        "intercept": model.intercept,
        **dict(zip(feature_cols, model.coefficients.toArray().tolist())),
    }


def fit_per_group(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], key: Sequence[str]
) -> DataFrame:
    """Fit one model per group, returning its row count ``n`` and ``coefficients`` (intercept, then one per feature).

    The objective is the summed log loss plus an L2 penalty of half the squared coefficients, which has a unique
    minimum even for a single-row group. A group that fits in one task is solved locally. A larger one is never loaded
    into a single task: it is warm-started from a task-sized sample, then refined to the exact solution by distributed
    Newton steps over all its rows.
    """
    max_task_rows = rows_per_task(df.sparkSession)
    group_sizes = df.groupBy(group_col).agg(F.count("*").alias("n_large"))
    large_groups = broadcast_if_small(
        group_sizes.where(F.col("n_large") > max_task_rows)
    )
    in_sample = F.isnull("n_large") | (
        uniform_draw(key) * F.col("n_large") < max_task_rows
    )
    sampled_df = (
        null_safe_join(df, large_groups, [group_col], "left")
        .where(in_sample)
        .select(group_col, "n_large", "label", *feature_cols)
    )

    def fit_group(group: pa.Table) -> pa.Table:
        features = np.column_stack(
            [np.ones(len(group)), *(group[name] for name in feature_cols)]
        )
        best = _fit_local(features, group["label"].to_numpy())
        return pa.table(
            {
                group_col: group[group_col][:1],
                "n_large": group["n_large"][:1],
                "n": [len(group)],
                "best": [best],
            }
        )

    schema = f"{quoted(group_col)} {df.schema[group_col].dataType.simpleString()}, n_large long, n long, best array<double>"
    fitted_df = sampled_df.groupBy(group_col).applyInArrow(fit_group, schema)
    if not large_groups.isEmpty():
        fitted_df = checkpoint(fitted_df)
        initial_df = fitted_df.where("n_large IS NOT NULL").select(
            group_col, F.col("n_large").alias("n"), "best"
        )
        with cached(
            null_safe_join(df, large_groups, [group_col], "left_semi").select(
                group_col, "label", *feature_cols
            )
        ) as large_group_rows:
            refined_df = _fit_large_groups(
                large_group_rows, initial_df, group_col, feature_cols
            )
        fitted_df = (
            fitted_df.where("n_large IS NULL").drop("n_large").unionByName(refined_df)
        )
    return fitted_df.select(group_col, "n", F.col("best").alias("coefficients"))


def _update_search_state(
    best: np.ndarray,
    best_loss: float,
    step: np.ndarray,
    loss: float,
    gradient: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, float, np.ndarray]:
    """Accept ``best + step`` and compute the next Newton step, or halve the step if the penalised loss increased.

    ``loss``, ``gradient`` and ``hessian`` are the unpenalised log loss and its derivatives at ``best + step``.
    """
    candidate = best + step
    loss += candidate @ candidate / 2
    if loss > best_loss * (1 + 1e-10):
        return best, best_loss, step / 2
    penalised_hessian = hessian.reshape(len(candidate), -1) + np.eye(len(candidate))
    return candidate, loss, -np.linalg.solve(penalised_hessian, gradient + candidate)


def _fit_local(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Run Newton's method in memory within a single task."""
    best = step = np.zeros(features.shape[1])
    best_loss = np.inf
    for _ in range(_MAX_STEPS):
        margin = features @ (best + step)
        softplus = np.logaddexp(0, margin)
        probs = np.exp(margin - softplus)
        derivatives = (
            features.T @ (probs - labels),
            features.T * (probs * (1 - probs)) @ features,
        )
        best, best_loss, step = _update_search_state(
            best, best_loss, step, (softplus - labels * margin).sum(), *derivatives
        )
        if np.abs(step).max() < _TOLERANCE:
            return best + step
    raise ArithmeticError(f"a logistic fit has not converged after {_MAX_STEPS} steps")


def _fit_large_groups(
    df: DataFrame, initial_df: DataFrame, group_col: str, feature_cols: Sequence[str]
) -> DataFrame:
    """Run Newton's method for all large groups at once, with one distributed aggregation per step."""
    features = ["1D", *map(quoted, feature_cols)]
    margin = " + ".join(
        f"(best[{j}] + step[{j}]) * {feature}" for j, feature in enumerate(features)
    )
    gradient = (f"sum((chance - label) * {feature})" for feature in features)
    hessian = (
        f"sum(chance * (1 - chance) * {min(a, b)} * {max(a, b)})"
        for a in features
        for b in features
    )
    agg_exprs = [
        F.expr(
            "sum(greatest(margin, 0) + log1p(exp(-abs(margin))) - label * margin) AS loss"
        ),
        F.expr(f"array({', '.join(gradient)}) AS gradient"),
        F.expr(f"array({', '.join(hessian)}) AS curvature"),
    ]

    @F.pandas_udf(_SEARCH_SCHEMA)
    def update_states(states: pd.DataFrame) -> pd.DataFrame:
        updated = [
            _update_search_state(*state) for state in states.itertuples(index=False)
        ]
        return pd.DataFrame(updated, columns=["best", "best_loss", "step"])

    state_df = initial_df.withColumns(
        {
            "best_loss": F.lit(float("inf")),
            "step": F.array_repeat(F.lit(0.0), len(features)),
        }
    )
    for _ in range(_MAX_STEPS):
        margins_df = null_safe_join(
            df, broadcast_if_small(state_df), [group_col]
        ).withColumn("margin", F.expr(margin))
        stats_df = (
            margins_df.withColumn("chance", F.expr("1 / (1 + exp(-margin))"))
            .groupBy(group_col)
            .agg(*agg_exprs)
        )
        next_state = update_states(
            F.struct("best", "best_loss", "step", "loss", "gradient", "curvature")
        ).alias("moved")
        state_df = checkpoint(
            null_safe_join(state_df, stats_df, [group_col])
            .select(group_col, "n", next_state)
            .select(group_col, "n", "moved.*")
        )
        if state_df.where(f"exists(step, size -> abs(size) >= {_TOLERANCE})").isEmpty():
            return state_df.select(
                group_col,
                "n",
                F.expr("zip_with(best, step, (at, move) -> at + move) AS best"),
            )
    raise ArithmeticError(f"a logistic fit has not converged after {_MAX_STEPS} steps")
