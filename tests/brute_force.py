"""Single-machine reference implementations for validating the distributed model fits."""

import numpy as np
import pandas as pd

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS


def standardise(exams: pd.DataFrame, train: pd.DataFrame) -> pd.DataFrame:
    numeric_cols = list(NUMERIC_COLUMNS)
    return (exams[numeric_cols] - train[numeric_cols].mean()) / train[
        numeric_cols
    ].std()


def design_matrix(exams: pd.DataFrame, train: pd.DataFrame) -> np.ndarray:
    indicators = [
        exams[name] == code
        for name in CATEGORICAL_COLUMNS
        for code in train[name].unique()
    ]
    return np.column_stack(
        [np.ones(len(exams)), *indicators, standardise(exams, train)]
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def log_loss(logits: np.ndarray, labels: np.ndarray) -> float:
    return (
        np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
    ).sum()


def pairwise_auc(scores, is_positive) -> float:
    scores = np.asarray(scores)
    is_positive = np.asarray(is_positive)
    return (np.sign(scores[is_positive][:, None] - scores[~is_positive]).mean() + 1) / 2


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, n_classes: int, penalty: float = 1e-8
) -> np.ndarray:
    """Fit logistic regression by Newton's method. Return weights by feature and class, with class 0 fixed at zero."""
    weights = np.zeros((features.shape[1], n_classes))
    one_hot_labels = np.eye(n_classes)[labels]

    def objective(candidate_weights: np.ndarray) -> float:
        return (
            log_loss(features @ candidate_weights, labels)
            + penalty * (candidate_weights**2).sum() / 2
        )

    for _ in range(30):
        probs = softmax(features @ weights)
        gradient = (features.T @ (probs - one_hot_labels) + penalty * weights)[
            :, 1:
        ].T.ravel()
        free_classes = range(1, n_classes)
        blocks = [
            [
                features.T * (probs[:, a] * ((a == b) - probs[:, b])) @ features
                for b in free_classes
            ]
            for a in free_classes
        ]
        hessian = np.block(blocks)
        step = np.zeros_like(weights)
        step[:, 1:] = (
            np.linalg.solve(hessian + penalty * np.eye(len(gradient)), gradient)
            .reshape(len(free_classes), -1)
            .T
        )
        while objective(weights - step) > objective(weights) + 1e-9:
            step /= 2
        weights -= step
    return weights
