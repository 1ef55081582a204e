"""Score toxicity with a factorization machine (Rendle, 2010) over a text's hashed terms.

Each term has a linear weight and a latent vector, and each pair of terms in a text contributes the dot product of their
vectors. This captures interactions that a linear model cannot, such as an insult and a group name that are harmless
alone but toxic together.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from auscult.functions.sampling import SEED
from auscult.llm.documents import doc_id, text_or_empty
from auscult.llm.scratch import Scratch
from auscult.llm.tasks import Rows, map_rows
from auscult.runtime import broadcast_if_small

MAX_EXAMPLES = 50_000
HASH_BUCKETS = 2**20
RANK = 8

_WORD = re.compile(r"\w+")
_STEM_LENGTH = 4
# Critical value (p = 0.001) of the likelihood-ratio test for association between a term and the label.
_SIGNIFICANCE_THRESHOLD = 10.83
_BATCH, _EPOCHS, _MIN_STEPS = 128, 6, 1500
# Adagrad step sizes for the bias, the weights and the latent vectors.
_STEP_SIZES = (0.5, 1.0, 0.1)
# Group lasso penalties on the norms of each term's weight and latent vector, in units of one example's loss.
_PENALTIES = (0.05, 1.0)


def hashed_terms(text: str) -> np.ndarray:
    """Return the distinct hash buckets of a text's case-folded words and prefix stems, which match inflected forms."""
    words = set(_WORD.findall(text.casefold()))
    stems = {word[:_STEM_LENGTH] + "-" for word in words if len(word) > _STEM_LENGTH}
    return np.unique(
        np.array(
            [xxh32_intdigest(term.encode()) for term in (*words, *stems)], np.uint32
        )
        % HASH_BUCKETS
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. ``parameters`` has a row per term (weight, then latent vector) and a zero row for other terms."""

    terms: pd.Index
    bias: float
    parameters: np.ndarray

    def probability(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        indices, terms, sizes = _sparse_rows(texts)
        return _predict(
            self.bias,
            _gather_transposed(self.parameters, self.terms.get_indexer(terms)),
            indices,
            sizes,
        )[0]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    rank: int = RANK,
) -> FactorizationMachine:
    """Fit a model of ``labels.toxic`` (0 or 1) on the full text of up to ``max_examples`` documents, sampled by id.

    Every hashed term in the sample gets a weight and a latent vector. Examples are held in memory as sparse rows, at
    four bytes per distinct term. Rows with a null label or id are ignored, and an id with conflicting labels is toxic.
    Documents are deduplicated by id, keeping one of the texts. With no examples, the model scores every text 0.5.
    """
    labeled = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    labeled = labeled.groupBy(doc_id()).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )

    def hash_texts(rows: Rows) -> Iterator[tuple]:
        return ((key, toxic, hashed_terms(text).tobytes()) for key, text, toxic in rows)

    with Scratch(docs.sparkSession) as scratch:
        sampled = scratch.store(
            labeled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
        )
        texts = docs.select(doc_id(), text_or_empty().alias("text")).join(
            broadcast_if_small(sampled), "doc_id"
        )
        examples = map_rows(texts, hash_texts, "doc_id long, toxic int, terms binary")
        examples = scratch.store(
            examples.groupBy("doc_id", "toxic").agg(F.max("terms").alias("terms"))
        )
        table = examples.toArrow().sort_by("doc_id")
    if not table.num_rows:
        return FactorizationMachine(
            pd.Index([], np.uint32), 0.0, np.zeros((1, 1 + rank), np.float32)
        )
    rows = [np.frombuffer(terms.as_buffer(), np.uint32) for terms in table["terms"]]
    return _train(rows, table["toxic"].to_numpy(), rank)


def score_toxicity(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Return ``doc_id`` and a ``score`` from 0 to 1 for each row. Null or empty texts are scored by the bias alone.

    Duplicate rows are each scored. Texts are never truncated, other columns are ignored, and empty input returns no
    rows.
    """

    def score_partition(rows: Rows) -> Iterator[tuple]:
        for batch in batched(((key, hashed_terms(text)) for key, text in rows), _BATCH):
            keys, texts = zip(*batch)
            yield from zip(keys, model.probability(texts).tolist())

    return map_rows(
        docs.select(doc_id(), text_or_empty().alias("text")),
        score_partition,
        "doc_id long, score double",
    )


def _sparse_rows(
    texts: Sequence[np.ndarray],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' concatenated term indices, the distinct terms they refer to, and each text's term count."""
    return *pd.factorize(np.concatenate(texts)), np.array(list(map(len, texts)))


def _gather_transposed(matrix: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Gather the given rows and transpose them, which is the fastest layout for summing over many terms."""
    return np.ascontiguousarray(matrix.take(rows, 0).T)


def _predict(
    bias: float, params: np.ndarray, indices: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's probability and the sum of its latent vectors. ``params`` has one column per term."""
    unary_terms = params[0] - np.square(params[1:]).sum(0) / 2
    sums = np.zeros((len(params), len(sizes)))
    starts = (np.cumsum(sizes) - sizes)[sizes > 0]
    sums[:, sizes > 0] = [
        np.add.reduceat(row.take(indices), starts) for row in (unary_terms, *params[1:])
    ]
    margin = bias + sums[0] + np.square(sums[1:]).sum(0) / 2
    return np.exp(-np.logaddexp(0, -margin)), sums[1:]


def _step_sizes_and_penalties(
    n: np.ndarray, n_toxic: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return two step sizes, then two penalties, for each term found in ``n`` examples, ``n_toxic`` of them toxic.

    Terms far outnumber examples, so an unregularized model would overfit. If a term is not significant on its own, its
    weight gets a step size proportional to its frequency and a penalty that offsets chance association. Its latent
    vector, which can still matter in interactions, gets a higher penalty only if the term is in ten examples or fewer.
    """

    def loglik(n_toxic: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the Bernoulli log-likelihood of ``n_toxic`` positives in ``n`` examples at the observed rate."""
        return sum(
            count * np.log(np.maximum(count, 1) / np.maximum(n, 1))
            for count in (n_toxic, n - n_toxic)
        )

    g_stat = 2 * (
        loglik(n_toxic, n)
        + loglik(labels.sum() - n_toxic, len(labels) - n)
        - loglik(labels.sum(), len(labels))
    )
    is_weak = g_stat < _SIGNIFICANCE_THRESHOLD
    doc_freq = n[is_weak] / len(labels)
    hyperparams = np.tile(np.float32([*_STEP_SIZES[1:], *_PENALTIES]), (len(n), 1))
    hyperparams[is_weak, 0] *= doc_freq
    hyperparams[is_weak, 2] = np.maximum(
        np.sqrt(_SIGNIFICANCE_THRESHOLD * n[is_weak] * (1 - doc_freq) * labels.var()), 1
    )
    hyperparams[is_weak, 3] *= np.maximum(_SIGNIFICANCE_THRESHOLD / n[is_weak], 1)
    return hyperparams


def _train(
    texts: Sequence[np.ndarray], labels: np.ndarray, rank: int
) -> FactorizationMachine:
    """Minimize the logistic loss with proximal Adagrad. The penalty shrinks uninformative terms to exactly zero.

    Each step updates only the terms in its batch, after lazily applying the penalty accrued since their last update.
    """
    counts = np.zeros((2, HASH_BUCKETS), np.int32)
    for text, label in zip(texts, labels):
        counts[label, text] += 1
    terms = np.flatnonzero(counts.any(0))
    term_to_row = np.cumsum(counts.any(0)) - 1
    hyperparams = _step_sizes_and_penalties(
        counts.sum(0)[terms], counts[1, terms], labels
    )

    rng = np.random.default_rng(SEED)
    parameters = np.zeros((len(terms) + 1, 1 + rank), np.float32)
    parameters[:-1, 1:] = rng.normal(0, 0.01, (len(terms), rank))
    accumulators = np.full((len(terms), 2), 1e-4, np.float32)
    last_step = np.zeros(len(terms), np.float32)
    bias = math.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    bias_accum = 1e-4
    param_groups = (slice(0, 1), slice(1, None))

    def apply_penalty(
        rows: np.ndarray, step: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values, accum, hparams = (
            _gather_transposed(matrix, rows)
            for matrix in (parameters, accumulators, hyperparams)
        )
        shrinkage = (
            (step - last_step[rows])
            / len(labels)
            * hparams[:2]
            / np.sqrt(accum)
            * hparams[2:]
        )
        for group, threshold in zip(param_groups, shrinkage):
            values[group] *= np.maximum(
                1
                - threshold / np.maximum(np.linalg.norm(values[group], axis=0), 1e-12),
                0,
            )
        last_step[rows] = step
        return values, accum, hparams[:2]

    n_steps = max(_MIN_STEPS, _EPOCHS * len(labels) // _BATCH)
    for step in range(n_steps):
        batch = rng.integers(len(labels), size=_BATCH)
        indices, batch_terms, sizes = _sparse_rows(
            [texts[example] for example in batch]
        )
        values, accum, step_sizes = apply_penalty(
            rows := term_to_row[batch_terms], step
        )
        probability, sums = _predict(bias, values, indices, sizes)
        error = (probability - labels[batch]) / _BATCH
        gradient = np.float32(
            [
                np.bincount(indices, np.repeat(error * factor, sizes))
                for factor in (1, *sums)
            ]
        )
        gradient[1:] -= gradient[0] * values[1:]
        for group, group_accum, step_size in zip(param_groups, accum, step_sizes):
            group_accum += np.square(gradient[group]).sum(0)
            values[group] -= step_size / np.sqrt(group_accum) * gradient[group]
        parameters[rows], accumulators[rows] = values.T, accum.T
        bias_accum += error.sum() ** 2
        bias -= _STEP_SIZES[0] / math.sqrt(bias_accum) * error.sum()
    for rows in np.array_split(np.arange(len(terms)), 16):
        parameters[rows] = apply_penalty(rows, n_steps)[0].T
    is_nonzero = parameters[:-1].any(1)
    return FactorizationMachine(
        pd.Index(terms[is_nonzero], np.uint32),
        bias,
        parameters[np.append(is_nonzero, True)],
    )
