"""Filter low-quality documents with two fixed rules, then multivariate outlier detection per language and source."""

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auscult.llm.documents import KEY_TYPE, document_key, with_document_key, text_bytes
from auscult.llm.mcd import chi_square_quantile, robust_estimates, squared_distance
from auscult.llm.scratch import Scratch, checkpoint_result
from auscult.llm.tasks import Rows, map_rows
from auscult.operators.keyed import null_safe_join
from auscult.runtime import broadcast_if_small

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
FALSE_POSITIVE_RATE = 1e-4
MIN_COHORT = 50

_WINDOW_WORDS = 5
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes. Removing them leaves one byte per non-whitespace code point.
_NOT_WORD_CHARACTERS = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))
_COHORT_COLUMNS = ["lang", "source"]


class TextStatistics(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int


def text_statistics(text: bytes) -> TextStatistics:
    """Count words, their code points, markup symbols, duplicate lines, and words covered by repeated 5-grams."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    ngrams = list(
        zip(*(islice(words, offset, None) for offset in range(_WINDOW_WORDS)))
    )
    repeat_words = covered_end = 0
    if len(set(ngrams)) < len(ngrams):
        counts = Counter(ngrams)
        for start, ngram in enumerate(ngrams):
            if counts[ngram] > 1:
                repeat_words += start + _WINDOW_WORDS - max(start, covered_end)
                covered_end = start + _WINDOW_WORDS
    return TextStatistics(
        n_words=len(words),
        word_chars=len(text.translate(None, _NOT_WORD_CHARACTERS)),
        n_symbols=len(text) - len(text.translate(None, _SYMBOLS)),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=repeat_words,
    )


def _quality_features() -> list[Column]:
    """Transform the statistics into roughly normal features, each divided by its largest insignificant difference."""

    def arcsine_sqrt_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.col(numerator) / F.col(denominator)))

    return [
        F.log("n_words") / 1.0,
        F.log(F.col("word_chars") / F.col("n_words")) / 0.12,
        arcsine_sqrt_ratio("n_symbols", "word_chars") / 0.04,
        arcsine_sqrt_ratio("n_dup_lines", "n_words") / 0.05,
        arcsine_sqrt_ratio("n_repeat_words", "n_words") / 0.2,
    ]


def evaluate_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_cohort_size: int = MIN_COHORT,
) -> DataFrame:
    """Return each row's ``document`` key, ``TextStatistics``, ``base_failed``, ``kept``, ``cohort`` and ``distance``.

    A text fails the base rules if it has fewer than 10 words (including null and empty text) or if over 20% of its
    words are in repeated 5-grams. Other texts are rejected if their robust distance from the cohort's MCD estimate
    exceeds the ``1 - false_positive_rate`` quantile expected for normally distributed features.

    The cohort is the ``lang`` and ``source`` pair if at least ``min_cohort_size`` of its texts pass the base rules,
    falling back to the language and then the corpus. If the corpus is also too small, only the base rules apply.

    A null language or source is treated as a distinct value, and duplicate rows are counted separately. Texts are read
    in full regardless of length, other columns are ignored, and empty input returns no rows.
    """

    def compute_statistics(rows: Rows) -> Iterator[tuple]:
        return ((*keys, *text_statistics(text)) for *keys, text in rows)

    stat_cols = TextStatistics._fields
    schema = f"document {KEY_TYPE}, lang string, source string, " + ", ".join(
        f"{name} long" for name in stat_cols
    )
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    features = _quality_features()
    max_distance = math.sqrt(
        chi_square_quantile(1 - false_positive_rate, len(features))
    )

    with Scratch(docs.sparkSession) as scratch:
        texts = docs.select(
            document_key(*_COHORT_COLUMNS),
            *(F.col(name).cast("string") for name in _COHORT_COLUMNS),
            text_bytes(),
        )
        doc_stats = map_rows(texts, compute_statistics, schema).withColumn(
            "base_failed", base_failed
        )
        doc_stats = scratch.store(
            doc_stats.withColumn("vector", F.when(~base_failed, F.array(*features)))
        )
        eligible_docs = doc_stats.filter("NOT base_failed")

        cohorts = scratch.store(_assign_cohorts(eligible_docs, min_cohort_size))
        cohort_vectors = eligible_docs.select(
            "vector", F.explode(_nested_cohorts()).alias("cohort")
        )
        cohort_vectors = cohort_vectors.join(
            broadcast_if_small(cohorts.select("cohort").distinct()),
            "cohort",
            "left_semi",
        )
        estimates = robust_estimates(
            scratch.store(cohort_vectors), len(features), scratch
        )

        cohort_estimates = broadcast_if_small(
            scratch.store(cohorts.join(estimates, "cohort"))
        )
        distance = F.when(
            ~base_failed & F.col("centre").isNotNull(),
            F.sqrt(squared_distance(len(features))),
        )
        scored = null_safe_join(
            doc_stats, cohort_estimates, _COHORT_COLUMNS, "left"
        ).withColumn("distance", distance)
        is_accepted = ~base_failed & F.coalesce(
            F.col("distance") <= max_distance, F.lit(True)
        )
        return checkpoint_result(
            scored.select(
                "document",
                *stat_cols,
                "base_failed",
                is_accepted.alias("kept"),
                "cohort",
                "distance",
            )
        )


def drop_low_quality(
    docs: DataFrame,
    false_positive_rate: float = FALSE_POSITIVE_RATE,
    min_cohort_size: int = MIN_COHORT,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged."""
    rejected = (
        evaluate_quality(docs, false_positive_rate, min_cohort_size)
        .filter("NOT kept")
        .select("document")
    )
    return (
        with_document_key(docs, *_COHORT_COLUMNS)
        .join(broadcast_if_small(rejected), "document", "left_anti")
        .select("row.*")
    )


def _nested_cohorts() -> Column:
    """Return the row's cohort keys at corpus, language and language-source level, such as ``["en","web"]``."""
    return F.array(
        *(
            F.to_json(F.slice(F.array(*_COHORT_COLUMNS), 1, depth))
            for depth in range(len(_COHORT_COLUMNS) + 1)
        )
    )


def _assign_cohorts(eligible_docs: DataFrame, min_cohort_size: int) -> DataFrame:
    """Map each language and source pair to its most specific ``cohort`` with at least ``min_cohort_size`` rows."""
    candidates = (
        eligible_docs.groupBy(*_COHORT_COLUMNS)
        .count()
        .select("*", F.posexplode(_nested_cohorts()).alias("depth", "cohort"))
    )
    eligible_cohorts = (
        candidates.groupBy("cohort")
        .agg(F.sum("count").alias("n"))
        .filter(F.col("n") >= min_cohort_size)
    )
    return (
        candidates.join(eligible_cohorts, "cohort")
        .groupBy(*_COHORT_COLUMNS)
        .agg(F.max_by("cohort", "depth").alias("cohort"))
    )
