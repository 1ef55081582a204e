"""Fitted feature encoding: the one-hot vocabulary of each categorical column and the scaling of each numeric column.

MLlib's indexer and scaler need one scan each; here both are fitted in a single scan. Codes are compared numerically, so
a model trained on the integer 3 recognises 3.0 in a later feed. A model has weights for every code, so the codes are
stored with its parameters. Feature tables need no model and store their codes in a table instead: see ``codebook``.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.functions.missing import as_number
from auscult.functions.names import double_literal, quoted


@dataclass(frozen=True)
class FeatureSpec:
    """A model's input columns and their encoding options.

    By default each categorical column gets one slot per code, plus one for unseen or missing codes. A ``strict``
    encoding omits that extra slot, drops the least frequent code, and fails on unseen codes.
    """

    categories: Sequence[str] = CATEGORICAL_COLUMNS
    measures: Sequence[str] = NUMERIC_COLUMNS
    centre: bool = True
    scale: bool = True
    strict: bool = False

    @property
    def inputs(self) -> list[str]:
        return [*self.categories, *self.measures]


DEFAULT_FEATURE_SPEC = FeatureSpec()


def code_text(code: float) -> str:
    """Format a code as its shortest plain decimal string, such as '3', '-9' or '2.5'."""
    return np.format_float_positional(code + 0.0, trim="-")


def index_column(category: str) -> str:
    """Return the name of the index column for a categorical column."""
    return f"{category}_index"


@dataclass(frozen=True)
class FeatureSlot:
    """One position in the feature vector, with its training row count. ``kind`` is 'code', 'unknown' or 'measure'."""

    column_name: str
    kind: str
    n_rows: int
    code: float | None = None

    @property
    def category(self) -> str | None:
        return None if self.code is None else code_text(self.code)


@dataclass(frozen=True)
class Scaling:
    """The means and standard deviations used to standardise the numeric columns, fitted on ``n_rows`` rows."""

    spec: FeatureSpec
    n_rows: int
    means: Mapping[str, float]
    stddevs: Mapping[str, float]

    @classmethod
    def learn(cls, df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> Self:
        return cls(
            spec,
            *_extract_scaling_stats(
                df.select(*map(as_number, spec.measures))
                .agg(*_scaling_aggregates(spec))
                .first(),
                spec,
            ),
        )

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Self:
        fields = json.loads(text)
        spec = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in fields.pop("spec").items()
        }
        return cls(FeatureSpec(**spec), **fields)

    def measure_sql(self, column: str) -> str:
        """Return SQL that standardises a numeric column. A scaled column that was constant in training becomes 0."""
        mean = double_literal(self.means[column])
        stddev = double_literal(self.stddevs[column])
        return (
            f"(double({quoted(column)}) - {mean}) / {stddev}"
            if self.stddevs[column]
            else "0D"
        )


@dataclass(frozen=True)
class Encoding(Scaling):
    """Scaling statistics plus each categorical column's ``codes`` in slot order and their training ``counts``."""

    codes: Mapping[str, Sequence[float]]
    counts: Mapping[str, Sequence[int]]

    @classmethod
    def learn(cls, df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC) -> Self:
        """Fit the scaling statistics and rank each column's codes by descending count, with ties in string order."""
        grouping_sets = [[], *([name] for name in spec.categories)]
        grouped = df.select(*map(as_number, spec.inputs)).groupingSets(
            grouping_sets, *spec.categories
        )
        groups = grouped.agg(*_scaling_aggregates(spec)).collect()
        ranked = {name: _ranked_codes(groups, name) for name in spec.categories}
        # The grand total is the group with the highest count. It is absent if the input is empty.
        overall = max(groups, key=lambda group: group["_n"], default=None)
        codes = {name: list(counts) for name, counts in ranked.items()}
        return cls(
            spec,
            *_extract_scaling_stats(overall, spec),
            codes,
            {name: list(ranked[name].values()) for name in ranked},
        )

    @property
    def slots(self) -> list[FeatureSlot]:
        """The layout of the feature vector: one-hot indicators first, then the numeric features."""
        slots = []
        for name in self.spec.categories:
            known = [
                FeatureSlot(name, "code", n, code)
                for code, n in zip(self.codes[name], self.counts[name], strict=True)
            ]
            slots += (
                known[:-1]
                if self.spec.strict
                else [*known, FeatureSlot(name, "unknown", 0)]
            )
        return slots + [
            FeatureSlot(name, "measure", self.n_rows) for name in self.spec.measures
        ]


def _scaling_aggregates(spec: FeatureSpec) -> list[Column]:
    """Build aggregates for the row count and, if the spec requires them, the means and standard deviations."""
    mean_sql = "avg({0})" if spec.centre else "0D"
    stddev_sql = "IF(min({0}) < max({0}), stddev_samp({0}), 0D)" if spec.scale else "1D"
    means, stddevs = (
        ", ".join(template.format(quoted(name)) for name in spec.measures)
        for template in (mean_sql, stddev_sql)
    )
    return [
        F.expr("count(*) AS _n"),
        F.expr(f"array({means}) AS _means"),
        F.expr(f"array({stddevs}) AS _stddevs"),
    ]


def _extract_scaling_stats(
    stats: Row | None, spec: FeatureSpec
) -> tuple[int, dict[str, float], dict[str, float]]:
    """Return the row count, means and standard deviations. For empty input, every column is treated as constant."""
    if not stats or not stats["_n"]:
        return 0, dict.fromkeys(spec.measures, 0.0), dict.fromkeys(spec.measures, 0.0)
    return (
        stats["_n"],
        dict(zip(spec.measures, stats["_means"])),
        dict(zip(spec.measures, stats["_stddevs"])),
    )


def _ranked_codes(groups: Sequence[Row], category: str) -> dict[float, int]:
    """Return a categorical column's count per code, most frequent first, with ties in string order."""
    counts = {
        group[category]: group["_n"] for group in groups if group[category] is not None
    }
    return {
        code: counts[code]
        for code in sorted(counts, key=lambda code: (-counts[code], code_text(code)))
    }
