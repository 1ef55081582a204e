"""Tests of p-values against closed-form expressions and published critical value tables."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from auscult.functions.tails import chi_square_tail, f_tail, studentised_range_tail
from auscult.runtime import create_local_dataframe

STATISTICS = [
    *np.geomspace(1e-9, 1200, 120).tolist(),
    *np.linspace(1, 1200, 40).tolist(),
]


def approx_relative(expected: list[float], relative: float = 1e-10):
    return pytest.approx(expected, rel=relative, abs=1e-305)


@pytest.fixture
def p_values(spark):
    def compute_p_values(tail, cases: list[tuple]) -> list[float | None]:
        df = create_local_dataframe(
            spark, enumerate(cases), "id int, test array<double>"
        )
        p_value = tail(*(F.col("test")[i] for i in range(len(cases[0]))))
        return [row[1] for row in sorted(df.select("id", p_value).collect())]

    return compute_p_values


def test_chi_square_with_one_dof_matches_normal_tail(p_values):
    expected = [math.erfc(math.sqrt(statistic / 2)) for statistic in STATISTICS]
    assert p_values(
        chi_square_tail, [(statistic, 1) for statistic in STATISTICS]
    ) == approx_relative(expected)


def test_chi_square_with_even_dof_matches_poisson_sum(p_values):
    def sum_poisson_pmf(mean: float, n_terms: int) -> float:
        return math.fsum(
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in range(n_terms)
        )

    cases = list(product(STATISTICS, [*range(2, 30, 2), *range(30, 601, 38)]))
    assert p_values(chi_square_tail, cases) == approx_relative(
        [sum_poisson_pmf(statistic / 2, dof // 2) for statistic, dof in cases]
    )


def test_f_with_four_dof_matches_closed_form_across_sample_sizes(p_values):
    def closed_form(statistic: float, df_between: int, df_within: int) -> float:
        odds = df_between * statistic / df_within
        return math.exp(-df_within / 2 * math.log1p(odds)) * (
            1 + df_within / 2 * odds / (1 + odds)
        )

    cases = list(
        product(
            STATISTICS,
            [4],
            [1, 2, 7, 292, 19_999, 10**6, 10**7 - 1, 10**7, 10**8, 10**12],
        )
    )
    assert p_values(f_tail, cases) == approx_relative(
        [closed_form(*case) for case in cases]
    )


def test_f_with_both_dof_one_matches_cauchy_tail(p_values):
    expected = [
        2 * math.atan(1 / math.sqrt(statistic)) / math.pi for statistic in STATISTICS
    ]
    assert p_values(
        f_tail, [(statistic, 1, 1) for statistic in STATISTICS]
    ) == approx_relative(expected)


def test_f_approaches_chi_square(p_values):
    statistics = np.geomspace(1e-3, 100, 100).tolist()
    expected = p_values(
        chi_square_tail, [(3 * statistic, 3) for statistic in statistics]
    )
    assert p_values(
        f_tail, [(statistic, 3, 10**13) for statistic in statistics]
    ) == approx_relative(expected, relative=1e-7)


def test_f_matches_age_anova_for_five_classes_and_297_patients(p_values):
    assert p_values(f_tail, [(4.90, 4, 292)]) == pytest.approx([0.00077], abs=5e-6)


def test_studentised_range_at_tabulated_critical_values(p_values):
    five_percent_cases = [
        (3.877, 3, 10),
        (4.232, 5, 20),
        (37.08, 5, 1),
        (3.858, 5, 1e12),
    ]
    actual = p_values(studentised_range_tail, [*five_percent_cases, (4.799, 4, 30)])
    assert actual == pytest.approx([0.05] * 4 + [0.01], abs=5e-5)


def test_studentised_range_with_two_groups_matches_t_test(p_values):
    cases = list(product([0.01, 1.0, 3.0, 12.0, 5000.0], [2], [1, 2, 5, 100, 10**9]))
    expected = p_values(
        f_tail, [(statistic**2 / 2, 1, dof) for statistic, _, dof in cases]
    )
    assert p_values(studentised_range_tail, cases) == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize(
    ("tail", "degrees"),
    [
        (chi_square_tail, [2]),
        (f_tail, [4, 10**5]),
        (studentised_range_tail, [5, 10**5]),
    ],
)
def test_null_zero_and_huge_statistics(p_values, tail, degrees):
    statistics = [None, 0.0, math.inf, *np.geomspace(1e4, 1e300, 30).tolist()]
    p_null, p_zero, p_infinite, *p_huge = p_values(
        tail, [(statistic, *degrees) for statistic in statistics]
    )
    assert (p_null, p_zero, p_infinite) == (None, 1.0, 0.0)
    assert p_huge == pytest.approx([0.0] * len(p_huge), abs=1e-9)
