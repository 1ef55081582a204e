"""P-values: survival functions of the chi-square, F and studentised range distributions, which Spark SQL lacks.

These apply to aggregated test statistics, one row per test, never to exam rows. A statistic of 0 returns 1 and a null
statistic returns null. The chi-square and F tails are computed directly rather than as 1 - CDF, which preserves
precision for the tiny p-values of large tables.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# Enough continued fraction terms for full precision with up to thousands of classes, even at the mean of F, where
# convergence is slowest.
_FRACTION_TERMS = 200


def _call_commons_math(name: str, *arguments: Column) -> Column:
    """Call an Apache Commons Math special function in the JVM. The library is bundled with Spark."""
    class_name, method = f"org.apache.commons.math3.special.{name}".rsplit(".", 1)
    return F.java_method(
        F.lit(class_name), F.lit(method), *(arg.cast("double") for arg in arguments)
    ).cast("double")


def _guard_extreme_statistic(statistic: Column, p_value: Column) -> Column:
    return (
        F.when(statistic < 1e-100, 1.0)
        .when(statistic > 1e300, 0.0)
        .when(statistic.isNotNull(), p_value)
    )


def chi_square_tail(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail chi-square probability of ``statistic``."""
    return _guard_extreme_statistic(
        statistic, _call_commons_math("Gamma.regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_tail(statistic: Column, df_between: Column, df_within: Column) -> Column:
    """Return the upper-tail F probability of ``statistic``, with the same precision for ten rows or a trillion.

    This is the incomplete beta function evaluated at the fraction of variance unexplained. Its continued fraction
    converges poorly below the mean of F, so the complement of the lower tail is used there.
    """

    def regularised_beta(a: Column, b: Column, odds: Column) -> Column:
        log_beta = _call_commons_math("Beta.logBeta", a, b)
        arguments = F.struct(
            a.alias("a"), b.alias("b"), odds.alias("odds"), log_beta.alias("log_beta")
        )
        return F.transform(F.array(arguments), _incomplete_beta)[0]

    odds = statistic * df_between / df_within
    upper = regularised_beta(df_within / 2, df_between / 2, odds)
    lower = regularised_beta(df_between / 2, df_within / 2, 1 / odds)
    return _guard_extreme_statistic(
        statistic, F.when(statistic >= 1, upper).otherwise(1 - lower)
    )


def _incomplete_beta(arguments: Column) -> Column:
    """Evaluate the regularised incomplete beta function at x = 1 / (1 + odds).

    Uses the continued fraction of DiDonato and Morris (1992). On large tables x is close to 1, so 1 - x is derived
    from the odds to avoid catastrophic cancellation.
    """
    a = arguments["a"]
    b = arguments["b"]
    odds = arguments["odds"]
    x, y = 1 / (1 + odds), odds / (1 + odds)
    shift = a * y - b * x + 1

    def add_term(acc: Column, m: Column) -> Column:
        common_term = m * (b - m) * x / (a + 2 * m - 1)
        numerator = common_term * x * (a + m - 1) * (a + b + m - 1) / (a + 2 * m - 1)
        return numerator / (
            m + common_term + (a + m) * (shift + m * (1 + y)) / (a + 2 * m + 1) + acc
        )

    fraction = a * shift / (a + 1) + F.aggregate(
        F.sequence(F.lit(_FRACTION_TERMS), F.lit(1)), F.lit(0.0), add_term
    )
    return (
        F.exp(-a * F.log1p(odds) - b * F.log1p(1 / odds) - arguments["log_beta"])
        / fraction
    )


def studentised_range_tail(statistic: Column, groups: Column, dof: Column) -> Column:
    """Return the probability that the studentised range of ``groups`` normal means exceeds ``statistic``."""

    @F.pandas_udf("double")
    def range_tail_udf(
        statistics: pd.Series, group_counts: pd.Series, dofs: pd.Series
    ) -> pd.Series:
        tests = zip(statistics, group_counts, dofs)
        return pd.Series(
            [integrate_range_tail(*test) if test[0] > 0 else None for test in tests],
            dtype="float64",
        )

    return _guard_extreme_statistic(statistic, range_tail_udf(statistic, groups, dof))


def integrate_range_tail(statistic: float, groups: float, dof: float) -> float:
    """Compute ``studentised_range_tail`` for one test by numerical integration.

    Integrates over the largest mean and the log of the estimated standard deviation. Both integrands are smooth and
    vanish at the grid boundaries, so uniform grids are accurate to about 1e-9.
    """
    normal_cdf = np.vectorize(lambda z: math.erfc(-z / math.sqrt(2)) / 2)
    log_scale = np.linspace(-6 / math.sqrt(dof) - 20 / dof, 5 / math.sqrt(dof), 300)
    scale_weight = np.exp(dof * (log_scale - np.expm1(2 * log_scale) / 2))
    max_mean, step = np.linspace(-8, 8, 65, retstep=True)
    interval_prob = normal_cdf(max_mean) - normal_cdf(
        max_mean - statistic * np.exp(log_scale)[:, None]
    )
    range_cdf = (
        interval_prob ** (groups - 1)
        @ np.exp(-(max_mean**2) / 2)
        * groups
        * step
        / math.sqrt(2 * math.pi)
    )
    return float(np.clip(1 - np.average(range_cdf, weights=scale_weight), 0, 1))
