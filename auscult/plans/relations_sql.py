"""DuckDB SQL equivalents of the correlation and significance jobs. Unlike the jobs, p-values use numerical integration."""

from itertools import combinations, product

from auscult.clinical import CLINICAL_COLUMNS, CODED_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    COMPLETE_EXAMS_CTE,
    IS_MISSING,
    unpivot_sql,
    chi_square_tail_sql,
    expand_template,
    f_tail_sql,
)


def _correlation_sql(column_a: str, column_b: str, table: str) -> str:
    return f"""
    SELECT '{column_a}' AS column_a, '{column_b}' AS column_b, count(*) AS n,
           CASE WHEN min({column_a}) < max({column_a}) AND min({column_b}) < max({column_b}) THEN corr({column_a}, {column_b}) END AS r
    FROM {table} WHERE NOT ({expand_template(IS_MISSING, [column_a, column_b], " OR ")})
    """


def _anova_sql(source: str, group_key: str) -> str:
    return f"""(
    SELECT *, {f_tail_sql("f_stat", "df_between", "df_within")} AS p_value
    FROM (
        SELECT {group_key}, count(DISTINCT target) - 1 AS df_between, count(*) - count(DISTINCT target) AS df_within,
               sum(pow(class_mean - mean, 2)) AS ss_between, sum(pow(value - class_mean, 2)) AS ss_within,
               CASE WHEN df_between > 0 AND count(DISTINCT (target, value)) > count(DISTINCT target)
                    THEN (ss_between / df_between) / (ss_within / df_within) END AS f_stat
        FROM (
            SELECT *, avg(value) OVER (PARTITION BY {group_key}) AS mean,
                   avg(value) OVER (PARTITION BY {group_key}, target) AS class_mean
            FROM {source})
        GROUP BY {group_key}))"""


def _contingency_sql(source: str, group_key: str) -> str:
    return f"""(
    WITH seen AS (SELECT {group_key} AS grp, value, target, count(*) AS n FROM {source} GROUP BY ALL),
    codes AS (
        SELECT grp, value, sum(n) AS size, sum(sum(n)) OVER (PARTITION BY grp) AS total FROM seen GROUP BY grp, value
    ),
    classes AS (SELECT grp, target, sum(n) AS size FROM seen GROUP BY ALL)
    SELECT codes.grp AS {group_key}, codes.value AS code, classes.target, coalesce(seen.n, 0) AS observed,
           codes.size * classes.size / total AS expected
    FROM codes JOIN classes ON codes.grp IS NOT DISTINCT FROM classes.grp
    LEFT JOIN seen
      ON seen.grp IS NOT DISTINCT FROM codes.grp AND seen.value = codes.value AND seen.target = classes.target)"""


def _chi_square_sql(source: str, group_key: str) -> str:
    return f"""(
    SELECT *, {chi_square_tail_sql("statistic", "dof")} AS p_value
    FROM (
        SELECT {group_key}, sum(observed)::BIGINT AS n,
               ((count(DISTINCT code) - 1) * (count(DISTINCT target) - 1))::INT AS dof,
               CASE dof WHEN 0 THEN 0
                        WHEN 1 THEN sum(pow(greatest(abs(observed - expected) - 0.5, 0), 2) / expected)
                        ELSE sum(pow(observed - expected, 2) / expected) END AS statistic
        FROM {_contingency_sql(source, group_key)} GROUP BY {group_key}))"""


CORRELATION_MATRIX = f"""
WITH {COMPLETE_EXAMS_CTE} SELECT * EXCLUDE n
FROM ({"UNION ALL".join(_correlation_sql(a, b, "complete") for a, b in product(CLINICAL_COLUMNS, repeat=2))})
"""

PAIRWISE_CORRELATION = "UNION ALL".join(
    _correlation_sql(a, b, "exams") for a, b in combinations(CLINICAL_COLUMNS, 2)
)

SEX_CLASS_CROSSTAB = f"""
WITH {COMPLETE_EXAMS_CTE}
SELECT sex, {expand_template("count(*) FILTER (target = @) AS n_@", range(5))}, count(*) AS n_total FROM complete GROUP BY sex
"""

ANOVA_BY_CLASS = f"WITH {COMPLETE_EXAMS_CTE} SELECT * FROM {_anova_sql(unpivot_sql('complete', NUMERIC_COLUMNS, 'target'), 'column_name')}"

KRUSKAL_BY_CLASS = f"""
WITH {COMPLETE_EXAMS_CTE}, ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
           count(*) OVER (PARTITION BY column_name) AS n, count(*) OVER (PARTITION BY column_name, value) AS ties
    FROM {unpivot_sql("complete", NUMERIC_COLUMNS, "target")} WINDOW rising AS (PARTITION BY column_name ORDER BY value)
), classes AS (
    SELECT column_name, n, count(*) * pow(avg(mid_rank) - (n + 1) / 2, 2) AS spread, sum(pow(ties, 2) - 1) AS tied
    FROM ranked GROUP BY column_name, n, target
), tests AS (
    SELECT column_name, n, (count(*) - 1)::INT AS dof,
           CASE WHEN dof > 0 THEN 12 * sum(spread) / n / (n + 1) / nullif(1 - sum(tied) / (pow(n, 3) - n), 0)
           END AS statistic
    FROM classes GROUP BY column_name, n
)
SELECT *, {chi_square_tail_sql("statistic", "dof")} AS p_value FROM tests
"""

_UNPIVOTED_CODES = unpivot_sql("complete", CODED_COLUMNS, "target")

CHI_SQUARE_BY_CLASS = f"WITH {COMPLETE_EXAMS_CTE} SELECT * FROM {_chi_square_sql(_UNPIVOTED_CODES, 'column_name')}"

CHI_SQUARE_CELLS = f"""
WITH {COMPLETE_EXAMS_CTE} SELECT *, (observed - expected) / sqrt(expected) AS residual FROM {_contingency_sql(_UNPIVOTED_CODES, "column_name")}
"""

SITE_ASSOCIATION_TESTS = f"""
WITH {COMPLETE_EXAMS_CTE}
SELECT ages.site_id, n, (df_between + 1)::INT AS n_classes, f_stat, ages.p_value AS f_p_value,
       dof AS chi_dof, statistic AS chi_stat, sexes.p_value AS chi_p_value
FROM {_anova_sql(unpivot_sql("complete", ["age"], "site_id", "target"), "site_id")} ages
JOIN {_chi_square_sql(unpivot_sql("complete", ["sex"], "site_id", "target"), "site_id")} sexes
  ON ages.site_id IS NOT DISTINCT FROM sexes.site_id
"""
