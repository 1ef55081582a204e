"""SQL fragments shared by the jobs' DuckDB reference queries."""

from collections.abc import Iterable

from auscult.clinical import CATEGORICAL_COLUMNS, CLINICAL_COLUMNS, NUMERIC_COLUMNS


def expand_template(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render the template once per name, replacing ``@`` with the name, and join the results."""
    return separator.join(template.replace("@", str(name)) for name in names)


def unpivot_sql(table: str, columns: Iterable[str], *keep: str) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``value``, retaining the ``keep`` columns."""
    keep_sql = "".join(f"{name}, " for name in keep)
    return (
        "("
        + expand_template(
            f"SELECT {keep_sql}'@' AS column_name, @ AS value FROM {table}",
            columns,
            " UNION ALL ",
        )
        + ")"
    )


def trim_sql(text: str) -> str:
    return f"trim({text}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def parse_number_sql(text: str) -> str:
    """Build an expression that parses already trimmed text as a finite decimal number, or yields null."""
    is_decimal = rf"regexp_full_match({text}, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_decimal} AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"


def utc_date_sql(period: str, timestamp: str) -> str:
    return f"date_trunc('{period}', make_timestamp(epoch_us({timestamp})))::DATE"


def _upper_tail_sql(statistic: str, log_density: str) -> str:
    """Build an expression that integrates a density in ``@`` from the statistic upwards, using log-spaced offsets."""
    log_density_at_offset = log_density.replace("@", f"({statistic} + exp(u / 20))")
    integral = f"list_sum([exp({log_density_at_offset} + u / 20) FOR u IN range(-1200, 1200)]) / 20"
    return f"CASE WHEN {statistic} = 0 THEN 1 WHEN {statistic} > 0 THEN {integral} END"


def chi_square_tail_sql(statistic: str, dof: str) -> str:
    return _upper_tail_sql(
        statistic, f"({dof} / 2 - 1) * ln(@ / 2) - @ / 2 - ln(2) - lgamma({dof} / 2)"
    )


def f_tail_sql(statistic: str, d1: str, d2: str) -> str:
    log_beta = f"(lgamma({d1} / 2) + lgamma({d2} / 2) - lgamma(({d1} + {d2}) / 2))"
    odds = f"@ * {d1} / {d2}"
    return _upper_tail_sql(
        statistic,
        f"{d1} / 2 * ln({odds}) - ({d1} + {d2}) / 2 * ln(1 + {odds}) - ln(@) - {log_beta}",
    )


# Detect NaN by casting to a string: DuckDB evaluates numeric predicates against Parquet statistics, which exclude NaN.
IS_MISSING = "(coalesce(@::VARCHAR, 'nan') LIKE '%nan')"
HAS_VALUE = f"NOT {expand_template(IS_MISSING, ['value'])}"
CAST_TO_DOUBLE = f"CASE WHEN NOT {IS_MISSING} THEN @::DOUBLE END AS @"
IS_COMPLETE = f"NOT ({expand_template(IS_MISSING, CLINICAL_COLUMNS, ' OR ')})"
HAS_MEASURES = f"NOT ({expand_template(IS_MISSING, NUMERIC_COLUMNS, ' OR ')})"
SUMMARY_AGGREGATES = """count(*) AS n, avg(value) AS mean, stddev_samp(value) AS stddev,
    min(value) AS min_value, max(value) AS max_value"""

COMPLETE_EXAMS_CTE = f"complete AS (SELECT * FROM exams WHERE {IS_COMPLETE})"

INTAKE_CTE = "intake AS (SELECT DISTINCT ON (exam_id) * FROM intake_exams)"

LATEST_FINDINGS_CTE = """findings AS (
    SELECT * FROM outcomes
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY confirmed_at DESC, outcome_id DESC) = 1
)"""

RANKING_CTE = f"""ranking AS (
    SELECT column_name, value AS code, count(*) AS n,
           (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value::VARCHAR) - 1)::INT AS position
    FROM {unpivot_sql("complete", CATEGORICAL_COLUMNS)} GROUP BY column_name, value
)"""


def class_metrics_sql(table: str, by: str) -> str:
    """Build a subquery for precision, recall and F1 per group and class, from a table of labels and predictions."""
    return f"""(
    SELECT *, coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1
    FROM (
        SELECT {by}, class AS label,
               count(*) FILTER (c.label = class) AS n_true,
               count(*) FILTER (prediction = class) AS n_predicted,
               count(*) FILTER (c.label = class AND prediction = class) AS n_correct,
               coalesce(n_correct / nullif(n_predicted, 0), 0) AS "precision",
               coalesce(n_correct / nullif(n_true, 0), 0) AS recall
        FROM (SELECT *, unnest(list_distinct([label, prediction])) AS class FROM {table}) c
        GROUP BY {by}, class))"""


def overall_metrics_sql(table: str, by: str) -> str:
    """Build a subquery for accuracy and support-weighted F1, precision and recall per group."""
    return f"""(
    SELECT {by}, sum(n_true)::BIGINT AS n, sum(n_correct) / n AS accuracy, sum(n_true * f1) / n AS f1,
           sum(n_true * "precision") / n AS weighted_precision, sum(n_true * recall) / n AS weighted_recall
    FROM {class_metrics_sql(table, by)} GROUP BY {by})"""
