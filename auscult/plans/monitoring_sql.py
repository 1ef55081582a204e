"""DuckDB SQL equivalents of the monitoring jobs."""

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    COMPLETE_EXAMS_CTE,
    HAS_VALUE,
    INTAKE_CTE,
    RANKING_CTE,
    unpivot_sql,
    expand_template,
    utc_date_sql,
)

_INPUTS = [*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]
_BIN = f"""CASE WHEN column_name IN {CATEGORICAL_COLUMNS} THEN value WHEN lo = hi THEN 0
                ELSE greatest(0, least(19, floor(20 * (value - lo) / (hi - lo)))) END"""

INTAKE_DRIFT = f"""
WITH {COMPLETE_EXAMS_CTE}, {INTAKE_CTE}, trained AS {unpivot_sql("complete", _INPUTS)},
ranges AS (SELECT column_name, min(value) AS lo, max(value) AS hi, count(*) AS total FROM trained GROUP BY ALL),
baseline AS (
    SELECT column_name, {_BIN} AS bin, count(*) / min(total) AS share FROM trained JOIN ranges USING (column_name)
    GROUP BY ALL
), monthly AS (
    SELECT {utc_date_sql("month", "sent_at")} AS month, column_name, {_BIN} AS bin, count(*) AS size
    FROM {unpivot_sql("intake", _INPUTS, "sent_at")} JOIN ranges USING (column_name) WHERE {HAS_VALUE} GROUP BY ALL
), sizes AS (SELECT month, column_name, sum(size)::BIGINT AS n FROM monthly GROUP BY ALL),
differences AS (
    SELECT month, column_name, n, bin, sum(share) AS difference
    FROM (
        SELECT month, column_name, n, bin, size / n AS share FROM monthly JOIN sizes USING (month, column_name)
        UNION ALL SELECT month, column_name, n, bin, -share FROM baseline JOIN sizes USING (column_name))
    GROUP BY ALL
)
SELECT month, column_name, n, sum(abs(difference)) / 2 AS distance FROM differences GROUP BY ALL
"""

UNSEEN_CATEGORY_REPORT = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE}, {INTAKE_CTE}
SELECT column_name, CASE WHEN {HAS_VALUE} THEN value END AS code, count(*) AS n_exams,
       count(DISTINCT site_id) AS n_sites, min(sent_at) AS first_sent_at
FROM {unpivot_sql("intake", CATEGORICAL_COLUMNS, "site_id", "sent_at")} c
WHERE NOT EXISTS (SELECT * FROM ranking r WHERE r.column_name = c.column_name AND r.code = c.value)
GROUP BY ALL
"""

_SAVED_CODES = """
    SELECT model_id, '@' AS column_name, unnest(@_codes) AS code,
           (generate_subscripts(@_codes, 1) - 1)::INT AS model_index
    FROM released_models
"""

CATEGORY_MAPPING_CHECK = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE}, saved AS ({expand_template(_SAVED_CODES, CATEGORICAL_COLUMNS, "UNION ALL")}), today AS (
    SELECT unnest((SELECT list(model_id) FROM released_models)) AS model_id, column_name, code::DOUBLE AS code,
           position AS current_index, n
    FROM ranking
)
SELECT model_id, column_name, code, model_index, current_index, coalesce(n, 0) AS n,
       CASE WHEN model_index = current_index THEN 'aligned' WHEN model_index != current_index THEN 'moved'
            WHEN model_index IS NULL THEN 'new' ELSE 'gone' END AS status
FROM saved FULL JOIN today USING (model_id, column_name, code)
"""
