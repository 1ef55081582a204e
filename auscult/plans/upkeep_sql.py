"""DuckDB SQL equivalents of the upkeep jobs' output tables."""

from auscult.clinical import CLINICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    CAST_TO_DOUBLE,
    COMPLETE_EXAMS_CTE,
    LATEST_FINDINGS_CTE,
    INTAKE_CTE,
    IS_COMPLETE,
    SUMMARY_AGGREGATES,
    unpivot_sql,
    expand_template,
    utc_date_sql,
)
from auscult.plans.sheets_sql import SHEET_EXAMS_CTE

_NUMBERS = expand_template(CAST_TO_DOUBLE, CLINICAL_COLUMNS)

MERGE_SHEET_ROWS = f"""
WITH {SHEET_EXAMS_CTE}
SELECT exam_id, site_id, 'sheet' AS source, {_NUMBERS} FROM sheet_exams
UNION ALL
SELECT exam_id, site_id, 'database', {_NUMBERS} FROM exams ANTI JOIN sheet_exams USING (exam_id)
"""

APPEND_CONFIRMED_EXAMS = f"""
WITH {INTAKE_CTE}, {LATEST_FINDINGS_CTE}, confirmed AS (SELECT * FROM intake JOIN findings USING (exam_id) WHERE target IS NOT NULL)
SELECT exam_id, site_id, examined_at, 'intake' AS source, {_NUMBERS} FROM confirmed
UNION ALL
SELECT exam_id, site_id, examined_at, 'database', {_NUMBERS} FROM exams ANTI JOIN confirmed USING (exam_id)
"""

REFRESH_MONTHLY_SUMMARY = f"""
WITH {COMPLETE_EXAMS_CTE}
SELECT {utc_date_sql("month", "examined_at")} AS month, target, column_name, {SUMMARY_AGGREGATES}
FROM {unpivot_sql("complete", NUMERIC_COLUMNS, "examined_at", "target")} GROUP BY ALL
"""

NIGHTLY_EXAM_UPKEEP = f"""
WITH {SHEET_EXAMS_CTE}, {INTAKE_CTE}, {LATEST_FINDINGS_CTE}, offered AS (
    SELECT exam_id, examined_at, 1 AS source, {_NUMBERS} FROM intake JOIN findings USING (exam_id)
    WHERE findings.target IS NOT NULL
    UNION ALL
    SELECT exam_id, examined_at, 2, {_NUMBERS} FROM sheet_exams
    LEFT JOIN (SELECT exam_id, examined_at FROM exams) USING (exam_id)
    UNION ALL
    SELECT exam_id, examined_at, 3, {_NUMBERS} FROM exams
), kept AS (SELECT * FROM offered QUALIFY source = min(source) OVER (PARTITION BY exam_id))
SELECT {utc_date_sql("month", "examined_at")} AS month, target::INT AS target, count(*) AS n,
       count(*) FILTER (source = 1) AS n_intake, count(*) FILTER (source = 2) AS n_sheet,
       {expand_template("avg(@) AS @", NUMERIC_COLUMNS)}
FROM kept WHERE {IS_COMPLETE} AND target IN (0, 1, 2, 3, 4) GROUP BY 1, 2
"""
