"""DuckDB SQL equivalents of the spreadsheet jobs."""

from auscult.clinical import CATEGORICAL_COLUMNS, CLINICAL_COLUMNS
from auscult.plans.common_sql import (
    COMPLETE_EXAMS_CTE,
    RANKING_CTE,
    unpivot_sql,
    expand_template,
    parse_number_sql,
    trim_sql,
)

_TRIMMED_TEXT_CTE = f"texts AS (SELECT * REPLACE ({expand_template(trim_sql('@') + ' AS @', CLINICAL_COLUMNS)}) FROM sheet_rows)"

_PARSED_NUMBER = parse_number_sql("@")
_CAST_FAILED = f"(coalesce(@, '') NOT IN ('', '?') AND {_PARSED_NUMBER} IS NULL)"
_CANONICAL = f"""CASE WHEN {_PARSED_NUMBER} % 1 = 0 AND abs({_PARSED_NUMBER}) < 1e15 THEN ({_PARSED_NUMBER})::BIGINT::VARCHAR
                      WHEN @ NOT IN ('', '?') THEN lower(@) END AS @"""
_CANONICAL_KEEP_PLACEHOLDER = _CANONICAL.replace("NOT IN ('', '?')", "!= ''")

SHEET_EXAMS_CTE = f"""{_TRIMMED_TEXT_CTE}, sheet_exams AS (
    SELECT exam_id, site_id, {expand_template(f"{_PARSED_NUMBER} AS @", CLINICAL_COLUMNS)} FROM texts WHERE exam_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY exam_id ORDER BY saved_at DESC, row_id DESC) = 1
)"""

CAST_SHEET_CELLS = f"""
WITH {_TRIMMED_TEXT_CTE}
SELECT row_id, {expand_template(f"{_PARSED_NUMBER} AS @", CLINICAL_COLUMNS)},
       {expand_template(f"{_CAST_FAILED}::INT", CLINICAL_COLUMNS, " + ")} AS n_failed
FROM texts
"""

SHEET_CAST_AUDIT = f"""
WITH {_TRIMMED_TEXT_CTE}, judged AS (
    SELECT *, {parse_number_sql("value")} AS parsed, {expand_template(_CAST_FAILED, ["value"])} AS failed FROM {unpivot_sql("texts", CLINICAL_COLUMNS)}
), commonest AS (
    SELECT column_name, value AS top_failed, count(*) AS times FROM judged WHERE failed GROUP BY column_name, value
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY times DESC, value) = 1
)
SELECT column_name, count(*) FILTER (parsed IS NULL AND NOT failed) AS n_blank, count(parsed) AS n_number,
       count(*) FILTER (failed) AS n_failed, count(*) FILTER (parsed % 1 = 0) AS n_whole,
       top_failed, coalesce(times, 0) AS n_top_failed
FROM unnest({list(CLINICAL_COLUMNS)}) AS names (column_name)
LEFT JOIN judged USING (column_name) LEFT JOIN commonest USING (column_name)
GROUP BY column_name, top_failed, times
"""

CANONICAL_CATEGORIES = f"WITH {_TRIMMED_TEXT_CTE} SELECT row_id, {expand_template(_CANONICAL, ['sex', *CATEGORICAL_COLUMNS])} FROM texts"

CATEGORY_FALLBACK = f"""
WITH {_TRIMMED_TEXT_CTE}, {COMPLETE_EXAMS_CTE}, {RANKING_CTE}, canonical AS (SELECT row_id, {expand_template(_CANONICAL_KEEP_PLACEHOLDER, CATEGORICAL_COLUMNS)} FROM texts),
settled AS (
    SELECT row_id, c.column_name, known.code IS NULL AND rule.code IS NOT NULL AS aliased,
           coalesce(known.code::VARCHAR, rule.code::VARCHAR, 'unknown') AS result
    FROM {unpivot_sql("canonical", CATEGORICAL_COLUMNS, "row_id")} c
    LEFT JOIN ranking known ON known.column_name = c.column_name AND known.code::VARCHAR = c.value
    LEFT JOIN code_aliases rule ON rule.column_name = c.column_name AND rule.spelling = c.value
)
SELECT row_id, {expand_template("min(result) FILTER (column_name = '@') AS @", CATEGORICAL_COLUMNS)},
       (count(*) FILTER (aliased))::INT AS n_aliased, (count(*) FILTER (result = 'unknown'))::INT AS n_unknown
FROM settled GROUP BY row_id
"""
