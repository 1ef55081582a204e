"""DuckDB reference queries for the expected output of each streaming job once all rows have arrived."""

from auscult.clinical import CATEGORICAL_COLUMNS, FEATURE_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    COMPLETE_EXAMS_CTE,
    LATEST_FINDINGS_CTE,
    INTAKE_CTE,
    IS_MISSING,
    SUMMARY_AGGREGATES,
    unpivot_sql,
    expand_template,
    utc_date_sql,
)
from auscult.plans.evaluation_sql import CASES_CTE
from auscult.plans.ingest_sql import VALIDATED_LINES_CTE
from auscult.plans.scoring_sql import SCORED_CTE

STREAM_LOAD_CSV = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) FILTER (kind = 'accepted' AND gaps = 0) AS n_complete,
       count(*) FILTER (kind = 'accepted' AND gaps > 0) AS n_incomplete,
       count(*) FILTER (kind != 'accepted') AS n_rejected
FROM judged GROUP BY file_name
"""

STREAM_SCORE_INTAKE = f"""
WITH {SCORED_CTE} SELECT exam_id, model_id, prediction::DOUBLE AS prediction, list_max(chances) AS confidence FROM newest
"""

STREAM_DAILY_QUALITY = f"""
WITH {COMPLETE_EXAMS_CTE}, {INTAKE_CTE}, checked AS (
    SELECT {utc_date_sql("day", "examined_at")} AS day, {expand_template(f"{IS_MISSING}::INT", FEATURE_COLUMNS, " + ")} AS gaps,
           {expand_template(f"(NOT {IS_MISSING} AND @ NOT IN (SELECT @ FROM complete))", CATEGORICAL_COLUMNS, " OR ")} AS unseen
    FROM intake
)
SELECT day, count(*) AS n_exams, count(*) FILTER (gaps > 0) AS n_incomplete, sum(gaps)::BIGINT AS n_missing_cells,
       count(*) FILTER (unseen) AS n_unseen_code
FROM checked GROUP BY day
"""

STREAM_CLASS_SUMMARY = f"""
WITH {COMPLETE_EXAMS_CTE} SELECT target, column_name, {SUMMARY_AGGREGATES} FROM {unpivot_sql("complete", NUMERIC_COLUMNS, "target")} GROUP BY ALL
"""

STREAM_CONFUSION_COUNTS = f"""
WITH {CASES_CTE}
SELECT model_name, {utc_date_sql("week", "scored_at")} AS week, label, prediction, count(*) AS n FROM predicted GROUP BY ALL
"""

STREAM_LABEL_EXAMS = f"""
WITH {INTAKE_CTE}, {LATEST_FINDINGS_CTE},
tallies AS (SELECT exam_id, count(DISTINCT outcome_id) AS n_outcomes FROM outcomes GROUP BY ALL)
SELECT exam_id, site_id, examined_at, outcome_id, confirmed_at, target, n_outcomes
FROM intake JOIN findings USING (exam_id) JOIN tallies USING (exam_id)
"""
