"""DuckDB SQL equivalents of the CSV ingestion jobs."""

from auscult.clinical import CLINICAL_COLUMNS, CODED_COLUMNS
from auscult.plans.common_sql import expand_template, parse_number_sql, trim_sql

VALIDATED_LINES_CTE = f"""fields AS (
    SELECT *, [{trim_sql("field")} FOR field IN string_split(line, ',')] AS texts FROM csv_lines
), parsed AS (
    SELECT *, [{parse_number_sql("field")} FOR field IN texts] AS numbers,
           len([1 FOR field IN texts IF field IN ('', '?')]) AS gaps
    FROM fields
), judged AS (
    SELECT *, CASE WHEN texts = [''] THEN 'blank'
                   WHEN len(texts) != 14 THEN 'wrong_width'
                   WHEN list_count(numbers) + gaps != 14 THEN 'bad_value'
                   ELSE 'accepted' END AS kind
    FROM parsed
)"""

CSV_FILE_AUDIT = f"""
WITH {VALIDATED_LINES_CTE}
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank,
       count(*) FILTER (kind = 'wrong_width') AS n_wrong_width,
       count(*) FILTER (kind = 'bad_value') AS n_bad_value,
       count(*) FILTER (kind = 'accepted') AS n_accepted,
       min(line_no) FILTER (kind != 'accepted') AS first_rejected_line
FROM judged GROUP BY file_name
"""

_FIELDS = ", ".join(
    f"numbers[{index}] AS {name}"
    for index, name in enumerate(CLINICAL_COLUMNS, start=1)
)

LOAD_CSV_FILES = f"WITH {VALIDATED_LINES_CTE} SELECT file_name, {_FIELDS} FROM judged WHERE kind = 'accepted'"

EXAMS_FROM_CSV_FILES = f"""
WITH {VALIDATED_LINES_CTE}, files AS (
    SELECT file_name, min(landed_at) AS loaded_at, min(line_no) AS first_line, max(line_no) - first_line + 1 AS size
    FROM csv_lines GROUP BY file_name
), starts AS (
    SELECT *, sum(size) OVER (ORDER BY loaded_at, file_name) - size + 1 AS first_id FROM files
)
SELECT * REPLACE ({expand_template("CASE WHEN @ % 1 = 0 THEN try_cast(@ AS INT) END AS @", CODED_COLUMNS)},
                  CASE WHEN target IN (0, 1, 2, 3, 4) THEN try_cast(target AS INT) END AS target)
FROM (
    SELECT (first_id + line_no - first_line)::BIGINT AS exam_id, NULL::BIGINT AS site_id,
           NULL::TIMESTAMPTZ AS examined_at, loaded_at, {_FIELDS}
    FROM judged JOIN starts USING (file_name) WHERE kind = 'accepted')
"""
