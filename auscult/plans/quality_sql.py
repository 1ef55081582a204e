"""DuckDB SQL equivalents of the data quality jobs."""

from auscult.clinical import (
    CLINICAL_COLUMNS,
    CLINICAL_TYPES,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    PLAUSIBLE_RANGES,
    VALID_CODES,
)
from auscult.plans.common_sql import (
    CAST_TO_DOUBLE,
    COMPLETE_EXAMS_CTE,
    HAS_VALUE,
    IS_COMPLETE,
    IS_MISSING,
    unpivot_sql,
    expand_template,
)

_MISSING_FLAGS_CTE = f"""flags AS (
    SELECT exam_id, site_id, {expand_template(f"{IS_MISSING}::INT AS @", CLINICAL_COLUMNS)},
           {expand_template(f"{IS_MISSING}::INT", CLINICAL_COLUMNS, " + ")} AS gaps
    FROM exams
)"""

_SOURCE_COLUMNS = """
SELECT '@' AS table_name, column_name, expected_type,
       CASE WHEN column_type = 'INTEGER' THEN 'int' WHEN column_type = 'VARCHAR' THEN 'string'
            WHEN column_type LIKE 'TIMESTAMP%' THEN 'timestamp' ELSE lower(column_type) END AS actual_type,
       CASE WHEN actual_type IS NULL THEN 'absent' WHEN expected_type IS NULL THEN 'extra'
            WHEN actual_type = expected_type THEN 'ok' ELSE 'other_type' END AS status,
       n_missing
FROM declared
FULL JOIN (DESCRIBE @) USING (column_name)
LEFT JOIN (
    SELECT * FROM (
        SELECT count(CASE WHEN COLUMNS(*) IS NULL
                            OR (typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan') THEN 1 END) AS '\\0'
        FROM @
    ) UNPIVOT (n_missing FOR column_name IN (COLUMNS(*)))
) USING (column_name)
"""

SCHEMA_CHECK = f"""
WITH declared (column_name, expected_type) AS (VALUES {expand_template("@", CLINICAL_TYPES.items())})
{expand_template(_SOURCE_COLUMNS, ["exams", "intake_exams", "sheet_rows"], "UNION ALL")}
"""

PREVIEW_EXAMS = f"SELECT exam_id, {expand_template('@', CLINICAL_COLUMNS)} FROM exams ORDER BY exam_id LIMIT 5"

MISSING_FLAGS = f"WITH {_MISSING_FLAGS_CTE} SELECT * EXCLUDE (site_id, gaps), gaps AS n_missing FROM flags"

MISSING_COUNTS = f"""
WITH {_MISSING_FLAGS_CTE}, per_column AS (
    SELECT column_name, count(value) AS n_cells, count(*) FILTER (value = 1) AS n_missing,
           count(*) FILTER (gaps = 0) AS n_cells_after, count(*) FILTER (gaps = 0 AND value = 1) AS n_missing_after
    FROM unnest({list(CLINICAL_COLUMNS)}) AS names (column_name)
    LEFT JOIN {unpivot_sql("flags", CLINICAL_COLUMNS, "gaps")} USING (column_name)
    GROUP BY column_name
)
SELECT * FROM per_column UNION ALL SELECT 'total', sum(COLUMNS(* EXCLUDE column_name))::BIGINT FROM per_column
"""

MISSING_PATTERNS = f"""
WITH {_MISSING_FLAGS_CTE}
SELECT concat_ws(',', {expand_template("CASE WHEN @ = 1 THEN '@' END", CLINICAL_COLUMNS)}) AS pattern, gaps AS n_columns,
       count(*) AS n_exams, count(*) / (SELECT count(*) FROM exams) AS share
FROM flags GROUP BY pattern, gaps
"""

DROPPED_ROWS_BIAS = f"""
WITH present AS (
    SELECT * FROM {unpivot_sql("exams", CLINICAL_COLUMNS, f"{IS_COMPLETE} AS kept")} WHERE {HAS_VALUE}
)
SELECT column_name, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
       avg(value) FILTER (kept) AS mean_kept, avg(value) FILTER (NOT kept) AS mean_dropped,
       CASE WHEN count(DISTINCT value) FILTER (kept) > 1 OR count(DISTINCT value) FILTER (NOT kept) > 1
            THEN (mean_dropped - mean_kept)
                 / sqrt((var_samp(value) FILTER (kept) + var_samp(value) FILTER (NOT kept)) / 2)
       END AS std_diff
FROM unnest({list(CLINICAL_COLUMNS)}) AS names (column_name) LEFT JOIN present USING (column_name)
GROUP BY column_name
"""

SITE_COMPLETENESS = f"""
WITH {_MISSING_FLAGS_CTE}, worst AS (
    SELECT site_id AS worst_site, column_name AS worst_column
    FROM {unpivot_sql("flags", CLINICAL_COLUMNS, "site_id")} WHERE value = 1 GROUP BY site_id, column_name
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY count(*) DESC, column_name) = 1
), per_site AS (
    SELECT site_id, site_name, count(exam_id) AS n_exams, count(*) FILTER (gaps = 0) AS n_complete,
           coalesce(sum(gaps), 0)::BIGINT AS n_missing_cells, n_complete / nullif(n_exams, 0) AS complete_share
    FROM flags FULL JOIN sites USING (site_id) GROUP BY site_id, site_name
)
SELECT per_site.*, worst_column FROM per_site LEFT JOIN worst ON site_id IS NOT DISTINCT FROM worst_site
"""

_PLAUSIBILITY_RULES = [
    *(
        f"('{name}', {low}, {high}, NULL)"
        for name, (low, high) in PLAUSIBLE_RANGES.items()
    ),
    *(
        f"('{name}', NULL, NULL, {list(codes)}::DOUBLE[])"
        for name, codes in VALID_CODES.items()
    ),
]

IMPLAUSIBLE_VALUES = f"""
WITH rules (column_name, low, high, codes) AS (VALUES {", ".join(_PLAUSIBILITY_RULES)})
SELECT column_name,
       CASE WHEN value < low THEN 'too_low' WHEN value > high THEN 'too_high'
            WHEN NOT list_contains(codes, value) THEN 'invalid_code' END AS problem,
       count(*) AS n_exams, count(DISTINCT site_id) AS n_sites, min(value) AS min_value, max(value) AS max_value
FROM {unpivot_sql("exams", FEATURE_COLUMNS, "site_id")} JOIN rules USING (column_name)
WHERE {HAS_VALUE} AND problem IS NOT NULL GROUP BY ALL
"""

CLEAN_EXAM_TABLE = f"""
WITH {COMPLETE_EXAMS_CTE}
SELECT exam_id, site_id, {expand_template("@::DOUBLE AS @", FEATURE_COLUMNS)}, target::DOUBLE AS label FROM complete
"""

_MEDIAN = "(SELECT median(@) FROM labelled) AS @_fill"
_MODE = "(SELECT @ FROM labelled WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) AS @_fill"

IMPUTE_EXAM_TABLE = f"""
WITH labelled AS (SELECT exam_id, site_id, {expand_template(CAST_TO_DOUBLE, CLINICAL_COLUMNS)} FROM exams WHERE target IS NOT NULL),
fills AS (SELECT {expand_template(_MEDIAN, NUMERIC_COLUMNS)}, {expand_template(_MODE, sorted({*FEATURE_COLUMNS} - {*NUMERIC_COLUMNS}))})
SELECT exam_id, site_id, {expand_template("coalesce(@, @_fill) AS @", FEATURE_COLUMNS)}, target AS label,
       {expand_template("(labelled.@ IS NULL AND @_fill IS NOT NULL)::INT", FEATURE_COLUMNS, " + ")} AS n_filled
FROM labelled, fills
"""
