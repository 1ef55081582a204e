"""DuckDB reference query for the exploratory analysis overview."""

from auscult.clinical import CLINICAL_COLUMNS
from auscult.plans.common_sql import COMPLETE_EXAMS_CTE, IS_MISSING, expand_template

_CLASS_MEANS = ", ".join(f"avg(@) FILTER (target = {k}) AS mean_{k}" for k in range(5))

_COLUMN_OVERVIEW_TEMPLATE = f"""
SELECT '@' AS column_name, (SELECT count(*) FROM exams WHERE {IS_MISSING}) AS n_missing, count(*) AS n,
       avg(@) AS mean, stddev_samp(@) AS stddev, min(@)::DOUBLE AS min_value, max(@)::DOUBLE AS max_value,
       CASE WHEN min(@) < max(@) AND min(target) < max(target) THEN corr(@, target) END AS r_target, {_CLASS_MEANS}
FROM complete
"""

EXPLORE_EXAMS = f"WITH {COMPLETE_EXAMS_CTE} {expand_template(_COLUMN_OVERVIEW_TEMPLATE, CLINICAL_COLUMNS, 'UNION ALL')}"
