"""DuckDB SQL equivalents of the profiling jobs."""

from auscult.clinical import CLINICAL_COLUMNS, FEATURE_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import COMPLETE_EXAMS_CTE, unpivot_sql, expand_template

SUMMARY_STATS = f"""
WITH {COMPLETE_EXAMS_CTE}
SELECT column_name, count(value) AS n, round(avg(value), 2) AS mean, round(stddev_samp(value), 2) AS stddev,
       round(min(value), 2) AS min_value, round(max(value), 2) AS max_value
FROM unnest({list(CLINICAL_COLUMNS)}) AS names (column_name)
LEFT JOIN {unpivot_sql("complete", CLINICAL_COLUMNS)} USING (column_name) GROUP BY column_name
"""

CLASS_DISTRIBUTION = f"""
WITH {COMPLETE_EXAMS_CTE} SELECT target, count(*) AS n, count(*) / sum(count(*)) OVER () AS share FROM complete GROUP BY target
"""

CLASS_MEANS = f"""
WITH {COMPLETE_EXAMS_CTE} SELECT target, count(*) AS n, {expand_template("avg(@) AS @", FEATURE_COLUMNS)} FROM complete GROUP BY target
"""

DISEASE_RATES_BY_AGE = f"""
WITH {COMPLETE_EXAMS_CTE}, bands AS (
    SELECT 10 * floor(age / 10) AS age_from, sex, count(*) AS n, count(*) FILTER (target > 0) AS n_diseased,
           n_diseased / n AS rate, pow(1.959963984540054, 2) / n AS t, sqrt(t * rate * (1 - rate) + t * t / 4) AS root
    FROM complete GROUP BY age_from, sex
)
SELECT * EXCLUDE (t, root), (rate + t / 2 - root) / (1 + t) AS rate_low, (rate + t / 2 + root) / (1 + t) AS rate_high
FROM bands
"""

AREA_CLASS_ROLLUP = f"""
WITH {COMPLETE_EXAMS_CTE}, placed AS (SELECT * FROM complete LEFT JOIN sites USING (site_id)), levels AS (
    SELECT 'site' AS level, * FROM placed
    UNION ALL SELECT 'area', * REPLACE (NULL AS site_id) FROM placed
    UNION ALL SELECT 'all', * REPLACE (NULL AS site_id, NULL AS area) FROM placed
)
SELECT level, area, site_id, target, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY level, area, site_id) AS share, {expand_template("avg(@) AS @", NUMERIC_COLUMNS)}
FROM levels GROUP BY level, area, site_id, target
"""

_AGES_CTE = f"""{COMPLETE_EXAMS_CTE}, ages AS (
    SELECT age, min(age) OVER () AS lo, max(age) OVER () AS hi,
           stddev_samp(age) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
    FROM complete
)"""

AGE_HISTOGRAM = f"""
WITH {_AGES_CTE}
SELECT bin::INT AS bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
       count(*) FILTER (bin = CASE WHEN lo = hi THEN 0 ELSE least(19, floor(20 * (age - lo) / (hi - lo))) END) AS n
FROM (SELECT *, unnest(range(20)) AS bin FROM ages) GROUP BY bin, lo, hi
"""

AGE_DENSITY = f"""
WITH {_AGES_CTE}, grid AS (
    SELECT *, lo + point * (hi - lo) / 199 AS x FROM (SELECT *, unnest(range(200)) AS point FROM ages WHERE lo < hi)
)
SELECT point::INT AS point, x AS age,
       avg(exp(-pow((x - grid.age) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))) AS density,
       density * count(*) * (hi - lo) / 20 AS scaled_count
FROM grid GROUP BY point, x, lo, hi
"""

_OUTLIER_FENCES_CTE = f"""{COMPLETE_EXAMS_CTE}, measured AS {unpivot_sql("complete", ["trestbps", "chol", "thalach"], "exam_id", "target")},
boxes AS (
    SELECT column_name, target, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM measured GROUP BY ALL
), fenced AS (
    SELECT *, CASE WHEN value < q1 - 1.5 * (q3 - q1) THEN 'low'
                   WHEN value > q3 + 1.5 * (q3 - q1) THEN 'high' END AS side
    FROM measured JOIN boxes USING (column_name, target)
)"""

BOX_STATS = f"""
WITH {_OUTLIER_FENCES_CTE}
SELECT column_name, target, count(*) AS n, least(q1, min(value) FILTER (side IS NULL)) AS low_whisker, q1, median, q3,
       greatest(q3, max(value) FILTER (side IS NULL)) AS high_whisker, count(side) AS n_outliers
FROM fenced GROUP BY column_name, target, q1, median, q3
"""

BOX_OUTLIERS = f"WITH {_OUTLIER_FENCES_CTE} SELECT exam_id, column_name, target, value, side FROM fenced WHERE side IS NOT NULL"
