"""DuckDB reference queries for the evaluation jobs."""

from auscult.plans.common_sql import (
    chi_square_tail_sql,
    class_metrics_sql,
    expand_template,
    overall_metrics_sql,
    utc_date_sql,
)

CASES_CTE = f"""logged AS (
    SELECT DISTINCT ON (case_id, model_name) *, {utc_date_sql("month", "scored_at")} AS month,
           prediction = label AS is_right
    FROM score_log WHERE label IS NOT NULL
), predicted AS (SELECT * FROM logged WHERE prediction IS NOT NULL),
rated AS (SELECT * FROM logged WHERE len(probability) = 5 AND len([1 FOR p IN probability IF NOT isnan(p)]) = 5)"""

MODEL_LEADERBOARD = f"""
WITH {CASES_CTE}
SELECT *, (row_number() OVER (ORDER BY accuracy DESC, model_name))::INT AS place
FROM {overall_metrics_sql("predicted", "model_name")}
"""

CONFUSION_MATRICES = f"""
WITH {CASES_CTE}
SELECT model_name, class::INT AS label,
       {expand_template("count(*) FILTER (c.label = class AND prediction = @) AS predicted_@", range(5))}
FROM (SELECT *, unnest(range(5)) AS class FROM predicted) c GROUP BY model_name, class
"""

PER_CLASS_METRICS = (
    f"WITH {CASES_CTE} SELECT * FROM {class_metrics_sql('predicted', 'model_name')}"
)

MONTHLY_MODEL_METRICS = f"""
WITH {CASES_CTE}, monthly AS {overall_metrics_sql("predicted", "model_name, month")}
SELECT m.*, earlier.accuracy AS previous_accuracy
FROM monthly m
LEFT JOIN monthly earlier ON earlier.model_name = m.model_name AND earlier.month + INTERVAL 1 MONTH = m.month
"""

SITE_BEST_MODEL = f"""
WITH {CASES_CTE}, per_model AS (
    SELECT site_id, model_name, count(*) AS n, count(*) FILTER (is_right) / count(*) AS accuracy
    FROM predicted GROUP BY ALL
)
SELECT site_id, site_name, (count(*) OVER (PARTITION BY site_id))::INT AS n_models, model_name, n, accuracy,
       lead(accuracy) OVER ranked AS runner_up_accuracy
FROM per_model LEFT JOIN sites USING (site_id)
WINDOW ranked AS (PARTITION BY site_id ORDER BY accuracy DESC, n DESC, model_name)
QUALIFY row_number() OVER ranked = 1
"""

PAIRED_MODEL_TEST = f"""
WITH {CASES_CTE}, tallies AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n,
           count(*) FILTER (a.is_right AND b.is_right) AS both_right,
           count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
           count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
           count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
           coalesce(pow(only_a_right - only_b_right, 2) / nullif(only_a_right + only_b_right, 0), 0) AS statistic
    FROM predicted a JOIN predicted b ON a.case_id = b.case_id AND a.model_name < b.model_name
    GROUP BY model_a, model_b
)
SELECT *, {chi_square_tail_sql("statistic", "1")} AS p_value FROM tallies
"""

CONFIDENCE_CALIBRATION = f"""
WITH {CASES_CTE}
SELECT model_name, least(9, floor(10 * probability[prediction + 1]))::INT AS bin, count(*) AS n,
       avg(probability[prediction + 1]) AS mean_confidence, avg(is_right::INT) AS accuracy
FROM rated WHERE prediction IS NOT NULL GROUP BY ALL
"""

AUC_ONE_VS_REST = f"""
WITH {CASES_CTE}, per_class AS (
    SELECT model_name, label AS truth, unnest(range(5)) AS class, unnest(probability) AS score FROM rated
), ranked AS (
    SELECT *, (rank() OVER scores + count(*) OVER scores) / 2 AS mid_rank FROM per_class
    WINDOW scores AS (PARTITION BY model_name, class ORDER BY score)
)
SELECT model_name, class::INT AS label, count(*) FILTER (truth = class) AS n_positive,
       count(*) FILTER (truth != class) AS n_negative,
       (sum(mid_rank) FILTER (truth = class) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * n_negative, 0) AS auc
FROM ranked GROUP BY model_name, class
"""

PRESENCE_ROC_CURVE = f"""
WITH {CASES_CTE}
SELECT DISTINCT model_name, probability[1] AS threshold,
       count(*) FILTER (label > 0) OVER flagged AS true_positives,
       count(*) FILTER (label = 0) OVER flagged AS false_positives,
       true_positives / nullif(count(*) FILTER (label > 0) OVER (PARTITION BY model_name), 0) AS true_positive_rate,
       false_positives / nullif(count(*) FILTER (label = 0) OVER (PARTITION BY model_name), 0) AS false_positive_rate
FROM rated WINDOW flagged AS (PARTITION BY model_name ORDER BY probability[1])
"""

PRESENCE_THRESHOLDS = f"""
WITH curve AS ({PRESENCE_ROC_CURVE}), points AS (
    SELECT model_name, threshold, true_positive_rate AS sensitivity, 1 - false_positive_rate AS specificity,
           true_positives / (true_positives + false_positives) AS "precision"
    FROM curve WHERE true_positive_rate + false_positive_rate IS NOT NULL
)
SELECT model_name, 'balanced' AS rule, * EXCLUDE model_name FROM points
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY round(sensitivity + specificity, 13) DESC, threshold) = 1
UNION ALL
SELECT model_name, 'screening', * EXCLUDE model_name FROM points WHERE sensitivity >= 0.95
QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY threshold) = 1
"""

SEVERITY_ERRORS = f"""
WITH {CASES_CTE}, by_chance AS (
    SELECT model_name, sum(a.n::DOUBLE * b.n * pow(label - prediction, 2)) AS disagreement
    FROM (SELECT model_name, label, count(*) AS n FROM predicted GROUP BY ALL) a
    JOIN (SELECT model_name, prediction, count(*) AS n FROM predicted GROUP BY ALL) b USING (model_name)
    GROUP BY model_name
)
SELECT model_name, count(*) AS n,
       count(*) FILTER (abs(prediction - label) = 1) AS n_one_off,
       count(*) FILTER (abs(prediction - label) > 1) AS n_further_off,
       count(*) FILTER (label > 0 AND prediction = 0) AS n_missed,
       count(*) FILTER (label = 0 AND prediction > 0) AS n_false_alarms,
       avg(prediction - label) AS mean_error, avg(abs(prediction - label)) AS mean_absolute_error,
       1 - count(*) * sum(pow(label - prediction, 2)) / nullif(min(disagreement), 0) AS kappa
FROM predicted JOIN by_chance USING (model_name) GROUP BY model_name
"""
