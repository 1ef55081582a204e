"""DuckDB SQL equivalents of the jobs that score with released models."""

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    LATEST_FINDINGS_CTE,
    HAS_MEASURES,
    INTAKE_CTE,
    expand_template,
    overall_metrics_sql,
)

_INDICATORS = """[coalesce(code = @, false)::DOUBLE FOR code IN @_codes]
    || [(NOT coalesce(list_contains(@_codes, @), false))::DOUBLE]"""
_SCALED = ", ".join(
    f"coalesce(({name} - means[{i}]) / nullif(stddevs[{i}], 0), 0)"
    for i, name in enumerate(NUMERIC_COLUMNS, start=1)
)

SCORED_CTE = f"""{INTAKE_CTE}, encoded AS (
    SELECT *, CASE WHEN {HAS_MEASURES} THEN {expand_template(_INDICATORS, CATEGORICAL_COLUMNS, " || ")} || [{_SCALED}] END AS features
    FROM (SELECT *, unnest((SELECT list(model_id) FROM released_models)) AS model_id FROM intake)
    JOIN released_models USING (model_id)
), summed AS (
    SELECT *, [intercepts[k] + list_sum([pair[1] * pair[2] FOR pair IN list_zip(weights[k], features)])
               FOR k IN range(1, 6)] AS scores
    FROM encoded
), raised AS (
    SELECT *, [exp(score - list_max(scores)) FOR score IN scores] AS odds FROM summed
), scored AS (
    SELECT exam_id, site_id, model_id, [odd / list_sum(odds) FOR odd IN odds] AS chances,
           CASE WHEN features IS NOT NULL THEN list_position(scores, list_max(scores)) - 1 END AS prediction
    FROM raised
), newest AS (SELECT * FROM scored WHERE model_id = (SELECT max(model_id) FROM released_models))"""

RELEASED_CLASS_PROBABILITIES = f"""
WITH {SCORED_CTE}
SELECT exam_id, target::INT AS target, chances[target + 1] AS probability, target = prediction AS is_predicted
FROM (SELECT *, unnest(range(5)) AS target FROM newest)
"""

SITE_HIGHEST_RISK = f"""
WITH {SCORED_CTE}
SELECT site_id, (row_number() OVER (PARTITION BY site_id ORDER BY chances[1], exam_id))::INT AS place, exam_id,
       chances[1] AS healthy_probability
FROM newest WHERE prediction IS NOT NULL QUALIFY place <= 10
"""

RELEASED_MODEL_BACKTEST = f"""
WITH {SCORED_CTE}, {LATEST_FINDINGS_CTE}, judged AS (
    SELECT model_id, target AS label, prediction FROM scored JOIN findings USING (exam_id)
    WHERE target IS NOT NULL AND prediction IS NOT NULL
)
SELECT model_id, coalesce(n, 0) AS n, accuracy, f1
FROM released_models LEFT JOIN {overall_metrics_sql("judged", "model_id")} USING (model_id)
"""

_FEATURE_OFFSETS = [
    "0",
    *(
        expand_template("len(@_codes) + 1", CATEGORICAL_COLUMNS[: i + 1], " + ")
        for i in range(len(CATEGORICAL_COLUMNS))
    ),
]
_FEATURE_OFFSETS += [
    f"{_FEATURE_OFFSETS[-1]} + {i + 1}" for i in range(len(NUMERIC_COLUMNS))
]
_CONTRIBUTIONS = ", ".join(
    f"list_sum(parts[{start_offset} + 1 : {end_offset}]) AS {name}"
    for name, start_offset, end_offset in zip(
        (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS), _FEATURE_OFFSETS, _FEATURE_OFFSETS[1:]
    )
)

EXPLAIN_RELEASED_SCORES = f"""
WITH {SCORED_CTE}, chosen AS (
    SELECT *, CASE WHEN features IS NOT NULL THEN list_position(scores[2:], list_max(scores[2:])) END AS k
    FROM summed WHERE model_id = (SELECT max(model_id) FROM released_models)
), split AS (
    SELECT *, [slot[1] * (slot[2] - slot[3]) FOR slot IN list_zip(features, weights[k + 1], weights[1])] AS parts
    FROM chosen
)
SELECT exam_id, k::INT AS disease_class, scores[k + 1] - scores[1] AS log_odds,
       intercepts[k + 1] - intercepts[1] AS baseline, {_CONTRIBUTIONS}
FROM split
"""
