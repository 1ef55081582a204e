"""DuckDB SQL equivalents of the feature engineering jobs."""

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from auscult.plans.common_sql import (
    COMPLETE_EXAMS_CTE,
    HAS_MEASURES,
    INTAKE_CTE,
    IS_COMPLETE,
    RANKING_CTE,
    expand_template,
)

_CODE_COUNT = "(SELECT count(*) FROM ranking WHERE column_name = '@')"
_POSITION = "(SELECT position FROM ranking WHERE column_name = '@' AND code = e.@)"
_INDEX = f"coalesce({_POSITION}, {_CODE_COUNT})::INT AS @_index"
_STDDEV = "(SELECT stddev_samp(@) FROM complete HAVING min(@) < max(@))"
_STANDARDISED = f"coalesce((e.@ - (SELECT avg(@) FROM complete)) / {_STDDEV}, 0)"


def _encode_features_sql(table: str, extra_slots: int, scaling_template: str) -> str:
    one_hot_sql = expand_template(
        f"[(slot = @_index)::DOUBLE FOR slot IN range(@_codes + {extra_slots})]",
        CATEGORICAL_COLUMNS,
        " || ",
    )
    return f"""(
    SELECT *, CASE WHEN {HAS_MEASURES} THEN {one_hot_sql} || scaled END AS features
    FROM (
        SELECT *, {expand_template(_INDEX, CATEGORICAL_COLUMNS)}, {expand_template(f"{_CODE_COUNT} AS @_codes", CATEGORICAL_COLUMNS)},
               [{expand_template(scaling_template, NUMERIC_COLUMNS)}] AS scaled
        FROM {table} e))"""


CATEGORY_RANKING = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE} SELECT column_name, code::VARCHAR AS category, n, position AS category_index FROM ranking
"""

FEATURE_SLOTS = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE}, slots AS (
    SELECT column_name, 'code' AS kind, code::VARCHAR AS category, position FROM ranking
    UNION ALL SELECT unnest({list(CATEGORICAL_COLUMNS)}), 'unknown', NULL, NULL
    UNION ALL SELECT unnest({list(NUMERIC_COLUMNS)}), 'measure', NULL, NULL
)
SELECT (row_number() OVER layout - 1)::INT AS slot, column_name, kind, category
FROM slots WHERE EXISTS (SELECT * FROM complete)
WINDOW layout AS (ORDER BY list_position({[*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS]}, column_name), position NULLS LAST)
"""

STANDARDISE_MEASURES = f"WITH {COMPLETE_EXAMS_CTE} SELECT exam_id, {expand_template(f'{_STANDARDISED} AS @', NUMERIC_COLUMNS)} FROM complete e"

BUILD_FEATURE_TABLE = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE}
SELECT exam_id, cp_index, thal_index, slope_index, features, target::DOUBLE AS label
FROM {_encode_features_sql("complete", 1, _STANDARDISED)}
"""

STRICT_FEATURE_VECTORS = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE} SELECT exam_id, features FROM {_encode_features_sql("complete", -1, f"coalesce(e.@ / {_STDDEV}, 0)")}
"""

ENCODE_NEW_EXAMS = f"""
WITH {COMPLETE_EXAMS_CTE}, {RANKING_CTE}, {INTAKE_CTE}
SELECT exam_id, cp_index, thal_index, slope_index, features FROM {_encode_features_sql("intake", 1, _STANDARDISED)}
"""

EXTEND_FEATURE_TABLE = f"""
WITH usable AS (SELECT * FROM exams WHERE {IS_COMPLETE}),
complete AS (SELECT * FROM usable WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '2024-01-01')), {RANKING_CTE}
SELECT exam_id, cp_index, thal_index, slope_index, features, target::DOUBLE AS label
FROM {_encode_features_sql("usable", 1, _STANDARDISED)} WHERE EXISTS (SELECT * FROM complete)
"""
