"""Compare every job that can be expressed in SQL with its reference query in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from auscult.plans import (
    evaluation,
    evaluation_sql,
    explore,
    explore_sql,
    features,
    features_sql,
    monitoring,
    monitoring_sql,
    profile,
    profile_sql,
    quality,
    quality_sql,
    relations,
    relations_sql,
    scoring,
    scoring_sql,
    sheets,
    sheets_sql,
    upkeep,
    upkeep_sql,
)
from auscult.streaming import jobs as streams
from auscult.streaming import jobs_sql as streams_sql
from tests import samples
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql

DATA_DIR_FIXTURES = [
    "small_dir",
    "awkward_dir",
    "scattered_dir",
    "constant_dir",
    "empty_dir",
]

JOB_SQL = {
    quality.schema_check: quality_sql.SCHEMA_CHECK,
    quality.preview_exams: quality_sql.PREVIEW_EXAMS,
    quality.missing_flags: quality_sql.MISSING_FLAGS,
    quality.missing_counts: quality_sql.MISSING_COUNTS,
    quality.missing_patterns: quality_sql.MISSING_PATTERNS,
    quality.dropped_rows_bias: quality_sql.DROPPED_ROWS_BIAS,
    quality.site_completeness: quality_sql.SITE_COMPLETENESS,
    quality.implausible_values: quality_sql.IMPLAUSIBLE_VALUES,
    quality.clean_exam_table: quality_sql.CLEAN_EXAM_TABLE,
    quality.impute_exam_table: quality_sql.IMPUTE_EXAM_TABLE,
    sheets.cast_sheet_cells: sheets_sql.CAST_SHEET_CELLS,
    sheets.sheet_cast_audit: sheets_sql.SHEET_CAST_AUDIT,
    sheets.canonical_categories: sheets_sql.CANONICAL_CATEGORIES,
    sheets.category_fallback: sheets_sql.CATEGORY_FALLBACK,
    upkeep.merge_sheet_rows: upkeep_sql.MERGE_SHEET_ROWS,
    upkeep.append_confirmed_exams: upkeep_sql.APPEND_CONFIRMED_EXAMS,
    upkeep.refresh_monthly_summary: upkeep_sql.REFRESH_MONTHLY_SUMMARY,
    upkeep.nightly_exam_upkeep: upkeep_sql.NIGHTLY_EXAM_UPKEEP,
    profile.summary_stats: profile_sql.SUMMARY_STATS,
    profile.class_distribution: profile_sql.CLASS_DISTRIBUTION,
    profile.class_means: profile_sql.CLASS_MEANS,
    profile.disease_rates_by_age: profile_sql.DISEASE_RATES_BY_AGE,
    profile.area_class_rollup: profile_sql.AREA_CLASS_ROLLUP,
    profile.age_histogram: profile_sql.AGE_HISTOGRAM,
    profile.age_density: profile_sql.AGE_DENSITY,
    profile.box_stats: profile_sql.BOX_STATS,
    profile.box_outliers: profile_sql.BOX_OUTLIERS,
    relations.correlation_matrix: relations_sql.CORRELATION_MATRIX,
    relations.pairwise_correlation: relations_sql.PAIRWISE_CORRELATION,
    relations.sex_class_crosstab: relations_sql.SEX_CLASS_CROSSTAB,
    relations.anova_by_class: relations_sql.ANOVA_BY_CLASS,
    relations.kruskal_by_class: relations_sql.KRUSKAL_BY_CLASS,
    relations.chi_square_by_class: relations_sql.CHI_SQUARE_BY_CLASS,
    relations.chi_square_cells: relations_sql.CHI_SQUARE_CELLS,
    relations.site_association_tests: relations_sql.SITE_ASSOCIATION_TESTS,
    explore.explore_exams: explore_sql.EXPLORE_EXAMS,
    features.category_ranking: features_sql.CATEGORY_RANKING,
    features.feature_slots: features_sql.FEATURE_SLOTS,
    features.standardise_measures: features_sql.STANDARDISE_MEASURES,
    features.build_feature_table: features_sql.BUILD_FEATURE_TABLE,
    features.extend_feature_table: features_sql.EXTEND_FEATURE_TABLE,
    features.strict_feature_vectors: features_sql.STRICT_FEATURE_VECTORS,
    features.encode_new_exams: features_sql.ENCODE_NEW_EXAMS,
    monitoring.intake_drift: monitoring_sql.INTAKE_DRIFT,
    monitoring.unseen_category_report: monitoring_sql.UNSEEN_CATEGORY_REPORT,
    monitoring.category_mapping_check: monitoring_sql.CATEGORY_MAPPING_CHECK,
    scoring.released_class_probabilities: scoring_sql.RELEASED_CLASS_PROBABILITIES,
    scoring.explain_released_scores: scoring_sql.EXPLAIN_RELEASED_SCORES,
    scoring.site_highest_risk: scoring_sql.SITE_HIGHEST_RISK,
    scoring.released_model_backtest: scoring_sql.RELEASED_MODEL_BACKTEST,
    evaluation.model_leaderboard: evaluation_sql.MODEL_LEADERBOARD,
    evaluation.confusion_matrices: evaluation_sql.CONFUSION_MATRICES,
    evaluation.per_class_metrics: evaluation_sql.PER_CLASS_METRICS,
    evaluation.severity_errors: evaluation_sql.SEVERITY_ERRORS,
    evaluation.monthly_model_metrics: evaluation_sql.MONTHLY_MODEL_METRICS,
    evaluation.site_best_model: evaluation_sql.SITE_BEST_MODEL,
    evaluation.paired_model_test: evaluation_sql.PAIRED_MODEL_TEST,
    evaluation.confidence_calibration: evaluation_sql.CONFIDENCE_CALIBRATION,
    evaluation.auc_one_vs_rest: evaluation_sql.AUC_ONE_VS_REST,
    evaluation.presence_roc_curve: evaluation_sql.PRESENCE_ROC_CURVE,
    evaluation.presence_thresholds: evaluation_sql.PRESENCE_THRESHOLDS,
    streams.stream_load_csv: streams_sql.STREAM_LOAD_CSV,
    streams.stream_score_intake: streams_sql.STREAM_SCORE_INTAKE,
    streams.stream_daily_quality: streams_sql.STREAM_DAILY_QUALITY,
    streams.stream_class_summary: streams_sql.STREAM_CLASS_SUMMARY,
    streams.stream_confusion_counts: streams_sql.STREAM_CONFUSION_COUNTS,
    streams.stream_label_exams: streams_sql.STREAM_LABEL_EXAMS,
}


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory) -> str:
    """Write the edge-case tables in reverse row order, split round-robin across several files."""
    data_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in samples.make_edge_case_tables().items():
        for file_index in range(3):
            samples.append_table_file(data_dir, name, rows[::-1][file_index::3])
    return str(data_dir)


@pytest.fixture(scope="module")
def as_if_huge(spark) -> SparkSession:
    session = spark.newSession()
    for name, value in LARGE_DATA_CONF.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="module", params=list(JOB_SQL))
def comparisons(spark, as_if_huge, request) -> dict[str, Future]:
    """Compare a job with its SQL on all datasets concurrently. `scattered_dir` uses the large-table code paths."""
    job = request.param

    def compare(fixture_name: str, data_dir: str) -> None:
        session = as_if_huge if fixture_name == "scattered_dir" else spark
        assert_matches_sql(job(session, data_dir), JOB_SQL[job], data_dir)

    # Starting a stream temporarily changes its session's config, so streaming jobs run sequentially.
    with ThreadPoolExecutor(
        1 if job in streams.JOBS else len(DATA_DIR_FIXTURES)
    ) as pool:
        return {
            name: pool.submit(compare, name, request.getfixturevalue(name))
            for name in DATA_DIR_FIXTURES
        }


@pytest.mark.parametrize("tables", DATA_DIR_FIXTURES)
def test_job_matches_reference_sql(comparisons, tables):
    comparisons[tables].result()
