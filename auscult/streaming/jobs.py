"""Streaming jobs. Each returns its output table and resumes from its checkpoint if rerun with the same ``out_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import (
    CATEGORICAL_COLUMNS,
    CLINICAL_COLUMNS,
    FEATURE_COLUMNS,
    NUMERIC_COLUMNS,
    TARGET,
)
from auscult.functions.dates import utc_day, utc_week
from auscult.functions.missing import count_missing, is_complete
from auscult.models import released
from auscult.operators.categories import flag_unseen_codes, distinct_codes
from auscult.operators.moments import compute_column_moments, summarise_moments
from auscult.runtime import resolve_output_folder
from auscult.sources.csv import DeliveryStore
from auscult.sources.tables import (
    read_complete_exams,
    read_released_models,
    stream_table,
)
from auscult.streaming.runner import (
    append_to_table,
    deduplicate_stream,
    run_stream,
    upsert_into_table,
)


def stream_load_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest CSV lines, quarantine invalid ones, and count the complete, incomplete and rejected lines per file."""
    folder = f"{resolve_output_folder(spark, out_dir)}/streamed_deliveries"
    store = DeliveryStore(spark, folder)
    run_stream(
        stream_table(spark, data_dir, "csv_lines", folder),
        "append",
        f"{folder}/progress",
        store.load_batch,
    )
    totals = (
        F.sum(name).alias(name) for name in ("n_complete", "n_incomplete", "n_rejected")
    )
    return store.ledger().groupBy("file_name").agg(*totals)


def stream_score_intake(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each intake exam once as it arrives, using the latest model available at job start."""
    folder = resolve_output_folder(spark, out_dir)
    exams = stream_table(spark, data_dir, "intake_exams", folder)
    scored = released.score(
        released.with_latest_model(exams, read_released_models(spark, data_dir))
    )
    scored = scored.select(
        "exam_id",
        "model_id",
        "prediction",
        F.array_max("probability").alias("confidence"),
    )
    return append_to_table(
        deduplicate_stream(scored, ["exam_id"]), folder, "intake_scores"
    )


def stream_daily_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count intake exams with missing values and those with codes unseen in training, per examination day."""
    folder = resolve_output_folder(spark, out_dir)
    known_codes = distinct_codes(
        read_complete_exams(spark, data_dir), CATEGORICAL_COLUMNS
    )
    flagged = flag_unseen_codes(
        stream_table(spark, data_dir, "intake_exams", folder),
        CATEGORICAL_COLUMNS,
        known_codes,
    ).select(
        "exam_id",
        utc_day("examined_at").alias("day"),
        count_missing(FEATURE_COLUMNS).alias("gaps"),
        "has_unseen_code",
    )
    by_day = deduplicate_stream(flagged, ["exam_id"]).groupBy("day")
    daily_counts = by_day.agg(
        F.count("*").alias("n_exams"),
        F.count_if(F.col("gaps") > 0).alias("n_incomplete"),
        F.sum("gaps").alias("n_missing_cells"),
        F.count_if("has_unseen_code").alias("n_unseen_code"),
    )
    return upsert_into_table(daily_counts, folder, "daily_quality", ["day"])


def stream_class_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update summary statistics of the numeric columns per severity class as complete exams are loaded."""
    folder = resolve_output_folder(spark, out_dir)
    exams = stream_table(spark, data_dir, "exams", folder).filter(
        is_complete(CLINICAL_COLUMNS)
    )
    summary = summarise_moments(
        compute_column_moments(exams, NUMERIC_COLUMNS, [TARGET])
    )
    return upsert_into_table(summary, folder, "class_summary", [TARGET, "column_name"])


def stream_confusion_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each classifier's weekly confusion matrix counts as scored cases arrive."""
    folder = resolve_output_folder(spark, out_dir)
    group_cols = ["model_name", "week", "label", "prediction"]
    score_log = stream_table(spark, data_dir, "score_log", folder).filter(
        "label IS NOT NULL AND prediction IS NOT NULL"
    )
    cases = score_log.withColumn("week", utc_week("scored_at")).select(
        "case_id", *group_cols
    )
    counts = (
        deduplicate_stream(cases, ["case_id", "model_name"])
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n"))
    )
    return upsert_into_table(counts, folder, "weekly_confusion", group_cols)


def stream_label_exams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match exams with findings, regardless of arrival order, and keep the latest label for each exam.

    The streams are unioned and aggregated by exam. A stream-stream join would keep all rows in state indefinitely.
    """
    folder = resolve_output_folder(spark, out_dir)
    exams = stream_table(spark, data_dir, "intake_exams", folder)
    exams = exams.selectExpr("exam_id", "struct(site_id, examined_at) AS exam")
    outcomes = deduplicate_stream(
        stream_table(spark, data_dir, "outcomes", folder), ["outcome_id"]
    )
    findings = outcomes.selectExpr(
        "exam_id", "struct(confirmed_at, outcome_id, target) AS finding"
    )
    labels = (
        exams.unionByName(findings, allowMissingColumns=True)
        .groupBy("exam_id")
        .agg(
            F.max("exam").alias("exam"),
            F.max("finding").alias("latest"),
            F.count("finding").alias("n_outcomes"),
        )
        .filter("exam IS NOT NULL AND latest IS NOT NULL")
        .select(
            "exam_id",
            "exam.*",
            "latest.outcome_id",
            "latest.confirmed_at",
            "latest.target",
            "n_outcomes",
        )
    )
    return upsert_into_table(labels, folder, "exam_labels", ["exam_id"])


JOBS = (
    stream_load_csv,
    stream_score_intake,
    stream_daily_quality,
    stream_class_summary,
    stream_confusion_counts,
    stream_label_exams,
)
