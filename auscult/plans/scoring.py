"""Batch scoring of new exams with saved and released models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.clinical import NUMERIC_COLUMNS, N_CLASSES, TARGET
from auscult.functions.missing import is_complete
from auscult.models import released
from auscult.models.classifiers import (
    Model,
    NoTrainingRows,
    fit_model,
    logistic_regression,
)
from auscult.operators.metrics import compute_confusion_counts, compute_overall_metrics
from auscult.operators.schema import validate_numeric_columns
from auscult.plans.holdout import (
    EXAM_KEY,
    PREDICTIONS_SCHEMA,
    empty_if_untrainable,
    has_valid_target,
    evaluate_predictions,
    read_labelled_exams,
    with_severity_label,
)
from auscult.plans.upkeep import read_confirmed_exams
from auscult.runtime import create_local_dataframe, resolve_output_folder
from auscult.sources.stored import StoredTable, publish_table, publish_report
from auscult.sources.tables import (
    LOCAL_RELEASES,
    SCHEMAS,
    to_ddl,
    read_intake_exams,
    read_released_models,
    read_table,
)

EXAMS_PER_SITE = 10


def score_with_saved_model(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a saved model's predictions for the intake exams, each with a ``status`` indicating its reliability."""
    scored = Model.load(spark, model_dir).score(
        read_intake_exams(spark, data_dir), with_status=True
    )
    predictions = scored.select("exam_id", "status", "prediction", "probability")
    return publish_table(
        predictions, resolve_output_folder(spark, out_dir), "intake_predictions"
    )


@empty_if_untrainable(
    "exam_id bigint, status string, prediction double, probability array<double>"
)
def score_new_exams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model on all complete exams, then score the intake exams with the reloaded model."""
    output_folder = resolve_output_folder(spark, out_dir)
    fit_model(
        read_labelled_exams(spark, data_dir), logistic_regression(), EXAM_KEY
    ).save(spark, f"{output_folder}/model")
    return score_with_saved_model(
        spark, data_dir, f"{output_folder}/model", output_folder
    )


def evaluate_model(
    spark: SparkSession, data_dir: str, model_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Evaluate any saved model on the labelled exams in ``data_dir``, without retraining or modifying it."""
    return _evaluate(
        Model.load(spark, model_dir),
        read_table(spark, data_dir, "exams"),
        resolve_output_folder(spark, out_dir),
    )


def evaluate_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save the logistic model, then evaluate the reloaded model on intake exams with a confirmed finding."""
    output_folder = resolve_output_folder(spark, out_dir)
    try:
        fit_model(
            read_labelled_exams(spark, data_dir), logistic_regression(), EXAM_KEY
        ).save(spark, f"{output_folder}/model")
    except NoTrainingRows:
        return _report_predictions(
            create_local_dataframe(spark, [], PREDICTIONS_SCHEMA), output_folder
        )
    return _evaluate(
        Model.load(spark, f"{output_folder}/model"),
        read_confirmed_exams(spark, data_dir),
        output_folder,
    )


def _evaluate(model: Model, exams: DataFrame, output_folder: str) -> DataFrame:
    """Evaluate on exams with a valid target and all numeric features, including those with unseen or missing codes."""
    spec = model.encoding.spec
    valid_exams = validate_numeric_columns(exams, [*spec.inputs, TARGET]).filter(
        has_valid_target() & is_complete(spec.measures)
    )
    scored = model.score(with_severity_label(valid_exams))
    return _report_predictions(
        scored.select("exam_id", "label", "prediction", "probability"), output_folder
    )


def _report_predictions(predictions: DataFrame, output_folder: str) -> DataFrame:
    return publish_report(
        evaluate_predictions(
            publish_table(predictions, output_folder, "predictions"), output_folder
        ),
        output_folder,
        "metrics",
    )


@empty_if_untrainable(to_ddl(SCHEMAS["released_models"]))
def release_logistic_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit the logistic model on all complete exams, release it under the next model id and return its catalogue row.

    If ``out_dir`` is the data folder, subsequent scoring runs read this release alongside the delivered models.
    If the training data is unchanged since the last release, that release is returned and nothing is appended.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    exams = read_labelled_exams(spark, data_dir)
    local_releases = StoredTable(spark, f"{output_folder}/{LOCAL_RELEASES}")
    data_fingerprint = list(
        exams.agg(
            F.count("*"), F.bit_xor(F.xxhash64(*EXAM_KEY, "label", *released.INPUTS))
        ).first()
    )
    if local_releases.notes().get("trained_on") != data_fingerprint:
        model_id = (
            read_released_models(spark, data_dir, output_folder)
            .agg(F.max("model_id"))
            .first()[0]
            or 0
        ) + 1
        row = released.to_catalogue_row(
            model_id, fit_model(exams, logistic_regression(), EXAM_KEY)
        )
        local_releases.append(
            create_local_dataframe(spark, [row], to_ddl(SCHEMAS["released_models"])),
            trained_on=data_fingerprint,
            newest=model_id,
        )
    return local_releases.read().filter(
        F.col("model_id") == local_releases.notes()["newest"]
    )


def released_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class probabilities of each intake exam under the latest released model.

    An exam with a missing numeric feature still produces five rows, with null probabilities.
    """
    scored = released.score(_read_intake_with_latest_model(spark, data_dir))
    probabilities = F.coalesce(
        "probability", F.array_repeat(F.lit(None).cast("double"), N_CLASSES)
    )
    exploded = scored.select(
        "exam_id",
        "prediction",
        F.posexplode(probabilities).alias(TARGET, "probability"),
    )
    return exploded.withColumn(
        "is_predicted", F.col(TARGET) == F.col("prediction")
    ).drop("prediction")


def explain_released_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the disease log-odds per intake exam, under the latest released model."""
    return released.explain(
        _read_intake_with_latest_model(spark, data_dir), keep=["exam_id"]
    )


def site_highest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten intake exams per site with the lowest healthy probability under the latest released model.

    Spark keeps only the top ten per site in each task before the shuffle, so large sites do not cause shuffle skew.
    """
    scored = released.score(
        _read_intake_with_latest_model(spark, data_dir).filter(
            is_complete(NUMERIC_COLUMNS)
        )
    )
    healthy_probabilities = scored.select(
        "site_id", "exam_id", F.col("probability")[0].alias("healthy_probability")
    )
    risk_rank = F.row_number().over(
        Window.partitionBy("site_id").orderBy("healthy_probability", "exam_id")
    )
    ranked = healthy_probabilities.select(
        "site_id", risk_rank.alias("place"), "exam_id", "healthy_probability"
    )
    return ranked.filter(F.col("place") <= EXAMS_PER_SITE)


def released_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every released model in a single pass over the intake exams with a confirmed finding."""
    catalogue = read_released_models(spark, data_dir)
    exams = with_severity_label(
        read_confirmed_exams(spark, data_dir).filter(is_complete(NUMERIC_COLUMNS))
    )
    counts = compute_confusion_counts(
        released.score(released.with_all_models(exams, catalogue)),
        ["model_id"],
        N_CLASSES,
    )
    confusion = F.coalesce(
        "confusion", F.array_repeat(F.lit(0).cast("bigint"), N_CLASSES**2)
    )
    counts = (
        catalogue.select("model_id")
        .join(counts, "model_id", "left")
        .withColumn("confusion", confusion)
    )
    return compute_overall_metrics(counts).select("model_id", "n", "accuracy", "f1")


def _read_intake_with_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return released.with_latest_model(
        read_intake_exams(spark, data_dir), read_released_models(spark, data_dir)
    )


JOBS = (
    score_with_saved_model,
    score_new_exams,
    evaluate_model,
    evaluate_saved_model,
    release_logistic_model,
    released_class_probabilities,
    explain_released_scores,
    site_highest_risk,
    released_model_backtest,
)
