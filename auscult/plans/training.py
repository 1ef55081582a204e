"""Train a single classifier and evaluate it on held-out exams. Features are always fitted on the training set only."""

from pyspark.ml import Estimator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS, N_CLASSES
from auscult.functions.missing import as_number, is_complete
from auscult.models.classifiers import (
    Model,
    NoTrainingRows,
    fit_model,
    logistic_regression,
)
from auscult.operators.metrics import compute_confusion_counts, compute_overall_metrics
from auscult.plans.holdout import (
    EXAM_KEY,
    PREDICTIONS_SCHEMA,
    DEFAULT_TRAINING_CONFIG,
    Tuning,
    empty_if_untrainable,
    fit_with_holdout,
    has_valid_target,
    evaluate_predictions,
    read_labelled_exams,
    split,
    with_presence_label,
    with_severity_label,
)
from auscult.plans.ingest import load_deliveries
from auscult.plans.sheets import get_latest_sheet_exams
from auscult.runtime import checkpoint, create_local_dataframe, resolve_output_folder
from auscult.sources.stored import publish_table, publish_report
from auscult.sources.tables import read_complete_exams, read_table

LINE_KEY = ("file_name", "line_no")
WEIGHTS_SCHEMA = (
    "slot int, column_name string, code double, n_rows bigint, weights array<double>"
)


def _predict(model: Model, test_df: DataFrame) -> DataFrame:
    return model.score(test_df).select("exam_id", "label", "prediction", "probability")


def _fit_and_predict(
    exams: DataFrame, classifier: Estimator, tuning: Tuning, n_classes: int = N_CLASSES
) -> DataFrame:
    models, test_df = fit_with_holdout(exams, {"only": classifier}, tuning, n_classes)
    return _predict(models["only"], test_df)


def _is_trainable() -> Column:
    """True for spreadsheet or CSV rows that are complete and have a valid target class."""
    return is_complete(CLINICAL_COLUMNS) & has_valid_target()


@empty_if_untrainable(PREDICTIONS_SCHEMA)
def tree_predictions(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Predict the severity of held-out exams with a decision tree (depth 6 by default)."""
    return _fit_and_predict(read_labelled_exams(spark, data_dir), tuning.tree(), tuning)


@empty_if_untrainable(PREDICTIONS_SCHEMA)
def forest_predictions(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Predict the severity of held-out exams with a random forest (100 trees of depth 8 by default)."""
    return _fit_and_predict(
        read_labelled_exams(spark, data_dir), tuning.forest(), tuning
    )


@empty_if_untrainable(
    "exam_id bigint, label double, prediction double, probability double"
)
def presence_predictions(
    spark: SparkSession, data_dir: str, tuning: Tuning = DEFAULT_TRAINING_CONFIG
) -> DataFrame:
    """Predict disease presence for held-out exams with binary logistic regression."""
    exams = with_presence_label(read_complete_exams(spark, data_dir))
    predictions = _fit_and_predict(exams, logistic_regression(), tuning, n_classes=2)
    return predictions.withColumn("probability", F.col("probability")[1])


@empty_if_untrainable(PREDICTIONS_SCHEMA)
def train_save_reload_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Fit and save the logistic model, then verify it by reloading it, scoring held-out exams and reporting metrics."""
    folder = resolve_output_folder(spark, out_dir)
    train_df, test_df = split(read_labelled_exams(spark, data_dir), tuning)
    fit_model(train_df, logistic_regression(), EXAM_KEY).save(spark, f"{folder}/model")

    model = Model.load(spark, f"{folder}/model")
    predictions = publish_table(_predict(model, test_df), folder, "test_predictions")
    metrics = compute_overall_metrics(
        compute_confusion_counts(predictions, [], N_CLASSES)
    ).withColumnRenamed("n", "n_test")
    publish_report(
        metrics.withColumn("n_train", F.lit(model.encoding.n_rows).cast("bigint")),
        folder,
        "metrics",
    )
    return predictions


@empty_if_untrainable(WEIGHTS_SCHEMA)
def retrain_on_all_sources(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the encoding and logistic model on database and spreadsheet exams, and return the saved weights.

    A spreadsheet row is used only if its exam is not in the database. Returns one row per feature slot of the reloaded
    model, plus one for the intercepts.
    """
    exams = read_table(spark, data_dir, "exams").select(
        "exam_id", *map(as_number, CLINICAL_COLUMNS)
    )
    sheet_exams = get_latest_sheet_exams(
        read_table(spark, data_dir, "sheet_rows")
    ).select(*exams.columns)
    sheet_only_exams = checkpoint(sheet_exams.join(exams, "exam_id", "left_anti"))
    train_df = with_severity_label(
        exams.unionByName(sheet_only_exams).filter(_is_trainable())
    )

    model_path = f"{resolve_output_folder(spark, out_dir)}/model"
    fit_model(train_df, logistic_regression(), EXAM_KEY).save(spark, model_path)
    model = Model.load(spark, model_path)

    encoding = model.encoding
    classifier = model.classifier
    weights = classifier.coefficientMatrix.toArray()
    weight_rows = [
        (index, slot.column_name, slot.code, slot.n_rows, weights[:, index].tolist())
        for index, slot in enumerate(encoding.slots)
    ]
    intercept_row = (
        len(weight_rows),
        "intercept",
        None,
        encoding.n_rows,
        classifier.interceptVector.toArray().tolist(),
    )
    return create_local_dataframe(spark, [*weight_rows, intercept_row], WEIGHTS_SCHEMA)


def csv_to_model_metrics(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Ingest CSV deliveries, train and save a logistic model, and report its accuracy and disease-presence ROC-AUC."""
    folder = resolve_output_folder(spark, out_dir)
    store = load_deliveries(spark, data_dir, folder)
    train_df, test_df = split(
        with_severity_label(store.exams(complete_only=True).filter(_is_trainable())),
        tuning,
        LINE_KEY,
    )
    try:
        model = fit_model(train_df, logistic_regression(), LINE_KEY)
    except NoTrainingRows:
        n_train, (n_test, accuracy, roc_auc) = 0, (test_df.count(), None, None)
    else:
        model.save(spark, f"{folder}/model")
        predictions = model.score(test_df).select(
            *LINE_KEY, "label", "prediction", "probability"
        )
        test_metrics = evaluate_predictions(
            publish_table(predictions, folder, "test_predictions"), folder
        )
        n_train, (n_test, accuracy, roc_auc) = (
            model.encoding.n_rows,
            test_metrics.select("n", "accuracy", "roc_auc").first(),
        )

    metrics = store.ledger().agg(
        F.zeroifnull(F.sum("n_lines")).alias("n_lines"),
        F.zeroifnull(F.sum("n_accepted")).alias("n_loaded"),
        F.lit(n_train + n_test).cast("bigint").alias("n_usable"),
        F.lit(n_test).cast("bigint").alias("n_test"),
        F.lit(accuracy).cast("double").alias("accuracy"),
        F.lit(roc_auc).cast("double").alias("roc_auc"),
    )
    return publish_report(metrics, folder, "metrics")


JOBS = (
    tree_predictions,
    forest_predictions,
    presence_predictions,
    train_save_reload_score,
    retrain_on_all_sources,
    csv_to_model_metrics,
)
