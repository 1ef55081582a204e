"""Model selection across classifiers, and hyperparameter tuning for decision trees and random forests."""

from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auscult.clinical import N_CLASSES
from auscult.functions.sampling import SEED, TEST_FRACTION, uniform_draw
from auscult.models.classifiers import (
    Model,
    decision_tree,
    fit_model,
    fit_models,
    random_forest,
    score_models,
)
from auscult.models.trees import accuracy_by_depth, slot_importances
from auscult.models.validation import out_of_fold_predictions
from auscult.operators.metrics import (
    compute_confusion_counts,
    explode_confusion_matrix,
    rank_models,
    compute_overall_metrics,
)
from auscult.operators.roc import compute_exact_auc
from auscult.plans.holdout import (
    EXAM_KEY,
    DEFAULT_TRAINING_CONFIG,
    Tuning,
    disease_probability,
    empty_if_untrainable,
    fit_with_holdout,
    repartition_for_forests,
    read_labelled_exams,
    split,
)
from auscult.runtime import (
    broadcast_if_small,
    checkpoint,
    create_local_dataframe,
    resolve_output_folder,
    map_concurrently,
)
from auscult.sources.stored import publish_table, publish_report

FOLDS = 5
MAX_TREE_DEPTH = 10

PREDICTION_COLUMNS = {
    "logistic_regression": "logistic_prediction",
    "decision_tree": "tree_prediction",
    "random_forest": "forest_prediction",
}
_MODEL_PREDICTIONS_SCHEMA = ", ".join(
    f"{name} double" for name in ("label", *PREDICTION_COLUMNS.values())
)
_FOREST_SEARCH_SCHEMA = (
    "n_trees int, max_depth int, n_exams bigint, n_validation bigint, n_test bigint, n_leaves bigint, "
    "validation_accuracy double, is_best boolean, test_accuracy double"
)
_METRIC_COLUMNS = ("accuracy", "f1", "weighted_precision", "weighted_recall")


def _compute_confusion_per_model(
    scored: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts per model, given one prediction column named after each classifier."""
    predictions = scored.unpivot(
        [*by, "label"], list(PREDICTION_COLUMNS), "model_name", "prediction"
    )
    return compute_confusion_counts(predictions, ["model_name", *by], N_CLASSES)


@empty_if_untrainable(
    "model_name string, n_exams bigint, n_test bigint, confusion array<bigint>, "
    "accuracy double, f1 double, weighted_precision double, weighted_recall double, place int"
)
def compare_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train logistic regression, a decision tree and a random forest on one split and rank them on held-out exams.

    Also reports the split sizes, each confusion matrix and the forest's non-zero feature importances.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    models, test = fit_with_holdout(
        read_labelled_exams(spark, data_dir), tuning.all_classifiers(), tuning
    )
    forest = models["random_forest"]

    ranking = rank_models(
        _compute_confusion_per_model(score_models(test, models))
    ).selectExpr(
        "model_name",
        f"n + {forest.encoding.n_rows} AS n_exams",
        "n AS n_test",
        "confusion",
        *_METRIC_COLUMNS,
        "place",
    )
    comparison = publish_report(ranking, output_folder, "comparison")
    reports = {
        "split_counts": comparison.filter("place = 1").selectExpr(
            "n_exams - n_test AS n_train", "n_test"
        ),
        "confusion_matrices": explode_confusion_matrix(
            comparison.select("model_name", "confusion"), N_CLASSES
        ),
        "forest_importances": slot_importances(spark, forest).filter("importance > 0"),
    }
    map_concurrently(
        spark, lambda name: publish_report(reports[name], output_folder, name), reports
    )
    return comparison


@empty_if_untrainable(
    f"exam_id bigint, {_MODEL_PREDICTIONS_SCHEMA}, chosen_model string, prediction double"
)
def promote_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Save the classifier with the highest held-out accuracy for deployment, breaking ties by name.

    Returns all three predictions for each held-out exam, plus the saved and reloaded model's output as ``prediction``.
    """
    output_folder = resolve_output_folder(spark, out_dir)
    models, test = fit_with_holdout(
        read_labelled_exams(spark, data_dir), tuning.all_classifiers(), tuning
    )
    scored = checkpoint(score_models(test, models))

    n_correct = scored.agg(
        *(F.count_if(F.col(name) == F.col("label")).alias(name) for name in models)
    ).first()
    best_name = min(models, key=lambda name: (-n_correct[name], name))
    models[best_name].save(spark, f"{output_folder}/model")

    rescored = (
        Model.load(spark, f"{output_folder}/model")
        .score(scored)
        .withColumnsRenamed(PREDICTION_COLUMNS)
    )
    chosen_model = F.lit(best_name).alias("chosen_model")
    return rescored.select(
        "exam_id", "label", *PREDICTION_COLUMNS.values(), chosen_model, "prediction"
    )


@empty_if_untrainable(f"exam_id bigint, fold int, {_MODEL_PREDICTIONS_SCHEMA}")
def cross_validate_classifiers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Return each classifier's out-of-fold prediction for every exam, and report metrics per fold."""
    exams = read_labelled_exams(spark, data_dir)
    scored = out_of_fold_predictions(
        exams, tuning.all_classifiers(), EXAM_KEY, FOLDS, tuning.seed
    )
    metrics = compute_overall_metrics(_compute_confusion_per_model(scored, ["fold"]))
    publish_report(
        metrics.select("model_name", "fold", "n", *_METRIC_COLUMNS),
        resolve_output_folder(spark, out_dir),
        "fold_metrics",
    )
    return scored.withColumnsRenamed(PREDICTION_COLUMNS)


@empty_if_untrainable(
    "max_depth int, n_exams bigint, n_test bigint, n_leaves int, "
    "train_accuracy double, test_accuracy double, is_best boolean"
)
def tree_depth_search(
    spark: SparkSession,
    data_dir: str,
    deepest: int = MAX_TREE_DEPTH,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Compare train and test accuracy for depths 1 to ``deepest``, and flag the shallowest with the best test accuracy."""
    train, test = split(read_labelled_exams(spark, data_dir), Tuning(test_share, seed))
    model = fit_model(train, decision_tree(deepest, seed), EXAM_KEY)
    accuracy_rank = F.row_number().over(
        Window.orderBy(F.desc("test_accuracy"), "max_depth")
    )
    return accuracy_by_depth(model, test).select(
        "max_depth",
        (F.col("n_test") + model.encoding.n_rows).alias("n_exams"),
        "n_test",
        "n_leaves",
        "train_accuracy",
        "test_accuracy",
        (accuracy_rank == 1).alias("is_best"),
    )


@empty_if_untrainable(
    "model_name string, exam_id bigint, label double, disease_probability double, roc_auc double"
)
def trained_models_roc_auc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tuning: Tuning = DEFAULT_TRAINING_CONFIG,
) -> DataFrame:
    """Train the three classifiers and return their held-out scores and exact ROC-AUC for disease vs. healthy."""
    output_folder = resolve_output_folder(spark, out_dir)
    models, test = fit_with_holdout(
        read_labelled_exams(spark, data_dir), tuning.all_classifiers(), tuning
    )
    scores_per_model = (
        model.score(test).select(
            F.lit(name).alias("model_name"), "exam_id", "label", disease_probability()
        )
        for name, model in models.items()
    )
    scores = publish_table(
        reduce(DataFrame.unionByName, scores_per_model), output_folder, "test_scores"
    )
    labelled_scores = scores.selectExpr(
        "model_name", "label > 0 AS positive", "disease_probability AS score"
    )
    auc_per_model = compute_exact_auc(labelled_scores, ["model_name"])
    auc_per_model = publish_report(
        auc_per_model.selectExpr("model_name", "auc AS roc_auc"),
        output_folder,
        "roc_auc",
    )
    return scores.join(broadcast_if_small(auc_per_model), "model_name")


@empty_if_untrainable(_FOREST_SEARCH_SCHEMA)
def tune_and_save_forest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tree_counts: Sequence[int] = (25, 100),
    depths: Sequence[int] = (6, 8, 10),
    validation_share: float = 0.2,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Grid-search tree count and depth, save the forest with the best validation accuracy, then reload and test it.

    Ties are broken by fewer trees, then by lower depth. The test set is not used for fitting or model selection.
    """
    if min(validation_share, test_share) <= 0 or validation_share + test_share >= 1:
        raise ValueError(
            "the validation and test shares must be above 0 and leave some exams for training"
        )
    if not (param_grid := sorted(set(product(tree_counts, depths)))):
        raise ValueError("give at least one tree count and one depth")
    candidates = {
        f"forest_{n_trees}_{depth}": random_forest(n_trees, depth, seed)
        for n_trees, depth in param_grid
    }

    output_folder = resolve_output_folder(spark, out_dir)
    exams = read_labelled_exams(spark, data_dir)
    draw = uniform_draw(EXAM_KEY, seed)
    holdout_share = test_share + validation_share
    models = fit_models(exams.filter(draw >= holdout_share), candidates, EXAM_KEY)
    n_validation, validation_accuracies = _compute_forest_accuracies(
        exams.filter((draw >= test_share) & (draw < holdout_share)), models
    )
    best_name = max(models, key=lambda name: validation_accuracies[name] or 0)
    models[best_name].save(spark, f"{output_folder}/model")
    n_test, test_accuracies = _compute_forest_accuracies(
        exams.filter(draw < test_share),
        {best_name: Model.load(spark, f"{output_folder}/model")},
    )

    row_counts = (
        models[best_name].encoding.n_rows + n_validation + n_test,
        n_validation,
        n_test,
    )
    rows = []
    for (n_trees, depth), (name, model) in zip(param_grid, models.items()):
        n_leaves = (model.classifier.totalNumNodes + n_trees) // 2
        rows.append(
            (
                n_trees,
                depth,
                *row_counts,
                n_leaves,
                validation_accuracies[name],
                name == best_name,
                test_accuracies.get(name),
            )
        )
    return publish_report(
        create_local_dataframe(spark, rows, _FOREST_SEARCH_SCHEMA),
        output_folder,
        "forest_search",
    )


def _compute_forest_accuracies(
    exams: DataFrame, forests: dict[str, Model]
) -> tuple[int, dict[str, float | None]]:
    """Return the exam count and each forest's accuracy, computed in a single pass."""
    scored = score_models(repartition_for_forests(exams, forests), forests)
    n_exams, *accuracies = scored.selectExpr(
        "count(*)", *(f"avg(int({name} = label))" for name in forests)
    ).first()
    return n_exams, dict(zip(forests, accuracies))


JOBS = (
    compare_classifiers,
    promote_best_model,
    cross_validate_classifiers,
    trained_models_roc_auc,
    tree_depth_search,
    tune_and_save_forest,
)
