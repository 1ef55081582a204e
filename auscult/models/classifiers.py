"""Logistic regression, decision tree and random forest classifiers, each fitted and saved with its feature encoding."""

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auscult.clinical import N_CLASSES
from auscult.functions.arrays import argmax_class
from auscult.functions.missing import is_complete
from auscult.functions.names import quoted
from auscult.functions.sampling import SEED
from auscult.models.counted_trees import supports_histogram_fit, fit_histogram_trees
from auscult.models.encoding import (
    DEFAULT_FEATURE_SPEC,
    Encoding,
    FeatureSpec,
    index_column,
)
from auscult.models.forest_votes import forest_probability
from auscult.models.layout import laid_out, partition_count, repartition_if_oversized
from auscult.models.multinomial import supports_newton_fit, fit_multinomial
from auscult.operators.schema import validate_numeric_columns
from auscult.runtime import create_local_dataframe, map_concurrently
from auscult.sources.files import VersionedFolder

TREE_DEPTH = 6
FOREST_DEPTH = 8
FOREST_TREES = 100

# MLlib caches up to 1 kB per row when training a forest, so the default limit uses about 500 MB.
CACHED_TREE_ROWS_SETTING = "spark.auscult.maxCachedTreeRows"
DEFAULT_CACHED_TREE_ROWS = 500_000

# MLlib uses 32-bit integers for tree node IDs.
_MAX_SUPPORTED_DEPTH = 30


class NoTrainingRows(ValueError):
    """Raised when there are no rows to train on."""


def logistic_regression() -> LogisticRegression:
    """Create an unregularised logistic regression.

    It is multinomial even for two classes, because MLlib's binomial family predicts 1 when trained only on label 0.
    """
    return LogisticRegression(family="multinomial", maxIter=100)


def decision_tree(
    max_depth: int = TREE_DEPTH, seed: int = SEED
) -> DecisionTreeClassifier:
    """Create a decision tree using Gini impurity. ``minInfoGain`` prevents splits on floating-point rounding error."""
    return DecisionTreeClassifier(
        maxDepth=_validate_depth(max_depth), minInfoGain=1e-14, seed=seed
    )


def random_forest(
    n_trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH, seed: int = SEED
) -> RandomForestClassifier:
    """Create a random forest using Gini impurity, with node ID caching and enough memory to train a level per pass."""
    if n_trees < 1:
        raise ValueError(f"a forest needs at least one tree, not {n_trees}")
    depth = _validate_depth(max_depth)
    return RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=depth,
        seed=seed,
        cacheNodeIds=True,
        maxMemoryInMB=512,
    )


def _validate_depth(max_depth: int) -> int:
    if not 1 <= max_depth <= _MAX_SUPPORTED_DEPTH:
        raise ValueError(
            f"a tree's depth must be from 1 to {_MAX_SUPPORTED_DEPTH}, not {max_depth}"
        )
    return max_depth


def feature_stages(spark: SparkSession, encoding: Encoding) -> list[Transformer]:
    """Convert an encoding to built-in MLlib stages, so that a saved pipeline loads without this package.

    Category codes are indexed by hash lookup and one-hot encoded as sparse vectors, so neither the query plan nor the
    per-row cost grows with cardinality.
    """
    spec = encoding.spec
    preprocessor = SQLTransformer(statement=_preprocessing_sql(encoding))
    text_cols, onehot_cols = (
        [f"{name}_{suffix}" for name in spec.categories]
        for suffix in ("text", "indicators")
    )
    scaled_cols = [f"{name}_scaled" for name in spec.measures]
    assembler = VectorAssembler(
        inputCols=[*onehot_cols, *scaled_cols],
        outputCol="features",
        handleInvalid="keep",
    )
    if not spec.categories:
        return [preprocessor, assembler]

    # The indexer compares strings, so format its labels with the same Spark cast that is applied to the row values.
    codes = create_local_dataframe(
        spark, [[list(encoding.codes.values())]], "codes array<array<double>>"
    )
    labels = codes.select(F.col("codes").cast("array<array<string>>")).first().codes
    index_cols = list(map(index_column, spec.categories))
    mode = "error" if spec.strict else "keep"
    indexers = [
        StringIndexerModel.from_labels(*args, handleInvalid=mode)
        for args in zip(labels, text_cols, index_cols)
    ]
    empty_df = PipelineModel(indexers).transform(
        codes.limit(0).select(*(F.lit("").alias(name) for name in text_cols))
    )
    encoder = OneHotEncoder(
        inputCols=index_cols, outputCols=onehot_cols, dropLast=spec.strict
    ).fit(empty_df)
    return [preprocessor, *indexers, encoder, assembler]


def _preprocessing_sql(encoding: Encoding) -> str:
    """Build SQL that scales measures and casts codes to canonical strings, regardless of type or signed zero."""
    text_exprs = [
        f"string(double({quoted(name)}) + 0D) AS {quoted(f'{name}_text')}"
        for name in encoding.spec.categories
    ]
    scaled_exprs = [
        f"{encoding.measure_sql(name)} AS {quoted(f'{name}_scaled')}"
        for name in encoding.spec.measures
    ]
    return f"SELECT *, {', '.join(text_exprs + scaled_exprs)} FROM __THIS__"


@dataclass(frozen=True)
class Model:
    """A fitted pipeline from raw columns to class probabilities, with the encoding that describes its feature slots."""

    encoding: Encoding
    pipeline: PipelineModel

    @property
    def classifier(self) -> Transformer:
        return self.pipeline.stages[-1]

    def score(self, df: DataFrame, with_status: bool = False) -> DataFrame:
        """Add ``prediction`` and the ``probability`` array. Both are null where a measure is missing.

        ``with_status`` adds a ``status`` column: 'missing_measure' for those rows, 'unknown_code' for rows with an
        unknown category code, and 'ok' otherwise.
        """
        scored = self.pipeline.transform(
            validate_numeric_columns(df, self.encoding.spec.inputs)
        )
        probability = F.when(
            is_complete(self.encoding.spec.measures), self.probability(df.sparkSession)
        )
        output_cols = [*df.columns, self._status()] if with_status else df.columns
        scored = scored.withColumn("probability", probability)
        return scored.select(
            *output_cols, argmax_class("probability").alias("prediction"), "probability"
        )

    def probability(self, spark: SparkSession) -> Column:
        """Return an array column of class probabilities for rows already transformed by the pipeline.

        MLlib evaluates a forest row by row. Batch scoring takes seconds to set up, which pays off on large tables.
        """
        if isinstance(
            self.classifier, RandomForestClassificationModel
        ) and is_large_training_set(spark, self.encoding.n_rows):
            return forest_probability(spark, self.classifier, self.encoding)
        return vector_to_array(F.col("probability"))

    def _status(self) -> Column:
        status = F.when(~is_complete(self.encoding.spec.measures), "missing_measure")
        for name, codes in self.encoding.codes.items():
            status = status.when(
                F.col(index_column(name)) == len(codes), "unknown_code"
            )
        return status.otherwise("ok").alias("status")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, replacing any previous version. Readers see the previous one until the write completes."""
        folder = VersionedFolder(spark, path)
        with folder.new_part() as part:
            self.pipeline.save(f"{folder.path_of(part)}/pipeline")
            folder.write_text(f"{part.name}/encoding.json", self.encoding.to_json())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Model":
        """Load the latest model at ``path`` and validate that its categories, slots and weights are consistent."""
        folder = VersionedFolder(spark, path)
        parts = folder.current_parts()
        if not parts:
            raise FileNotFoundError(f"no model has been saved at {path}")
        encoding = Encoding.from_json(
            folder.read_text(f"{parts[-1].name}/encoding.json")
        )
        model = cls(
            encoding, PipelineModel.load(f"{folder.path_of(parts[-1])}/pipeline")
        )
        sql_stage, *stages = model.pipeline.stages
        codes = [
            list(map(float, stage.labels))
            for stage in stages
            if isinstance(stage, StringIndexerModel)
        ]
        slots_match = sql_stage.getStatement() == _preprocessing_sql(
            encoding
        ) and codes == list(encoding.codes.values())
        if not slots_match or model.classifier.numFeatures != len(encoding.slots):
            raise ValueError(
                f"the categories, slots and weights of the model at {path} don't line up; retrain it"
            )
        return model


def fit_training_encoding(
    train: DataFrame, spec: FeatureSpec = DEFAULT_FEATURE_SPEC
) -> Encoding:
    """Fit the feature encoding on ``train``, raising ``NoTrainingRows`` if there are no rows to train on."""
    encoding = Encoding.learn(train, spec)
    if not encoding.n_rows:
        raise NoTrainingRows("there are no complete rows to train on")
    return encoding


def fit_encoded(
    train: DataFrame,
    encoding: Encoding,
    classifier: Estimator,
    n_classes: int = N_CLASSES,
) -> Model:
    """Fit a classifier using a fitted encoding, on data that is already partitioned for training."""
    stages = feature_stages(train.sparkSession, encoding)
    # Set the class count in the metadata so the probability array is full length even if the highest class is absent.
    labelled = train.withMetadata(
        "label", {"ml_attr": {"type": "nominal", "num_vals": n_classes}}
    )
    fitted = classifier.fit(
        PipelineModel(stages).transform(labelled).select("label", "features")
    )
    return Model(encoding, PipelineModel([*stages, fitted]))


def is_large_training_set(spark: SparkSession, n_rows: int) -> bool:
    """Return whether the training set is too large to fit with MLlib, or to cache for several fits at once."""
    return n_rows > int(
        spark.conf.get(CACHED_TREE_ROWS_SETTING, str(DEFAULT_CACHED_TREE_ROWS))
    )


def fit_histogram_models(
    train: DataFrame,
    encoding: Encoding,
    classifiers: Mapping[str, Estimator],
    key: Sequence[str],
    n_classes: int = N_CLASSES,
) -> dict[str, Model]:
    """Fit histogram-based trees and forests using a fitted encoding, on data of any size or partitioning."""
    stages = feature_stages(train.sparkSession, encoding)
    fitted = fit_histogram_trees(train, encoding, classifiers, key, n_classes)
    return {
        name: Model(encoding, PipelineModel([*stages, fitted[name]]))
        for name in classifiers
    }


def fit_models(
    train: DataFrame,
    classifiers: Mapping[str, Estimator],
    key: Sequence[str],
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    n_classes: int = N_CLASSES,
) -> dict[str, Model]:
    """Fit the encoding on ``train`` only, then fit each classifier to its ``label`` column.

    ``train`` must have no missing model inputs, and ``key`` must uniquely identify its rows. Above
    ``spark.auscult.maxCachedTreeRows``, trees and forests use histogram-based training and logistic regressions use
    Newton's method: see ``counted_trees`` and ``multinomial``.
    """
    encoding, models = fit_training_encoding(train, spec), {}
    trees = {
        name: classifier
        for name, classifier in classifiers.items()
        if supports_histogram_fit(classifier)
    }
    if is_large_training_set(train.sparkSession, encoding.n_rows):
        if trees:
            models |= fit_histogram_models(train, encoding, trees, key, n_classes)
        for name, classifier in classifiers.items():
            if supports_newton_fit(classifier, encoding):
                fitted = fit_multinomial(train, encoding, classifier, n_classes)
                models[name] = Model(
                    encoding,
                    PipelineModel(
                        [*feature_stages(train.sparkSession, encoding), fitted]
                    ),
                )
    if remaining := {
        name: classifier
        for name, classifier in classifiers.items()
        if name not in models
    }:
        models |= _fit_with_mllib(train, encoding, remaining, key, n_classes)
    return {name: models[name] for name in classifiers}


def _fit_with_mllib(
    train: DataFrame,
    encoding: Encoding,
    classifiers: Mapping[str, Estimator],
    key: Sequence[str],
    n_classes: int,
) -> dict[str, Model]:
    """Fit the classifiers with MLlib. Its trees sample rows by position, so the data first gets a deterministic layout.

    Logistic regression keeps the existing partitioning, unless it would leave cores idle every pass or overload a task.
    """
    all_logistic = all(
        isinstance(classifier, LogisticRegression)
        for classifier in classifiers.values()
    )
    min_partitions = min(
        partition_count(encoding.n_rows),
        train.sparkSession.sparkContext.defaultParallelism,
    )
    columns = ["label", *encoding.spec.inputs]
    if all_logistic and train.rdd.getNumPartitions() >= min_partitions:
        layout = nullcontext(
            repartition_if_oversized(train, encoding.n_rows, key, columns)
        )
    else:
        layout = laid_out(train, encoding.n_rows, key, columns)
    with layout as df:
        return map_concurrently(
            train.sparkSession,
            lambda name: fit_encoded(df, encoding, classifiers[name], n_classes),
            classifiers,
        )


def fit_model(
    train: DataFrame,
    classifier: Estimator,
    key: Sequence[str],
    spec: FeatureSpec = DEFAULT_FEATURE_SPEC,
    n_classes: int = N_CLASSES,
) -> Model:
    """Fit a single classifier. See ``fit_models``."""
    return fit_models(train, {"only": classifier}, key, spec, n_classes)["only"]


def shared_encoding(models: Mapping[str, Model]) -> Encoding:
    """Return the encoding shared by models fitted on the same data, raising ``ValueError`` if the encodings differ."""
    first, *others = (model.encoding for model in models.values())
    if any(other != first for other in others):
        raise ValueError(
            f"the models {', '.join(models)} were not fitted to the same rows"
        )
    return first


def score_models(df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Add a prediction column named after each model, encoding the features once. No measure may be missing."""
    scored = PipelineModel(
        feature_stages(df.sparkSession, shared_encoding(models))
    ).transform(df)
    for name, model in models.items():
        output = model.classifier.transform(scored).withColumn(
            "probability", model.probability(df.sparkSession)
        )
        scored = output.withColumn(name, argmax_class("probability")).drop(
            "rawPrediction", "probability", "prediction"
        )
    return scored.select(*df.columns, *models)
