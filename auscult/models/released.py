"""Released linear models, stored as table rows so that they can be applied without MLlib.

A released model is a multinomial logistic regression: an intercept per class, and a weight per class and slot. It is
applied by adding its columns to each exam, as literals for a single model or with a join for multiple models.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from auscult.clinical import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, N_CLASSES
from auscult.functions.arrays import argmax_class
from auscult.functions.missing import is_complete
from auscult.functions.names import double_literal
from auscult.models.classifiers import Model
from auscult.operators.schema import validate_numeric_columns
from auscult.runtime import broadcast_if_small

INPUTS = (*CATEGORICAL_COLUMNS, *NUMERIC_COLUMNS)

# Clip standardised values to this magnitude, so extreme inputs saturate the probability instead of overflowing.
_LARGEST_INPUT = double_literal(1e290)
_CLASSES = range(N_CLASSES)


def to_catalogue_row(model_id: int, model: Model) -> tuple:
    """Convert a fitted logistic model to a catalogue row."""
    encoding = model.encoding
    classifier = model.classifier
    codes = [encoding.codes[name] for name in CATEGORICAL_COLUMNS]
    scaling_stats = [
        [stats[name] for name in NUMERIC_COLUMNS]
        for stats in (encoding.means, encoding.stddevs)
    ]
    weights = [
        values.toArray().tolist()
        for values in (classifier.interceptVector, classifier.coefficientMatrix)
    ]
    return model_id, *codes, *scaling_stats, *weights


def with_latest_model(exams: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Add the model with the highest ``model_id`` to each exam as literal columns. Supports streaming exams."""
    model = catalogue.orderBy(F.desc("model_id")).first()
    if model is None:
        raise ValueError("no model has been released")
    _validate_model_shape(model)
    literals = (
        f"{_literal(value)} AS {name}" for name, value in model.asDict().items()
    )
    return validate_numeric_columns(exams, INPUTS).selectExpr("*", *literals)


def with_all_models(exams: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Cross join exams with all models. The exams are scanned once if the catalogue is small enough to broadcast."""
    return validate_numeric_columns(exams, INPUTS).crossJoin(
        broadcast_if_small(catalogue)
    )


def score(exams_with_model: DataFrame) -> DataFrame:
    """Add ``prediction`` and the ``probability`` array. Both are null if a numeric feature is missing."""
    max_score = f"greatest({', '.join(f'_score_{k}' for k in _CLASSES)})"
    total = " + ".join(f"_odds_{k}" for k in _CLASSES)
    probability = F.expr(
        f"array({', '.join(f'_odds_{k} / ({total})' for k in _CLASSES)})"
    )
    return (
        _with_class_scores(exams_with_model)
        .selectExpr(
            "*", *(f"exp(_score_{k} - {max_score}) AS _odds_{k}" for k in _CLASSES)
        )
        .withColumn("probability", F.when(is_complete(NUMERIC_COLUMNS), probability))
        .select(
            *exams_with_model.columns,
            argmax_class("probability").alias("prediction"),
            "probability",
        )
    )


def explain(exams_with_model: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Decompose the ``log_odds`` of the most likely ``disease_class`` into a ``baseline`` and per-input contributions.

    The odds are relative to the no-disease class. All computed columns are null if a numeric feature is missing.
    """
    disease_scores = F.array(*(f"_score_{k}" for k in _CLASSES[1:]))
    scored_df = _with_class_scores(exams_with_model).withColumn(
        "_diseases", disease_scores
    )
    scored_df = scored_df.withColumn(
        "_class", (argmax_class("_diseases") + 1).cast("int")
    )
    output_exprs = {
        "disease_class": "_class",
        "log_odds": "array_max(_diseases) - _score_0",
        "baseline": "intercepts[_class] - intercepts[0]",
        **{
            name: f"_value_{name} * (weights[_class][_slot_{name}] - weights[0][_slot_{name}])"
            for name in INPUTS
        },
    }
    is_scorable = is_complete(NUMERIC_COLUMNS)
    return scored_df.select(
        *keep,
        *(
            F.when(is_scorable, F.expr(sql)).alias(name)
            for name, sql in output_exprs.items()
        ),
    )


def _with_class_scores(df: DataFrame) -> DataFrame:
    """Add a linear score per class. Categorical inputs are one-hot, so each input reduces to one slot and one value."""
    feature_exprs, offset = [], "0"
    for name in CATEGORICAL_COLUMNS:
        # An unseen or missing code has position 0, which wraps around to the slot after the known codes.
        width = f"(size({name}_codes) + 1)"
        index = f"int(pmod(zeroifnull(array_position({name}_codes, double({name}))) - 1, {width}))"
        feature_exprs += [f"{offset} + {index} AS _slot_{name}", f"1D AS _value_{name}"]
        offset += f" + {width}"
    for i, name in enumerate(NUMERIC_COLUMNS):
        scaled = f"IF(stddevs[{i}] = 0, 0D, (double({name}) - means[{i}]) / nullif(stddevs[{i}], 0D))"
        clipped = f"greatest(-{_LARGEST_INPUT}, least({_LARGEST_INPUT}, {scaled}))"
        feature_exprs += [
            f"{offset} + {i} AS _slot_{name}",
            f"{clipped} AS _value_{name}",
        ]
    dot_products = (
        " + ".join(f"weights[{k}][_slot_{name}] * _value_{name}" for name in INPUTS)
        for k in _CLASSES
    )
    score_exprs = (
        f"intercepts[{k}] + {dot_product} AS _score_{k}"
        for k, dot_product in enumerate(dot_products)
    )
    return df.selectExpr("*", *feature_exprs).selectExpr("*", *score_exprs)


def _validate_model_shape(model: Row) -> None:
    n_slots = sum(
        len(model[f"{name}_codes"]) + 1 for name in CATEGORICAL_COLUMNS
    ) + len(NUMERIC_COLUMNS)
    if (
        list(map(len, model.weights)) != [n_slots] * N_CLASSES
        or len(model.intercepts) != N_CLASSES
    ):
        raise ValueError(
            f"the weights of released model {model.model_id} don't match its codes and classes"
        )


def _literal(value: int | list) -> str:
    """Render a value as SQL. A numeric list is encoded as one string, so long lists don't add query plan nodes."""
    if isinstance(value, int):
        return f"{value}L"
    if value and isinstance(value[0], list):
        return f"array({', '.join(map(_literal, value))})"
    array_sql = f"split('{' '.join(map(repr, value))}', ' ')" if value else "array()"
    return f"cast({array_sql} AS array<double>)"
