"""Test feature encoding in isolation."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array

from auscult.models.classifiers import feature_stages, fit_model, logistic_regression
from auscult.models.codebook import Codebook
from auscult.models.encoding import Encoding, FeatureSpec
from auscult.runtime import create_local_dataframe
from auscult.sources.tables import read_complete_exams
from tests.helpers import assert_same_rows, to_sorted_rows
from tests.samples import NAN

MINIMAL_SPEC = FeatureSpec(categories=("code",), measures=("x",))
STRICT_SPEC = FeatureSpec(categories=("code",), measures=("x",), strict=True)


def make_codes_df(spark, codes, code_type="double"):
    return create_local_dataframe(
        spark,
        ((code, i) for i, code in enumerate(codes)),
        f"code {code_type}, x double",
    )


@pytest.mark.parametrize(
    "spec",
    [FeatureSpec(), FeatureSpec(centre=False, strict=True)],
    ids=["standard", "strict"],
)
def test_feature_vectors_match_mllib_pipeline(spark, awkward_dir, spec):
    exams = read_complete_exams(spark, awkward_dir)
    index_cols = [f"rank_{name}" for name in spec.categories]
    one_hot_cols = [f"is_{name}" for name in spec.categories]
    handle_invalid = "error" if spec.strict else "keep"
    stages = [
        StringIndexer(
            inputCols=list(spec.categories),
            outputCols=index_cols,
            handleInvalid=handle_invalid,
        ),
        OneHotEncoder(
            inputCols=index_cols, outputCols=one_hot_cols, dropLast=spec.strict
        ),
        VectorAssembler(inputCols=list(spec.measures), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=spec.centre),
        VectorAssembler(inputCols=[*one_hot_cols, "scaled"], outputCol="vector"),
    ]
    mllib_df = Pipeline(stages=stages).fit(exams).transform(exams)
    expected = mllib_df.select(
        "exam_id", vector_to_array(mllib_df.vector).alias("features")
    )
    assert_same_rows(
        Codebook.learn(exams, spec).with_features(exams).select("exam_id", "features"),
        expected,
    )
    pipeline_df = PipelineModel(
        feature_stages(spark, Encoding.learn(exams, spec))
    ).transform(exams)
    assert_same_rows(
        pipeline_df.select(
            "exam_id", vector_to_array(pipeline_df.features).alias("features")
        ),
        expected,
    )


def test_frequency_ties_are_broken_lexicographically(spark):
    encoding = Encoding.learn(
        make_codes_df(spark, [9, 44, 2.5, -1, 2, 0.0, -0.0]), MINIMAL_SPEC
    )
    assert [slot.category for slot in encoding.slots] == [
        "0",
        "-1",
        "2",
        "2.5",
        "44",
        "9",
        None,
        None,
    ]


def test_codes_fitted_as_integers_match_doubles(spark):
    train_df = make_codes_df(spark, [3, 3, 0], "int")
    test_df = make_codes_df(spark, [3.0, -0.0, 3.5, NAN, None])
    pipeline_df = PipelineModel(
        feature_stages(spark, Encoding.learn(train_df, MINIMAL_SPEC))
    ).transform(test_df)
    for encoded_df in (
        pipeline_df,
        Codebook.learn(train_df, MINIMAL_SPEC).with_indices(test_df),
    ):
        assert [row.code_index for row in encoded_df.orderBy("x").collect()] == [
            0,
            1,
            2,
            2,
            2,
        ]


@pytest.mark.parametrize("trained", [[1, 1, 2], [1, 1]], ids=["two codes", "one code"])
@pytest.mark.parametrize("code", [5.0, NAN, None])
def test_strict_encoding_rejects_unseen_and_missing_codes(spark, trained, code):
    encoding = Codebook.learn(make_codes_df(spark, trained), STRICT_SPEC)
    with pytest.raises(Exception, match="unseen or missing code in code"):
        encoding.with_features(make_codes_df(spark, [1, code]).repartition(1)).select(
            "features"
        ).collect()


def test_encoding_json_round_trip(spark):
    encoding = Encoding.learn(make_codes_df(spark, [0.1, 0.1, 1e-7]), MINIMAL_SPEC)
    assert Encoding.from_json(encoding.to_json()) == encoding


def test_encodes_and_fits_high_cardinality_codes_without_extra_columns(spark):
    def check_encoding_and_get_columns(n_codes):
        df = spark.range(2 * n_codes, numPartitions=1)
        df = df.selectExpr(
            "id", "id div 2 AS code", "id % 2 AS x", "double(id div 2 % 2) AS label"
        )
        model = fit_model(df, logistic_regression(), ["id"], MINIMAL_SPEC, n_classes=2)
        codebook = Codebook.learn(df, MINIMAL_SPEC)
        assert model.score(df).filter("prediction != label").isEmpty()
        slots = [
            (i, slot.kind, slot.category) for i, slot in enumerate(model.encoding.slots)
        ]
        assert (
            sorted(to_sorted_rows(codebook.slots().select("slot", "kind", "category")))
            == slots
        )
        last_row = codebook.with_features(df).filter(f"id = {2 * n_codes - 1}").first()
        assert np.flatnonzero(last_row.features).tolist() == [
            last_row.code_index,
            n_codes + 1,
        ]
        return model.pipeline.transform(df).columns

    assert check_encoding_and_get_columns(13_000) == check_encoding_and_get_columns(4)
