"""Unit tests for operators on edge-case inputs."""

import itertools
import random
import statistics

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from auscult.operators import boxplot, metrics, roc
from auscult.operators.cells import canonicalize_categories, cast_to_numeric
from auscult.operators.correlation import compute_correlations
from auscult.operators.frequencies import compute_histogram, value_counts
from auscult.operators.keyed import get_latest_per_key, upsert, bloom_anti_join
from auscult.operators.moments import (
    compute_column_moments,
    summarise_moments,
    merge_moments,
)
from auscult.operators.running import with_running_totals
from auscult.operators.schema import (
    SchemaError,
    validate_numeric_columns,
    validate_column_types,
    build_schema_report,
)
from auscult.operators.significance import chi_square, compute_contingency_cells
from auscult.runtime import create_local_dataframe
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, to_sorted_rows, settings
from tests.samples import NAN, EDGE_CASE_VALUES


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 6 + [None, None, "a", f"only {i}"]), i, rng.randrange(9))
        for i in range(500)
    ]
    expected = []
    for group in {row[0] for row in rows}:
        group_rows = sorted(
            (row for row in rows if row[0] == group), key=lambda row: -row[1]
        )
        sums = list(itertools.accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, sums[-1])
            for row, running_total in zip(group_rows, sums)
        ]

    with settings(spark, LARGE_DATA_CONF):
        totals = with_running_totals(
            create_local_dataframe(spark, rows, "g string, at int, w int"),
            ["g"],
            [-F.col("at")],
            ["w"],
        )
        assert set(to_sorted_rows(totals)) == set(expected)


def test_merged_moments_are_numerically_stable_with_large_offset(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice([0, 0, 0, 1, 2, i]), 1e9 + rng.random()) for i in range(300)
    ] + [(-1, None), (0, NAN)]
    merged = summarise_moments(
        merge_moments(
            compute_column_moments(
                create_local_dataframe(spark, rows, "g int, x double"), ["x"], ["g"]
            )
        )
    ).first()
    values = [value for _, value in rows[:300]]
    assert (merged.n, merged.min_value, merged.max_value) == (
        300,
        min(values),
        max(values),
    )
    assert merged.stddev == pytest.approx(statistics.stdev(values), rel=1e-5)


def test_correlation_uses_pairwise_complete_rows_with_large_offset(spark):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame({"a": rng.normal(size=200), "constant": 0.1, "empty": np.nan})
    pdf["b"] = pdf.a + rng.normal(size=200)
    pdf.loc[::7, ["a", "b"]] = [1e15, np.nan]
    df = spark.createDataFrame(pdf).withColumn("b", F.col("b") + 1e8)

    with settings(spark, LARGE_DATA_CONF):
        actual = {
            (a, b): (n, r)
            for a, b, n, r in compute_correlations(df, list(pdf)).collect()
        }
    assert actual["a", "b"] == (171, pytest.approx(pdf.a.corr(pdf.b), rel=1e-6))
    assert actual["a", "a"] == (200, 1.0)
    assert actual["a", "constant"] == actual["constant", "constant"] == (200, None)
    assert actual["a", "empty"] == (0, None)


def make_value_counts(spark, values):
    return value_counts(
        create_local_dataframe(spark, ([value] for value in values), "x double"), ["x"]
    )


def test_histogram_keeps_empty_bins_and_includes_last_upper_edge(spark):
    bins = (
        compute_histogram(make_value_counts(spark, [0, 0, 5, 100]))
        .orderBy("bin")
        .collect()
    )
    assert [row.n for row in bins] == [2, 1] + [0] * 17 + [1]
    assert (bins[1].lower_edge, bins[-1].upper_edge) == (5, 100)


@pytest.mark.parametrize(
    ("values", "figures"),
    [
        ([*range(1, 10), 100], (10, 1, 3.25, 5.5, 7.75, 9, 1)),
        ([7], (1, 7, 7, 7, 7, 7, 0)),
        ([1, 4, 5, 6, 9], (5, 1, 4, 5, 6, 9, 0)),
        ([0, 100, 100, 100], (4, 75, 75, 100, 100, 100, 1)),
    ],
    ids=["outlier", "single value", "values on the fences", "whisker stops at the box"],
)
def test_boxplot_stats(spark, values, figures):
    assert (
        tuple(boxplot.boxplot_stats(make_value_counts(spark, values), []).first())[1:]
        == figures
    )


def test_chi_square_applies_continuity_correction_to_2x2_tables(spark):
    cells = [("t", "f", 0, 10), ("t", "f", 1, 20), ("t", "m", 0, 30), ("t", "m", 1, 15)]
    counts = create_local_dataframe(
        spark, cells, "name string, value string, class int, n bigint"
    )
    result = chi_square(
        compute_contingency_cells(counts, ["name"], "class", 2), ["name"], "class"
    ).first()
    assert (result.dof, result.statistic) == (
        1,
        pytest.approx(75 * (450 - 75 / 2) ** 2 / (30 * 45 * 40 * 35)),
    )


def test_metrics_match_mllib_evaluator(spark):
    rng = random.Random(3)
    pairs = [
        (label, rng.choice([min(label, 3), rng.randrange(4)]))
        for label in rng.choices([0, 0, 1, 2, 4], k=200)
    ]
    predictions = create_local_dataframe(
        spark, pairs, "label double, prediction double"
    )
    actual = metrics.compute_overall_metrics(
        metrics.compute_confusion_counts(predictions, [], 5)
    ).first()
    mllib_names = {
        "weighted_precision": "weightedPrecision",
        "weighted_recall": "weightedRecall",
    }
    for name in ("accuracy", "f1", *mllib_names):
        evaluator = MulticlassClassificationEvaluator(
            metricName=mllib_names.get(name, name)
        )
        assert actual[name] == pytest.approx(evaluator.evaluate(predictions))


def test_exact_auc_matches_pairwise_concordance(spark):
    rng = random.Random(4)
    rows = [
        (rng.random() < 0.4, rng.choice([0.5, rng.randrange(30) / 30]))
        for _ in range(300)
    ]
    pair_scores = [
        (a > b) + (a == b) / 2
        for a_positive, a in rows
        if a_positive
        for b_positive, b in rows
        if not b_positive
    ]
    with settings(spark, LARGE_DATA_CONF):
        result = roc.compute_exact_auc(
            create_local_dataframe(spark, rows, "positive boolean, score double"), []
        ).first()
    assert result.auc == pytest.approx(statistics.mean(pair_scores))


def test_cast_to_numeric_accepts_only_plain_decimals(spark):
    valid = {"3": 3, "003": 3, "3.": 3, ".5": 0.5, "+2.4E+02": 240, " -1\t": -1}
    invalid = [
        "1,5",
        "3d",
        "0x1A",
        "NaN",
        "Infinity",
        "1e999",
        "３",
        "3\xa0",
        "3\N{LINE SEPARATOR}",
    ]
    missing = [None, "", " ? "]
    cells = create_local_dataframe(
        spark,
        ([text, text] for text in [*valid, *invalid, *missing]),
        "text string, x string",
    )
    parsed = {
        text: (value, failed)
        for text, value, failed in cast_to_numeric(cells, ["x"], ["text"]).collect()
    }
    assert parsed == {
        **{text: (value, 0) for text, value in valid.items()},
        **dict.fromkeys(invalid, (None, 1)),
        **dict.fromkeys(missing, (None, 0)),
    }


def test_canonicalize_categories_is_idempotent(spark):
    canonical_df = canonicalize_categories(
        create_local_dataframe(spark, enumerate(EDGE_CASE_VALUES), "id int, x string"),
        ["x"],
        ["id"],
    )
    assert_same_rows(canonicalize_categories(canonical_df, ["x"], ["id"]), canonical_df)


def test_upsert_replaces_whole_rows_and_matches_null_keys(spark):
    base = create_local_dataframe(
        spark,
        [(1, "old", 0), (2, "kept", 0), (None, "old", 0)],
        "id int, text string, version int",
    )
    changes = create_local_dataframe(
        spark,
        [(1, "older", 1), (1, None, 2), (None, "new", 1), (3, "new", 1)],
        base.schema.toDDL(),
    )
    merged = upsert(base, get_latest_per_key(changes, ["id"], ["version"]), ["id"])
    assert set(to_sorted_rows(merged)) == {
        (1, None, 2),
        (2, "kept", 0),
        (None, "new", 1),
        (3, "new", 1),
    }


def test_schema_validation_reports_all_mismatches(spark):
    df = create_local_dataframe(
        spark, [("?", 1, NAN)], "age string, sex int, `odd.name` double"
    )
    with pytest.raises(
        SchemaError,
        match="age should be a number but is string; cp should be a number but is absent",
    ):
        validate_numeric_columns(df, ["age", "sex", "cp"])
    with pytest.raises(SchemaError, match="sex should be double but is int"):
        validate_column_types(df, {"sex": "double"})
    assert set(
        to_sorted_rows(
            build_schema_report(df, {"age": "double", "sex": "int", "Sex": "int"})
        )
    ) == {
        ("age", "double", "string", "other_type", 0),
        ("sex", "int", "int", "ok", 0),
        ("Sex", "int", None, "absent", None),
        ("odd.name", None, "double", "extra", 1),
    }


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_bloom_anti_join_is_exact_with_nulls_duplicates_and_wider_key_types(
    spark, monkeypatch, filter_words
):
    monkeypatch.setattr("auscult.operators.keyed._FILTER_WORDS", filter_words)
    pairs = list(enumerate([*range(-150, 150), None, None, 7, 7, 9]))
    left_df = spark.createDataFrame(pairs, "place int, id int")
    for keys in ([*range(-99, 400, 3), 9, 2**40], [None, 7], []):
        right_df = spark.createDataFrame([(key,) for key in keys], "id long")
        unmatched = bloom_anti_join(left_df, right_df, ["id"]).collect()
        assert sorted(unmatched) == [
            (index, key) for index, key in pairs if key not in keys
        ]
