"""Tests for the physical plan properties that keep jobs efficient on large and skewed tables."""

import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from auscult.clinical import CLINICAL_COLUMNS
from auscult.models import classifiers, layout
from auscult.models.layout import partition_count
from auscult.operators.running import with_running_totals
from auscult.plans import (
    evaluation,
    profile,
    quality,
    relations,
    scoring,
    scoring_sql,
    sheets,
    training,
)
from auscult.runtime import (
    BROADCAST_ROWS_SETTING,
    MAX_ROWS_PER_TASK_SETTING,
    broadcast_if_small,
)
from auscult.sources.stored import KeyedTable
from tests import samples
from tests.helpers import LARGE_DATA_CONF, assert_matches_sql, settings


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str, operator_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator_name}", plan, re.MULTILINE))


def test_complete_exam_filter_is_pushed_down(spark, small_dir, plan_of):
    plan = plan_of(profile.class_means(spark, small_dir))
    pushed_filters = re.search(r"PushedFilters: .*", plan)[0]
    assert all(f"IsNotNull({name})" in pushed_filters for name in CLINICAL_COLUMNS)
    assert "exam_id" not in plan


@pytest.mark.parametrize(
    "job", [quality.missing_flags, sheets.cast_sheet_cells, sheets.canonical_categories]
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small_dir, plan_of, job):
    plan = plan_of(job(spark, small_dir))
    assert steps(plan, "Exchange") == 0
    assert "Python" not in plan and "remark" not in plan


@pytest.mark.parametrize(
    "job",
    [
        quality.missing_counts,
        quality.approx_distinct_counts,
        profile.summary_stats,
        profile.class_means,
        profile.approx_site_quantiles,
        relations.sex_class_crosstab,
    ],
)
def test_summaries_scan_once_and_shuffle_only_partial_aggregates(
    spark, small_dir, plan_of, job
):
    plan = plan_of(job(spark, small_dir))
    assert steps(plan, "Scan parquet") == steps(plan, "Exchange") == 1
    assert "partial_" in plan


def test_unused_probability_column_is_pruned(spark, small_dir, plan_of):
    assert "probability" not in plan_of(evaluation.model_leaderboard(spark, small_dir))


def test_top_ten_per_site_applies_partial_limit_before_shuffle(
    spark, small_dir, plan_of
):
    assert re.search(
        r"row_number\(\), 10, Partial",
        plan_of(scoring.site_highest_risk(spark, small_dir)),
    )


@pytest.mark.parametrize(("rows", "broadcasts"), [(10, 1), (11, 0)])
def test_lookup_is_broadcast_only_within_row_limit(spark, plan_of, rows, broadcasts):
    with settings(spark, LARGE_DATA_CONF | {BROADCAST_ROWS_SETTING: "10"}):
        joined = spark.range(100).join(broadcast_if_small(spark.range(rows)), "id")
        assert steps(plan_of(joined), "BroadcastExchange") == broadcasts
        assert joined.count() == rows


def test_backtests_1001_models_in_one_scan(spark, tmp_path, plan_of):
    exams = samples.generate_random_exams(12)
    outcomes = [
        samples.make_outcome_row(exam["exam_id"], exam["exam_id"], exam["target"])
        for exam in exams
    ]
    models = [samples.make_released_model_row(model_id) for model_id in range(1001)]
    data_dir = samples.write_tables(
        tmp_path, intake_exams=exams, outcomes=outcomes, released_models=models
    )
    backtest = scoring.released_model_backtest(spark, data_dir)
    assert len(re.findall(r"ReadSchema: .*oldpeak", plan_of(backtest))) == 1
    assert_matches_sql(backtest, scoring_sql.RELEASED_MODEL_BACKTEST, data_dir)


def test_logistic_fit_and_single_tree_scoring_do_not_shuffle_exams(
    spark, awkward_dir, plan_of
):
    assert (
        steps(plan_of(training.tree_predictions(spark, awkward_dir)), "Exchange") == 0
    )
    with patch.object(classifiers, "laid_out", side_effect=AssertionError):
        assert (
            steps(
                plan_of(training.presence_predictions(spark, awkward_dir)), "Exchange"
            )
            == 0
        )


def test_logistic_fit_splits_oversized_partitions(spark, monkeypatch):
    monkeypatch.setattr(layout, "MAX_ROWS_PER_PARTITION", 100)
    inputs = (
        f"double(id % 3) AS {name}"
        for name in ["label", *classifiers.DEFAULT_FEATURE_SPEC.inputs]
    )
    df = spark.range(2000, numPartitions=2).selectExpr("id", *inputs)
    with patch.object(classifiers, "fit_encoded") as mock_fit:
        classifiers.fit_model(df, classifiers.logistic_regression(), ["id"])
    sizes = (
        mock_fit.call_args.args[0]
        .select(F.spark_partition_id().alias("task"))
        .toPandas()
        .task.value_counts()
    )
    assert sizes.sum() == 2000 and sizes.max() < 150


@pytest.mark.parametrize(
    "order", [["id"], ["w", "id"]], ids=["distinct", "tied on the first key"]
)
def test_running_total_distributes_skewed_group_across_tasks(spark, order):
    df = spark.range(10_000).selectExpr("'hot' AS g", "id", "1 AS w")
    with settings(spark, LARGE_DATA_CONF | {MAX_ROWS_PER_TASK_SETTING: "100"}):
        totals = (
            with_running_totals(df, ["g"], order, ["w"])
            .withColumn("task", F.spark_partition_id())
            .toPandas()
        )
    assert list(totals.w_so_far) == list(totals.id + 1)
    assert totals.task.value_counts().max() < len(totals) / 3


@pytest.mark.parametrize("n_rows", [0, 1, 10**4, 10**6, 10**9, 10**12])
def test_training_partition_size_is_bounded(n_rows):
    assert n_rows / partition_count(n_rows) <= 500_000


def test_reading_upserted_table_does_not_shuffle_unchanged_rows(
    spark, tmp_path, plan_of
):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(20_000).withColumn("is_new", F.lit(False)))
    table.upsert(spark.range(0, 20_000, 200).withColumn("is_new", F.lit(True)))
    with settings(spark, LARGE_DATA_CONF):
        current_df = table.read()
        assert sorted(current_df.collect()) == [
            (key, key % 200 == 0) for key in range(20_000)
        ]
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([^,)]+)", plan_of(current_df)
    )
    assert 0 < sum(map(float, shuffle_row_counts)) < 1_000
