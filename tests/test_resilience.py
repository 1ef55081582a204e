"""Test that job results are unchanged when executors lose cached blocks and shuffle files mid-run."""

from collections.abc import Callable
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession

from auscult.plans import evaluation, insight, profile, training, upkeep
from tests.helpers import LARGE_DATA_CONF, assert_same_rows, settings


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop a local session's shuffle outputs and cached blocks, as if all executors had been lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


def inject_executor_loss_between_steps(spark: SparkSession):
    """Return a context manager that simulates executor loss after each action that jobs use to precompute results."""
    dataframe_class = type(spark.range(0))

    def with_executor_loss(action: Callable) -> Callable:
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    actions = ("checkpoint", "collect", "count", "toArrow")
    return patch.multiple(
        dataframe_class,
        **{name: with_executor_loss(getattr(dataframe_class, name)) for name in actions}
    )


@pytest.mark.parametrize(
    "job",
    [
        profile.box_stats,
        evaluation.auc_one_vs_rest,
        upkeep.merge_sheet_rows,
        training.forest_predictions,
        insight.site_presence_models,
    ],
)
def test_results_are_unchanged_after_executor_loss(spark, small_dir, job):
    with settings(spark, LARGE_DATA_CONF | {"spark.auscult.maxRowsPerTask": "50"}):
        expected = job(spark, small_dir).toArrow()
        with inject_executor_loss_between_steps(spark):
            assert_same_rows(job(spark, small_dir), expected)
