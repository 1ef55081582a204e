"""Tests for the session runtime helpers: scratch directories, checkpoints and concurrent actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from auscult.runtime import (
    CHECKPOINT_SETTING,
    checkpoint,
    resolve_output_folder,
    map_concurrently,
    get_shared_folder,
)


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    shared_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    assert Path(resolve_output_folder(spark, None)).parent == shared_dir
    assert resolve_output_folder(spark, None) != resolve_output_folder(spark, None)

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = checkpoint(spark.range(3))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert checkpointed_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = (
        cluster_session.sparkContext.getCheckpointDir.return_value
    ) = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(cluster_session)


def test_map_concurrently_preserves_keys_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == {
        3: 3,
        1: 1,
        2: 2,
    }
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])
