import random
from collections import defaultdict
from pathlib import Path

import pytest

from auscult.llm.ordering import with_prefix_sums
from auscult.llm.scratch import Scratch
from auscult.runtime import create_local_dataframe, get_shared_folder


def test_prefix_sums_span_range_partitions_and_batches_for_skewed_group(
    spark, as_if_huge
):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 8 + ["a", "z", None]), position, rng.randint(0, 9))
        for position in range(400)
    ]
    running_totals, expected = defaultdict(int), []
    for group, position, weight in rows:
        expected.append((group, position, weight, running_totals[group]))
        running_totals[group] += weight
    with Scratch(spark) as scratch:
        df = create_local_dataframe(
            spark, rows, "group string, place long, weight long"
        )
        prefix_sums_df = with_prefix_sums(
            df, ["group", "place"], ["weight"], scratch, by="group"
        )
        assert prefix_sums_df.orderBy("place").collect() == expected


def test_scratch_removes_tables_and_restores_config_on_error(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(KeyError), Scratch(spark) as scratch:
        assert scratch.store(spark.range(3)).count() == 3
        raise KeyError
    assert list(Path(get_shared_folder(spark)).glob("scratch-*")) == []
    assert spark.conf.getAll == original_conf
