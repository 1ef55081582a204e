import pytest

from tests.helpers import LARGE_DATA_CONF, settings


@pytest.fixture
def as_if_huge(spark):
    """Force the large-data code paths: broadcast joins are disabled, and groups span tasks and Arrow batches."""
    with settings(spark, LARGE_DATA_CONF):
        yield
