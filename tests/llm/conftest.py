import pytest

from spendwatch.session import SHUFFLE_PARTITIONS, session_settings


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark):
    with session_settings(spark, {SHUFFLE_PARTITIONS: "3"}):
        yield
