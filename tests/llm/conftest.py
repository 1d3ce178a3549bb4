import pytest

from tests.support import temporary_spark_conf


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def shuffled_joins(spark):
    """Disable automatic broadcast joins so small tables use shuffle joins, as large ones do."""
    with temporary_spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
