import os
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from bandwright.sources.models import ModelFolder
from tests import samples
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with daylight saving time to expose any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **samples.edge_case_tables())


@pytest.fixture(scope="session")
def training_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("training"), **samples.training_tables()
    )


@pytest.fixture(params=["training_dir", "small_dir"])
def data_dir(request):
    """Parametrize a test over the sample training tables and the generated dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def models(spark, tmp_path):
    return ModelFolder(spark, str(tmp_path / "models"))


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides session config, such as the size limits."""

    @contextmanager
    def override_conf(settings):
        original_conf = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        try:
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.unset(key) if value is None else spark.conf.set(key, value)

    return override_conf
