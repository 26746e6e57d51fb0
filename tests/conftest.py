import os

import pytest

from coppice.config import Config
from coppice.models.mixtures import MixtureSettings
from coppice.models.training import Grid
from coppice.support.bounded import create_local_df
from coppice.support.session import local_session
from coppice.workspace import Workspace
from tests.building import write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset and daylight saving time to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
    }
    session = local_session(settings=settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_local_df(spark, rows, schema)


@pytest.fixture
def set_conf(spark):
    """Yield a function that overrides Spark session settings for the duration of one test."""
    original_conf = {}

    def override_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def make_workspace(spark, tmp_path):
    """Return a factory that builds a workspace with small models from a mapping of table names to rows."""

    def make(tables=None, **settings):
        inputs = {
            name: write_table(tmp_path / f"{name}.parquet", name, rows)
            for name, rows in (tables or {}).items()
        }
        defaults = {
            "grid": Grid(["gini"], [1, 3], [5]),
            "n_folds": 2,
            "mixture": MixtureSettings(2, 2, 2),
        }
        return Workspace(
            spark,
            Config(
                str(tmp_path / "root"), inputs, tmp_path.name, **defaults | settings
            ),
        )

    return make
