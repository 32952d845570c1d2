import json
import os
from pathlib import Path

import pytest

from matchlake.operators.privacy import SALT_ENV_VAR
from matchlake.plans.lake import Lake
from matchlake.session import build_session, session_settings
from tests.hostile import AdversarialDataGenerator, write_tables
from tests.small_season import SEASON
from tests.support import AT_SCALE_SETTINGS, SALT


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "matchlake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def salt(monkeypatch) -> str:
    monkeypatch.setenv(SALT_ENV_VAR, SALT)
    return SALT


@pytest.fixture
def at_scale(spark):
    with session_settings(spark, AT_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def hostile_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("hostile"), AdversarialDataGenerator(1).tables()
    )


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    """Return a lake with one small season file in its landing directory."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "league-2024.json").write_text(json.dumps(SEASON))
    return Lake(spark, str(tmp_path))
