from __future__ import annotations

import os
from pathlib import Path

import pytest

from linkgauge import build_session
from linkgauge.operators.skew import MAX_GROUP_ROWS
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Disable the C2 JIT compiler, whose overhead outweighs its benefit on small inputs.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A half-hour UTC offset with DST exposes any dependency on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def huge_spark(spark):
    """Force large-input query plans: disable auto-broadcast joins and split groups over 400 rows."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS, 400)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(params=["spark", "huge_spark"])
def either_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample feeds")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), **samples.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return samples.write_tables(tmp_path_factory.mktemp("empty"))
