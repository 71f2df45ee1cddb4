from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from logweir import build_session
from logweir.operators import chains, hints, joins, ordered
from logweir.sources import messages, store
from tests.odd_snapshot import EdgeCaseTableGenerator, write_snapshot


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session time zone, so run the tests in one that is far from UTC.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    # Allow one retry per task, as would happen after an executor failure.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("odd"), EdgeCaseTableGenerator(1).build()
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="class")
def everything_is_large() -> Iterator[None]:
    """Lower size thresholds so small inputs take the large-scale code paths: slicing, salting and no broadcasts."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ordered, "SLICE_ROWS", 3)
        patch.setattr(joins, "HOT_KEY_ROWS", 1)
        patch.setattr(hints, "BROADCAST_BYTES", -1)
        patch.setattr(chains, "STEPS_PER_BLOCK", 4)
        patch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
        patch.setattr(messages, "MAX_BROADCAST_POSITIONS", 0)
        yield


@pytest.fixture
def events(spark, tmp_path) -> store.EventStore:
    return store.EventStore(spark, f"{tmp_path}/store")


@pytest.fixture
def quarantine(spark, tmp_path) -> messages.Quarantine:
    return messages.Quarantine(spark, f"{tmp_path}/quarantine")
