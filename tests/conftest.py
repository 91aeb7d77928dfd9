from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from segmill import scratch_scope
from segmill.operators import joins
from segmill.session import build_session
from tests.odd_wallet import write_empty_wallet, write_edge_case_wallet
from tests.tables import LARGE_PLAN_SETTINGS, LARGE_PROBE_FRACTION, sample_folder

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides session settings for one test."""
    original_settings = {}

    def override_setting(key: str, value: str) -> None:
        original_settings.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_setting
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    set_conf: Callable[[str, str], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    for key, value in LARGE_PLAN_SETTINGS.items():
        set_conf(key, value)
    monkeypatch.setattr(joins, "PROBE_FRACTION", LARGE_PROBE_FRACTION)


@pytest.fixture(scope="session")
def sample_wallet() -> str:
    """Return the path to a realistic wallet dataset with a few thousand accounts."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_wallet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_edge_case_wallet(tmp_path_factory.mktemp("odd")))


@pytest.fixture(scope="session")
def empty_wallet(tmp_path_factory: pytest.TempPathFactory) -> str:
    return str(write_empty_wallet(tmp_path_factory.mktemp("empty")))
