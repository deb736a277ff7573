from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from orderlog.operators import ordered
from orderlog.session import build_session
from orderlog.storage.files import SharedPath
from orderlog.storage.scratch import ScratchSpace
from orderlog.storage.store import Store, append
from tests.samples import AdversarialTableGenerator, make_df, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a non-UTC Spark session to catch results that depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the higher JIT compilation tiers.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Toronto",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def hostile_dir(tmp_path_factory) -> str:
    return str(
        write_tables(
            tmp_path_factory.mktemp("hostile"),
            AdversarialTableGenerator(seed=1).tables(),
        )
    )


@pytest.fixture(params=["realistic", "hostile", "empty"])
def folder(request, tmp_path) -> str:
    """Provide each dataset directory. The adversarial dataset also enables ``tiny_slices``."""
    if request.param == "realistic":
        return str(request.getfixturevalue("data_root") / "sf0.01")
    if request.param == "hostile":
        request.getfixturevalue("tiny_slices")
        return request.getfixturevalue("hostile_dir")
    return str(write_tables(tmp_path / "empty", {}))


@pytest.fixture
def scratch(spark):
    with ScratchSpace(spark) as scratch_space:
        yield scratch_space


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def stocked(spark, store):
    """Provide a function that seeds the store from a table-to-rows mapping and returns it."""

    def seed_store(rows_by_table: dict) -> Store:
        changes = [
            append(table, make_df(spark, table, rows))
            for table, rows in rows_by_table.items()
        ]
        store.commit(store.snapshot(), changes)
        return store

    return seed_store


@pytest.fixture
def crash(monkeypatch):
    """``crash(n)`` makes the n-th commit from now fail, just before or after it is published."""

    def inject_failure(at_commit: int = 1, after: bool = False) -> None:
        original_publish = SharedPath.publish_text
        call_counter = itertools.count(1)

        def failing_publish(path: SharedPath, text: str) -> None:
            should_fail = next(call_counter) == at_commit
            if after or not should_fail:
                original_publish(path, text)
            if should_fail:
                raise OSError("made-up outage")

        monkeypatch.setattr(SharedPath, "publish_text", failing_publish)

    return inject_failure


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the slice thresholds so that small inputs exercise the large-scale code paths."""
    monkeypatch.setattr(ordered, "MIN_SLICE_ROWS", 5)
    monkeypatch.setattr(ordered, "SAMPLES_PER_SLICE", 3)


@pytest.fixture
def settings(spark):
    """Provide a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
