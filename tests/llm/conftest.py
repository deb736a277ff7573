from __future__ import annotations

import pytest

from orderlog.llm import frames


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch, settings):
    """Run a test with both broadcast joins and the shuffle joins used for large tables."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
        monkeypatch.setattr(frames, "HEAVY_GROUPS", 2)
        monkeypatch.setattr(frames, "ROWS_PER_SALT", 1)
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
