import random

import pytest

from platterwatch.llm import tables


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)


@pytest.fixture
def no_broadcasts(monkeypatch: pytest.MonkeyPatch) -> None:
    """Disable broadcast joins by treating every table as too large to broadcast."""
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", -1)
