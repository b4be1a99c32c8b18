import pytest

from cardsift.plans import lookup


@pytest.fixture(params=["broadcast", "salted"])
def any_lookup(request, monkeypatch):
    """Parametrize a test over both lookup joins: broadcast (small table) and salted (large)."""
    if request.param == "salted":
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
