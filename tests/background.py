"""Run the slow part of several tests concurrently, since each alone leaves most cores idle."""

from collections.abc import Callable, Hashable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def get_selected_params(request: pytest.FixtureRequest) -> list[dict]:
    """Return the parameters of the selected tests that use the requesting fixture."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return [item.callspec.params for item in tests]


def run_in_background(
    func: Callable, keys: Iterable[Hashable]
) -> Iterator[dict[Hashable, Future]]:
    """Submit `func(key)` for every key and yield the futures by key, for use as a fixture body."""
    with ThreadPoolExecutor(4) as pool:
        yield {key: pool.submit(func, key) for key in keys}
        pool.shutdown(cancel_futures=True)
