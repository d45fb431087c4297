"""Run independent test cases concurrently, since one small Spark job leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, parameter: str, work: Callable, **only
) -> Iterator[dict[Hashable, Future]]:
    """Submit ``work`` for each value of ``parameter`` in the selected tests that use a fixture.

    ``only`` filters those tests by the values of their other parameters.
    """
    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    cases = [
        item.callspec.params
        for item in dependent_tests
        if only.items() <= item.callspec.params.items()
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case[parameter]: pool.submit(work, case[parameter]) for case in cases}
        pool.shutdown(cancel_futures=True)
