"""Fault injection for interrupting a job between writes."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stops_at(owner: object, function: str, call: int) -> Iterator[None]:
    """Inject a failure into the given call (1-based) of ``owner.function`` and assert that the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        return original(*args, **kwargs)

    with patch.object(owner, function, fail_on_nth_call), pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        yield
