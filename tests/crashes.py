"""Fault injection for simulating a process crash at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

CRASH_MESSAGE = "stopped for the test"


@contextmanager
def crash(owner: object, function: str, after: bool = False) -> Iterator[None]:
    """Patch ``function`` to raise and expect the block to fail. With ``after``, the original runs first."""
    original = getattr(owner, function)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(CRASH_MESSAGE)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, inject_failure)
        with pytest.raises(Exception, match=CRASH_MESSAGE):
            yield
