"""Helpers for injecting failures into a job and inspecting its output files."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopping_at(
    owner: object, method: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a failure before or after a method's n-th call and assert the block raises it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise InterruptedError(INJECTED_FAILURE_MESSAGE)

    # Match on the message because streaming queries wrap the error in their own exception type.
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield


def get_parquet_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*.parquet")}
