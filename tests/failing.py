"""Helpers for injecting job failures and checking which files a job wrote."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest


@contextmanager
def stopped_at(owner: object, name: str) -> Iterator[None]:
    """Patch ``owner.name`` to raise when called, and assert that the ``with`` block fails with that error."""
    injected_error = RuntimeError("stopped by the test")
    with mock.patch.object(owner, name, side_effect=injected_error), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


def list_parquet_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))
