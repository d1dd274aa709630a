"""Fault injection that simulates the application being killed at a chosen point in a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from ledgerloom.storage import Folder


@contextmanager
def dying_at(table: str, after_commit: bool = False) -> Iterator[None]:
    """Inject a failure just before or after a batch of `table` is committed, and expect the block to raise it."""
    original_publish = Folder.publish_as

    def publish_or_fail(folder: Folder, target: Folder) -> None:
        should_fail = f"/{table}/" in target.path
        if after_commit or not should_fail:
            original_publish(folder, target)
        if should_fail:
            raise RuntimeError("killed by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="killed by the test"
    ):
        patch.setattr(Folder, "publish_as", publish_or_fail)
        yield
