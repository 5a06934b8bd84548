"""Fault injection helpers that simulate job failures and race conditions at specific points."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest

from clickledger.sources.files import SharedPath


@contextmanager
def stopping_before_commit_to(path: str) -> Iterator[None]:
    """Inject a failure between write and commit under ``path`` and assert that the block raises."""
    original_publish = SharedPath.publish_json

    def publish_or_fail(self: SharedPath, content: object) -> None:
        if self.uri.startswith(f"{path}/"):
            raise OSError("stopped on purpose")
        original_publish(self, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(SharedPath, "publish_json", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def overtaken_by(
    rival: Callable[[], object], owner: object, name: str
) -> Iterator[None]:
    """Simulate a race: run ``rival`` to completion just before the first ``owner.name`` call."""
    original = getattr(owner, name)

    def inject_race(*args: object) -> object:
        patch.undo()
        rival()
        return original(*args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, inject_race)
        yield
