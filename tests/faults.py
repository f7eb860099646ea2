"""Fault injection for simulating a job crash at commit time."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from loopwise.sources.folders import Folder


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stopping_at_publication(
    number: int = 1, just_after: bool = False
) -> Iterator[None]:
    """Simulate a crash on the store's `number`th commit from now, once all of its data is written.

    The crash occurs just before the version is published, or just after it if `just_after` is set.
    """
    original_publish = Folder.publish_text
    attempts = count(1)

    def publish_with_fault(folder: Folder, name: str, text: str) -> None:
        should_fail = next(attempts) == number
        if just_after or not should_fail:
            original_publish(folder, name, text)
        if should_fail:
            raise Stopped

    with patch.object(Folder, "publish_text", publish_with_fault):
        yield
