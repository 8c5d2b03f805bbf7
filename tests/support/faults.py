"""Fault injection helpers for simulating mid-job failures."""

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from hemicycle.sources.folders import Folder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


@contextmanager
def stopped_before_publishing(suffix: str) -> Iterator[None]:
    """Inject a failure just before a folder is published to a path ending in ``suffix``.

    The wrapped block must raise the injected error.
    """
    original_move_to = Folder.move_to

    def move_or_fail(source: Folder, target: Folder) -> None:
        if target.path.endswith(suffix):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Map every file under ``folder`` to its modification time in nanoseconds."""
    return {
        file: file.stat().st_mtime_ns for file in folder.rglob("*") if file.is_file()
    }
