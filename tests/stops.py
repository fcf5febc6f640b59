"""Fault injection helpers that interrupt a job at a specific write or move."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.tables import Table


@contextmanager
def stopped_at(table: str) -> Iterator[None]:
    """Inject and expect a failure on the first write to ``table``, leaving uncommitted files."""
    original_write = Table._write

    def write_or_fail(self: Table, df, folder: str, *args):
        if not self.path.endswith(f"/{table}"):
            return original_write(self, df, folder, *args)
        original_write(self, df, f"{folder}/_temporary/0/task_1_0000_m_000000", *args)
        raise InterruptedError("stopped by the test")

    with _inject_failure(Table, "_write", write_or_fail):
        yield


@contextmanager
def stopped_at_move(move_no: int) -> Iterator[None]:
    """Inject and expect a failure just before the ``move_no``-th file or directory move."""
    original_move = HadoopFileSystem.move
    call_counter = count(1)

    def move_or_fail(fs: HadoopFileSystem, source: str, target: str) -> None:
        if next(call_counter) == move_no:
            raise InterruptedError("stopped by the test")
        original_move(fs, source, target)

    with _inject_failure(HadoopFileSystem, "move", move_or_fail):
        yield


@contextmanager
def _inject_failure(owner: type, method: str, stand_in) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, method, stand_in)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
