"""Job bookmarks that let the next run resume without scanning the full history.

Bookmarks do not determine which rows a table contains, and readers do not depend on them.
"""

import json
from collections.abc import Collection
from typing import Any

from pyspark.sql import functions as F

from hyetal.sources.files import HadoopFileSystem
from hyetal.sources.warehouse import Warehouse

_VERSIONS_PER_FOLDER = 1000


class Bookmark:
    """Versioned key-value state. Each save writes a new small file, and only the latest is read."""

    def __init__(self, warehouse: Warehouse, name: str):
        self._root = f"{warehouse.root}/_bookmarks/{name}"
        self._files = HadoopFileSystem(warehouse.spark, self._root)
        self._number, self.values = 0, {}
        for folder in reversed(self._files.names(self._root)):
            if latest_file := self._files.last_name(f"{self._root}/{folder}", "*.json"):
                self._number = int(latest_file.removesuffix(".json"))
                self.values = json.loads(self._files.read(self._path(self._number)))
                break

    def save(self, **changes: Any) -> None:
        """Save changes as a new version. Fails if another job has saved since the last read."""
        self._files.create(
            self._path(self._number + 1), json.dumps(self.values | changes)
        )
        self._number, self.values = self._number + 1, self.values | changes

    def _path(self, version: int) -> str:
        return f"{self._root}/{version // _VERSIONS_PER_FOLDER:07}/{version:010}.json"


class Progress(Bookmark):
    """Bookmark that tracks bronze load and publish progress.

    Rows are recorded before they are written, so after an interruption the bookmark may cover extra
    rows but never misses any. A missing bookmark is rebuilt from bronze, with all rows treated as
    unpublished.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse, "bronze")
        if self.values.get("last_id") is None:
            bronze = warehouse.table("bronze")
            dates = bronze.partitions()
            min_id, max_id = (
                bronze.read().agg(F.min("id"), F.max("id")).first() if dates else (0, 0)
            )
            self.values |= {
                "last_id": max_id,
                "pending_from": min_id,
                "pending_dates": dates,
            }

    @property
    def last_id(self) -> int:
        """The high-water mark: an upper bound on the IDs in bronze."""
        return self.values["last_id"] or 0

    @property
    def pending_dates(self) -> list[str]:
        """The date partitions that may contain rows not yet published to silver."""
        return self.values["pending_dates"]

    @property
    def pending_from(self) -> int:
        """A lower bound on the IDs of unpublished rows."""
        return self.values["pending_from"]

    @property
    def backlog_start(self) -> int | None:
        """The value of ``last_id`` before the gated pipeline's in-progress backlog, if any."""
        return self.values.get("backlog_start")

    def note_rows(self, first_id: int, last_id: int, dates: Collection[str]) -> None:
        """Reserve an ID range and mark its dates as unpublished."""
        self.save(
            last_id=max(last_id, self.last_id),
            pending_from=(
                min(first_id, self.pending_from) if self.pending_dates else first_id
            ),
            pending_dates=sorted({*dates, *self.pending_dates}),
        )

    def note_published(self, through_id: int, **changes: Any) -> None:
        """Record that silver reflects all rows up to ``through_id``."""
        dates = self.pending_dates if through_id < self.last_id else []
        first_id = max(through_id + 1, self.pending_from)
        self.save(pending_from=first_id, pending_dates=dates, **changes)
