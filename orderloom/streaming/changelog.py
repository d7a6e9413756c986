"""An append-only change log for streaming updates, so each micro-batch writes only its own rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from orderloom.operators.picking import keep_last
from orderloom.sources.store import Store, TableVersion

# Tiered compaction: this many folders of one generation are merged into one of the next. This keeps
# the folder count low for long-running streams and rewrites each row only once per generation.
FOLDERS_PER_GENERATION = 16


@dataclass(frozen=True)
class ChangeLog:
    """Change log for table `name`. `combine` compacts any subset of its rows into an equivalent one.

    If `sorted_by` is set, each folder is sorted on those columns to enable data skipping.
    """

    name: str
    combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    sorted_by: Sequence[str] = ()

    @classmethod
    def latest_wins(
        cls, name: str, key: Sequence[str], order: Sequence[str]
    ) -> ChangeLog:
        """Create a change log that deduplicates on `key`, keeping the row with the highest `order`."""
        return cls(name, lambda rows: keep_last(rows, key, order).select(*rows.columns))

    def stage(self, store: Store, changes_df: DataFrame) -> dict[str, TableVersion]:
        """Stage `changes_df`, which must already be combined, and return the version to publish."""
        return self.extend(store, self.write(store, changes_df))

    def write(self, store: Store, rows: DataFrame) -> TableVersion:
        """Stage `rows` in a new folder of the table."""
        return store.stage(self.name, rows, sorted_by=self.sorted_by)

    def extend(
        self, store: Store, staged_version: TableVersion
    ) -> dict[str, TableVersion]:
        """Append `staged_version` to the log, compact if needed, and return the version to publish."""
        paths, appends = staged_version.paths, 1
        if self.name in store:
            previous_version = store.version(self.name)
            paths = previous_version.paths + paths
            appends = previous_version.notes["appends"] + 1
        if (num_to_compact := _count_folders_to_compact(appends)) > 1:
            recent_df = store.load(
                replace(staged_version, paths=paths[-num_to_compact:])
            )
            paths = (
                paths[:-num_to_compact]
                + self.write(store, self.combine(recent_df)).paths
            )
        return {self.name: replace(staged_version, paths=paths).noting(appends=appends)}

    def read(self, store: Store) -> DataFrame:
        """Read the current table state. Filters on key columns are pushed down to the file scan."""
        rows = store.read(self.name)
        return rows if len(store.version(self.name).paths) == 1 else self.combine(rows)


def _count_folders_to_compact(appends: int) -> int:
    """Return how many of the newest folders to compact into one; 1 means no compaction is needed.

    Compaction cascades up one generation for each factor of `FOLDERS_PER_GENERATION` in `appends`.
    """
    num_to_compact = 1
    while appends % FOLDERS_PER_GENERATION == 0:
        num_to_compact = num_to_compact + FOLDERS_PER_GENERATION - 1
        appends = appends // FOLDERS_PER_GENERATION
    return num_to_compact
