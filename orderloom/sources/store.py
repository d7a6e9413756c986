"""A versioned table store with atomic multi-table commits.

Spark writes each table version to its own folder. A numbered JSON manifest then records which
folders are current. If a job fails before publishing, the previous versions remain readable and
its staged files are ignored. Files are never overwritten or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.operators.combine import union_all
from orderloom.session import run_concurrently
from orderloom.sources.csv_files import read_csv, write_csv
from orderloom.sources.filesystem import FileSystem
from orderloom.sources.parquet_files import write_parquet

_SEPARATORS = {"csv": ",", "tsv": "\t"}


class MissingTableError(LookupError):
    """Raised when the requested table does not exist in the store."""

    def __init__(self, root: str, name: str):
        super().__init__(f"{root} has no table {name}")


@dataclass(frozen=True)
class TableVersion:
    """A table version: its folders relative to the store root, schema and job metadata (`notes`).

    If `key` is set, folders are merged on read: a row supersedes rows with the same key in earlier
    folders. Rows that fail the optional `keep` predicate act as tombstones.
    """

    paths: list[str]
    schema: dict[str, Any]
    format: str = "parquet"
    notes: dict[str, Any] = field(default_factory=dict)
    key: list[str] = field(default_factory=list)
    keep: str | None = None

    def noting(self, **notes: Any) -> TableVersion:
        return replace(self, notes=self.notes | notes)


class Store:
    """A snapshot of the tables under `root` at open time, plus changes published by this instance.

    Only one writer is supported at a time: publishing fails if another job has published since
    the snapshot was taken.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, self.root)
        self._lock = Lock()
        self._edition = self._latest_edition()
        manifest_json = (
            self._files.read_text(self._index(self._edition)) if self._edition else "{}"
        )
        self.tables = {
            name: TableVersion(**entry)
            for name, entry in json.loads(manifest_json).items()
        }

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def version(self, name: str) -> TableVersion:
        """Return the published version of table `name`."""
        if name not in self:
            raise MissingTableError(self.root, name)
        return self.tables[name]

    def read(self, name: str) -> DataFrame:
        """Read the published version of table `name`."""
        return self.load(self.version(name))

    def folders(self, name: str) -> list[str]:
        """Return the published folder paths of table `name`, for use by external tools."""
        return self.locate(self.version(name))

    def load(self, version: TableVersion) -> DataFrame:
        """Read a staged or published table version."""
        paths = self.locate(version)
        schema = StructType.fromJson(version.schema)
        if version.format != "parquet":
            return read_csv(self.spark, paths, schema, _SEPARATORS[version.format])
        read_parquet = self.spark.read.schema(schema).parquet
        if not version.key:
            return read_parquet(*paths)
        retained_dfs = (
            read_parquet(path).join(
                read_parquet(*paths[next_index:]), version.key, "anti"
            )
            for next_index, path in enumerate(paths[:-1], 1)
        )
        return union_all([read_parquet(paths[-1]), *retained_dfs]).filter(
            version.keep or "true"
        )

    def locate(self, version: TableVersion) -> list[str]:
        """Return the full folder paths of a version."""
        return [f"{self.root}/{path}" for path in version.paths]

    def sizes(self, version: TableVersion) -> list[int]:
        """Return the size in bytes of each folder in a version."""
        return [self._files.size(path) for path in self.locate(version)]

    def stage(
        self,
        name: str,
        df: DataFrame,
        format: str = "parquet",
        sorted_by: Sequence[str] = (),
    ) -> TableVersion:
        """Write `df` as `parquet`, `csv` or `tsv`. It is not visible to readers until `publish`."""
        version = TableVersion([f"{name}/{uuid4().hex}"], df.schema.jsonValue(), format)
        [path] = self.locate(version)
        if format == "parquet":
            write_parquet(df, path, sorted_by)
        else:
            write_csv(df, path, _SEPARATORS[format])
        return version

    def stage_together(
        self, staging_jobs: Mapping[str, Callable[[], TableVersion]]
    ) -> dict[str, TableVersion]:
        """Run one staging job per table concurrently."""
        return dict(
            zip(staging_jobs, run_concurrently(self.spark, staging_jobs.values()))
        )

    def publish(
        self, versions: Mapping[str, TableVersion], withdraw: Iterable[str] = ()
    ) -> None:
        """Atomically drop the tables in `withdraw` from the manifest and make `versions` current."""
        dropped_names = set(withdraw)
        with self._lock:
            tables = {
                name: version
                for name, version in self.tables.items()
                if name not in dropped_names
            }
            tables.update(versions)
            manifest_json = json.dumps(
                {name: asdict(version) for name, version in tables.items()}
            )
            self._files.create_text(self._index(self._edition + 1), manifest_json)
            self._edition, self.tables = self._edition + 1, tables

    def write(self, name: str, df: DataFrame, format: str = "parquet") -> DataFrame:
        """Create or replace a table and read it back from the store."""
        self.publish({name: self.stage(name, df, format)})
        return self.read(name)

    def unused_folders(self) -> list[str]:
        """List folders that no published table references: old versions and incomplete writes.

        They are safe to delete once all jobs that opened an older snapshot have finished.
        """
        referenced_ids = {
            path.split("/")[1]
            for version in self.tables.values()
            for path in version.paths
        }
        folders = self._files.matching(f"{self.root}/[^_]*/{'[0-9a-f]' * 32}")
        return [
            folder
            for folder in folders
            if folder.rpartition("/")[2] not in referenced_ids
        ]

    def _index(self, manifest_number: int) -> str:
        return f"{self.root}/_index/{manifest_number:010d}.json"

    def _latest_edition(self) -> int:
        """Find the latest manifest number. Numbers are contiguous, so binary search avoids a listing."""
        latest, step = 0, 1
        while self._files.exists(self._index(latest + step)):
            latest, step = latest + step, step * 2
        while step := step // 2:
            if self._files.exists(self._index(latest + step)):
                latest += step
        return latest
