"""Intermediate tables materialized in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, supports column pruning and gives
the optimizer accurate size statistics.
"""

from __future__ import annotations

import tempfile
from functools import cache
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.sources.filesystem import ManagedFolder
from orderloom.sources.parquet_files import write_parquet
from orderloom.sources.store import Store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# This process's scratch folders, keyed by checkpoint directory.
_run_folders: dict[str, ManagedFolder] = {}
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path accessible to all executors, valid until `release_scratch` is called."""
    return f"{_run_root(spark)}/{label}-{uuid4().hex[:12]}"


def scratch_store(spark: SparkSession, name: str | None = None) -> Store:
    """Return this process's temporary store called `name`, or a new one if no name is given."""
    return Store(
        spark, f"{_run_root(spark)}/{name}" if name else scratch_folder(spark, "store")
    )


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write `rows` to scratch and read them back. `compression` overrides the session's codec."""
    spark = rows.sparkSession
    folder = ManagedFolder(spark, _run_root(spark), label)
    write_parquet(rows, folder.path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(folder.path)
    _table_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metrics(
    rows: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        materialize(rows.observe(observation, *metric_columns), label),
        observation.get,
    )


def drop_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read again."""
    for df in dfs:
        _table_folders.pop(df).remove()


def release_scratch() -> None:
    """Delete the scratch folders created by this process.

    This invalidates any DataFrame that reads from them, so call it only after results are saved.
    """
    while _run_folders:
        _, folder = _run_folders.popitem()
        folder.remove()


def _run_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = _local_temp_dir().name
    return _run_folders.setdefault(
        checkpoint_dir, ManagedFolder(spark, checkpoint_dir)
    ).path


@cache
def _local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="orderloom-", ignore_cleanup_errors=True)
