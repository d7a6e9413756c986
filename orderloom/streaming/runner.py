"""Run streaming queries and apply each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.session import session_settings
from orderloom.sources.store import Store, TableVersion

# Takes the current store and a micro-batch, and stages the resulting table changes.
BatchStep = Callable[[Store, DataFrame], Mapping[str, TableVersion]]

_AQE_SETTING = "spark.sql.adaptive.enabled"
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Start streaming queries with the given trigger `interval`, or `availableNow` if omitted.

    State never expires, so it is kept off-heap in RocksDB unless the session sets a provider.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    with session_settings(
        spark,
        {_STATE_STORE_SETTING: spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)},
    ):
        return [writer.trigger(**trigger).start() for writer in writers]


def run(
    spark: SparkSession,
    writers: Iterable[DataStreamWriter],
    interval: str | None = None,
) -> None:
    """Start the queries and await their termination. If one fails, the others are stopped."""
    queries = start(spark, writers, interval)
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def append_writer(df: DataFrame, location: str, name: str) -> DataStreamWriter:
    """Build a writer that appends to the Parquet directory `name`.

    Spark's file sink metadata log provides the exactly-once guarantee.
    """
    return df.writeStream.format("parquet").options(
        path=f"{location}/{name}", checkpointLocation=f"{location}/_checkpoints/{name}"
    )


def store_writer(
    df: DataFrame, location: str, batch_step: BatchStep
) -> DataStreamWriter:
    """Build a writer that publishes the tables staged by `batch_step` to the store at `location`.

    The batch ID is published with the tables, making writes idempotent: when Spark replays the
    last micro-batch after a failure, it is not applied twice.

    Join with the model in `batch_step`, not in `df`. Spark disables adaptive query execution (AQE)
    for stateful streams, so a hot key would go to a single task. `batch_step` runs with the
    original AQE setting restored.
    """
    aqe_conf = {_AQE_SETTING: df.sparkSession.conf.get(_AQE_SETTING)}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, location)
        if any(table.notes.get("batch") == batch_id for table in store.tables.values()):
            # Spark still has to compute the replayed batch to commit its state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with session_settings(batch_df.sparkSession, aqe_conf):
            staged = batch_step(store, batch_df)
        store.publish(
            {name: version.noting(batch=batch_id) for name, version in staged.items()}
        )

    writer = df.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{location}/_checkpoints/store")
