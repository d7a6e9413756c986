"""Storage queries over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderloom.scratch import scratch_store
from orderloom.sources.folder import read_model
from orderloom.sources.stored_model import profile_model, open_model, save_model


def store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the model twice and return its profile, to show that the second save replaces the first."""
    model = read_model(spark, data_dir)
    store = scratch_store(spark)
    save_model(model, store)
    save_model(model, store)
    return profile_model(open_model(store))
