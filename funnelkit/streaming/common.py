"""Stream sources and run helpers shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from funnelkit import schemas
from funnelkit.sources.tables import is_folder, table_path


def stream_raw(spark: SparkSession, folder: str, name: str, pattern: str | None = None,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the raw export ``name`` in ``folder`` as a stream of Parquet files.

    The export is the folder ``<name>.parquet`` with its part files, or a single file
    of that name; ``pattern`` selects other files of ``folder`` instead.  New files
    are picked up as they arrive, oldest first.
    """
    reader = spark.readStream.schema(schemas.RAW_TABLES[name])
    if pattern is None and is_folder(spark, table_path(folder, name)):
        folder = table_path(folder, name)
    else:
        reader = reader.option("pathGlobFilter", pattern or f"{name}.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on disk, so that it may outgrow the memory.

    A stream that has a checkpoint goes on with the store it began with.
    """
    name = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(name, before) if before else spark.conf.unset(name)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
