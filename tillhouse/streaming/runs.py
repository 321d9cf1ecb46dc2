"""Run streaming queries until all available input has been processed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.joins import union_all
from tillhouse.quality.rules import EntityTables
from tillhouse.sources.warehouse import Warehouse

_COALESCE_CACHED_CONFIG_KEY = (
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
)


def read_raw_streams(
    warehouse: Warehouse, max_files: int | None = None
) -> EntityTables:
    """Return a function that streams an entity's raw table, up to ``max_files`` files per batch."""
    options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    return lambda entity: warehouse.read_stream(
        entity.raw_table, entity.raw_schema, **options
    )


def multiplex_streams(streams: dict[str, DataFrame]) -> DataFrame:
    """Tag and union streams so they share a single checkpoint. See ``demultiplex_batch``."""
    return union_all(
        df.withColumn("_stream", lit(name)) for name, df in streams.items()
    )


def demultiplex_batch(batch: DataFrame, stream_name: str) -> DataFrame:
    """Return one stream's rows from a multiplexed batch. Columns from other streams are null."""
    return batch.filter(col("_stream") == stream_name)


def run_available_now(
    warehouse: Warehouse, job_name: str, writer: DataStreamWriter
) -> None:
    """Process all input available since the job's last checkpoint, then stop."""
    checkpoint = warehouse.checkpoint(job_name)
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    warehouse: Warehouse,
    job_name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler(batch, batch_id)`` on each new micro-batch. The handler must be idempotent."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Let AQE coalesce the partitions of small cached results in the stream's own session.
        batch.sparkSession.conf.set(_COALESCE_CACHED_CONFIG_KEY, "true")
        handler(batch, batch_id)

    run_available_now(
        warehouse, job_name, stream_df.writeStream.foreachBatch(process_batch)
    )
