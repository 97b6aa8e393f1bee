"""Run a streaming query in micro-batches with `foreachBatch`."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError, StorageError
from shelfcast.sources.storage import HadoopDirectory

_STREAM_ID_FILE = "_stream_id"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    If `poll_seconds` is set, the query polls for new files at that interval; otherwise it processes the
    available files and stops. `files_per_batch` limits the number of files per source in each batch.
    """

    poll_seconds: int | None = None
    files_per_batch: int | None = None


def run_stream(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_dir: str,
    progress_dir: str | None,
    pace: TriggerConfig,
) -> None:
    """Call `batch_handler` with each micro-batch and its ID until the query terminates.

    On restart, Spark can replay the last batch with the same ID, so `batch_handler` must be idempotent.
    """
    handler_errors: list[ShelfcastError] = []

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            _bind_output_to_checkpoint(batch_df.sparkSession, output_dir)
            batch_handler(batch_df, batch_id)
        except ShelfcastError as error:
            handler_errors.append(error)
            raise

    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", progress_dir or f"{output_dir}/_stream_progress"
    ).start()
    try:
        query.awaitTermination()
    except StreamingQueryException as query_error:
        # Spark propagates only the error message. Re-raise the original so callers can catch it by type.
        if handler_errors:
            raise handler_errors[0] from query_error
        raise
    finally:
        query.stop()


def _bind_output_to_checkpoint(spark: SparkSession, output_dir: str) -> None:
    """Bind the output to one checkpoint location. A new checkpoint would reset batch IDs and cause collisions."""
    stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    directory = HadoopDirectory(spark, output_dir)
    if not directory.has(_STREAM_ID_FILE):
        directory.create_text(_STREAM_ID_FILE, stream_id)
    elif directory.read_text(_STREAM_ID_FILE) != stream_id:
        raise StorageError(
            f"{output_dir} was written under another progress folder; use that one or a new output"
        )
