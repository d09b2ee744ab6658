"""Run a stream as a series of idempotent micro-batch writes."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from quayside import filesystem
from quayside.sinks.versions import listing_once
from quayside.sources.stage import FolderStage, Stage

BatchHandler = Callable[[DataFrame, str], object]


def run_batches(
    stream: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, tag)`` for each micro-batch of ``stream``.

    After a failure, Spark replays the last batch with the same tag, so writes that use the tag
    are idempotent.

    Without ``interval``, process all available data and block until finished. With a trigger
    interval such as ``"5 minutes"``, return the running query. Stop the query to pause, and call
    this function again with the same checkpoint to resume.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with listing_once():
            handler(batch_df, f"{query_id}-{batch_id}")

    writer = stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    if interval is not None:
        return writer.trigger(processingTime=interval).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def run_file_batches(
    stage: Stage, handler: BatchHandler, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Call :func:`run_batches` on a stage's incoming files, including entries for empty files."""

    def process_batch(entries: DataFrame, tag: str) -> None:
        if isinstance(stage, FolderStage):
            batch_id = int(tag.rpartition("-")[2])
            entries = stage.with_empty_files(
                entries, _read_batch_files(entries, checkpoint, batch_id)
            )
        handler(entries, tag)

    return run_batches(stage.arrivals(), process_batch, checkpoint, interval)


def _read_batch_files(batch_df: DataFrame, checkpoint: str, batch_id: int) -> DataFrame:
    """Read a batch's file list from the checkpoint's source log to avoid another listing."""
    log_glob = f"{filesystem.literal_path(checkpoint)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    df = batch_df.sparkSession.read.json(
        log_glob, "path string, timestamp bigint, batchId bigint"
    )
    modified = timestamp_millis("timestamp").alias("modified")
    return df.where(df.batchId == batch_id).select(df.path.alias("uri"), modified)
