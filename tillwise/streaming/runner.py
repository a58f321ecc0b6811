"""Helpers for writing micro-batches to warehouse tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get_json_object
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwise.session import SHUFFLE_PARTITIONS, changed_settings
from tillwise.sources.filesystem import FileSystem
from tillwise.sources.inputs import Stream
from tillwise.sources.merges import upsert
from tillwise.sources.scratch import scratch_scope
from tillwise.sources.warehouse import WriteStep, Table, Warehouse


def for_each_batch(
    source: Stream,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, WriteStep], None],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataStreamWriter:
    """Return a checkpointed writer that calls ``process_batch`` on each micro-batch.

    On restart, Spark replays the unfinished batch with the same write step, and tables that committed it skip it.
    Filter and project in ``transform``: operations in ``process_batch`` are not pushed down to the streaming scan.
    """
    if isinstance(source, Table):
        return _stream_table_appends(
            source,
            warehouse,
            stream_name,
            lambda df, step: process_batch(transform(df), step),
        )

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        _check_checkpoint(
            warehouse,
            stream_name,
            batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId"),
        )
        with scratch_scope(warehouse.spark):
            process_batch(batch, WriteStep(stream_name, batch_id))

    writer = transform(source).writeStream.foreachBatch(handle_batch)
    return writer.option("checkpointLocation", warehouse.stream_checkpoint(stream_name))


def _check_checkpoint(warehouse: Warehouse, stream_name: str, query_id: str) -> None:
    """Reject a reset checkpoint: batch IDs would restart at 0, so tables would skip them as already committed."""
    fs = FileSystem(warehouse.spark, warehouse.path)
    marker_dir = f"{warehouse.path}/_stream_ids/{stream_name}"
    if not fs.exists(marker_dir):
        fs.write_text(f"{marker_dir}/{query_id}", "")
    elif fs.names(marker_dir) != [query_id]:
        raise RuntimeError(
            f"stream {stream_name} has a new checkpoint: restore the old one, or start a new warehouse"
        )


def _stream_table_appends(
    source: Table,
    warehouse: Warehouse,
    stream_name: str,
    process_batch: Callable[[DataFrame, WriteStep], None],
) -> DataStreamWriter:
    """Stream a table's commit files and pass the appended rows to ``process_batch``."""

    def process_commits(commits: DataFrame, step: WriteStep) -> None:
        last_step = offset_table.last_step(stream_name)
        if not offset_table.has_taken(step):
            last_version = int((last_step.note or "0").rpartition("-")[2])
            max_version = commits.agg(
                F.max(get_json_object("value", "$.number").cast("int"))
            ).first()[0]
            offset_table.note(
                last_step := step._replace(
                    note=f"{last_version}-{max(last_version, max_version or 0)}"
                )
            )
        process_batch(source.read_appended(*map(int, last_step.note.split("-"))), step)

    # Commit files may be listed out of order, so record each batch's version range before processing it.
    offset_table = Table(
        warehouse.spark, f"{warehouse.stream_checkpoint(stream_name)}/position"
    )
    return for_each_batch(
        warehouse.spark.readStream.text(source.commit_folder),
        warehouse,
        stream_name,
        process_commits,
    )


def upsert_updates(
    aggregation: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    table: Table,
    keys: Sequence[str],
) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation in each micro-batch."""

    def process_batch(updates: DataFrame, step: WriteStep) -> None:
        if table.has_taken(step):
            # The table already committed this batch, but it must still be computed for the state store to advance.
            updates.write.format("noop").mode("append").save()
        else:
            upsert(table, updates, keys, step)

    return for_each_batch(
        aggregation, warehouse, stream_name, process_batch
    ).outputMode("update")


def start_with_small_state(
    writer: DataStreamWriter, spark: SparkSession, num_partitions: int = 4
) -> StreamingQuery:
    """Start a streaming aggregation with few shuffle partitions, for queries with small state.

    Spark creates one state store per shuffle partition and would otherwise commit thousands in every batch. A query
    copies the session config when it starts, so the override is only needed during startup.
    """
    with changed_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        return writer.start()


def await_termination(query: StreamingQuery) -> None:
    """Wait for the query to terminate, and stop it if the wait is interrupted."""
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all currently available data, then stop."""
    await_termination(writer.trigger(availableNow=True).start())
