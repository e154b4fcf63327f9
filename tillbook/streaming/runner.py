"""Helpers for running streaming queries with checkpointed, restart-safe sinks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillbook.session import RECOMMENDED_SETTINGS, STATE_STORE_SETTING, default_setting
from tillbook.sources import files
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.storage import COMMIT_MARKER, Output

# Limits the micro-batch size when a job has a large backlog to catch up on.
FILES_PER_BATCH = 1000

Recompute = Callable[[DataFrame, DataFrame], DataFrame]

_STREAM_START_LOCK = Lock()


def build_checkpointed_writer(
    stream: DataFrame, output: Output, name: str
) -> DataStreamWriter:
    """Return a writer that checkpoints the stream's offsets and state in ``output``."""
    return stream.writeStream.option(
        "checkpointLocation", output.path(f"_checkpoints/{name}")
    )


def build_append_writer(
    stream: DataFrame, output: Output, name: str
) -> DataStreamWriter:
    """Return a writer that appends to a Parquet table, whose commit log ensures exactly-once micro-batch writes."""
    return (
        build_checkpointed_writer(stream, output, name)
        .format("parquet")
        .option("path", output.path(name))
    )


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, defaulting to the RocksDB state store so that state can exceed the heap size.

    A query copies the session config at startup, so the default is set temporarily and the session is left unchanged.
    """
    with _STREAM_START_LOCK, default_setting(
        spark, STATE_STORE_SETTING, RECOMMENDED_SETTINGS[STATE_STORE_SETTING]
    ):
        return writer.start()


def run_streams(
    spark: SparkSession, writers: Sequence[DataStreamWriter], poll_seconds: int | None
) -> None:
    """Run streams concurrently until all available data is processed or, with ``poll_seconds``, until stopped.

    If a query fails, the others are stopped and its error is raised.
    """
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    active_queries = []
    try:
        for writer in writers:
            active_queries.append(_start_query(spark, writer.trigger(**trigger)))
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


@dataclass(frozen=True)
class BatchTable:
    """A table partitioned by micro-batch ID, so that a replayed batch overwrites its previous attempt."""

    output: Output
    name: str
    schema: StructType

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch to its partition and return the stored rows."""
        return self.output.write(
            f"{self.name}/batch={batch_id}", df.select(*self.schema.names)
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, or only those with an ID less than ``before``."""
        markers = files.glob_paths(
            self.output.spark, self.output.path(f"{self.name}/batch=*/{COMMIT_MARKER}")
        )
        committed_paths = [
            marker.removesuffix(f"/{COMMIT_MARKER}") for marker in markers
        ]
        selected_paths = [
            path
            for path in committed_paths
            if before is None or int(path.rpartition("=")[2]) < before
        ]
        return self.output.spark.read.schema(self.schema).parquet(*selected_paths)


def run_append_stream(
    stream: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output: Output,
    name: str,
    poll_seconds: int | None,
) -> DataFrame:
    """Apply ``transform`` to each batch of an update-mode stream, append the result to a table and return the table.

    Each batch is first staged in ``received``, because Spark's skew join handling applies to joins on stored
    data but not to streaming joins.
    """
    staging_table = BatchTable(output, "received", stream.schema)
    result_table = BatchTable(
        output, name, transform(output.spark.createDataFrame([], stream.schema)).schema
    )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        result_table.write(transform(staging_table.write(batch, batch_id)), batch_id)

    writer = (
        build_checkpointed_writer(stream, output, name)
        .outputMode("update")
        .foreachBatch(append_batch)
    )
    run_streams(output.spark, [writer], poll_seconds)
    return result_table.read()


class LiveTable:
    """A keyed table upserted from an update-mode stream, together with its downstream derived tables."""

    def __init__(
        self, stream: DataFrame, output: Output, name: str, key: Sequence[str]
    ) -> None:
        self.table = KeyedTable(output.child(name), key, stream.schema)
        self.writer = (
            build_checkpointed_writer(stream, output, name)
            .outputMode("update")
            .foreachBatch(self._apply)
        )
        self._output = output
        self._derived: list[tuple[KeyedTable, Recompute, KeyedTable]] = []

    def derive(
        self,
        name: str,
        key: Sequence[str],
        recompute: Recompute,
        source: KeyedTable | None = None,
    ) -> KeyedTable:
        """Register a derived table, updated with ``recompute(current rows, rows changed by the batch)``.

        The input rows come from the stream's own table, or from a previously derived ``source``.
        Spark does not support chained aggregations in update mode. Recomputing the affected rows
        also ensures that corrections replace earlier values and that replays are idempotent.
        """
        source = source or self.table
        empty_df = source.read().limit(0)
        derived = KeyedTable(
            self._output.child(name), key, recompute(empty_df, empty_df).schema
        )
        self._derived.append((derived, recompute, source))
        return derived

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        changes_by_table = {self.table.output: self.table.upsert(batch, batch_id)}
        for derived, recompute, source in self._derived:
            changes_by_table[derived.output] = derived.upsert(
                recompute(source.read(), changes_by_table[source.output]), batch_id
            )


def filter_changed_periods(
    current: DataFrame, changed: DataFrame, period_col: str
) -> DataFrame:
    """Filter ``current`` to the days or weeks present in ``changed``.

    The distinct periods are few enough to collect, and as literals they are pushed down to the Parquet scan.
    """
    return current.filter(
        col(period_col).isin(
            [row[period_col] for row in changed.select(period_col).distinct().collect()]
        )
    )
