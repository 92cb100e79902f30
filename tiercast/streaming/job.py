"""Exactly-once sinks for a group of streaming queries that share an output directory."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tiercast.runtime import override_session_settings, get_task_count
from tiercast.sources import filesystem
from tiercast.sources.keyed_table import KeyedTable

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Data may arrive arbitrarily late, so state is never evicted and must be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Transform = Callable[[DataFrame], DataFrame]


class StreamJob:
    """A group of streaming queries whose outputs and checkpoints share one directory.

    A job restarted on the same directory resumes from its checkpoints. With a trigger ``interval``
    such as ``"5 minutes"`` it runs until stopped; otherwise it processes available files and exits.
    """

    def __init__(
        self, spark: SparkSession, folder: str, interval: str | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder
        self.interval = interval
        self.queries: list[StreamingQuery] = []
        self.tables: dict[str, KeyedTable] = {}

    def path(self, name: str) -> str:
        """Return the path of the output ``name``."""
        return filesystem.join(self.folder, name)

    def append(self, stream: DataFrame, name: str) -> str:
        """Start appending a stream to the Parquet table ``name``, and return its path."""
        self._start(
            stream.writeStream.format("parquet").option("path", self.path(name)), name
        )
        return self.path(name)

    def upsert(
        self,
        stream: DataFrame,
        name: str,
        keys: Sequence[str],
        *,
        reduce: Transform | None = None,
        finish: Transform | None = None,
        partition_by: Sequence[str] = (),
    ) -> KeyedTable:
        """Start upserting a stream into the table ``name``, one version per micro-batch.

        ``reduce`` transforms each batch's new and updated rows and must scan them only once. If
        ``finish`` is given, the result is staged to Parquet and passed to it as a batch DataFrame,
        which it may scan repeatedly and join with adaptive query execution.
        """
        table = self.tables[name] = KeyedTable(
            self.spark,
            self.path(name),
            keys,
            partition_by=partition_by,
            sole_writer=True,
        )
        staging_path = filesystem.join(self.folder, "staged", name)
        has_checkpoint = filesystem.exists(self.spark, self._checkpoint(name))
        if table.version() is not None and not has_checkpoint:
            raise RuntimeError(
                f"{table.path} holds a table, but its checkpoint is gone"
            )

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            if table.version() == batch_id:
                # Already written before a crash. The replayed batch must still run to commit state.
                batch.write.format("noop").mode("append").save()
                return
            changes = reduce(batch) if reduce else batch
            if finish:
                changes.write.mode("overwrite").parquet(staging_path)
                changes = finish(
                    self.spark.read.schema(changes.schema).parquet(staging_path)
                )
            table.upsert(changes)

        self._start(
            stream.writeStream.outputMode("update").foreachBatch(write_batch), name
        )
        return table

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()

    def _start(self, writer: DataStreamWriter, name: str) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self._checkpoint(name)
        )
        # A query copies the session config at startup, so a temporary override is enough.
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in _STATE_DEFAULTS.items()
        }
        settings["spark.sql.shuffle.partitions"] = str(get_task_count(self.spark))
        with override_session_settings(self.spark, settings):
            self.queries.append(writer.start())

    def _checkpoint(self, name: str) -> str:
        return filesystem.join(self.folder, "_checkpoints", name)
