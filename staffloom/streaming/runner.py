"""Utilities for streaming feeds and starting queries that write to a database."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from staffloom.schemas.table import Table
from staffloom.scratch import materialized
from staffloom.sources.database import Database

FILES_PER_BATCH = 1000

# Without a watermark, state grows unbounded, so store it on disk rather than on the heap.
# These are defaults; values set on the session take precedence.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = Lock()


def read_feed(
    spark: SparkSession, path: str, feed: Table, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream Parquet files from ``path`` and its subdirectories using ``feed``'s schema."""
    reader = spark.readStream.schema(feed.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


@dataclass(frozen=True)
class StreamRunner:
    """Starts named streaming queries with checkpoints stored under ``database``.

    With an ``interval`` such as '1 minute', queries keep running; otherwise they process the
    available files and stop. The number of state partitions is fixed on a query's first run to
    ``state_partitions``, which defaults to the session's shuffle partition count.
    """

    database: Database
    interval: str | None = None
    state_partitions: int | None = None

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start ``writer``, resuming from the checkpoint for ``name`` if one exists."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = f"{self.database.root}/stream_progress/{name}"
        with _QUERY_START_LOCK, _override_spark_conf(
            self.database.spark, self._settings()
        ):
            return writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)

    def for_each_batch(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame], None],
    ) -> StreamingQuery:
        """Pass each micro-batch to ``process_batch``, which must be idempotent."""
        return self._handle_batches(
            name, stream_df, lambda batch, _: process_batch(batch)
        )

    def write_once(
        self,
        name: str,
        stream_df: DataFrame,
        table: Table,
        write_batch: Callable[[DataFrame, str], None],
    ) -> StreamingQuery:
        """Write each micro-batch exactly once by calling ``write_batch(batch, tag)``.

        ``write_batch`` must make a single write to ``table`` with the given tag. Spark replays the
        last batch after a crash; the replay is skipped if its tag is already committed.
        """

        def write_if_uncommitted(batch: DataFrame, tag: str) -> None:
            if self.database.last_tag(table) != tag:
                write_batch(batch, tag)

        return self._handle_batches(name, stream_df, write_if_uncommitted)

    def _settings(self) -> dict[str, str]:
        conf = self.database.spark.conf
        settings = {
            key: conf.get(key, value) for key, value in _STATE_STORE_CONFIG.items()
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        return settings

    def _handle_batches(
        self, name: str, stream_df: DataFrame, handler: Callable[[DataFrame, str], None]
    ) -> StreamingQuery:
        spark = self.database.spark

        # Materializing the batch runs its stateful operators exactly once and moves it to a
        # session with adaptive query execution, which can use the batch size to avoid shuffling
        # the tables it is joined to.
        def on_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            with materialized(spark, batch) as materialized_batch:
                handler(materialized_batch, f"{query_id}-{batch_id}")

        return self.start(name, stream_df.writeStream.foreachBatch(on_batch))


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Queries copy them at startup, so restoring is safe."""
    originals = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in originals.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
