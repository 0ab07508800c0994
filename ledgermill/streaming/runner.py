"""Read the feed as a stream and run checkpointed, resumable queries on it.

Deliveries can arrive weeks late and must still be processed, so no query sets a watermark. Each query stores
its checkpoint in the job's target directory, so rerunning a job with the same ``target_dir`` resumes with
the unprocessed files. Spark may then replay the last micro-batch, which is safe because every sink is idempotent.
"""

from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from ledgermill import schemas
from ledgermill.operators.frames import literal_table
from ledgermill.sources.bank import Bank
from ledgermill.sources.filesystem import FileSystem
from ledgermill.sources.formats import read_if_present
from ledgermill.sources.versioned import VersionedTable
from ledgermill.workspace import resolve_output_folder, create_isolated_session

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

# Spark keeps state on the heap by default, and state that is never evicted would outgrow it.
_ROCKSDB_STATE_SETTINGS = {
    _STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and rate-limit settings for a streaming job.

    Without an ``interval``, the job processes all available files and returns. With one, such as
    ``"1 minute"``, it polls for new files at that interval until the ``stop`` event is set.
    """

    interval: str | None = None
    files_per_batch: int = 10_000
    stop: Event | None = None


AVAILABLE_NOW = TriggerConfig()


def _read_feed(spark: SparkSession, data_dir: str, files_per_batch: int) -> DataFrame:
    path = Bank(spark, data_dir).path("transaction_feed")
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"{path} doesn't exist")
    # Braces turn the path into a glob, so the file source accepts a single file as well as a directory.
    parent_dir, name = path.rsplit("/", 1)
    feed_glob = f"{parent_dir}/{{{name}}}"
    # By default, Spark ignores a new file whose modification time is over a week older than the newest file's.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return spark.readStream.schema(schemas.FEED).options(**options).parquet(feed_glob)


def _create_stream_session(spark: SparkSession, growing_state: bool) -> SparkSession:
    """Create an isolated session for the stream, with state store defaults for settings the caller left unset."""
    defaults = dict(_ROCKSDB_STATE_SETTINGS) if growing_state else {}
    context = spark.sparkContext
    if context.master.startswith("local"):
        # Streaming queries don't coalesce partitions, and the default 200 state stores are too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(context.defaultParallelism)
    return create_isolated_session(
        spark,
        {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        },
    )


class FeedStream:
    """A single run of a streaming job over the feed in ``data_dir``.

    Set ``growing_state`` when query state grows with the feed and should be stored on disk in RocksDB.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        target_dir: str | None,
        pace: TriggerConfig,
        *,
        growing_state: bool = False,
    ):
        self._spark = spark
        self._folder = resolve_output_folder(spark, target_dir)
        self._trigger = (
            {"processingTime": pace.interval}
            if pace.interval
            else {"availableNow": True}
        )
        self._stop = pace.stop or Event()
        self.deliveries = _read_feed(
            _create_stream_session(spark, growing_state), data_dir, pace.files_per_batch
        )

    def path(self, name: str) -> str:
        """Return the path of the named table in the job's output directory."""
        return f"{self._folder}/{name}"

    def table(self, name: str, layout: str | None = None) -> VersionedTable:
        """Return the named versioned table, for output that needs row updates."""
        return VersionedTable(self._spark, self.path(name), layout=layout)

    def contents(self, table: VersionedTable, schema: StructType | str) -> DataFrame:
        """Read ``table``, or return an empty DataFrame if no micro-batch has created it yet."""
        return (
            table.read() if table.exists() else literal_table(self._spark, [], schema)
        )

    def append(self, streams: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Append each stream to its named Parquet table with exactly-once semantics, and return the tables."""
        writers = {
            name: frame.writeStream.format("parquet").option("path", self.path(name))
            for name, frame in streams.items()
        }
        self.run(writers)
        return {
            name: read_if_present(self._spark, self.path(name), frame.schema)
            for name, frame in streams.items()
        }

    def run(self, writers: dict[str, DataStreamWriter]) -> None:
        """Run the named queries concurrently until they finish or the stop event is set. If one fails, stop them all."""
        queries = []
        try:
            for name, writer in writers.items():
                checkpointed = writer.option(
                    "checkpointLocation", self.path(f"_checkpoints/{name}")
                )
                queries.append(checkpointed.trigger(**self._trigger).start())
            running = queries
            while running and not self._stop.is_set():
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
