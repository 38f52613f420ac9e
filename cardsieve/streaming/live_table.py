"""Base class for streaming jobs that upsert into a keyed result table.

No stream uses a watermark: late data is never dropped, so results match those of the batch jobs.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardsieve.sources.scratch import materialize, scratch_scope
from cardsieve.sources.tables import TableStore, KeyedTable


def configure_trigger(
    writer: DataStreamWriter, checkpoint_dir: str, every: str | None
) -> DataStreamWriter:
    """Set the checkpoint location and trigger interval, e.g. ``"1 minute"``. Without one, use ``availableNow``."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger)


class LiveTable(ABC):
    """A streaming job that keeps its result table, any state tables and its checkpoint in one folder.

    Micro-batch ``n`` is committed as version ``n + 1`` of all tables. A batch replayed after a restart
    is skipped if its version is already committed, which gives exactly-once semantics.
    """

    keys: Sequence[str] = ("id_user",)
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.store = TableStore(spark, folder)
        self.table = KeyedTable(self.store, "result", self.keys)

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query on the raw input streams, or resume it from its checkpoint."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._commit)
        )
        return configure_trigger(writer, f"{self.folder}/checkpoint", every).start()

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Like ``start``, but block until the query terminates."""
        self.start(*streams, every=every).awaitTermination()

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result table."""
        self.run(*streams)
        return self.read()

    def read(self) -> DataFrame:
        """Return the result as of the last committed micro-batch, even while the next one is running."""
        return KeyedTable(
            TableStore(self.spark, self.folder), self.table.name, self.keys
        ).read()

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def changed_rows(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch from ``prepare``. May also update other tables in the store."""
        return batch_df

    def _commit(self, batch_df: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        if version <= self.store.version:
            # Already committed, but Spark only advances its state store when the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(self.spark), self.store.commit(version):
            self.table.upsert(materialize(self.changed_rows(batch_df)))
