"""Clean a stream of raw transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardsieve.operators.cleaning import clean_transactions
from cardsieve.streaming.live_table import configure_trigger


class CleanedLog:
    """Appends cleaned transactions to ``attempts`` and raw rows with a null user ID to ``quarantine``.

    Both are Spark file sinks, whose commit logs guarantee exactly-once output across restarts.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(
        self, transactions_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume both streaming queries."""
        outputs = {
            "attempts": clean_transactions(transactions_df),
            "quarantine": transactions_df.filter("id_user IS NULL"),
        }
        return [
            configure_trigger(df.writeStream, f"{self.folder}/checkpoint/{name}", every)
            .format("parquet")
            .start(f"{self.folder}/{name}")
            for name, df in outputs.items()
        ]

    def run(self, transactions_df: DataFrame, every: str | None = None) -> None:
        """Like ``start``, but block until both queries terminate. If either fails, the other is stopped too."""
        queries = self.start(transactions_df, every)
        try:
            while not all([query.awaitTermination(timeout=1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def drain(self, transactions_df: DataFrame) -> DataFrame:
        """Process all available input and return the full ``attempts`` table."""
        self.run(transactions_df)
        return self.read()

    def read(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/attempts")

    def quarantined(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/quarantine")
