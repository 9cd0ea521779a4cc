"""Configuration and startup of streaming queries.

Spark replays interrupted micro-batches. Every batch handler in this package is idempotent, so a
stream can resume without losing or duplicating rows.
No stream uses a watermark, since it would drop late-arriving bars and backfills for new tickers.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from closebell.session import limit_split_size
from closebell.sources.table import Table


@dataclass(frozen=True)
class StreamConfig:
    """The source path, checkpoint location and trigger settings of a stream.

    Without an ``interval``, such as ``"5 minutes"``, it processes all available files and stops.
    Without ``as_of``, each batch uses the current date.
    """

    landing: str
    progress: str
    as_of: date | None = None
    interval: str | None = None
    max_files_per_batch: int | None = None

    def today(self) -> date:
        """Return the run date of the current batch."""
        return self.as_of or date.today()

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader with the per-batch file limit applied, if set."""
        if self.max_files_per_batch is None:
            return spark.readStream
        return spark.readStream.option("maxFilesPerTrigger", self.max_files_per_batch)

    def start(
        self,
        df: DataFrame,
        batch_handler: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch of ``df`` to ``batch_handler``."""
        trigger_args = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, _: int) -> None:
            with limit_split_size(df.sparkSession):
                batch_handler(batch_df)

        with limit_split_size(df.sparkSession):
            return (
                df.writeStream.outputMode(mode)
                .option("checkpointLocation", self.progress)
                .foreachBatch(process_batch)
                .trigger(**trigger_args)
                .start()
            )


def run_table_maintenance(*tables: Table) -> None:
    """Compact and vacuum tables after a batch, so change directories do not accumulate."""
    for table in tables:
        table.tidy()
        table.discard_own_superseded()
