"""Readers for a data directory and a sandbox for running jobs without modifying it."""

from collections.abc import Callable
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from closebell.schemas import PRICE_FEED, PROFILE_RESPONSES, TableSchema
from closebell.session import shared_folder
from closebell.sources.files import StoragePath
from closebell.sources.store import Store
from closebell.streaming.runner import StreamConfig

# Default run date for the queries.
AS_OF = date(2025, 6, 29)

# Landing files use LF as the line separator, so carriage returns within a line are preserved.
LINE_END = "\n"

_DELIVERY_ORDER_COLUMNS = {
    PRICE_FEED.name: "download_id",
    PROFILE_RESPONSES.name: "response_id",
}
# Small row groups allow parallel reads even when there are only a few landing files.
_LANDING_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(2 * 1024 * 1024),
}


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{schema.name}.parquet"


def read_input(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(schema.ddl).parquet(table_path(data_dir, schema))


def read_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bars from the data directory."""
    return Store(spark, data_dir).read_bars()


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the listings from the data directory."""
    return Store(spark, data_dir).read_listings()


def read_market(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the bars and listings from the data directory."""
    return read_bars(spark, data_dir), read_listings(spark, data_dir)


class JobSandbox:
    """A temporary ``store`` and ``output`` directory for running a job against a data directory.

    The store starts from the directory's tables, or with no tables if ``empty`` is set. All files
    are written under the shared checkpoint directory and kept until the Spark application exits.
    """

    def __init__(self, spark: SparkSession, data_dir: str, empty: bool = False) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self._root = f"{shared_folder(spark)}/rehearsal-{uuid4().hex}"
        StoragePath(spark, self._root).make_temporary_folder()
        self.store = Store(
            spark, f"{self._root}/store", None if empty else Store(spark, data_dir)
        )
        self.output = f"{self._root}/output"
        self.feed = table_path(data_dir, PRICE_FEED)

    def land_lines(self, schema: TableSchema) -> str:
        """Write a table of numbered lines as text files and return the landing directory."""
        landing_dir = f"{self._root}/{schema.name}"
        lines = (
            read_input(self._spark, self._data_dir, schema)
            .orderBy("line_no")
            .select("line")
        )
        lines.write.text(landing_dir, lineSep=LINE_END)
        return landing_dir

    def land_profiles(self) -> str:
        """Write the profile responses as JSON Lines files and return the landing directory."""
        landing_dir = f"{self._root}/{PROFILE_RESPONSES.name}"
        _write_landing_files(
            read_input(self._spark, self._data_dir, PROFILE_RESPONSES),
            PROFILE_RESPONSES,
            landing_dir,
        )
        return landing_dir

    def replay(
        self,
        schema: TableSchema,
        start_stream: Callable[[Store, StreamConfig], StreamingQuery],
        as_of: date = AS_OF,
    ) -> None:
        """Replay the price feed or profile responses through a stream in two ordered batches.

        The stream runs once after each batch is written. The second run resumes from the first
        run's checkpoint, as a scheduled stream would.
        """
        df = read_input(self._spark, self._data_dir, schema)
        order_col = _DELIVERY_ORDER_COLUMNS[schema.name]
        split_id = int(df.agg(F.avg(order_col)).first()[0] or 0)
        stream_config = StreamConfig(
            f"{self._root}/landing", f"{self._root}/progress", as_of
        )
        for batch_index, predicate in enumerate(
            [f"{order_col} <= {split_id}", f"{order_col} > {split_id}"]
        ):
            _write_landing_files(
                df.filter(predicate), schema, f"{stream_config.landing}/{batch_index}"
            )
            start_stream(self.store, stream_config).awaitTermination()


def _write_landing_files(df: DataFrame, schema: TableSchema, landing_dir: str) -> None:
    if schema is PROFILE_RESPONSES:
        df.write.json(landing_dir, timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    else:
        df.write.options(**_LANDING_PARQUET_OPTIONS).parquet(landing_dir)
