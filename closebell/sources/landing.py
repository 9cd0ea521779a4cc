"""Readers for the landing files written by download clients. All schemas are explicit."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from closebell.functions.formats import strip
from closebell.schemas import (
    PRICE_FEED,
    PRICE_PANELS,
    PROFILE_RESPONSES,
    REPAIR_LIST,
    TableSchema,
)
from closebell.sources.files import StoragePath
from closebell.sources.table import create_empty_df

Reader = DataFrameReader | DataStreamReader


def read_price_feed(reader: Reader, path: str) -> DataFrame:
    """Read Parquet price downloads with one row per ticker and day, as a batch or a stream."""
    return _configure_reader(reader, PRICE_FEED).parquet(path)


def read_price_panels(reader: Reader, path: str) -> DataFrame:
    """Read Parquet price downloads with one row per day and an array per field."""
    return _configure_reader(reader, PRICE_PANELS).parquet(path)


def read_profile_lines(reader: Reader, path: str) -> DataFrame:
    """Read company profile responses from JSON Lines files, as a batch or a stream.

    Each row has the raw ``line`` and the parsed ``response``, which is null if the line is
    malformed or has no response ID or ticker. Blank lines are skipped.
    """
    parse_expr = f"from_json(value, '{PROFILE_RESPONSES.ddl}, _corrupt_record string')"
    is_valid = "r -> r._corrupt_record IS NULL AND r.response_id IS NOT NULL AND r.ticker IS NOT NULL"
    lines_df = (
        reader.option("recursiveFileLookup", "true")
        .text(path)
        .filter(r"value RLIKE r'\S'")
    )
    # A generator makes Spark parse each line once rather than once per referenced field.
    response_expr = f"explode_outer(filter(array({parse_expr}), {is_valid}))"
    return lines_df.selectExpr("value AS line", f"{response_expr} AS response")


def get_valid_responses(lines_df: DataFrame) -> DataFrame:
    """Return the valid responses from the output of :func:`read_profile_lines`."""
    return (
        lines_df.filter("response IS NOT NULL")
        .select("response.*")
        .drop("_corrupt_record")
    )


def get_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return each distinct malformed line with its occurrence count in ``copies``."""
    return (
        lines_df.filter("response IS NULL")
        .groupBy("line")
        .count()
        .toDF("line", "copies")
    )


def read_lines(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read text files into ``line`` and a ``line_no`` that sorts by file path and position.

    The default line separators are CR, LF and CRLF.
    """
    position = "struct(_metadata.file_path, _metadata.file_block_start, monotonically_increasing_id())"
    lines_df = spark.read.text(path, lineSep=line_end)
    return lines_df.selectExpr(f"{position} AS line_no", "value AS line")


def parse_tickers(lines_df: DataFrame) -> DataFrame:
    """Parse one ticker per line, trimming whitespace and dropping blanks and duplicates."""
    return (
        lines_df.select(strip("line").alias("ticker")).filter("ticker != ''").distinct()
    )


def read_ticker_list(spark: SparkSession, path: str) -> DataFrame:
    """Read distinct tickers from a text file, one per line. A missing file yields no rows."""
    if not StoragePath(spark, path).exists():
        return parse_tickers(create_empty_df(spark, REPAIR_LIST))
    return parse_tickers(read_lines(spark, path, line_end="\n"))


def _configure_reader(reader: Reader, schema: TableSchema) -> Reader:
    return reader.schema(schema.ddl).option("recursiveFileLookup", "true")
