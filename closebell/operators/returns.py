"""Build a daily log return series per ticker and detect outliers within each series."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.bars import with_log_return


class FlatReturns(NamedTuple):
    """Return series concatenated into flat arrays. ``row`` holds each return's series index."""

    row: np.ndarray
    day: np.ndarray
    value: np.ndarray


class ReturnMatrix(NamedTuple):
    """A dense series-by-day matrix. ``values`` is zero-filled where the ``present`` mask is 0."""

    days: np.ndarray
    values: np.ndarray
    present: np.ndarray

    def unit_rows(self) -> np.ndarray:
        """Return the rows scaled to unit L2 norm. All-zero rows are unchanged."""
        norms = np.linalg.norm(self.values, axis=1, keepdims=True)
        return self.values / np.where(norms > 0, norms, 1)


def build_return_series(bars: DataFrame) -> DataFrame:
    """Build one row per ticker with its ``returns`` in date order and their Unix epoch ``days``.

    A series has at most one entry per calendar day, regardless of the number of tickers.
    """
    return (
        with_log_return(bars)
        .filter("abs(log_return) < double('infinity')")
        .withColumn("day", F.unix_date("date"))
        .groupBy("ticker")
        .agg(F.expr("sort_array(collect_list(struct(day, log_return))) AS series"))
        .selectExpr("ticker", "series.day AS days", "series.log_return AS returns")
    )


def iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks small enough to convert to a dense matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_size):
            yield batch.slice(start, chunk_size)


def flatten(series: pa.Table | pa.RecordBatch) -> FlatReturns:
    """Flatten rows from :func:`build_return_series` into NumPy arrays within a task."""
    lengths = np.asarray(pc.list_value_length(series["days"]))
    return FlatReturns(
        row=np.repeat(np.arange(series.num_rows), lengths),
        day=np.asarray(pc.list_flatten(series["days"])),
        value=np.asarray(pc.list_flatten(series["returns"])),
    )


def to_matrix(series: pa.Table | pa.RecordBatch) -> ReturnMatrix:
    """Pivot rows from :func:`build_return_series` into a matrix over the union of their days."""
    flat = flatten(series)
    days, day_indices = np.unique(flat.day, return_inverse=True)
    values, present = np.zeros((2, series.num_rows, len(days)))
    values[flat.row, day_indices] = flat.value
    present[flat.row, day_indices] = 1
    return ReturnMatrix(days, values, present)


def find_return_outliers(bars: DataFrame, z_threshold: float = 5.0) -> DataFrame:
    """Find each ticker's outlier returns by sigma clipping, with the pass that removed each one.

    One bad tick inflates the standard deviation and masks smaller outliers, so the mean and
    standard deviation are recomputed until a pass removes nothing. All passes run within the task
    that holds the ticker, vectorised across tickers.
    """

    def detect_outliers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for round_no, outliers in enumerate(
                _iter_sigma_clipping_passes(flatten(batch), z_threshold), start=1
            ):
                yield pa.record_batch(
                    {
                        "ticker": batch["ticker"].take(outliers.row),
                        "date": pa.array(outliers.day, pa.date32()),
                        "log_return": outliers.value,
                        "round_no": np.full(len(outliers.row), round_no, np.int32),
                    }
                )

    schema = "ticker string, date date, log_return double, round_no int"
    return build_return_series(bars).mapInArrow(detect_outliers, schema)


def _iter_sigma_clipping_passes(
    returns: FlatReturns, z_threshold: float
) -> Iterator[FlatReturns]:
    while len(returns.row):
        row, _, value = returns
        count = np.bincount(row)[row]
        abs_deviation = np.abs(value - np.bincount(row, value)[row] / count)
        stddev = np.sqrt(
            np.bincount(row, abs_deviation**2)[row] / np.maximum(count - 1, 1)
        )
        is_outlier = abs_deviation > z_threshold * stddev
        if is_outlier.any():
            yield FlatReturns(*(column[is_outlier] for column in returns))
        next_pass_mask = np.isin(row, row[is_outlier]) & ~is_outlier
        returns = FlatReturns(*(column[next_pass_mask] for column in returns))
