"""Estimation of the common market factor in daily returns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import materialize
from closebell.operators.returns import iter_chunks, build_return_series, to_matrix

# Approximate maximum number of elements in the basis matrix, which is sent to every task.
BASIS_CELLS = 1_000_000

_MIN_BASIS_WIDTH = 4
_TOLERANCE = 1e-10
_MAX_PASSES = 500


def market_factor(bars: DataFrame, basis_cells: int = BASIS_CELLS) -> DataFrame:
    """Compute the leading right singular vector of the tickers' L2-normalized return vectors.

    Uses subspace iteration: each pass over the tickers multiplies a days-by-width basis by the
    Gram matrix, so the data leaving the executors does not grow with the number of tickers. For
    up to about four years of data, the basis spans all days and the first pass is exact.
    """
    series = materialize(
        build_return_series(bars),
        movers=F.expr("count_if(exists(returns, value -> value != 0))"),
    )
    days = np.zeros(0, np.int32)
    factor = np.zeros(0)
    explained_share = 0.0
    if num_nonzero_series := series.metrics["movers"]:
        days = np.sort(series.frame.select(F.explode("days")).distinct().toArrow()[0])
        eigenvalue, factor = _leading_eigenpair(series.frame, days, basis_cells)
        explained_share = eigenvalue / num_nonzero_series
    columns = {
        "date": pa.array(days, pa.date32()),
        "factor": factor,
        "explained_share": np.full(len(days), explained_share),
    }
    return bars.sparkSession.createDataFrame(pa.table(columns))


def _leading_eigenpair(
    series: DataFrame, days: np.ndarray, cells: int
) -> tuple[float, np.ndarray]:
    """Return the Gram matrix's leading eigenpair, with the largest-magnitude entry positive."""
    width = min(len(days), max(cells // len(days), _MIN_BASIS_WIDTH))
    product = np.random.default_rng(0).standard_normal((len(days), width))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product = _multiply_by_gram(series, days, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ product)
        eigval = eigvals[-1]
        eigvec = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(product @ eigvecs[:, -1] - eigval * eigvec)
            <= _TOLERANCE * eigval
        ):
            return eigval, eigvec * np.sign(eigvec[np.abs(eigvec).argmax()])
    raise ArithmeticError(
        f"the market factor did not settle within {_MAX_PASSES} passes"
    )


def _multiply_by_gram(
    series: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(basis.shape)
        for chunk in iter_chunks(batches):
            matrix = to_matrix(chunk)
            vectors = matrix.unit_rows()
            day_indices = np.searchsorted(days, matrix.days)
            partial_sum[day_indices] += vectors.T @ (vectors @ basis[day_indices])
        yield pa.record_batch(
            {"cell": np.arange(partial_sum.size), "part": partial_sum.ravel()}
        )

    cells = (
        series.mapInArrow(multiply, "cell long, part double")
        .groupBy("cell")
        .agg(F.sum("part"))
    )
    return np.reshape(cells.toArrow().sort_by("cell")[1], basis.shape)
