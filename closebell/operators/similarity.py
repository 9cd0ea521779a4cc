"""Market-wide search for tickers with near-identical returns, using locality-sensitive hashing (LSH).

Each return vector is reduced to the signs of random projections (Charikar, "Similarity
Estimation Techniques from Rounding Algorithms", 2002). Two vectors differ in a sign with
probability angle/pi. The search then narrows in three steps:

1. Tickers hash to the same bucket if they agree on all signs of a *band*. Band width grows with
   the ticker count to keep buckets small, and there are enough bands to make false negatives rare.
2. Within a bucket, the Hamming distance between 64-byte sketches identifies candidate tickers.
3. Only the candidates' returns are shuffled, and pairs are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.materialize import materialize
from closebell.operators.returns import iter_chunks, build_return_series, to_matrix
from closebell.operators.tiles import BLOCK_ROWS, TILE_KEY, Tile, assign_tiles

_SKETCH_BITS = 512
_MIN_BAND_BITS = 4
_BUCKET_ROWS = 256
# The probability that a pair exactly at the threshold shares no bucket, and the margin, in
# standard deviations, by which its Hamming distance may exceed the expected value.
_FALSE_NEGATIVE_RATE = 0.001
_SKETCH_MARGIN = 4.0

_BUCKET_TILE_KEY = ("band", "bucket", *TILE_KEY)


def find_similar_tickers(
    bars: DataFrame,
    min_similarity: float = 0.85,
    block_rows: int = BLOCK_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Find ticker pairs whose daily returns have a cosine similarity of at least ``min_similarity``.

    Missing returns count as 0. Similarities are exact, so there are no false positives. Recall
    is above 99% for pairs exactly at the threshold, and higher for more similar pairs.
    """
    if not 0 < min_similarity < 1:
        raise ValueError(
            f"min_similarity must lie strictly between 0 and 1, got {min_similarity}"
        )
    bit_flip_prob = math.acos(min_similarity) / math.pi
    series = materialize(
        build_return_series(bars).filter("exists(returns, value -> value != 0)")
    )
    bands = _choose_lsh_bands(series.rows, bit_flip_prob, seed)
    buckets = materialize(
        _compute_sketches(series.frame, bands, seed)
    ).frame.selectExpr("ticker", "sketch", "posexplode(buckets) AS (band, bucket)")
    tiles = assign_tiles(buckets, ["band", "bucket"], block_rows)

    def filter_candidates(rows: pa.Table) -> pa.Table:
        tile = Tile.of(rows)
        return tile.members.take(
            _find_candidate_rows(tile, bands, bit_flip_prob)
        ).drop_columns("sketch")

    def find_similar_pairs(rows: pa.Table) -> pa.Table:
        tile = Tile.of(rows)
        vectors = to_matrix(tile.members).unit_rows()
        cosine = np.minimum(vectors[tile.left] @ vectors[tile.right].T, 1)
        is_similar = tile.wanted & (cosine >= min_similarity)
        return pa.table(
            {**tile.pair_tickers(is_similar), "similarity": cosine[is_similar]}
        )

    return (
        tiles.groupBy(*_BUCKET_TILE_KEY)
        .applyInArrow(filter_candidates, tiles.drop("sketch").schema)
        .join(series.frame, "ticker")
        .groupBy(*_BUCKET_TILE_KEY)
        .applyInArrow(
            find_similar_pairs, "ticker_a string, ticker_b string, similarity double"
        )
        .groupBy("ticker_a", "ticker_b")
        .agg(F.expr("max(similarity) AS similarity"))
    )


def _choose_lsh_bands(ticker_count: int, bit_flip_prob: float, seed: int) -> np.ndarray:
    """Sample the sketch bit indices that make up each band, one band per row."""
    bits_per_band = max(_MIN_BAND_BITS, (ticker_count // _BUCKET_ROWS).bit_length())
    band_count = math.ceil(
        math.log(_FALSE_NEGATIVE_RATE)
        / math.log1p(-((1 - bit_flip_prob) ** bits_per_band))
    )
    rng = np.random.default_rng(seed)
    return np.stack(
        [
            rng.choice(_SKETCH_BITS, bits_per_band, replace=False)
            for _ in range(band_count)
        ]
    )


def _buckets(signs: np.ndarray, bands: np.ndarray) -> np.ndarray:
    """Return each ticker's bucket ID in each band."""
    bit_weights = 1 << np.arange(bands.shape[1])
    return np.stack([signs[:, band] @ bit_weights for band in bands], axis=1)


def _compute_sketches(series: DataFrame, bands: np.ndarray, seed: int) -> DataFrame:
    def to_list_array(matrix: np.ndarray) -> pa.Array:
        lists = pa.FixedSizeListArray.from_arrays(matrix.ravel(), matrix.shape[1])
        return lists.cast(pa.list_(pa.int64()))

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches):
            days, returns, _ = to_matrix(batch)
            # Seeding by day gives every task the same projections without sharing a calendar.
            projections = [
                np.random.default_rng([seed, day]).standard_normal(_SKETCH_BITS)
                for day in days.astype(np.uint32)
            ]
            signs = returns @ np.stack(projections) > 0
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"],
                    "sketch": to_list_array(np.packbits(signs, axis=1).view(np.int64)),
                    "buckets": to_list_array(_buckets(signs, bands)),
                }
            )

    return series.mapInArrow(
        sketch_batches, "ticker string, sketch array<long>, buckets array<long>"
    )


def _find_candidate_rows(
    tile: Tile, bands: np.ndarray, bit_flip_prob: float
) -> np.ndarray:
    """Return the row indices of the tile's pairs that are within the Hamming distance limit.

    Pairs that already share a bucket in an earlier band are skipped.
    """
    packed_sketches = np.asarray(pc.list_flatten(tile.members["sketch"]))
    signs = np.unpackbits(packed_sketches.view(np.uint8)).reshape(-1, _SKETCH_BITS)
    sign_vectors = 2 * signs.astype(np.float32) - 1
    hamming_distances = (
        _SKETCH_BITS - sign_vectors[tile.left] @ sign_vectors[tile.right].T
    ) / 2
    expected_distance = _SKETCH_BITS * bit_flip_prob
    max_distance = expected_distance + _SKETCH_MARGIN * math.sqrt(
        expected_distance * (1 - bit_flip_prob)
    )
    a, b = tile.pairs(tile.wanted & (hamming_distances <= max_distance))
    for earlier_buckets in _buckets(signs, bands).T[: tile.members["band"][0].as_py()]:
        no_collision = earlier_buckets[a] != earlier_buckets[b]
        a, b = a[no_collision], b[no_collision]
    return np.union1d(a, b)
