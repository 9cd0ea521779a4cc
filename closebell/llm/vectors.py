"""Validation and L2 normalization of embedding vectors."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from closebell.operators.materialize import Materialized, materialize

# Two hash columns that form a composite key for detecting identical vectors.
VECTOR_DIGEST = ("xxhash64(vector) AS digest_a", "xxhash64(1, vector) AS digest_b")

_IS_USABLE = (
    "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    " AND exists(embedding, x -> x != 0)"
)


def validate_vectors(embeddings: DataFrame) -> Materialized:
    """Return ``vec_id`` and ``vector`` for every row, with ``usable`` and ``dimensions`` metrics.

    The vector is null if the id is null, or if the embedding is null, all zeros, or has a null or
    non-finite component. Shorter vectors are zero-padded to the maximum dimension.
    """
    is_float32 = (
        embeddings.select("embedding").schema[0].dataType.elementType == FloatType()
    )
    dtype = "float" if is_float32 else "double"
    validated = materialize(
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id",
            f"IF(vec_id IS NOT NULL AND {_IS_USABLE}, CAST(embedding AS array<{dtype}>), NULL)"
            " AS vector",
        ),
        usable=F.count("vector"),
        dimensions=F.expr("coalesce(max(array_size(vector)), 1)"),
    )
    padding = f"array_repeat({dtype}(0), {validated.metrics['dimensions']} - array_size(vector))"
    padded = validated.frame.selectExpr(
        "vec_id", f"concat(vector, {padding}) AS vector"
    )
    return Materialized(padded, validated.rows, validated.metrics)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(vectors).max(axis=1, keepdims=True)
    scaled /= np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
    return scaled
