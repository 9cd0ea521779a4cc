"""Checkpoint DataFrames to shared storage and collect metrics in the same pass."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from closebell.session import get_max_broadcast_bytes, shared_folder

_BYTES_PER_FIELD = 16


@dataclass(frozen=True)
class Materialized:
    """A checkpointed DataFrame, its row count and the metrics observed while it was written."""

    frame: DataFrame
    rows: int
    metrics: dict[str, Any]


@dataclass(frozen=True)
class JoinSide:
    """A checkpointed join input. ``frame`` carries a broadcast hint if ``is_broadcast``."""

    frame: DataFrame
    is_broadcast: bool
    rows: int
    metrics: dict[str, Any]


def materialize(df: DataFrame, **metrics: Column) -> Materialized:
    """Checkpoint ``df`` so that it survives executor loss and is not recomputed.

    The row count and the named metrics are collected in the same pass.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_folder(spark))
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    checkpointed = df.observe(
        observation, F.expr("count(*) AS _rows"), *aggregates
    ).checkpoint()
    observed_metrics = dict(observation.get)
    return Materialized(checkpointed, observed_metrics.pop("_rows"), observed_metrics)


def prepare_join_side(df: DataFrame, **metrics: Column) -> JoinSide:
    """Checkpoint the smaller side of a join whose other side may be skewed.

    It is broadcast only if its measured size is within the broadcast limit. Otherwise the
    checkpoint leaves a plain shuffle on both sides of the join, which adaptive query execution
    needs to split skewed partitions.
    """
    materialized = materialize(df, _bytes=estimate_broadcast_bytes(df), **metrics)
    observed_metrics = dict(materialized.metrics)
    can_broadcast = (observed_metrics.pop("_bytes") or 0) <= get_max_broadcast_bytes(
        df.sparkSession
    )
    join_input = (
        F.broadcast(materialized.frame) if can_broadcast else materialized.frame
    )
    return JoinSide(join_input, can_broadcast, materialized.rows, observed_metrics)


def estimate_broadcast_bytes(
    df: DataFrame, where: str = "TRUE", copies: str = "1"
) -> Column:
    """Build an aggregate that estimates the broadcast size of ``df`` in bytes.

    Each row matching ``where`` is counted ``copies`` times.
    """
    size_exprs = [str(_BYTES_PER_FIELD * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return F.expr(f"sum(IF({where}, ({copies}) * ({' + '.join(size_exprs)}), 0))")
