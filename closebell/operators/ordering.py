"""Exact row numbers, ranks and quantiles without processing a large group in a single task.

A window function sorts each group in a single task, so one is used only when the caller's
``group_bound``, a guaranteed upper bound on the row count of any group, is small. Otherwise rows
are sorted across range partitions, which can split skewed groups and runs of equal values.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from closebell.operators.materialize import Materialized, prepare_join_side, materialize
from closebell.session import get_max_group_rows

SortOrder = Sequence[Column | str]

# ``monotonically_increasing_id`` stores a row's index within its partition in the low 33 bits.
_ROW_IN_PARTITION = f"monotonically_increasing_id() & {2**33 - 1}"


def get_largest_group_size(df: DataFrame, by: Sequence[str]) -> int:
    """Return the row count of the largest group."""
    return df.groupBy(*by).count().agg(F.max("count")).first()[0] or 0


def get_group_size_bound(source: Materialized, by: Sequence[str]) -> int:
    """Return a ``group_bound``: the total row count if small, otherwise the largest group size."""
    return (
        source.rows
        if _fits_in_one_task(source.frame, source.rows)
        else get_largest_group_size(source.frame, by)
    )


def with_global_position(df: DataFrame, order: SortOrder) -> Materialized:
    """Add ``position``, a 1-based global row number. ``order`` must be a total ordering."""
    numbered = _number_across_partitions(df, order)
    return replace(numbered, frame=numbered.frame.drop("_slice"))


def with_position(
    df: DataFrame, by: Sequence[str], order: SortOrder, group_bound: int
) -> DataFrame:
    """Add ``position``, a 1-based row number within each group, and ``group_size``.

    ``order`` must be a total ordering within each group.
    """
    if _fits_in_one_task(df, group_bound):
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumns(
            {
                "position": F.row_number().over(window).cast("bigint"),
                "group_size": _group_size(window),
            }
        )

    numbered = _number_rows_in_group_order(df, by, order)
    # Aggregate to at most one row per group and range partition. Using both as the join key
    # keeps a skewed group as evenly distributed as it was after the sort.
    partition_stats = numbered.groupBy("_slice", "_group").agg(
        F.min("position").alias("_start"), F.count("*").alias("_rows")
    )
    group_stats = partition_stats.selectExpr(
        "_slice",
        "_group",
        "min(_start) OVER (PARTITION BY _group) AS _start",
        "sum(_rows) OVER (PARTITION BY _group) AS group_size",
    )
    return numbered.join(
        prepare_join_side(group_stats).frame, ["_slice", "_group"]
    ).select(*df.columns, F.expr("position - _start + 1 AS position"), "group_size")


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    value_column: str,
    tiebreaker: str,
    group_bound: int,
) -> DataFrame:
    """Add ``rank``, 1 plus the number of lower values in the group, and ``group_size``.

    ``tiebreaker`` must be unique within a group. It is used only to spread long runs of ties
    across partitions and does not affect the rank.
    """
    if _fits_in_one_task(df, group_bound):
        window = Window.partitionBy(*by).orderBy(value_column)
        return df.withColumns(
            {
                "rank": F.rank().over(window).cast("bigint"),
                "group_size": _group_size(window),
            }
        )

    numbered = with_position(df, by, [value_column, tiebreaker], group_bound)
    ties = (
        numbered.groupBy(*by, value_column)
        .agg(F.min("position").alias("_tie_start"), F.count("*").alias("_tied"))
        .filter("_tied > 1")
    )
    return numbered.join(
        prepare_join_side(ties).frame, [*by, value_column], "left"
    ).select(
        *df.columns, F.expr("coalesce(_tie_start, position) AS rank"), "group_size"
    )


def with_previous(
    df: DataFrame,
    by: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    group_bound: int,
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the preceding row in the group, or null."""
    values_struct = F.struct(*columns)
    if _fits_in_one_task(df, group_bound):
        window = Window.partitionBy(*by).orderBy(*order)
        return df.withColumn("previous", F.lag(values_struct).over(window))

    numbered = _number_rows_in_group_order(df, by, order)
    lagged = numbered.select(
        "_group", F.expr("position + 1 AS position"), values_struct.alias("previous")
    )
    return numbered.join(lagged, ["_group", "position"], "left").select(
        *df.columns, "previous"
    )


def quantile(value: str, fraction: str, where: str = "TRUE") -> Column:
    """Build an aggregate for the exact, linearly interpolated quantile of ``value``.

    Rows must come from :func:`with_position`, ordered by ``value``. All arguments are SQL
    expressions, so the fraction can differ between groups. Only the two values adjacent to the
    quantile are buffered.
    """
    index = f"(double({fraction}) * (group_size - 1))"
    lower = f"max({value}) FILTER (WHERE {where} AND position - 1 = floor({index}))"
    upper = f"max({value}) FILTER (WHERE {where} AND position - 1 = ceil({index}))"
    weight = f"max({index} - floor({index})) FILTER (WHERE {where})"
    return F.expr(
        f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {weight})"
    )


def _fits_in_one_task(df: DataFrame, row_count: int) -> bool:
    return row_count <= get_max_group_rows(df.sparkSession)


def _group_size(window: WindowSpec) -> Column:
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.count("*").over(unbounded_window)


def _number_rows_in_group_order(
    df: DataFrame, by: Sequence[str], order: SortOrder
) -> DataFrame:
    # Checkpoint first so that sampling the range boundaries does not compute the input twice.
    checkpointed = materialize(df).frame
    return _number_across_partitions(checkpointed, [*by, *order]).frame.withColumn(
        "_group", F.struct(*by)
    )


def _number_across_partitions(df: DataFrame, order: SortOrder) -> Materialized:
    # Range boundaries are sampled and can vary, so checkpoint the partitions before counting rows.
    partitioned = materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*", "spark_partition_id() AS _slice", f"{_ROW_IN_PARTITION} AS position"
        ),
        last_slice=F.max("_slice"),
    )
    max_partition_id = partitioned.metrics["last_slice"] or 0
    partition_sizes = (
        dict(partitioned.frame.groupBy("_slice").count().collect())
        if max_partition_id
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max_partition_id)), initial=1
    )
    position = F.expr(
        f"position + array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    )
    return Materialized(
        partitioned.frame.withColumn("position", position), partitioned.rows, {}
    )
