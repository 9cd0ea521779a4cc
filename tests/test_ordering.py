"""Tests for row numbers, ranks and quantiles, with one task per group and with range partitioning."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from closebell.operators.ordering import (
    get_largest_group_size,
    with_global_position,
    quantile,
    with_position,
    with_previous,
    with_rank,
)
from closebell.schemas import TableSchema
from tests.builders import frame, collect_sorted_rows

TABLE_SCHEMA = TableSchema(
    "values", {"grp": "string", "value": "double", "id": "bigint"}
)
_RANDOM = Random(3)
# Skewed data: most rows belong to one group, and most of those share one value.
ROWS = sorted(
    (group, _RANDOM.choice([5.0, 5.0, float(_RANDOM.randrange(-9, 9))]), row_id)
    for row_id, group in enumerate(["hot"] * 150 + ["a"] * 20 + ["z"] * 2 + ["lone"])
)
GROUPS = {group: [row for row in ROWS if row[0] == group] for group, _, _ in ROWS}


@pytest.fixture
def values(spark, any_size):
    return frame(spark, TABLE_SCHEMA, Random(4).sample(ROWS, len(ROWS)))


def test_rows_are_numbered_across_partitions(values):
    numbered = with_global_position(values, [F.desc("value"), "id"])
    expected = sorted(ROWS, key=lambda row: (-row[1], row[2]))
    assert numbered.rows == len(ROWS)
    assert collect_sorted_rows(numbered.frame, "position", "id") == [
        (position, row[2]) for position, row in enumerate(expected, start=1)
    ]


def test_positions_restart_in_each_group(values):
    numbered_df = with_position(
        values, ["grp"], ["value", "id"], get_largest_group_size(values, ["grp"])
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, position, len(rows))
        for rows in GROUPS.values()
        for position, row in enumerate(rows, start=1)
    ]


def test_tied_values_have_same_rank(values):
    assert collect_sorted_rows(
        with_rank(values, ["grp"], "value", "id", len(ROWS))
    ) == [
        (*row, 1 + sum(other[1] < row[1] for other in rows), len(rows))
        for rows in GROUPS.values()
        for row in rows
    ]


def test_lag_does_not_cross_group_boundaries(values):
    lagged_df = with_previous(values, ["grp"], ["value", "id"], ["id"], len(ROWS))
    assert collect_sorted_rows(lagged_df, *TABLE_SCHEMA.columns, "previous.id") == [
        (*row, rows[index - 1][2] if index else None)
        for rows in GROUPS.values()
        for index, row in enumerate(rows)
    ]


def test_quantiles_use_linear_interpolation(values):
    probabilities = [0, 0.1, 0.5, 0.6, 0.97, 1]
    numbered_df = with_position(values, ["grp"], ["value", "id"], len(ROWS))
    quantiles_df = numbered_df.groupBy("grp").agg(
        *(quantile("value", str(q)) for q in probabilities)
    )
    for group, *quantiles in collect_sorted_rows(quantiles_df):
        assert quantiles == pytest.approx(
            np.quantile([row[1] for row in GROUPS[group]], probabilities)
        )


def test_skewed_value_is_distributed_evenly_across_partitions(spark, as_if_large):
    skewed_df = frame(
        spark, TABLE_SCHEMA, [("hot", 5.0, row_id) for row_id in range(150)]
    )
    numbered_df = with_global_position(skewed_df, ["grp", "value", "id"]).frame
    partition_sizes = collect_sorted_rows(
        numbered_df.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert partition_sizes == [(pytest.approx(50, abs=5),)] * 3
