"""Tests for physical plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closebell.operators.loading import validate_downloads
from closebell.operators.materialize import prepare_join_side, materialize
from closebell.plans.screening import inspect_tickers
from closebell.queries import listings, maintenance, market, prices, screening
from closebell.queries.dataset import read_input
from closebell.schemas import PRICE_FEED
from closebell.session import MAX_BROADCAST_BYTES_KEY, shared_folder
from closebell.sources.store import Store
from tests.builders import (
    LARGE_DATA_CONF,
    PLAIN_BARS,
    frame,
    history,
    collect_sorted_rows,
    settings,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        market.metric_panel,
        market.latest_snapshot,
        market.stale_snapshot_values,
        market.trend_crossovers,
        maintenance.return_outliers,
        screening.screen_candidates,
    ],
)
def test_per_ticker_queries_shuffle_bars_once(spark, sample_dir, plan_of, query):
    plan = plan_of(query(spark, sample_dir))
    assert re.findall(r"partitioning\((\w+)", plan) == ["ticker"]
    assert "EvalPython" not in plan


@pytest.mark.parametrize(
    "query",
    [
        prices.feed_delivery_lag,
        prices.heavy_feed_tickers,
        listings.directory_line_outcomes,
    ],
)
def test_hot_keys_are_partially_aggregated_before_shuffle(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert "partial_" in plan and "Window" not in plan


def test_top_gainers_are_limited_before_shuffle(spark, sample_dir, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        market.top_gainers_by_industry(spark, sample_dir)
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample_dir, plan_of):
    assert "struct<ticker:string,date:date,close:double>" in plan_of(
        market.market_breadth(spark, sample_dir)
    )
    inspection_plan = plan_of(inspect_tickers(Store(spark, sample_dir), "NA").rows)
    assert inspection_plan.count("EqualTo(ticker,NA)") == 2
    assert "open:double" not in inspection_plan


@pytest.mark.parametrize(
    ("payload", "fits"),
    [("id", True), ("repeat('x', 200)", False), ("array_repeat(id, 200)", False)],
)
def test_join_side_is_broadcast_only_within_size_threshold(spark, payload, fits):
    with settings(spark, {MAX_BROADCAST_BYTES_KEY: "1000"}):
        assert (
            prepare_join_side(
                spark.range(10).selectExpr(f"{payload} AS payload")
            ).is_broadcast
            == fits
        )


def test_skew_join_is_used_when_high_water_marks_are_not_broadcast(
    spark, sample_dir, plan_of
):
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    feed_df = read_input(spark, sample_dir, PRICE_FEED).repartition(4)
    skewed_df = feed_df.withColumn(
        "ticker", F.expr("IF(pmod(hash(date), 3) = 0, 'HOT', ticker)")
    )
    with settings(spark, LARGE_DATA_CONF | skew_join_conf):
        validated_df = validate_downloads(
            skewed_df, prices.high_water_marks(spark, sample_dir)
        )
        validated_df.collect()
        assert "skew=true" in plan_of(validated_df)


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(f"{tmp_path}/numbers")
    materialized = materialize(spark.read.parquet(f"{tmp_path}/numbers"))
    spark.range(0).write.parquet(f"{tmp_path}/numbers", mode="overwrite")
    assert materialized.rows == materialized.frame.count() == 5


def test_task_retries_do_not_duplicate_rows_or_inflate_counts(spark, store):
    def fail_at_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    rows = history("A", [1.0] * 40)
    bars_df = frame(spark, PLAIN_BARS, rows).repartition(4)
    flaky_df = bars_df.mapInArrow(fail_at_first_attempt, bars_df.schema)
    assert materialize(flaky_df).rows == store.bars.replace(flaky_df).count == len(rows)
    assert collect_sorted_rows(store.read_bars()) == rows


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert shared_folder(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))
