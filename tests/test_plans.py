"""Regression tests for physical plan properties that affect performance at scale."""

import re
import tempfile
from unittest.mock import Mock

import pytest

from tests.helpers import get_data_dir, make_df, get_query_plan, tick
from tickloom.operators.ohlcv import TickColumns, build_partial_bars
from tickloom.plans.joins import skew_join
from tickloom.plans.workspace import new_work_folder
from tickloom.queries import activity, bars, cleaning, labels, lines, markets, quotes
from tickloom.queries.catalog import all_queries
from tickloom.session import session_settings

QUERIES_WITH_PYTHON_TASKS = {
    "range_bars",
    "thin_ticks",
    "return_correlations",
    "garch_volatility_fit",
}


@pytest.fixture
def folder() -> str:
    return get_data_dir("sf0.001")


def test_ticks_are_pruned_filtered_and_hash_aggregated_before_any_shuffle(
    spark, folder
):
    first_stage = get_query_plan(bars.resample_by_instrument(spark, folder)).split(
        "Exchange"
    )[-1]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(ask", first_stage)
    assert (
        "ReadSchema: struct<seq:bigint,ts:timestamp,ask:double,symbol:string>"
        in first_stage
    )


@pytest.mark.parametrize(
    "query",
    [bars.window_bars, bars.window_bars_by_instrument, quotes.best_quote_snapshots],
)
def test_ticks_are_not_sorted(spark, folder, query):
    first_stage = get_query_plan(query(spark, folder)).split("Exchange")[-1]
    assert "HashAggregate" in first_stage and "Sort" not in first_stage


def test_active_quotes_are_exploded_only_after_last_shuffle(spark, folder):
    post_shuffle, pre_shuffle = get_query_plan(
        quotes.best_quote_snapshots(spark, folder)
    ).split("Exchange", 1)
    assert "slot#" in post_shuffle and "slot#" not in pre_shuffle
    assert "REPARTITION_BY_NUM" in pre_shuffle and post_shuffle.count("Sort [") == 1


def test_shuffles_only_timestamp_and_prices_of_latest_quote(spark, folder):
    first_stage = get_query_plan(quotes.best_quote_snapshots(spark, folder)).split(
        "Exchange"
    )[-1]
    assert re.findall(r"partial_\w+\(([^#]+)#", first_stage) == ["ts", "bid", "ask"]


def test_sorts_only_bar_boundary_ticks_without_sequence_column(spark):
    ticks = make_df(spark, [tick(0, i // 2, 1.0) for i in range(1_200)])
    assert build_partial_bars(
        ticks, 300, ["symbol"], TickColumns(sequence=None)
    ).count() == 2 * (1 + 4)


@pytest.mark.parametrize("query", [activity.tick_count_bars, markets.cross_rate_bars])
def test_ticks_are_scanned_once_after_counting_pass(spark, folder, query):
    assert get_query_plan(query(spark, folder)).count("FileScan") == 1


def test_skew_join_splits_hot_key_when_joining_own_aggregate(spark):
    df = spark.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 999) AS key", "id"
    )
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with session_settings(spark, settings):
        joined = skew_join(df, df.groupBy("key").count(), ["key"])
        assert len(joined.collect()) == 90_000 and "skew=true" in get_query_plan(joined)


@pytest.mark.parametrize(
    "query", [activity.quoted_size_bars, cleaning.spike_filtered_bars]
)
def test_both_passes_over_ordered_ticks_share_one_shuffle(spark, folder, query):
    result = query(spark, folder)
    result.collect()
    assert "ReusedExchange" in get_query_plan(result)


def test_labelling_ticks_does_not_shuffle(spark, folder):
    assert "Exchange" not in get_query_plan(labels.assign_tick_windows(spark, folder))


def test_line_split_is_evaluated_once_despite_filters(spark, folder):
    assert (
        get_query_plan(lines.local_time_ticks_to_bars(spark, folder)).count("split(")
        == 1
    )


@pytest.mark.parametrize("name", all_queries())
def test_queries_avoid_single_partitions_cross_joins_and_unexpected_udfs(
    spark, folder, name
):
    plan = get_query_plan(all_queries()[name](spark, folder))
    assert not re.search(
        "SinglePartition|CartesianProduct|NestedLoopJoin|BatchEvalPython", plan
    )
    assert bool(re.search("InArrow|InPandas", plan)) == (
        name in QUERIES_WITH_PYTHON_TASKS
    )


def session_stub(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = checkpoint_dir
    return spark


def test_work_folders_are_unique_and_under_checkpoint_dir():
    spark = session_stub("yarn", "hdfs://cluster/shared/")
    first = new_work_folder(spark, "bars")
    second = new_work_folder(spark, "bars")
    assert first != second
    assert first.startswith("hdfs://cluster/shared/bars-")


def test_checkpoint_dir_is_optional_only_in_local_mode(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert new_work_folder(session_stub("local[2]", None), "bars").startswith(
        str(tmp_path)
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_work_folder(session_stub("yarn", None), "bars")
