"""Correctness and scalability tests for the shared query plan patterns."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from spotgrid import workspace
from spotgrid.cli import available_queries
from spotgrid.plans.components import connected_components
from spotgrid.plans.episodes import find_episodes
from spotgrid.plans.lookup import FanOutLookup, Lookup
from spotgrid.plans.quantiles import quantile_brackets
from spotgrid.schemas import PRICE, ZONE
from spotgrid.sources.tables import read_history
from tests.builders import (
    parse_ts,
    make_df,
    make_price_rows,
    session_settings,
    write_tables,
)
from tests.comparison import assert_rows, collect_rows
from tests.measures import ROWS, count_rows_per_partition, scans_of

QUERIES = available_queries()
few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def get_physical_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


@few_examples
@given(
    st.lists(
        st.floats(-1e4, 1e4) | st.floats(0, 0.01) | st.sampled_from([1.5, 2.25]),
        min_size=1,
        max_size=60,
    )
)
def test_quantiles_match_numpy(spark, prices):
    percents = [0, 5, 50, 99, 100]
    brackets = quantile_brackets(
        make_df(spark, make_price_rows("PT", "2025-01-01", prices)), [ZONE], percents
    )
    quantile = col("lower") + (col("upper") - col("lower")) * col("fraction")
    assert_rows(
        brackets.select("percent", quantile),
        list(zip(percents, np.percentile(prices, percents))),
    )


def test_episodes_match_sequential_scan(spark):
    rng = random.Random(11)
    hour = parse_ts("2025-01-01 01:00") - parse_ts("2025-01-01")
    rows, expected = [], []
    for zone in map(str, range(60)):
        start, previous = parse_ts("2025-01-01"), None
        for _ in range(40):
            start += hour * rng.choice([1, 5, 11, 24, 50])
            end = start + hour * rng.choice([1, 11, 60, 60])
            price = rng.choice([-1.0, -1.0, -1.0, 1.0, None])
            if price == -1:
                extends_episode = (
                    previous and previous[3] == -1 and start <= previous[2]
                )
                _, episode_start, _, count = (
                    expected.pop() if extends_episode else (zone, start, end, 0)
                )
                expected.append((zone, episode_start, end, count + 1))
            rows.append(previous := (zone, start, end, price))
    episodes = find_episodes(make_df(spark, rows), [ZONE], col(PRICE), col(PRICE) < 0)
    assert_rows(
        episodes.select(ZONE, "episode_start", "episode_end", "n_intervals"), expected
    )


@pytest.mark.parametrize("max_edges", [1000, 10**9], ids=["in_tasks", "by_joins"])
def test_connected_components_handles_long_chains_stars_and_cycles(spark, max_edges):
    nodes = [f"n{i:03}" for i in range(300)]
    random.Random(2).shuffle(nodes)
    chain = nodes[:200]
    star = nodes[200:280]
    cycle = nodes[280:]
    graphs = {
        1: [
            (chain, list(zip(chain, chain[1:]))),
            (star, [(star[0], leaf) for leaf in star[1:]]),
        ],
        2: [
            (cycle, list(zip(cycle, cycle[1:] + cycle[:1]))),
            (chain[:2], [tuple(chain[:2])] * 2),
        ],
    }
    components = [
        (graph_id, members, member_edges)
        for graph_id, subgraphs in graphs.items()
        for members, member_edges in subgraphs
    ]
    edges = [
        (graph_id, *sorted(edge))
        for graph_id, _, member_edges in components
        for edge in member_edges
    ]
    labels = connected_components(
        make_df(spark, edges, "graph INT, low STRING, high STRING"), "graph", max_edges
    )
    assert_rows(
        labels.select("graph", "node", "component", "size"),
        [
            (graph_id, node, min(members), len(members))
            for graph_id, members, _ in components
            for node in members
        ],
    )


def skewed_rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and all other keys are unique."""
    return spark.range(4000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id"))
    )


def test_lookup_is_broadcast_only_within_size_limit(spark, request):
    lookup_df = spark.range(100).toDF("key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            Lookup(lookup_df).join(skewed_rows(spark), ["key"])
        )
    request.getfixturevalue("tiny_limits")
    assert "Broadcast" not in get_physical_plan(
        Lookup(lookup_df).join(skewed_rows(spark), ["key"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_is_balanced_and_matches_plain_join(spark, tiny_limits, how):
    df = skewed_rows(spark)
    lookup_df = spark.range(0, 4000, 3).select(
        col("id").alias("key"), lit("x").alias("tag")
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = Lookup(lookup_df).join(df, ["key"], how)
        partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark, tiny_limits):
    duplicates_df = spark.range(0, 4000, 1, 40).select((col("id") % 1).alias("key"))
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = count_rows_per_partition(
            Lookup(spark.range(5).toDF("key")).join(duplicates_df, ["key"])
        )
    assert sum(partition_sizes) == 4000 and max(partition_sizes) < 2000


def test_fan_out_join_spreads_hot_key_matches_across_partitions(spark):
    df = spark.range(0, 40, 1, 1).selectExpr("id % 4 AS key", "id AS row")
    lookup_df = skewed_rows(spark)
    joined_df = FanOutLookup(lookup_df, ["key"]).join(df)
    partition_sizes = count_rows_per_partition(joined_df)
    assert max(partition_sizes) < 0.35 * sum(partition_sizes)
    assert_rows(joined_df, collect_rows(df.join(lookup_df, "key")))


def test_scans_prune_unused_columns(spark, small_dir):
    assert "ReadSchema: struct<period_start:timestamp_ntz>" in get_physical_plan(
        QUERIES["history_summary"](spark, small_dir)
    )
    assert "points" not in get_physical_plan(QUERIES["period_bounds"](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "n_shuffles"),
    [
        ("hourly_avg", 1),
        ("prices_as_of", 1),
        ("price_revision_history", 1),
        ("zone_zscore", 0),
        ("forward_fill", 0),
    ],
)
def test_core_plans_are_jvm_only_with_expected_shuffle_count(
    spark, small_dir, name, n_shuffles
):
    plan = get_physical_plan(QUERIES[name](spark, small_dir))
    assert len(re.findall(r"\bExchange ", plan)) == n_shuffles
    assert not re.search("Python|Arrow|Pandas|SinglePartition", plan)


def test_day_type_stats_scans_history_once(spark, small_dir):
    with scans_of(spark, "price_history.parquet") as metrics:
        collect_rows(QUERIES["day_type_stats"](spark, small_dir))
    assert metrics[ROWS] == read_history(spark, small_dir).count()


def test_nan_price_is_read_as_null(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        {"price_history": make_price_rows("PT", "2025-01-01", [float("nan"), 1.0])},
    )
    assert_rows(read_history(spark, data_dir).select(PRICE), [(None,), (1.0,)])


def test_intermediate_results_are_written_to_shared_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workspace, "SHARED_FOLDER_SETTING", "spark.spotgrid.testFolder")
    with session_settings(spark, {"spark.spotgrid.testFolder": str(tmp_path)}):
        with workspace.scratch_folder(spark) as scratch_dir:
            spark.range(1).write.parquet(scratch_dir)
            assert list(tmp_path.rglob("*.parquet"))
    assert not list(tmp_path.rglob("*.parquet"))

    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every executor"):
        workspace.get_shared_folder(spark)
