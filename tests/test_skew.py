"""Tests for data skew: no task should read all of a hot key (retailer, SKU, week) holding a third of the rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql.functions import col, desc

from shelfcast.cli import get_all_jobs
from shelfcast.operators.forecast import series_state
from shelfcast.operators.lookups import MAX_BROADCAST_BYTES_CONF, lookup_join
from shelfcast.operators.ordering import number_rows
from shelfcast.operators.skew import MAX_GROUP_ROWS_SETTING
from shelfcast.operators.splits import holdout_features
from tests import odd_data
from tests.plan_log import PlanLog
from tests.tables import (
    RECEIVED_AT,
    make_calendar_df,
    write_input_tables,
    make_master_df,
    week,
)

HOT_ROWS = 12_000

# Simulate cluster-scale data: disable automatic broadcast joins, AQE partition coalescing and AQE skew handling.
SKEW_SETTINGS = {
    MAX_GROUP_ROWS_SETTING: 1_000,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.adaptive.skewJoin.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": "64k",
    "spark.sql.shuffle.partitions": 16,
}


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    rng = random.Random(11)
    keys = [(0, "HOT", week(29))] * HOT_ROWS
    keys += [
        (shop, f"P{item}", week(number))
        for shop in range(40)
        for item in range(20)
        for number in range(30)
    ]
    rng.shuffle(keys)
    rows = [(seq, *key, rng.randrange(1000)) for seq, key in enumerate(keys)]
    return write_input_tables(
        tmp_path_factory.mktemp("skewed"),
        feed_registry=[(shop, f"shop {shop}", "week_end") for shop in range(40)],
        feed_week_end=[
            (seq, shop, RECEIVED_AT, sku, f"{day}", f"{units}")
            for seq, shop, sku, day, units in rows
        ],
        master_history=[
            (seq, f"shop {shop}", sku, day, units)
            for seq, shop, sku, day, units in rows
        ],
        promo_calendar=[
            (seq, sku, f"{day}", f"{day}", "1000", f"{price}", "5")
            for seq, _, sku, day, price in rows
        ],
        stock_snapshots=[
            (f"shop {shop}", sku, day, units) for _, shop, sku, day, units in rows
        ],
        saved_model=odd_data.ROWS_BY_TABLE["saved_model"],
    )


@pytest.mark.parametrize(
    "name",
    [
        "cv_fold_assignment",
        "duplicate_series_weeks",
        "lag_definition_mismatch",
        "promo_coverage_audit",
        "series_latest_rows",
        "sku_weekly_trend",
        "stream_next_week_forecast",
        "super_promo_weeks",
        "training_table_build",
        "weeks_of_supply",
    ],
)
def test_hot_key_is_distributed_across_tasks(spark, configure, plans, skewed_dir, name):
    configure(SKEW_SETTINGS)
    get_all_jobs()[name](spark, skewed_dir).write.format("noop").mode(
        "overwrite"
    ).save()
    assert plans.most_rows_shuffled_to_a_task() < HOT_ROWS * 0.75


@pytest.mark.parametrize(
    ("label_length", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(
    spark, configure, plans, label_length, join
):
    configure(
        {
            **SKEW_SETTINGS,
            "spark.sql.autoBroadcastJoinThreshold": "10m",
            MAX_BROADCAST_BYTES_CONF: 20_000,
        }
    )
    facts_df = spark.range(3 * HOT_ROWS).selectExpr(
        "id", "if(id % 3 = 0, NULL, id % 100) AS key"
    )
    lookup_df = spark.range(100).selectExpr(
        "id AS key", f"repeat('x', {label_length}) AS label"
    )
    joined = lookup_join(
        facts_df, lookup_df, ["key"], "left", spread_by=["id"]
    ).toArrow()
    assert (len(joined), joined["label"].null_count) == (3 * HOT_ROWS, HOT_ROWS)
    join_nodes = (
        node for node in plans.operators() if node["nodeName"].endswith("Join")
    )
    assert {
        node["nodeName"] for node in join_nodes if "_lookup_key" in node["simpleString"]
    } == {join}
    assert plans.most_rows_shuffled_to_a_task() < HOT_ROWS / 2


def test_number_rows_avoids_single_partition_shuffle(spark, configure, plans):
    configure(SKEW_SETTINGS)
    numbered_df, row_count = number_rows(spark.range(HOT_ROWS), [desc("id")])
    assert row_count == HOT_ROWS
    assert numbered_df.filter(col("sort_position") != HOT_ROWS - col("id")).isEmpty()
    assert plans.most_rows_shuffled_to_a_task() < HOT_ROWS / 8


@pytest.mark.parametrize("build", [series_state, holdout_features])
def test_old_history_of_active_series_is_pruned_before_shuffle(
    spark, tmp_path, event_dir, configure, build
):
    active_rows = [
        (f"live {number}", week(n), n + number)
        for n in range(200)
        for number in range(100)
    ]
    edge_case_rows = [("stale", week(n), n) for n in range(30)] + [
        ("sparse", week(n), n) for n in range(9, 200, 10)
    ]
    edge_case_rows += [
        ("short", week(199), 1),
        ("live 1", None, 7),
        ("undated", None, 3),
    ]
    make_master_df(spark, active_rows + edge_case_rows).coalesce(1).write.option(
        "maxRecordsPerFile", 1000
    ).parquet(str(tmp_path / "master"))
    configure({"spark.sql.files.maxPartitionBytes": "1m"})

    def run_and_measure_shuffle():
        log = PlanLog(spark, event_dir)
        rows = sorted(
            build(
                spark.read.parquet(str(tmp_path / "master")), make_calendar_df(spark)
            ).collect()
        )
        return rows, log.task_total("Shuffle Write Metrics", "Shuffle Records Written")

    pruned_result, pruned_shuffle_records = run_and_measure_shuffle()
    configure({MAX_BROADCAST_BYTES_CONF: 10})
    unpruned_result, unpruned_shuffle_records = run_and_measure_shuffle()
    assert (
        pruned_result == unpruned_result
        and pruned_shuffle_records < 0.25 * unpruned_shuffle_records
    )
