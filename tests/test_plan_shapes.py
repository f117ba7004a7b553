"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest
from pumpcast.operators.cleaning import to_readings
from pumpcast.operators.evaluation import join_ground_truth, get_latest_forecasts
from pumpcast.operators.recent import recent_readings
from pumpcast.operators.scoring import score_windows
from pumpcast.plans import cohort, datasets, evaluation, history, serving
from pumpcast.sources.catalog import read_table, repartition_if_needed
from tests.builders import random_model
from tests.compare import get_physical_plan


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf("spark.sql.maxMetadataStringLength", "2000")


def find_shuffles(plan: str) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan)


@pytest.mark.parametrize(
    "query",
    [
        cohort.iob_at_forecast_time,
        cohort.patient_timeline,
        datasets.assign_window_steps,
        datasets.window_time_gaps,
    ],
)
def test_unskewed_days_use_one_shuffle_and_no_python_udfs(spark, odd_dir, query):
    plan = get_physical_plan(query(spark, odd_dir))
    assert find_shuffles(plan) == ["hashpartitioning"]
    assert not re.search("Python|Arrow|remark", plan)


def test_reading_refreshed_window_table_does_not_shuffle(spark, odd_dir):
    assert (
        find_shuffles(get_physical_plan(datasets.refresh_windows(spark, odd_dir))) == []
    )


def test_recent_readings_are_limited_before_shuffle(spark, odd_dir):
    plan = get_physical_plan(
        recent_readings(to_readings(read_table(spark, odd_dir, "device_log")), 60)
    )
    assert re.search(r"WindowGroupLimit .* 60, Partial", plan.rpartition("Exchange")[2])


def test_scoring_shuffles_only_for_expensive_models(spark, odd_dir):
    windows_df = (
        read_table(spark, odd_dir, "window_archive")
        .filter("context_len = 30")
        .select("window_id", "x")
    )
    plan = get_physical_plan(score_windows(windows_df, random_model()))
    assert find_shuffles(plan) == [] and "EqualTo(context_len,30)" in plan
    large_model = random_model(sizes=(256, 8, 1, 1024))
    assert find_shuffles(
        get_physical_plan(score_windows(repartition_if_needed(windows_df), large_model))
    ) == ["RoundRobinPartitioning"]


def test_requests_use_one_map_in_arrow_per_branch(
    spark, odd_dir, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(
        serving,
        "_deliver",
        lambda responses_df, output: get_physical_plan(responses_df),
    )
    path_plan = serving.serve_path_requests(spark, odd_dir)
    upload_plan = serving.serve_upload_requests(spark, odd_dir)
    assert (path_plan.count("MapInArrow"), upload_plan.count("MapInArrow")) == (1, 2)
    assert "upload_bytes" not in path_plan and "BroadcastHashJoin" in path_plan


def test_unskewed_runs_are_replayed_with_one_shuffle_and_no_join(spark, odd_dir):
    plan = get_physical_plan(history.select_best_epoch(spark, odd_dir))
    assert find_shuffles(plan) == ["hashpartitioning"] and "Join" not in plan


def test_only_inputs_with_few_partitions_are_repartitioned(spark):
    assert find_shuffles(
        get_physical_plan(repartition_if_needed(spark.range(0, 100, numPartitions=1)))
    ) == ["RoundRobinPartitioning"]
    assert (
        find_shuffles(
            get_physical_plan(
                repartition_if_needed(spark.range(0, 100, numPartitions=50))
            )
        )
        == []
    )


def test_error_reports_prune_context_column_and_do_not_force_broadcast(
    spark, odd_dir, set_conf
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    for query in (
        evaluation.forecast_metrics,
        evaluation.errors_by_patient,
        evaluation.compare_with_baseline,
    ):
        assert not re.search(
            "x:array|Broadcast|Cartesian|SinglePartition",
            get_physical_plan(query(spark, odd_dir)),
        )


def test_hot_window_key_triggers_adaptive_skew_join(spark, odd_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "20")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    log_df = spark.range(30_000).selectExpr(
        "id as forecast_id",
        "id as run_id",
        "if(id % 3 = 0, 1, id) as window_id",
        "timestamp_ntz '2024-01-01' as scored_at",
        "array_repeat(100F, 12) as predicted_cgm",
    )
    joined_df = join_ground_truth(
        get_latest_forecasts(log_df), read_table(spark, odd_dir, "window_archive")
    )
    assert len(joined_df.collect()) > 10_000
    assert "skew=true" in get_physical_plan(joined_df)
