import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pumpcast.operators.numbering import (
    split_by_group_size,
    number_across_partitions,
    number_rows,
)
from pumpcast.plans.datasets import assign_window_steps
from tests.builders import log_rows
from tests.compare import assert_same_rows, get_physical_plan
from tests.odd_tables import write_tables


@pytest.fixture
def skewed(spark):
    """A third of the rows have a null key, another third are duplicates of one row, and the rest form small groups."""
    return spark.range(0, 3000, numPartitions=12).selectExpr(
        "case id % 3 when 0 then null when 1 then -1 else id % 50 end as key",
        "case when id % 3 = 1 then 5 when id % 7 > 0 then hash(id) % 200 end as value",
    )


def reference_row_numbers(df, *keys):
    return df.withColumn(
        "n",
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("key", "value"))
        .cast("bigint"),
    )


def test_only_large_groups_are_hot(skewed, small_tasks):
    regular_df, hot_df = split_by_group_size(skewed, ["key"])
    assert {row.key for row in hot_df.collect()} == {None, -1}
    assert (regular_df.count(), hot_df.count()) == (1000, 2000)
    assert split_by_group_size(regular_df, ["key"])[1] is None


def test_hot_group_numbering_matches_row_number(skewed, small_tasks):
    assert_same_rows(
        number_rows(skewed, ["key"], ["value"], "n"),
        reference_row_numbers(skewed, "key"),
    )


def test_duplicate_rows_are_distributed_across_partitions(skewed):
    numbered_df = number_across_partitions(
        skewed.filter("key = -1").coalesce(1), ["key"], ["value"], "n"
    )
    max_partition_rows = (
        numbered_df.groupBy(F.spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_partition_rows < 500
    assert [row.n for row in numbered_df.collect()] == list(range(1, 1001))


def test_global_numbering_returns_sorted_rows(skewed):
    numbered_df = number_across_partitions(skewed, [], ["key", "value"], "n")
    assert numbered_df.collect() == reference_row_numbers(skewed).orderBy("n").collect()


def test_offsets_above_broadcast_limit_use_shuffle_join(skewed, set_conf, monkeypatch):
    monkeypatch.setattr("pumpcast.operators.joins.MAX_BROADCAST_ROWS", 10)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbered_df = number_across_partitions(skewed, ["key"], ["value"], "n")
    assert "Broadcast" not in get_physical_plan(numbered_df)
    assert_same_rows(numbered_df, reference_row_numbers(skewed, "key"))


def test_empty_input_returns_no_rows(skewed):
    empty_df = skewed.filter("key = 1000")
    assert number_rows(empty_df, ["key"], ["value"], "n").collect() == []
    assert number_across_partitions(empty_df, [], ["value"], "n").collect() == []


def test_partition_count_scales_to_bound_partition_size(
    spark, tmp_path, small_tasks, set_conf
):
    regular_rows = [
        row
        for ptid in range(80)
        for row in log_rows([100.0] * 75, ptid, first_recid=100 * ptid)
    ]
    hot_key_rows = log_rows([100.0] * 6000, None, first_recid=10_000, minutes=0)
    data_dir = write_tables(tmp_path, {"device_log": regular_rows + hot_key_rows})
    expected = assign_window_steps(spark, data_dir)
    set_conf("spark.pumpcast.taskRows", "300")
    steps_df = assign_window_steps(spark, data_dir)
    assert get_physical_plan(steps_df).count("Exchange hashpartitioning") == 2
    assert max(steps_df.rdd.glom().map(len).collect()) < 1200
    assert_same_rows(steps_df, expected)
