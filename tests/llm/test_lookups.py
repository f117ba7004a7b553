import random

import pytest
from pyspark.sql import functions as F

from pumpcast.llm.components import connected_components
from pumpcast.llm.lookups import (
    BROADCAST_THRESHOLD_KEY,
    lookup_join,
    salted_lookup_join,
    bloom_filter_by_keys,
)
from tests.compare import get_physical_plan, rows
from tests.llm.corpus import make_df


def make_skewed_lookup(spark):
    """Run a skewed lookup join (1/3 hot key, 1/3 null keys) whose input columns collide with internal column names."""
    key = "case id % 3 when 0 then 2 when 1 then null else id end"
    skewed_df = spark.range(0, 3000, numPartitions=3).selectExpr(
        "id", f"{key} as key", "1 _key", "2 value", "3 _PART"
    )
    return lookup_join(
        skewed_df,
        F.col("key"),
        spark.range(100).selectExpr("id as key", "-id as value"),
        "found",
        F.col("id"),
    )


def expected():
    keys = [(2, None, i)[i % 3] for i in range(3000)]
    return [
        (i, key, 1, 2, 3, -key if key and key < 100 else None)
        for i, key in enumerate(keys)
    ]


def test_small_lookup_table_is_broadcast(spark):
    result = make_skewed_lookup(spark)
    assert "Exchange hashpartitioning" not in get_physical_plan(result)
    assert rows(result) == expected()


def test_large_lookup_table_is_joined_without_partition_skew(
    spark, no_broadcasts, set_conf
):
    set_conf("spark.sql.shuffle.partitions", "12")
    set_conf("spark.sql.adaptive.enabled", "false")
    result = make_skewed_lookup(spark)
    assert sorted(map(tuple, result.collect())) == expected()
    assert (
        max(n for _, n in result.groupBy(F.spark_partition_id()).count().collect())
        < 700
    )


def test_min_value_per_key_adds_no_extra_shuffle(spark, no_broadcasts):
    skewed_df = spark.range(900).selectExpr("id", "if(id % 3 = 0, 1, id) as key")
    lookup_df = spark.range(600).selectExpr("id % 4 as key", "id % 12 as value")
    result = salted_lookup_join(
        skewed_df, F.col("key"), lookup_df, "found", F.col("id"), only_least=True
    )
    assert get_physical_plan(result).count("Exchange hashpartitioning") == 2
    assert rows(result) == [
        (i, key, key if key < 4 else None)
        for i in range(900)
        for key in [i if i % 3 else 1]
    ]


@pytest.mark.parametrize(
    ("filter_bytes", "most_kept"), [(2**24, 505), (2**13, 1200), (0, 10_000)]
)
def test_bloom_filter_has_no_false_negatives(spark, set_conf, filter_bytes, most_kept):
    set_conf(BROADCAST_THRESHOLD_KEY, str(filter_bytes))
    lookup_df = spark.range(10_000).selectExpr("string(id) as key", "id as _word")
    filtered_rows = bloom_filter_by_keys(
        lookup_df, lookup_df.filter("_word % 20 = 0")
    ).collect()
    assert set(map(tuple, filtered_rows)) >= {(str(i), i) for i in range(0, 10_000, 20)}
    assert len(filtered_rows) <= most_kept


def test_connected_components_of_path_star_and_cycles(spark):
    path = random.Random(0).sample(range(-3, 9), 12)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (20, 20),
        (31, 30),
        (30, 31),
        (None, 5),
    ]
    roots = (
        dict.fromkeys(range(-2, 9), -3)
        | dict.fromkeys([*range(101, 400), 500], 100)
        | {31: 30}
    )
    assert sorted(
        connected_components(make_df(spark, "a bigint, b bigint", edges)).collect()
    ) == sorted(roots.items())
