from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from pumpcast.cluster import get_shared_dir
from pumpcast.jobs.records import CurrentForecasts
from pumpcast.plans import evaluation, evaluation_sql, history, history_sql
from pumpcast.sources.catalog import read_table
from pumpcast.sources.tables import KeyedTable, StoredTable, read_any_parquet
from tests.compare import assert_same_rows, get_physical_plan, rows, run_sql


def values(spark, rows_sql):
    return spark.sql(f"select * from values {rows_sql} as t(key, version, value)")


def test_failed_write_preserves_existing_data(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('broke off'), id) as id"
    )
    with pytest.raises(Exception, match="broke off"):
        table.replace(failing_df)
    with pytest.raises(FileNotFoundError):
        read_any_parquet(spark, str(tmp_path))
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="broke off"):
        table.append(failing_df, "load")
    assert rows(table.read()) == [(0,), (1,)] and not table.has_load("load")
    assert table.unused_folders() == [f"{tmp_path}/commit_no={n:010d}" for n in (1, 3)]


def test_replace_does_not_delete_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's file")
    table = StoredTable(spark, str(tmp_path), partition_by=["key"])
    table.replace(values(spark, "('007', 1, 'old')"))
    paths_before = set(tmp_path.rglob("*"))
    assert rows(table.read()) == [("007", 1, "old")]
    table.replace(values(spark, "('a', 1, 'new')").filter("false"), {"why": "emptied"})
    assert paths_before < set(tmp_path.rglob("*"))
    assert table.read().columns == ["key", "version", "value"]
    assert (table.read().count(), table.notes()) == (0, {"why": "emptied"})


def test_append_is_idempotent_even_after_compaction(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for load_id in ("2024-01/a.json", "b", "2024-01/a.json"):
        table.append(spark.range(1), load_id)
    table.compact()
    table.append(spark.range(1), "b")
    assert (rows(table.read()), len(table.folders())) == ([(0,), (0,)], 1)


def test_reads_latest_commit_and_matches_load_ids_exactly(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    for month in range(1, 13):
        table.replace(
            spark.range(month, month + 1, numPartitions=1), load_id=f"2024-{month}"
        )
    assert rows(table.read()) == [(12,)]
    assert table.has_load("2024-1") and not table.has_load("1")


def test_upsert_resolves_conflicts_by_load_order_or_version_column(spark, tmp_path):
    by_load = KeyedTable(spark, f"{tmp_path}/a", ["key"])
    by_version = KeyedTable(spark, f"{tmp_path}/b", ["key"], newest_by=["version"])
    for table in (by_load, by_version):
        table.upsert(
            values(spark, "(null, 2, 'first'), (1, 1, 'first'), (2, 1, 'first')")
        )
        table.upsert(values(spark, "(null, 1, 'second'), (1, 1, 'second')"))
    assert rows(by_load.read(), "key", "value") == [
        (None, "second"),
        (1, "second"),
        (2, "first"),
    ]
    by_version.compact()
    assert rows(by_version.read(), "key", "value") == [
        (None, "first"),
        (1, "second"),
        (2, "first"),
    ]
    assert "Exchange" not in get_physical_plan(by_version.read())


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (evaluation.append_scored_batches, evaluation_sql.APPEND_SCORED_BATCHES),
        (history.merge_run_history, history_sql.MERGE_RUN_HISTORY),
    ],
    ids=["forecasts", "history"],
)
def test_reloading_same_input_is_idempotent(spark, odd_dir, tmp_path, query, sql):
    query(spark, odd_dir, str(tmp_path))
    assert_same_rows(query(spark, odd_dir, str(tmp_path)), run_sql(sql, odd_dir))


def test_current_forecasts_are_independent_of_load_order(spark, odd_dir, tmp_path):
    log_df = read_table(spark, odd_dir, "forecast_log")
    forecasts = CurrentForecasts(spark, str(tmp_path))
    for year in (2024, 2023, 2024):
        forecasts.merge(log_df.filter(F.year("scored_at") == year), str(year))
    assert_same_rows(
        forecasts.current.read(),
        run_sql(evaluation_sql.UPSERT_LATEST_FORECASTS, odd_dir),
    )
    invalid_rows_sql = (
        f"SELECT * FROM forecast_log WHERE ({evaluation_sql.IS_USABLE}) IS NOT TRUE"
    )
    assert_same_rows(forecasts.quarantine.read(), run_sql(invalid_rows_sql, odd_dir))


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_dir(spark)


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
