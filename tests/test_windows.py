import pytest
from pyspark.sql import functions as F
from pumpcast.domain import WindowShape
from pumpcast.jobs.window_store import WindowStore
from pumpcast.operators.insulin import insulin_on_board
from pumpcast.sources.tables import KeyedTable
from tests.builders import log_rows, table
from tests.compare import rows

SHORT_WINDOW_SHAPE = WindowShape(context_len=3, horizon=2)
ONE_TO_TWELVE = [float(n) for n in range(1, 13)]
EXPECTED_WINDOWS = [(0, [1, 2, 3], [4, 5]), (1, [6, 7, 8], [9, 10])]


def summarize_windows(df):
    return rows(
        df.select("window_no", F.transform("x", lambda step: step[0]).alias("x"), "y")
    )


def test_insulin_on_board_carries_across_chunks_of_long_day(spark):
    day_df = spark.range(1, 2500).selectExpr(
        "1 as ptid",
        "1 as log_date",
        "id as reading_no",
        "id % 7 / 3 as meal",
        "0 as bolus",
    )
    expected = [
        sum((n - j) % 7 / 3 * (1 - j / 48) for j in range(min(n, 48)))
        for n in range(1, 2500)
    ]
    assert [
        iob for _, iob in rows(insulin_on_board(day_df), "reading_no", "iob")
    ] == pytest.approx(expected, abs=1e-10)


def test_late_readings_shift_and_invalidate_only_same_patient_day_windows(
    spark, tmp_path, monkeypatch
):
    store = WindowStore(spark, str(tmp_path), SHORT_WINDOW_SHAPE)
    on_time_rows = log_rows(ONE_TO_TWELVE, None) + log_rows(
        ONE_TO_TWELVE, 8, first_recid=50
    )
    store.apply(table(spark, "device_log", on_time_rows), "a")
    late_df = table(spark, "device_log", log_rows([None], None, first_recid=0))

    def failing_upsert(*args):
        raise OSError("stopped between storing the readings and storing the windows")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", failing_upsert)
        store.apply(late_df, "b")
    assert summarize_windows(store.windows().filter("ptid is null")) == EXPECTED_WINDOWS

    monkeypatch.setattr("pumpcast.operators.joins.MAX_BROADCAST_ROWS", 0)
    store.apply(late_df, "b")
    store.compact()
    store.apply(late_df, "b")
    assert summarize_windows(
        store.windows().filter("ptid is null and last_load = 'b'")
    ) == [(1, [5, 6, 7], [8, 9])]
    assert (
        summarize_windows(store.windows().filter("last_load = 'a'")) == EXPECTED_WINDOWS
    )
