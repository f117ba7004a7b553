from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pumpcast.functions.timestamps import parse_device_time
from pumpcast.jobs.ingest import (
    IngestReport,
    ingest_files,
    read_ingested,
    read_quarantine,
)
from pumpcast.operators import cleaning
from pumpcast.plans import ingest
from pumpcast.sources.exports import EXPORT_HEADER, read_device_log
from pumpcast.sources.tables import StoredTable
from tests.builders import format_device_time, table
from tests.compare import assert_same_rows, get_physical_plan, rows
from tests.odd_tables import INVALID_TIMESTAMPS

VALID_TIMESTAMPS = {
    "1/5/2020 12:00:00 AM": datetime(2020, 1, 5),
    "1/5/2020 12:00:00 PM": datetime(2020, 1, 5, 12),
    "01/05/2020 03:05:00 PM": datetime(2020, 1, 5, 15, 5),
    "12/12/2012 1:12:12 AM": datetime(2012, 12, 12, 1, 12, 12),
    "2/29/2024 11:59:59 PM": datetime(2024, 2, 29, 23, 59, 59),
    "12/31/9999 12:59:59 PM": datetime(9999, 12, 31, 12, 59, 59),
    **{
        format_device_time(datetime(2024, 3, 10, hour, 30)): datetime(
            2024, 3, 10, hour, 30
        )
        for hour in range(24)
    },
}


@pytest.fixture
def times(spark):
    return table(
        spark,
        "device_log",
        [{"devicedttm": text} for text in [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS]],
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_device_time_parsing_is_strict_and_timezone_naive(times, set_conf, ansi):
    set_conf("spark.sql.ansi.enabled", ansi)
    parsed = dict(times.select("devicedttm", parse_device_time("devicedttm")).collect())
    assert parsed == VALID_TIMESTAMPS | dict.fromkeys(INVALID_TIMESTAMPS)


def test_timestamp_filter_checks_format_but_not_calendar_validity(times):
    well_formed = {
        row.devicedttm for row in cleaning.filter_timestamp_text(times).collect()
    }
    assert well_formed == {
        *VALID_TIMESTAMPS,
        *INVALID_TIMESTAMPS[INVALID_TIMESTAMPS.index("2/29/2023 1:00:00 AM") :],
    }
    assert rows(cleaning.count_valid_rows(times)) == [
        (len(VALID_TIMESTAMPS) + len(INVALID_TIMESTAMPS), len(VALID_TIMESTAMPS))
    ]
    earliest_df = cleaning.preview(cleaning.to_readings(times), ["ts"])
    assert [row.ts for row in earliest_df.collect()] == sorted(
        VALID_TIMESTAMPS.values()
    )[:5]


def test_timestamps_are_parsed_once(spark, odd_dir):
    readings_df = cleaning.to_readings(
        spark.read.parquet(f"{odd_dir}/device_log.parquet")
    )
    assert (
        get_physical_plan(readings_df.filter("log_date > '2020-01-01'")).count(
            "regexp_replace"
        )
        == 1
    )


def test_every_line_is_skipped_quarantined_or_accepted(spark, tmp_path):
    # Synthetic export with deliberately malformed lines.
    valid = "7|1/5/2020 12:00:00 PM|147|0.08||-0.2|QX"
    malformed = ["7|x|HIGH", " ", "7|x|1|0,08"]
    (tmp_path / "export.txt").write_text(
        "\r\n".join([EXPORT_HEADER, valid, "", EXPORT_HEADER, valid, "8", *malformed])
    )
    for _ in range(2):
        assert ingest_files(
            spark, f"{tmp_path}/export.txt", f"{tmp_path}/log"
        ) == IngestReport(3, 3, 3)
    expected_row = (7, "1/5/2020 12:00:00 PM", 147.0, 0.08, None, -0.2, "QX")
    assert rows(read_ingested(spark, f"{tmp_path}/log")) == [
        expected_row,
        expected_row,
        (8, *[None] * 6),
    ]
    reasons = dict(rows(read_quarantine(spark, f"{tmp_path}/log")))
    assert reasons == dict(
        zip(malformed, ["bad_cgmval", "bad_ptid", "bad_basaldelivprev"])
    )


def test_columns_are_resolved_by_header_name(spark, tmp_path):
    lines = [
        "RecID|MealBolus|Status|PtID|BolusDelivPrev|DeviceDtTm|Dose.Note|CGMVal|BasalDelivPrev"
    ]
    lines += [
        f"{recid}||ok|7|0.5|1/5/2020 1:00:00 PM|a|{100 + recid}|0.1"
        for recid in (9, 10)
    ]
    path = tmp_path / "export.txt"
    path.write_text("\n".join(lines))
    ingest_files(spark, str(path), f"{tmp_path}/log")
    ingested_df = cleaning.to_readings(read_ingested(spark, f"{tmp_path}/log"))
    assert rows(ingested_df.drop("ts", "log_date")) == [
        (n, 7, 100 + n, 0.1, 0, 0.5) for n in (9, 10)
    ]
    assert rows(cleaning.to_readings(read_device_log(spark, str(path)))) == rows(
        ingested_df
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    standard = f"{EXPORT_HEADER}\n7|1/5/2020 1:00:00 PM|150|0.1|2|3|QX\n"
    reordered = "BasalDelivPrev|CGMVal|DeviceDtTm|BolusDelivPrev|MealBolus|ptid\n0.1|150|1/5/2020 1:00:00 PM|3|2|8\n"
    for name, text in {
        "a.txt": standard,
        "b.txt": reordered,
        "glued.log": standard + reordered,
    }.items():
        (tmp_path / name).write_text(text)
    assert ingest_files(spark, f"{tmp_path}/*.txt", f"{tmp_path}/log") == IngestReport(
        2, 0, 2
    )
    readings_df = cleaning.to_readings(read_ingested(spark, f"{tmp_path}/log")).drop(
        "ts", "log_date"
    )
    assert rows(readings_df) == [(ptid, 150, 0.1, 2, 3) for ptid in (7, 8)]
    with pytest.raises(Exception, match="expected the export header"):
        ingest_files(spark, f"{tmp_path}/glued.log", f"{tmp_path}/log")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_device_log(spark, f"{tmp_path}/*.txt").collect()


def test_header_without_glucose_column_raises(spark, tmp_path):
    (tmp_path / "export.txt").write_text("PtID|DeviceDtTm\n7|x")
    with pytest.raises(ValueError, match="cgmval"):
        ingest_files(spark, f"{tmp_path}/export.txt", f"{tmp_path}/log")


def test_empty_export_ingests_no_rows(spark, tmp_path):
    (tmp_path / "export.txt").touch()
    assert ingest_files(
        spark, f"{tmp_path}/export.txt", f"{tmp_path}/log"
    ) == IngestReport(0, 0, 0)
    assert read_ingested(spark, f"{tmp_path}/log").collect() == []


def test_bronze_cleanse_uses_configured_columns_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    for _ in range(2):
        bronze_df = ingest.bronze_cleanse(
            spark, odd_dir, str(tmp_path), keep=["recid"], required=["mealbolus"]
        )
    log_df = spark.read.parquet(f"{odd_dir}/device_log.parquet")
    assert_same_rows(bronze_df, log_df.filter("mealbolus is not null").select("recid"))


def test_exported_files_are_ordered_by_row_number(spark, odd_dir, tmp_path):
    n_rows = ingest.export_ordered_readings(spark, odd_dir, str(tmp_path)).count()
    files = sorted(
        Path(StoredTable(spark, str(tmp_path)).folders()[0]).glob("*.parquet")
    )
    assert len(files) > 1
    assert [
        n for file in files for n in pq.read_table(file)["row_no"].to_pylist()
    ] == list(range(1, n_rows + 1))
