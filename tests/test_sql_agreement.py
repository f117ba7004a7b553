"""Every named query that has reference SQL must return the same rows as that SQL."""

import importlib
import importlib.util
from datetime import datetime

import pytest

from pumpcast.plans import named_queries
from tests.builders import MIDNIGHT, log_rows
from tests.compare import assert_same_rows, run_sql
from tests.odd_tables import write_tables


def queries_with_sql():
    for name, query in named_queries().items():
        sql_module = f"{query.__module__}_sql"
        if importlib.util.find_spec(sql_module) and (
            sql := vars(importlib.import_module(sql_module)).get(name.upper())
        ):
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(sql, data_dir)
    assert len(expected) > 0
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        case
        for case in queries_with_sql()
        if case.id in ("build_dataset", "refresh_windows", "stream_current_iob")
    ],
)
def test_query_matches_reference_sql_for_extreme_dates(spark, tmp_path, query, sql):
    """The train/validation split falls on a date that the legacy hybrid Julian/Gregorian calendar skips."""
    days = [datetime(1, 1, 1), datetime(1582, 10, 10), datetime(9999, 12, 31)]
    device_rows = [
        row
        for day, n_windows in zip(days, (4, 4, 2))
        for row in log_rows(
            [100.0] * 72 * n_windows,
            start=day,
            first_recid=1000 * day.year,
            received_at=MIDNIGHT,
        )
    ]
    data_dir = write_tables(tmp_path, {"device_log": device_rows})
    assert_same_rows(query(spark, data_dir), run_sql(sql, data_dir))
