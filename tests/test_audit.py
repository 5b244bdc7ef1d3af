"""The audit log written by a scheduled pass of the marts."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerwork import jobs
from ledgerwork.schemas import TableSpec
from ledgerwork.warehouse import Warehouse


def test_schedule_replay_logs_each_run_once_in_order(spark, sf):
    first, last = dt.date(2018, 1, 1), dt.date(2018, 1, 4)
    args = [dt.date(2018, 2, 1)]
    log = jobs.replay_schedule(spark, sf, first, last, args)
    assert [f.dataType.simpleString() for f in log.schema.fields] == ["timestamp_ntz", "timestamp_ntz", "string"]
    rows = log.orderBy("execution_datetime").collect()
    days = [first + dt.timedelta(days=i) for i in range(4)]
    want = [f"log_dm_account_turnover_f {d.isoformat()}" for d in days]
    want += [f"log_dm_account_balance_f {d.isoformat()}" for d in days]
    # The report completes its month's marts before it is written.
    want += ["turnover_backfill 2018-01-05 2018-01-31", "balance_backfill 2018-01-05 2018-01-31", "fill_f101_round_f 2018-02-01"]
    assert [r.event_name for r in rows] == want
    for r in rows:
        assert r.execution_datetime <= r.event_datetime
    for a, b in zip(rows, rows[1:]):
        assert b.execution_datetime >= a.event_datetime


def test_a_rerun_without_rows_empties_its_day_only(spark):
    wh = Warehouse.fresh(spark)
    first, second = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    rows = spark.createDataFrame([(first, 1), (second, 2)], "oper_date date, account_rk bigint")
    wh.register(TableSpec("days", rows.schema, (), "sliced", "oper_date"))
    for day in (first, second):
        wh.replace_slices("days", rows, [day])
    assert wh.read("days").count() == 2
    wh.replace_slices("days", rows.limit(0), [first])
    assert [r.account_rk for r in wh.read("days").collect()] == [2]
    assert wh.read_slice("days", first).count() == 0
    assert wh.read_slice("days", dt.date(2018, 1, 3)).count() == 0


def test_a_commit_starts_no_python_workers(spark, monkeypatch):
    wh = Warehouse.fresh(spark)
    day = dt.date(2018, 1, 1)
    rows = spark.range(1).selectExpr("DATE '2018-01-01' AS oper_date", "id AS account_rk")
    wh.register(TableSpec("days", rows.schema, (), "sliced", "oper_date"))
    wh.replace("days", rows.limit(0))
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_, **__: pytest.fail("rows of a commit came from Python"))
    wh.replace_slices("days", rows, [day], mark=4)
    again = Warehouse(spark, wh.root)
    again.register(wh.spec("days"))
    assert (again.slices("days"), again.last_mark("days"), again.read("days").count()) == ({day}, 4, 1)
