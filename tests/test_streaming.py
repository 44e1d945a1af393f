"""Streaming jobs give the batch result whatever the batching, and survive restarts."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from recurra.sources import RAW_SCHEMAS, Tables, table_path
from recurra.streaming.ingest import UsageIngest
from recurra.streaming.weekly_usage import WeeklyUsageStream, accepted_reports, weekly_from_reports
from tests.helpers import spark_rows


def _split(sf0001, folder, chunks=6):
    """The usage table as arrival files, written newest first, to vary order and batching."""
    table = pq.read_table(table_path(sf0001, "usage_events"))
    n = table.num_rows
    paths = []
    for i in range(chunks):
        part = table.slice(i * n // chunks, (i + 1) * n // chunks - i * n // chunks)
        path = folder / f"part-{chunks - i:02d}.parquet"
        paths.append((path, part))
    return paths


def _forget_last_batch(job):
    """Make the stream repeat its last batch, as after a stop between the batch's writes and its commit."""
    commits = [p for p in Path(job.checkpoint, "commits").iterdir() if p.name.isdigit()]
    last = max(commits, key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def _batch_weekly(spark, sf0001):
    return weekly_from_reports(accepted_reports(Tables(spark, sf0001).raw("usage_events")))


def test_weekly_usage_stream_resumes_without_loss_or_doubling(spark, sf0001, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    files = _split(sf0001, landing)
    for path, part in files[:3]:
        pq.write_table(part, path)
    state = str(tmp_path / "weekly")
    WeeklyUsageStream(spark, str(landing), state, files_per_batch=2).run_to_end()
    # More reports arrive; a restart on the same state folder picks up only those.
    for path, part in files[3:]:
        pq.write_table(part, path)
    again = WeeklyUsageStream(spark, str(landing), state, files_per_batch=1)
    again.run_to_end()
    assert spark_rows(again.table()) == spark_rows(_batch_weekly(spark, sf0001))


def test_replayed_batch_is_applied_once(spark, sf0001, tmp_path):
    job = WeeklyUsageStream(spark, table_path(sf0001, "usage_events"), str(tmp_path / "state"))
    job.run_to_end()
    _forget_last_batch(job)
    job.run_to_end()
    assert spark_rows(job.table()) == spark_rows(_batch_weekly(spark, sf0001))


def test_weekly_usage_ignores_too_late_reports(spark):
    rows = [
        # Made-up reports: week of Monday 2025-01-06, its Sunday is 2025-01-12.
        ("E1", "C1", dt.date(2025, 1, 7), "Reporting", 2, 10, dt.datetime(2025, 1, 26, 23, 0)),
        ("E2", "C1", dt.date(2025, 1, 8), "Reporting", 3, 20, dt.datetime(2025, 1, 27, 0, 30)),
        ("E1", "C1", dt.date(2025, 1, 7), "Reporting", 2, 10, dt.datetime(2025, 1, 8, 9, 0)),
    ]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["usage_events"])
    got = weekly_from_reports(accepted_reports(df)).collect()
    assert [(r.week_start.isoformat(), r.events, r.logins, r.max_active_users) for r in got] == [
        ("2025-01-06", 1, 10, 2)]


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0), (1, 2, 0)])
def test_a_report_redelivered_with_another_date_is_stored_once(spark, sf0001, tmp_path, order):
    customers = Tables(spark, sf0001).raw("customers")
    account = customers.first()["customer_id"]
    # Made-up report that arrives three times and names a day of another week each time.
    copies = [("E1", account, dt.date(2025, 1, 6 + 7 * k), None, 1, 1, dt.datetime(2025, 1, 8 + k)) for k in range(3)]
    schema = Tables(spark, sf0001).raw("usage_events").schema
    landing = tmp_path / "landing"
    landing.mkdir()
    ingest = UsageIngest(spark, str(landing), customers, str(tmp_path / "ingest"))
    weekly = WeeklyUsageStream(spark, str(landing), str(tmp_path / "weekly"))
    for k in order:
        spark.createDataFrame([copies[k]], schema).coalesce(1).write.mode("append").parquet(str(landing))
        for job in (ingest, weekly):
            job.run_to_end()
            _forget_last_batch(job)
            job.run_to_end()
    assert [r["event_date"] for r in ingest.table().collect()] == [dt.date(2025, 1, 6)]
    assert [(r["week_start"], r["events"]) for r in weekly.table().collect()] == [(dt.date(2025, 1, 6), 1)]
