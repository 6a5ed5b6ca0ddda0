"""Streaming jobs over the feed, checked against batch answers over the same rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from conftest import duck, rows_of

from payprep import jobs
from payprep.sources.tables import table_path
from payprep.streaming import feed as fs


def _dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_dedup_keeps_each_event_once_and_survives_restart(spark, sf001):
    out = _dir()
    src = table_path(sf001, "payment_feed")
    table = fs.dedup_to_table(fs.read_feed(spark, src), f"{out}/t", f"{out}/c")
    con = duck(sf001)
    n_distinct = con.sql("SELECT count(DISTINCT event_id) FROM payment_feed").fetchall()[0][0]
    assert table.count() == n_distinct
    assert table.select("event_id").distinct().count() == n_distinct
    again = fs.dedup_to_table(fs.read_feed(spark, src), f"{out}/t", f"{out}/c")
    assert again.count() == n_distinct


def test_dedup_across_batches(spark):
    # Made-up feed delivered in two files; the repeat of event 2 lands in the second.
    out = _dir()
    feed_dir = f"{out}/feed"
    t0 = dt.datetime(2026, 3, 1, 0, 0, 0)
    schema = "event_id long, arrival_ts timestamp_ntz, fraud int"
    first = [(1, t0, 0), (2, t0 + dt.timedelta(minutes=1), 1)]
    second = [(2, t0 + dt.timedelta(minutes=1), 1), (3, t0 + dt.timedelta(minutes=2), 0)]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{feed_dir}/a")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{feed_dir}/b")
    stream = (
        spark.readStream.schema(schema).option("maxFilesPerTrigger", "1")
        .option("recursiveFileLookup", "true").parquet(feed_dir)
    )
    table = fs.dedup_to_table(stream, f"{out}/t", f"{out}/c")
    assert sorted(r.event_id for r in table.collect()) == [1, 2, 3]


def test_dedup_keeps_events_of_files_that_land_late(spark):
    # Made-up feed: the last file holds the earliest arrival, and a repeat of event 1.
    out = _dir()
    schema = "event_id long, arrival_ts timestamp_ntz, fraud int"
    noon = dt.datetime(2026, 3, 1, 12)

    def land(name: str, rows: list[tuple]) -> list[int]:
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{out}/feed/{name}")
        stream = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{out}/feed")
        return sorted(r.event_id for r in fs.dedup_to_table(stream, f"{out}/t", f"{out}/c").collect())

    assert land("a", [(1, noon, 0)]) == [1]
    assert land("b", [(2, noon + dt.timedelta(hours=5), 1)]) == [1, 2]
    assert land("c", [(3, noon - dt.timedelta(hours=3), 0), (1, noon, 0)]) == [1, 2, 3]


def test_stream_reports_match_batch(spark, sf001):
    con = duck(sf001)
    got = {r.fraud: (r.tag, r.n) for r in jobs.stream_class_distribution(spark, sf001).collect()}
    want = dict(
        con.sql(
            "SELECT fraud, count(DISTINCT event_id) FROM payment_feed WHERE fraud IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    assert {k: v[1] for k, v in got.items()} == want
    assert got[1][0] == "Fraud" and got[0][0] == "Legitimate"

    nulls = {r.column_name: r.n_null for r in jobs.stream_null_profile(spark, sf001).collect()}
    n_amount = con.sql("SELECT count(*) FROM payment_feed WHERE amount IS NULL OR isnan(amount)").fetchall()[0][0]
    assert nulls["amount"] == n_amount
    assert "event_id" not in nulls

    daily = {r.step: r for r in jobs.stream_daily_counts_late(spark, sf001).collect()}
    want_daily = con.sql(
        """
        WITH e AS (SELECT DISTINCT ON (event_id) * FROM payment_feed WHERE step IS NOT NULL),
        t AS (SELECT *, arrival_ts < TIMESTAMP '2026-03-01 00:00:00' + to_days(step + 3) AS on_time FROM e)
        SELECT step, count(*) FILTER (WHERE on_time), count(*) FILTER (WHERE on_time AND fraud = 1),
               sum(CASE WHEN on_time AND NOT isnan(amount) THEN amount END), count(*) FILTER (WHERE NOT on_time)
        FROM t GROUP BY step
        """
    ).fetchall()
    assert len(daily) == len(want_daily)
    for step, n, nf, amt, late in want_daily:
        r = daily[step]
        assert (r.n_events, r.n_fraud, r.n_late) == (n, nf, late)
        assert (r.amount is None and amt is None) or r.amount == pytest.approx(amt)


@pytest.mark.parametrize("report", [fs.class_distribution_stream, fs.daily_counts_with_late, fs.null_profile_stream])
def test_reports_survive_a_restart_without_new_data(spark, sf0001, report):
    checkpoint = _dir()
    first, second = (
        rows_of(report(fs.read_feed(spark, table_path(sf0001, "payment_feed")), checkpoint)) for _ in range(2)
    )
    assert first and first == second


def test_stream_encode_matches_batch(spark, sf001):
    streamed = jobs.stream_encode_scale(spark, sf001)
    batch = jobs.apply_fitted(spark, sf001)
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0
