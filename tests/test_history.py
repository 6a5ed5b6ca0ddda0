"""Features from the past, against DuckDB and plain calculations."""

from __future__ import annotations

import os
from collections import defaultdict

from conftest import duck, duck_rows, rows_of

from payprep import jobs
from payprep.operators import history
from payprep.sources.staging import complete_attempts, staging_target


def test_velocity_matches_sql(spark, sf0001):
    got = jobs.customer_velocity_features(spark, sf0001)
    assert rows_of(got, 4) == duck_rows(duck(sf0001), history.CUSTOMER_VELOCITY_SQL, 4)


def test_velocity_of_odd_rows(spark):
    nan = float("nan")
    rows = [("a", 1, 5.0), ("a", 1, 5.0), ("a", 2, nan), ("a", 2, None), ("a", 9, 1.0), ("A", 2, 1.0), (None, 2, 1.0), ("a", None, 1.0)]
    df = spark.createDataFrame(rows, "customer string, step int, amount double")
    got = {(r.customer, r.step): tuple(r)[3:] for r in history.customer_velocity(df).collect()}
    assert history.customer_velocity(df).count() == len(rows)
    assert got == {
        ("a", 1): (0, 0.0, 0, 0.0, 0, 0.0),
        ("a", 2): (2, 10.0, 2, 10.0, 2, 10.0),
        ("a", 9): (0, 0.0, 2, 0.0, 4, 10.0),
        ("A", 2): (0, 0.0, 0, 0.0, 0, 0.0),
        (None, 2): (None,) * 6,
        ("a", None): (None,) * 6,
    }


def test_risk_rates_leave_out_test_rows_and_the_own_fold(spark, sf0001):
    rows = jobs.merchant_risk_features(spark, sf0001).collect()
    train = [r for r in rows if r.split == "train"]
    assert len({r.row_id for r in rows}) == len(rows) and {r.fold for r in rows if r.split == "test"} == {0}
    assert all(0.15 <= sum(r.fold == f for r in train) / len(train) <= 0.25 for f in range(1, 6))
    for column in ("merchant", "category"):
        counts = defaultdict(lambda: [0, 0])
        for r in train:
            for fold in {0, 1, 2, 3, 4, 5} - {r.fold}:
                counts[r[column], fold][0] += r.fraud == 1
                counts[r[column], fold][1] += 1
        for r in rows:
            frauds, n = counts[r[column], r.fold]
            assert r[f"{column}_rate"] == (frauds / n if n else None)


def test_a_staged_copy_serves_until_its_source_changes(spark, tmp_path):
    source = str(tmp_path / "payments.parquet")
    spark.range(5).write.parquet(source)
    target = staging_target(spark, source, "test")
    assert target == staging_target(spark, source, "test")
    first = jobs.stage_once(spark, str(tmp_path))
    again = jobs.stage_once(spark, str(tmp_path))
    assert first.inputFiles() == again.inputFiles()
    assert len(complete_attempts(spark, os.path.dirname(os.path.dirname(first.inputFiles()[0])))) == 1
    spark.range(7).write.mode("append").parquet(source)
    assert jobs.stage_once(spark, str(tmp_path)).count() == 12
