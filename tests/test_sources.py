"""Exported CSV files and staging: parsing rules, discovery and stage-once."""

from __future__ import annotations

import os
import tempfile

import pytest
from conftest import duck

from payprep import jobs
from payprep.sources.staging import complete_attempts, stage_once

HEADER = "step,customer,age,gender,zipcodeOri,merchant,zipMerchant,category,amount,fraud"


def _lines(spark, files: dict[str, list[str]]):
    rows = [(path, i + 1, line) for path, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "path string, line_no int, line string")


def test_stage_once_writes_once(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "staged")
    df = spark.createDataFrame([(1, float("nan")), (1, float("nan"))], "x int, v double")
    first = stage_once(df, target)
    attempts = complete_attempts(spark, target)
    assert len(attempts) == 1
    # An incomplete attempt (no completion marker) is ignored.
    os.makedirs(os.path.join(target, "attempt-000000000000000-broken"))
    second = stage_once(spark.createDataFrame([(9, 9.0)], "x int, v double"), target)
    assert complete_attempts(spark, target) == attempts
    assert sorted(r.x for r in second.collect()) == [1, 1]
    assert all(r.v != r.v for r in first.collect())


def test_incomplete_target_is_rewritten(spark):
    target = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "staged")
    os.makedirs(os.path.join(target, "attempt-000000000000000-broken"))
    out = stage_once(spark.createDataFrame([(3,)], "x int"), target)
    assert [r.x for r in out.collect()] == [3]
    assert len(complete_attempts(spark, target)) == 1


def test_export_jobs_match_duckdb(spark, sf001):
    con = duck(sf001)
    paths = {r[0] for r in con.sql("SELECT DISTINCT path FROM payment_files WHERE path LIKE '%.csv'").fetchall()}
    assert {r.path for r in jobs.csv_discover(spark, sf001).collect()} == paths
    n_lines = con.sql(
        "SELECT count(*) FROM payment_files WHERE path LIKE '%.csv' AND line_no > 1 AND line <> ''"
    ).fetchall()[0][0]
    assert jobs.csv_scan(spark, sf001).count() == n_lines
    per_file = {r.path: r for r in jobs.rows_per_source_file(spark, sf001).collect()}
    assert set(per_file) == paths
    assert sum(r.n_rows for r in per_file.values()) == n_lines
    labels = {r.label_text: (r.fraud, r.n_lines) for r in jobs.cast_label(spark, sf001).collect()}
    assert sum(n for _, n in labels.values()) == n_lines
    assert labels.get("1.0", (1, 0))[0] == 1 and labels.get("0.0", (0, 0))[0] == 0
    if "NA" in labels:
        assert labels["NA"][0] is None
