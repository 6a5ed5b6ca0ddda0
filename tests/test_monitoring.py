"""Drift of the feed, the backtest through time, and the graph export."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from conftest import duck
from pyspark.sql import functions as F

from payprep import jobs
from payprep.config import TRANSACTION_DDL
from payprep.operators import drift
from payprep.plans.backtest import backtest
from payprep.sources.graph_files import export_graph


def drift_by_hand(payments: list[dict], feed: list[dict]) -> dict[tuple, tuple]:
    events = {e["event_id"]: e for e in feed if e["step"] is not None}.values()
    weeks = defaultdict(list)
    for e in events:
        weeks[e["step"] // 7].append(e)
    out = {}
    for week, rows in weeks.items():
        for f in ("age", "gender", "category", "amount"):
            a, b = ([r[f] for r in side if r[f] is not None and r[f] == r[f]] for side in (rows, payments))
            if not a or not b:
                distance = None
            elif f == "amount":
                ca, cb, sa, sb, distance = Counter(a), Counter(b), 0, 0, 0.0
                for x in sorted(ca.keys() | cb.keys()):
                    sa, sb = sa + ca[x], sb + cb[x]
                    distance = max(distance, abs(sa / len(a) - sb / len(b)))
            else:
                ca, cb = Counter(a), Counter(b)
                distance = sum(abs(ca[v] / len(a) - cb[v] / len(b)) for v in ca.keys() | cb.keys()) / 2
            out[week, f] = (len(rows), len(rows) - len(a), distance)
    return out


def test_drift_matches_plain_calculation(spark, sf0001):
    con = duck(sf0001)
    payments, feed = (con.sql(f"SELECT * FROM {t}").to_arrow_table().to_pylist() for t in ("payments", "payment_feed"))
    expected = drift_by_hand(payments, feed)
    got = {(r.week, r.feature): r for r in jobs.feature_drift(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for key, (n, missing, distance) in expected.items():
        assert (got[key].n, got[key].n_missing) == (n, missing) and got[key].distance == pytest.approx(distance, abs=1e-9)


def test_drift_of_made_up_amounts(spark):
    draw = random.Random(4)
    odd = [0.0, -0.0, -5.5, 1e300, -1e300, 1e-300, float("nan"), None, 3.0, 3.0000000001]
    payments = [{"age": None, "gender": "F", "category": draw.choice(["a", "A", " a"]), "amount": draw.choice(odd)} for _ in range(200)]
    feed = [{"event_id": i // 2, "step": i // 2, "age": "1", "gender": [None, "F", "E"][i // 2 % 3], "category": "b", "amount": odd[i // 2 % 10]} for i in range(60)]
    columns = "age string, gender string, category string, amount double"
    base, events = spark.createDataFrame(payments, columns), spark.createDataFrame(feed, f"event_id long, step int, {columns}")
    expected = drift_by_hand(payments, feed)
    for frame in (base, base.unionAll(base)):  # repeating the baseline changes nothing
        got = {(r.week, r.feature): (r.n, r.n_missing, r.distance) for r in drift.feature_drift(frame, events).collect()}
        assert got == {k: (n, m, d if d is None else pytest.approx(d, abs=1e-12)) for k, (n, m, d) in expected.items()}


def auc(rows: list) -> float:
    wins, good = 0.0, 0
    by_score = defaultdict(lambda: [0, 0])
    for r in rows:
        by_score[r.score][r.fraud] += 1
    for _, (legitimate, fraud) in sorted(by_score.items()):
        wins += fraud * (good + legitimate / 2)
        good += legitimate
    return wins / (good * (len(rows) - good))


def test_backtest_ranks_fraud_first(spark, sf001, tmp_path):
    payments = spark.read.parquet(f"{sf001}/payments.parquet")
    rows = backtest(payments, str(tmp_path)).collect()
    assert len(rows) == payments.where("step >= 30 and fraud is not null").count() == len({r.row_id for r in rows})
    assert all(0 <= r.score <= 1 and r.block == r.step // 30 for r in rows) and auc(rows) >= 0.95
    for m in spark.read.parquet(str(tmp_path / "metrics" / "*")).collect():
        own = [r for r in rows if r.block == m.block]
        flagged = [r for r in own if r.score >= 0.5]
        hits = sum(r.fraud for r in flagged)
        assert m.auc == pytest.approx(auc(own)) and m.precision == pytest.approx(hits / len(flagged)) and m.recall == pytest.approx(hits / sum(r.fraud for r in own))


def test_scores_do_not_see_the_future(spark, sf0001, tmp_path):
    payments = spark.read.parquet(f"{sf0001}/payments.parquet")

    def scores(frame, name: str) -> Counter:
        return Counter((r.step, r.score) for r in backtest(frame, str(tmp_path / name)).where("block = 2").collect())

    whole = scores(payments, "whole")
    assert whole and whole == scores(payments.where("step < 90"), "past")
    turned = payments.withColumn("fraud", F.when(F.col("step") >= 60, 1 - F.col("fraud")).otherwise(F.col("fraud")))
    assert whole == scores(turned, "turned")


def test_backtest_without_past_frauds_scores_nothing(spark, tmp_path):
    rows = [(i, "C1", None, None, None, "M1", None, None, None, int(i > 40)) for i in range(60)]
    assert backtest(spark.createDataFrame(rows, TRANSACTION_DDL), str(tmp_path)).count() == 0


# Made-up payments with every kind of text that a file could damage.
TEXTS = [None, "", " ", " a ", "a,b", '"', 'say "x", y', "'q'", "\\", 'a\\"b', "line\nbreak", "é", "é", "NULL", "null", "#x", "0010", "A", "a"]


def test_graph_files_hold_the_same_graph(spark, tmp_path):
    draw = random.Random(8)
    rows = [(draw.choice([None, 1, 2]), draw.choice(TEXTS), draw.choice(TEXTS), draw.choice(TEXTS), "1", draw.choice(TEXTS), "1", draw.choice(TEXTS), draw.choice([None, float("nan"), 0.1, 1e-7, 3.0]), draw.choice([None, 0, 1])) for _ in range(600)]
    nodes, links = export_graph(spark.createDataFrame(rows, TRANSACTION_DDL), str(tmp_path))

    def usual(values: list) -> str | None:
        counts = Counter(v for v in values if v is not None)
        return min(counts, key=lambda v: (-counts[v], v.encode())) if counts else None

    expected = set()
    for label, own, other in (("Customer", 1, 5), ("Merchant", 5, 1)):
        for node in {r[own] for r in rows} - {None}:
            mine = [r for r in rows if r[own] == node]
            age, gender, category = (usual([r[i] for r in mine]) for i in (2, 3, 7))
            kept = (age, gender, None) if label == "Customer" else (None, None, category)
            expected.add((label, node, *kept, sum(r[other] is not None for r in mine)))
    got = [tuple(r) for r in nodes.collect()]
    assert len(got) == len(expected) and set(got) == expected
    amounts = [(r[1], r[5], r[0], r[7], None if r[8] != r[8] else r[8], r[9]) for r in rows if r[1] is not None and r[5] is not None]
    assert Counter(map(tuple, links.collect())) == Counter(amounts)


def test_graph_export_of_landed_payments(spark, sf0001):
    con = duck(sf0001)
    n = con.sql("SELECT count(DISTINCT customer), count(DISTINCT merchant), count(*) FILTER (customer IS NOT NULL AND merchant IS NOT NULL) FROM payments").fetchall()[0]
    got = jobs.graph_load_export(spark, sf0001).groupBy("label").agg(F.count("*").alias("n"), F.sum("n_payments").alias("linked")).orderBy("label").collect()
    assert [tuple(r) for r in got] == [("Customer", n[0], n[2]), ("Merchant", n[1], n[2])]
