"""Cleaning, encoding and scaling on a hand-worked table and against DuckDB."""

from __future__ import annotations

import pytest
from conftest import duck, duck_rows, rows_of
from pyspark.sql import functions as F

from payprep import jobs
from payprep.config import TRANSACTION_DDL
from payprep.operators import clean as cln
from payprep.operators import features as feat
from payprep.operators import profile as prof
from payprep.operators import reports
from payprep.operators.stats import exact_medians, exact_modes

# Made-up payments worked out by hand: two constant postcodes (one with a gap),
# a gender gap where F and M tie, and an amount gap whose median is 35.0.
HAND_ROWS = [
    (0, "C1", "4", "M", "28007", "M1", "28007", "travel", 10.0, 0),
    (0, "C2", "2", "F", "28007", "M1", "28007", "food", 20.0, 0),
    (1, "C3", "U", "F", "28007", "M2", "28007", "food", None, 0),
    (1, "C1", "4", None, "28007", "M2", None, "health", 30.0, 0),
    (2, "C4", "10", "M", "28007", "M3", "28007", "food", 40.0, 0),
    (2, "C5", "2", "E", "28007", "M3", "28007", "travel", 100.0, 1),
    (3, "C6", "4", "U", "28007", "M3", "28007", "travel", 220.0, 1),
]


@pytest.fixture()
def hand(spark):
    return spark.createDataFrame(HAND_ROWS, TRANSACTION_DDL)


def test_hand_worked_cleaning(hand):
    cleaned, report = cln.clean(hand)
    assert "zipcodeOri" not in cleaned.columns and "zipMerchant" not in cleaned.columns
    dropped = {r.column_name: (r.n_distinct, r.dropped) for r in report.dropped_columns.collect()}
    assert dropped == {"zipcodeOri": (1, True), "zipMerchant": (1, True)}
    nulls = {r.column_name: r.n_null for r in report.null_profile.collect()}
    assert nulls == {"gender": 1, "zipMerchant": 1, "amount": 1}
    fills = {r.column_name: r.fill_value for r in report.fills.collect()}
    assert fills == {"gender": "F", "amount": "35.0"}
    rows = cleaned.collect()
    assert rows[3].gender == "F" and rows[2].amount == 35.0
    assert dict(cleaned.dtypes)["step"] == "int"  # step had no gap, so it stays int

    vocab = {(r.column_name, r.value): r.code for r in feat.fit_vocabulary(cleaned).collect()}
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: kv[1]) if c == "age"] == ["10", "2", "4", "U"]
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: kv[1]) if c == "gender"] == ["E", "F", "M", "U"]
    assert [v for (c, v), _ in sorted(vocab.items(), key=lambda kv: kv[1]) if c == "category"] == ["food", "health", "travel"]

    scaler = feat.fit_scaler(cleaned).first()
    assert scaler.mean == pytest.approx(65.0)
    assert scaler.scale == pytest.approx(68.712652, abs=1e-6)
    encoded, _, _ = feat.encode_and_scale(cleaned)
    matrix, names = feat.feature_matrix(encoded, keep_key=False)
    assert names == ["age", "gender", "category", "amount"]
    z = [r.amount for r in matrix.collect()]
    assert sum(z) == pytest.approx(0.0, abs=1e-9)


def test_mode_and_median_edge_cases(spark):
    df = spark.createDataFrame(
        [(1, "b", None), (2, "a", None), (3, "b", None), (10, "a", None), (None, None, None)],
        "x int, s string, empty double",
    )
    assert exact_medians(df, ["x", "empty"]) == {"x": 2.5, "empty": None}
    assert exact_modes(df, ["s"]) == {"s": "a"}
    filled, report = cln.impute_median(df, columns=["x", "empty"])
    assert dict(filled.dtypes)["x"] == "double"
    assert [r.x for r in filled.collect()][-1] == 2.5
    assert [r.empty for r in filled.collect()] == [None] * 5


def test_exact_median_by_selection_matches_sort(spark, monkeypatch):
    from payprep.operators import stats

    monkeypatch.setattr(stats, "RANKING_DISTINCT_LIMIT", 50)
    values = [((i * 7919) % 1000) / 10.0 for i in range(2001)] + [5.0] * 300
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = stats.exact_medians(df, ["x"])["x"]
    s = sorted(values)
    n = len(s)
    want = (s[(n - 1) // 2] + s[n // 2]) / 2
    assert got == want
    even = spark.createDataFrame([(v,) for v in values[:-1]], "x double")
    s = sorted(values[:-1])
    n = len(s)
    assert stats.exact_medians(even, ["x"])["x"] == (s[(n - 1) // 2] + s[n // 2]) / 2


def test_mode_of_equally_frequent_values_is_the_smallest(spark):
    from payprep.operators import stats

    df = spark.createDataFrame([("b",), ("c",), ("b",), ("a",), ("c",), (None,)], "s string")
    assert stats.exact_modes(df, ["s"]) == {"s": "b"}


def test_drop_constant_keeps_informative(spark):
    df = spark.createDataFrame(
        [("28007", "1", "F"), ("28008", None, "F"), (None, "1", "F")],
        "zipcodeOri string, zipMerchant string, gender string",
    )
    out, report = cln.drop_constant_columns(df)
    assert out.columns == ["zipcodeOri", "gender"]
    assert {r.column_name: r.dropped for r in report.collect()} == {"zipcodeOri": False, "zipMerchant": True}


def test_constant_amount_scales_to_zero(spark):
    df = spark.createDataFrame([(5.0,), (5.0,), (5.0,)], "amount double")
    stats = feat.fit_scaler(df).first()
    assert stats.scale == 1.0 and stats.variance == 0.0
    assert [r.amount for r in feat.scale(df, feat.fit_scaler(df)).collect()] == [0.0, 0.0, 0.0]


def test_unknown_extra_columns(spark):
    df = spark.createDataFrame([("4", "x", 1.5, 0)], "age string, extra string, amount double, fraud int")
    assert feat.feature_names(df) == ["age", "extra", "amount"]
    vocab = feat.fit_vocabulary(df)
    assert {r.column_name for r in vocab.collect()} == {"age"}


def test_unseen_category_fails(spark):
    vocab = spark.createDataFrame([("age", "1", 0)], "column_name string, value string, code bigint")
    df = spark.createDataFrame([("2",)], "age string")
    with pytest.raises(Exception, match="not in the vocabulary"):
        feat.encode(df, vocab, ["age"], strict=True).collect()


def test_clean_payments_matches_oracle(spark, sf001):
    got = rows_of(jobs.clean_payments(spark, sf001), digits=6)
    want = duck_rows(duck(sf001), cln.CLEAN_PAYMENTS_SQL, digits=6)
    assert len(got) == len(want)
    assert got == want


def test_encode_round_trip_over_feed(spark, sf001):
    con = duck(sf001)
    inverted = {r.event_id: r for r in jobs.invert_fitted(spark, sf001).collect()}
    feed = con.sql("SELECT event_id, age, gender, category, amount FROM payment_feed").fetchall()
    assert len(inverted) == len({r[0] for r in feed})
    for event_id, age, gender, category, amount in feed:
        r = inverted[event_id]
        assert r.age == (age if age is not None else "nan")
        assert r.gender == (gender if gender is not None else "nan")
        assert r.category == (category if category is not None else "nan")
        if amount is None or amount != amount:
            assert r.amount is None
        else:
            assert r.amount == pytest.approx(amount, rel=1e-9, abs=1e-6)


def test_scaler_stats_match_duckdb(spark, sf001):
    got = jobs.scaler_stats(spark, sf001).first()
    con = duck(sf001)
    sql = cln.CLEAN_PAYMENTS_SQL
    n, mean, var = con.sql(f"SELECT count(amount), avg(amount), var_pop(amount) FROM ({sql})").fetchall()[0]
    assert got.n == n
    assert got.mean == pytest.approx(mean, rel=1e-9)
    assert got.variance == pytest.approx(var, rel=1e-9)
    assert got.scale == pytest.approx(var**0.5, rel=1e-9)


def test_class_distribution_uses_only_labelled(spark, hand):
    counts = {r.fraud: r.n for r in reports.class_distribution(hand).collect()}
    assert counts == {0: 5, 1: 2}
    assert prof.null_profile(hand).count() == 3


def test_facts_are_counted_by_combination(spark):
    rows = spark.range(100).withColumn("even", F.col("id") % 2 == 0)
    facts = {"even": F.col("even")} | {f"under {i}": F.col("id") < i for i in range(70)} | {"unknown": F.lit(None).cast("boolean")}
    counts = cln._count_facts(rows, facts, "even")
    assert counts["n_rows"] == 100 and counts["even"] == 50 and counts["unknown"] == 0
    for i in range(70):
        assert counts[f"under {i}"] == i and counts[f"even under {i}"] == (i + 1) // 2
    assert not any(cln._count_facts(rows.limit(0), facts, "even").values())
