"""Exact, seeded resampling and splitting: sizes, laws and reproducibility."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from payprep.operators import sampling as smp
from payprep.operators.rowid import assign_row_ids


def _frame(spark, sizes: dict[int, int]):
    rows = []
    rid = 0
    for label, n in sizes.items():
        for i in range(n):
            rows.append((rid, float(i), label))
            rid += 1
    return spark.createDataFrame(rows, "row_id long, amount double, fraud int")


def test_oversample_exact_sizes_and_copies(spark):
    df = _frame(spark, {0: 6, 1: 3, 2: 2})
    out = smp.oversample(df).cache()
    counts = {r.fraud: r["count"] for r in out.groupBy("fraud").count().collect()}
    assert counts == {0: 6, 1: 6, 2: 6}
    originals = out.where("copy_id = 0")
    assert originals.count() == 11
    assert out.select("row_id", "copy_id").distinct().count() == 18
    src = {r.row_id: (r.amount, r.fraud) for r in df.collect()}
    for r in out.collect():
        assert src[r.row_id] == (r.amount, r.fraud)
    assert sorted(r.copy_id for r in out.where("fraud = 2 AND copy_id > 0").collect()) == [1, 2, 3, 4]


def test_undersample_exact_and_no_repeats(spark):
    df = _frame(spark, {0: 6, 1: 3, 2: 2})
    out = smp.undersample(df)
    counts = {r.fraud: r["count"] for r in out.groupBy("fraud").count().collect()}
    assert counts == {0: 2, 1: 2, 2: 2}
    assert out.select("row_id").distinct().count() == 6
    assert {r.row_id for r in out.where("fraud = 2").collect()} == {9, 10}


def test_equal_classes_unchanged(spark):
    df = _frame(spark, {0: 4, 1: 4})
    assert smp.oversample(df).count() == 8
    assert smp.oversample(df).where("copy_id > 0").count() == 0
    assert sorted(r.row_id for r in smp.undersample(df).collect()) == list(range(8))


def test_single_class_fails(spark):
    df = _frame(spark, {0: 4})
    with pytest.raises(ValueError):
        smp.oversample(df)
    with pytest.raises(ValueError):
        smp.undersample(df)


def test_unknown_strategy(spark):
    with pytest.raises(ValueError, match="Unknown strategy"):
        smp.check_strategy("smote")


def test_large_classes_use_boundary_bucket(spark):
    # Big enough that several hash buckets are in play.
    n0, n1 = 300_000, 7_000
    df = spark.range(n0 + n1).select(
        F.col("id").alias("row_id"), (F.col("id") >= n0).cast("int").alias("fraud")
    )
    under = smp.undersample(df)
    assert under.count() == 2 * n1
    assert under.select("row_id").distinct().count() == 2 * n1
    split = smp.stratified_split(df)
    got = {(r.split, r.fraud): r["count"] for r in split.groupBy("split", "fraud").count().collect()}
    quotas, n_train, n_test = smp.split_quotas({0: n0, 1: n1})
    assert got[("train", 0)] == quotas[0] and got[("train", 1)] == quotas[1]
    assert got[("test", 0)] + got[("test", 1)] == n_test == math.ceil(0.2 * (n0 + n1))


def test_split_rule_and_partition_independence(spark):
    df = _frame(spark, {0: 37, 1: 11, 2: 5})
    a = smp.stratified_split(df)
    b = smp.stratified_split(df.repartition(7).orderBy(F.rand(3)))
    pa = {r.row_id: r.split for r in a.collect()}
    pb = {r.row_id: r.split for r in b.collect()}
    assert pa == pb and len(pa) == 53
    quotas, n_train, n_test = smp.split_quotas({0: 37, 1: 11, 2: 5})
    assert n_test == math.ceil(0.2 * 53)
    for label, q in quotas.items():
        assert sum(1 for r in a.collect() if r.fraud == label and r.split == "train") == q
    c = smp.stratified_split(df, seed=7)
    assert {r.row_id: r.split for r in c.collect()} != pa


def test_split_quotas_largest_remainder():
    quotas, n_train, n_test = smp.split_quotas({0: 5, 1: 5}, 0.2)
    assert (n_train, n_test) == (8, 2) and quotas == {0: 4, 1: 4}
    quotas, n_train, n_test = smp.split_quotas({0: 3, 1: 3, 2: 1 + 2}, 0.5)
    assert n_test == 5 and sum(quotas.values()) == 4
    assert quotas == {0: 2, 1: 1, 2: 1}
    with pytest.raises(ValueError):
        smp.split_quotas({0: 2, 1: 2}, 0.2)
    with pytest.raises(ValueError):
        smp.split_quotas({0: 1, 1: 5}, 0.2)


def test_oversample_then_split_hand_sizes(spark):
    df = _frame(spark, {0: 5, 1: 2})
    over = smp.oversample(df)
    split = smp.stratified_split(over, key_cols=["row_id", "copy_id"])
    got = {(r.split, r.fraud): r["count"] for r in split.groupBy("split", "fraud").count().collect()}
    assert got == {("train", 0): 4, ("train", 1): 4, ("test", 0): 1, ("test", 1): 1}
    under = smp.undersample(df)
    with pytest.raises(ValueError):
        smp.stratified_split(under)


def test_row_ids_unique_and_stable(spark):
    # Made-up rows: three identical copies, one row with nulls, one with NaN.
    rows = [(1, "a", 1.0)] * 3 + [(None, None, None), (2, "b", float("nan")), (1, "a", 2.0)]
    df = spark.createDataFrame(rows, "x int, s string, v double")
    a = assign_row_ids(df).collect()
    assert len(a) == 6 and len({r.row_id for r in a}) == 6
    b = assign_row_ids(df.repartition(5)).collect()
    key = lambda r: (r.row_id, r.x, r.s, None if r.v is None or r.v != r.v else r.v)
    assert sorted(map(key, a), key=str) == sorted(map(key, b), key=str)
    assert all(r.row_id >= 0 for r in a)


def test_row_ids_many_copies(spark, monkeypatch):
    from payprep.operators import rowid

    monkeypatch.setattr(rowid, "EXPANSION_CHUNK", 4)
    df = spark.createDataFrame([("hot",)] * 11 + [("cold",)], "s string")
    out = rowid.assign_row_ids(df).collect()
    assert len(out) == 12 and len({r.row_id for r in out}) == 12


def test_row_ids_move_rows_once_and_count_only_those_repeated_often(spark, monkeypatch):
    from payprep.operators import rowid

    # Made-up rows: one repeated 500 times among 300 others.
    df = spark.createDataFrame([("hot", 1)] * 500 + [(f"row {i}", i) for i in range(300)], "s string, i int")
    plain = rowid.assign_row_ids(df)
    plan = plain._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and "HashAggregate" not in plan
    monkeypatch.setattr(rowid, "MANY_COPIES", 100)
    monkeypatch.setattr(rowid, "EXPANSION_CHUNK", 7)
    counted = rowid.assign_row_ids(df)
    assert "HashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
    assert sorted(counted.collect()) == sorted(plain.collect())


def test_draws_are_shuffled_as_numbers_only(spark):
    rows = spark.range(3000).selectExpr("id AS row_id", "int(id < 100) AS fraud")
    for line in smp.oversample(rows)._jdf.queryExecution().executedPlan().toString().splitlines():
        assert "Project" not in line or "_rank" not in line or "row_id" in line


def test_row_ids_follow_from_whole_rows(spark):
    df = spark.range(300).selectExpr("id % 7 AS a", "id % 50 AS b", "id % 2 AS c")
    whole = assign_row_ids(df).select("row_id", "a", "c")
    assert sorted(assign_row_ids(df, cols=["a", "c"]).collect()) == sorted(whole.collect())


def test_row_ids_are_given_in_tasks_of_bounded_size(spark, monkeypatch):
    from payprep.operators import rowid

    monkeypatch.setattr(rowid, "ROWS_PER_TASK", 100)
    assert assign_row_ids(spark.range(3000)).rdd.getNumPartitions() == 30


def test_draws_are_joined_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(smp, "DRAWS_PER_TASK", 10, raising=False)
    out = smp.oversample(_frame(spark, {0: 230, 1: 20}))
    assert "_rank" not in out.columns
    assert ", 21), REPARTITION_BY_NUM" in out._jdf.queryExecution().executedPlan().toString()
    assert {r.fraud: r["count"] for r in out.groupBy("fraud").count().collect()} == {0: 230, 1: 230}
