"""Reports compared with DuckDB over the same tables."""

from __future__ import annotations

from collections import Counter

import pytest
from conftest import duck, duck_rows, rows_of

from payprep import jobs
from payprep.operators import reports

ORACLES = {
    "class_distribution": reports.CLASS_DISTRIBUTION_SQL,
    "imbalance_ratio": reports.IMBALANCE_RATIO_SQL,
    "fraud_rate_by_category": reports.FRAUD_RATE_BY_CATEGORY_SQL,
    "fraud_rate_by_age_gender": reports.FRAUD_RATE_BY_AGE_GENDER_SQL,
    "amount_stats_by_class": reports.AMOUNT_STATS_BY_CLASS_SQL,
    "daily_class_counts": reports.DAILY_CLASS_COUNTS_SQL,
    "amount_histogram_by_class": reports.AMOUNT_HISTOGRAM_BY_CLASS_SQL,
    "merchant_fraud_rates": reports.MERCHANT_FRAUD_RATES_SQL,
    "customer_activity": reports.CUSTOMER_ACTIVITY_SQL,
}


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_report_matches_oracle(spark, sf001, name):
    got = rows_of(getattr(jobs, name)(spark, sf001), digits=4)
    want = duck_rows(duck(sf001), ORACLES[name], digits=4)
    assert got == want


def test_class_distribution_small(spark):
    # Made-up labels: five legitimate rows, two fraud rows and one unlabelled row.
    df = spark.createDataFrame([(0,)] * 5 + [(1,)] * 2 + [(None,)], "fraud int")
    rows = reports.class_distribution(df).orderBy("rank").collect()
    assert [(r.fraud, r.tag, r.n, r.pct, r.rank) for r in rows] == [
        (0, "Legitimate", 5, 71.43, 1),
        (1, "Fraud", 2, 28.57, 2),
    ]
    ratio = reports.imbalance_ratio(df).first()
    assert (ratio.n_legit, ratio.n_fraud, ratio.ratio) == (5, 2, 2)


def test_imbalance_ratio_absent_class(spark):
    df = spark.createDataFrame([(0,)] * 3, "fraud int")
    r = reports.imbalance_ratio(df).first()
    assert (r.n_legit, r.n_fraud, r.ratio) == (3, 0, 3)


def test_balance_comparison_counts(spark, sf001):
    rows = {r.dataset: r for r in jobs.balance_comparison(spark, sf001).collect()}
    orig = rows["Original"]
    assert rows["Oversampled"].n_rows == 2 * max(orig.n_legit, orig.n_fraud)
    assert rows["Undersampled"].n_rows == 2 * min(orig.n_legit, orig.n_fraud)
    assert rows["Oversampled"].pct_fraud == 50.0


def test_profiles_match_duckdb(spark, sf001):
    con = duck(sf001)
    nulls = dict(rows_of(jobs.null_profile(spark, sf001)))
    cols = [r[0] for r in con.sql("DESCRIBE payments").fetchall()]
    for c in cols:
        extra = f" OR isnan({c})" if c == "amount" else ""
        n = con.sql(f"SELECT count(*) FROM payments WHERE {c} IS NULL{extra}").fetchall()[0][0]
        assert nulls.get(c, 0) == n
    distinct = dict(rows_of(jobs.distinct_counts(spark, sf001)))
    for c in cols:
        cond = f"WHERE NOT isnan({c})" if c == "amount" else ""
        n = con.sql(f"SELECT count(DISTINCT {c}) FROM payments {cond}").fetchall()[0][0]
        assert distinct[c] == n
    approx = dict(rows_of(jobs.approx_distinct_counts(spark, sf001)))
    for c in cols:
        if distinct[c] <= 100:
            assert approx[c] == distinct[c]
        else:
            assert abs(approx[c] - distinct[c]) <= 0.05 * distinct[c]
    profile = [tuple(r) for r in jobs.table_profile(spark, sf001).orderBy("position").collect()]
    assert [r[1] for r in profile] == cols
    assert {r[3] for r in profile} == {con.sql("SELECT count(*) FROM payments").fetchall()[0][0]}


def test_approx_reports_within_bounds(spark, sf001):
    con = duck(sf001)
    n = con.sql("SELECT count(*) FROM payments").fetchall()[0][0]
    top = jobs.approx_top_merchants(spark, sf001).collect()
    true = dict(con.sql("SELECT merchant, count(*) FROM payments WHERE merchant IS NOT NULL GROUP BY 1").fetchall())
    assert len(top) == min(20, len(true))
    for r in top:
        assert abs(r.n_est - true[r.merchant]) <= 0.001 * n
    q = jobs.approx_amount_quantiles(spark, sf001).collect()
    for fraud in (0, 1):
        amounts = sorted(
            v[0]
            for v in con.sql(
                f"SELECT amount FROM payments WHERE fraud = {fraud} AND amount IS NOT NULL AND NOT isnan(amount)"
            ).fetchall()
        )
        m = len(amounts)
        picked = sorted((r.q, r.value) for r in q if r.fraud == fraud)
        assert [p[0] for p in picked] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
        for qq, v in picked:
            below = sum(1 for a in amounts if a < v)
            at_most = sum(1 for a in amounts if a <= v)
            assert below <= (qq + 0.01) * m and at_most >= (qq - 0.01) * m
        assert [p[1] for p in picked] == sorted(p[1] for p in picked)


def test_profile_sql_matches(spark, sf001):
    from payprep.operators import profile

    con = duck(sf001)
    assert rows_of(jobs.null_profile(spark, sf001)) == duck_rows(con, profile.NULL_PROFILE_SQL)
    assert rows_of(jobs.distinct_counts(spark, sf001)) == duck_rows(con, profile.DISTINCT_COUNTS_SQL)


def test_cleaning_and_split_sql_match(spark, sf001):
    from payprep.operators import clean, features
    from payprep.plans import preprocess

    con = duck(sf001)
    cleaned = clean.CLEAN_PAYMENTS_SQL
    assert rows_of(jobs.drop_constant_columns(spark, sf001)) == duck_rows(con, clean.DROP_CONSTANT_COLUMNS_SQL)
    assert rows_of(jobs.label_vocabulary(spark, sf001)) == duck_rows(con, features.vocabulary_sql(cleaned))
    assert rows_of(jobs.split_sizes(spark, sf001)) == duck_rows(con, preprocess.split_sizes_sql(cleaned))
    assert rows_of(jobs.class_counts_by_split(spark, sf001)) == duck_rows(
        con, preprocess.class_counts_by_split_sql(cleaned)
    )


def test_fraud_cube_keeps_missing_values_and_totals_apart(spark, sf0001):
    cube = jobs.fraud_cube(spark, sf0001)
    rows = rows_of(cube)
    assert rows == duck_rows(duck(sf0001), reports.FRAUD_CUBE_SQL)
    levels = Counter()
    for level, _, _, _, _, n, n_fraud, _ in rows:
        levels[level] += n + n_fraud * 10**9
    assert len(levels) == 16 and len(set(levels.values())) == 1
    assert cube.where("grouped_by = 'age' and age is null").count() == cube.where("grouped_by = ''").count() == 1


def test_overlap_is_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    # Made-up split: keys 0 to 99 occur on both sides, the others on one; every tenth row is fraud.
    split = spark.range(1000).selectExpr("if(id < 900, id, id - 900) AS row_id", "int(id % 10 = 0) AS fraud", "if(id < 900, 'train', 'test') AS split")
    split = split.unionByName(spark.range(5000, 5020).selectExpr("id AS row_id", "int(id % 10 = 0) AS fraud", "'test' AS split"))
    monkeypatch.setattr(reports, "ROWS_PER_TASK", 50)
    found = reports.train_test_overlap(split)
    assert "hashpartitioning(row_id" in (plan := found._jdf.queryExecution().executedPlan().toString())
    assert ", 21), REPARTITION_BY_NUM" in plan
    assert tuple(found.first()) == (120, 12, 100, 10)
