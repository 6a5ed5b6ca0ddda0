"""Fraud models: held-out quality, no label leakage, streaming scores once per event."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from payprep import jobs
from payprep.plans import model


def _auc(df) -> float:
    labelled = df.select(F.col("fraud").cast("double").alias("label"), "score")
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(labelled)


def test_baseline_scores_held_out_rows(spark, sf001):
    scored = jobs.fraud_classifier(spark, sf001).cache()
    cleaned = jobs.clean_payments(spark, sf001).count()
    assert scored.count() == -(-cleaned // 5)  # ceil(0.2 * n) test rows
    assert scored.where("score < 0 OR score > 1").count() == 0
    assert _auc(scored) >= 0.90


def test_comparison_has_both_models(spark, sf0001):
    rows = {r.model: r for r in jobs.baseline_vs_graph_comparison(spark, sf0001).collect()}
    assert set(rows) == {"baseline", "graph_enhanced"}
    assert rows["baseline"].n_test == rows["graph_enhanced"].n_test
    assert all(0.0 <= r.auc <= 1.0 for r in rows.values())


def test_stream_scoring_each_event_once(spark, sf001):
    scores = jobs.stream_scoring(spark, sf001)
    feed = spark.read.parquet(f"{sf001}/payment_feed.parquet")
    assert scores.count() == feed.select("event_id").distinct().count()
    assert scores.select("event_id").distinct().count() == scores.count()
    labelled = scores.join(feed.dropDuplicates(["event_id"]).where("fraud IS NOT NULL"), "event_id")
    assert _auc(labelled) >= 0.90


def test_fill_features_never_leaves_gaps(spark):
    df = spark.createDataFrame([(None, float("nan")), (3, None)], "age long, amount double")
    out = model.fill_features(df, ["age", "amount"]).collect()
    assert [(r.age, r.amount) for r in out] == [(-1, 0.0), (3, 0.0)]


def test_trees_read_combinations_instead_of_payments(spark, monkeypatch):
    # Made-up payments: 40,000 rows with only eight different combinations and labels.
    rows = spark.range(40_000).selectExpr("id % 2 AS age", "double(id % 4) AS amount", "int(id % 8 >= 6) AS fraud")
    counts = {0: 30_000, 1: 10_000}
    seen = []
    combine = model.combine_equal
    monkeypatch.setattr(model, "combine_equal", lambda *args: seen.append(combine(*args)) or seen[-1])
    fitted = model.fit_trees(rows, ["age", "amount"], counts)
    assert seen[0].count() <= 8
    assert seen[0].agg(F.sum("_n")).first()[0] == 40_000
    scores = {(r.age, r.amount): r.score for r in model.score(fitted, rows).distinct().collect()}
    # Half the payments of amounts 2 and 3 are fraud, none of the others.
    assert min(scores[0, 2.0], scores[1, 3.0]) > 0.5 > max(scores[0, 0.0], scores[1, 1.0])


def test_bins_keep_codes_apart_and_follow_rare_classes(spark):
    # Made-up payments: amounts below 1000, frauds all above; code 39 occurs once.
    rows = spark.range(20_000).selectExpr(
        "if(id = 7, 39, id % 3) AS category", "if(id % 100 = 0, 1000 + id, id % 1000) / 1D AS amount", "int(id % 100 = 0) AS fraud"
    )
    borders = model._borders(rows, ["category", "amount"], "fraud", 2)
    assert borders["category"] == [v + 0.5 for v in range(39)]
    assert len(borders["amount"]) < model.MAX_BINS
    assert sum(b >= 1000 for b in borders["amount"]) == sum(b < 1000 for b in borders["amount"]) == 31
