"""Backtest of a fraud model that moves through time.

Days form blocks. Each block is scored by a model that knows the blocks before
it and nothing else. The model adds up evidence: for each feature value, how
much more often its payments were fraud than all payments, on the scale of
log-odds. It consists of counts, and counts of earlier blocks are running
totals. So the models of all blocks come from one pass over the payments, and
later days or labels cannot touch an earlier score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.operators.rowid import assign_row_ids
from payprep.sources.staging import stage_once

BLOCK_DAYS = 30
# A value seen rarely counts as if it had this many more payments at the usual rate.
PRIOR_PAYMENTS = 20.0
NO_EVIDENCE = ("row_id", "step", "block", "fraud")


def amount_band(amount: Column) -> Column:
    """Half-octave bands of the amount; missing and non-positive amounts apart."""
    band = F.floor(2 * F.log2(F.greatest(amount, F.lit(0.01)))).cast("string")
    return F.when(amount.isNull() | F.isnan(amount), "missing").when(amount <= 0, "none").otherwise(band)


def evidence() -> dict[str, Column]:
    """What a payment shows before anyone knows whether it is fraud."""
    return {
        "amount": amount_band(F.col("amount")),
        "category": F.coalesce(F.lower(F.trim("category")), F.lit("missing")),
        "age": F.coalesce("age", F.lit("missing")),
        "gender": F.coalesce("gender", F.lit("missing")),
    }


def log_odds(rate: Column) -> Column:
    return F.ln(rate / (1 - rate))


def models(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(block, usual) and (block, feature, value, shift), learned from earlier blocks.

    Columns of ``rows`` other than its id, day, block and label are features. Blocks whose
    past lacks frauds or legitimate payments have no model.
    """
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
    past = totals.select("block", F.sum("n").over(before).alias("n"), F.sum("n_fraud").over(before).alias("n_fraud"))
    usual = past.where((F.col("n_fraud") > 0) & (F.col("n_fraud") < F.col("n"))).select("block", (F.col("n_fraud") / F.col("n")).alias("usual"))

    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in rows.columns if f not in NO_EVIDENCE]))
    seen = rows.select("block", "fraud", values.alias("e")).groupBy("block", "e.feature", "e.value")
    counts = seen.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
    # A value that occurs in a block has a row there, also if it is new.
    before = Window.partitionBy("feature", "value").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    known = counts.select("block", "feature", "value", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("n", "n_fraud")])
    rate = (F.col("n_fraud") + PRIOR_PAYMENTS * F.col("usual")) / (F.col("n") + PRIOR_PAYMENTS)
    return usual, known.join(usual, "block").select("block", "feature", "value", (log_odds(rate) - log_odds(F.col("usual"))).alias("shift"))


def metrics(scored: DataFrame) -> DataFrame:
    """(block, n, n_fraud, auc, precision, recall), the last two at a score of 0.5.

    Payments with the same evidence share a score, so there are few different
    scores, and the area under the curve follows from their counts.
    """
    fraud, flagged = F.col("fraud") == 1, F.col("score") >= 0.5
    per_score = scored.groupBy("block", "score").agg(F.count_if(fraud).alias("bad"), F.count_if(~fraud).alias("good"))
    lower = Window.partitionBy("block").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("bad") * (F.coalesce(F.sum("good").over(lower), F.lit(0)) + F.col("good") / 2)
    return (
        per_score.withColumn("won", won)
        .groupBy("block")
        .agg(
            F.sum(F.col("bad") + F.col("good")).alias("n"),
            F.sum("bad").alias("n_fraud"),
            F.try_divide(F.sum("won"), (F.sum("bad") * F.sum("good")).cast("double")).alias("auc"),
            F.try_divide(F.sum(F.when(flagged, F.col("bad"))), F.sum(F.when(flagged, F.col("bad") + F.col("good")))).alias("precision"),
            F.try_divide(F.sum(F.when(flagged, F.col("bad")).otherwise(0)), F.sum("bad")).alias("recall"),
        )
    )


def backtest(payments: DataFrame, out_dir: str, block_days: int = BLOCK_DAYS) -> DataFrame:
    """(row_id, step, block, fraud, score) for every payment that a past model can score.

    Payments without day or label are left out. The ids, models, scores and the
    metrics of each block are written under ``out_dir``.
    """
    labelled = payments.where(F.col("step").isNotNull() & F.col("fraud").isNotNull())
    block = F.floor(F.col("step") / block_days).cast("int").alias("block")
    shown = labelled.select("step", block, "fraud", *[e.alias(f) for f, e in evidence().items()])
    rows = stage_once(assign_row_ids(shown), f"{out_dir}/rows")
    usual, shifts = models(rows)
    shifts = stage_once(shifts, f"{out_dir}/models")
    total = log_odds(F.col("usual"))
    scored = rows.join(usual, "block")
    for feature in evidence():
        own = shifts.where(F.col("feature") == feature).select("block", F.col("value").alias(feature), F.col("shift").alias(f"{feature}_shift"))
        scored = scored.join(own, ["block", feature])
        total = total + F.col(f"{feature}_shift")
    score = 1 / (1 + F.exp(-total))
    scored = stage_once(scored.select("row_id", "step", "block", "fraud", score.alias("score")), f"{out_dir}/scores")
    stage_once(metrics(scored).coalesce(1), f"{out_dir}/metrics")
    return scored
