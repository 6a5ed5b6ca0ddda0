"""Fraud features from the past: what a customer paid lately, and how risky a merchant is.

Both follow the rule that a feature must be known when the payment arrives: a
customer's history ends the day before, and fraud rates come from training
rows other than the row itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.config import DEFAULT_SEED

HISTORY_DAYS = (1, 7, 30)
FOLDS = 5


def customer_velocity(payments: DataFrame, days: tuple[int, ...] = HISTORY_DAYS) -> DataFrame:
    """Add ``n_<w>d`` and ``spend_<w>d``: the customer's payments on the ``w`` days before.

    The payment's own day does not count. Missing amounts, NaN included, add
    nothing to the spend. Without a customer or a step, the features are null.
    Payments are summed by day first, so the windows see one row for each day
    of a customer, however many payments there were.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    known = payments.where("customer is not null and step is not null")
    daily = known.groupBy("customer", "step").agg(F.count("*").alias("_n"), F.sum(amount).alias("_spend"))
    features: dict[str, Column] = {}
    for w in days:
        before = Window.partitionBy("customer").orderBy("step").rangeBetween(-w, -1)
        features[f"n_{w}d"] = F.coalesce(F.sum("_n").over(before), F.lit(0))
        features[f"spend_{w}d"] = F.coalesce(F.sum("_spend").over(before), F.lit(0.0))
    history = daily.select("customer", "step", *[c.alias(name) for name, c in features.items()])
    return payments.join(history, ["customer", "step"], "left").select(*payments.columns, *features)


CUSTOMER_VELOCITY_SQL = f"""
SELECT p.*, {", ".join(
    f"CASE WHEN customer IS NOT NULL AND step IS NOT NULL THEN CAST(count(*) OVER d{w} AS BIGINT) END AS n_{w}d, "
    f"CASE WHEN customer IS NOT NULL AND step IS NOT NULL "
    f"THEN coalesce(sum(CASE WHEN NOT isnan(amount) THEN amount END) OVER d{w}, 0) END AS spend_{w}d"
    for w in HISTORY_DAYS
)}
FROM payments p
WINDOW {", ".join(
    f"d{w} AS (PARTITION BY customer ORDER BY step RANGE BETWEEN {w} PRECEDING AND 1 PRECEDING)" for w in HISTORY_DAYS
)}
"""


def with_folds(split: DataFrame, key: str, seed: int = DEFAULT_SEED, folds: int = FOLDS) -> DataFrame:
    """Add ``fold``: 1 to ``folds`` for training rows by a hash of their key, 0 for test rows."""
    drawn = F.pmod(F.xxhash64(F.lit(f"fold-{seed}"), key), F.lit(folds)) + 1
    return split.withColumn("fold", F.when(F.col("split") == "train", drawn).otherwise(0).cast("int"))


def fraud_rates(folded: DataFrame, column: str, label: str) -> DataFrame:
    """(column, n, n_fraud, rate, by_fold) over all training rows.

    ``by_fold`` maps each fold to its own two counts, so that the rate without
    a fold is a subtraction. A value gives one row, whatever its share of rows.
    """
    frauds = F.sum((F.col(label) == 1).cast("long"))
    counts = folded.where("fold > 0").groupBy(column, "fold").agg(F.count("*").alias("n"), frauds.alias("n_fraud"))
    by_fold = F.map_from_entries(F.collect_list(F.struct("fold", F.struct("n", "n_fraud"))))
    totals = counts.groupBy(column).agg(F.sum("n").alias("n"), F.sum("n_fraud").alias("n_fraud"), by_fold.alias("by_fold"))
    return totals.select(column, "n", "n_fraud", (F.col("n_fraud") / F.col("n")).alias("rate"), "by_fold")


def attach_rate(folded: DataFrame, rates: DataFrame, column: str, name: str) -> DataFrame:
    """Add the fraud rate of each row's value among training rows of other folds."""
    own = F.col("_rates.by_fold")[F.col("fold")]
    n = F.col("_rates.n") - F.coalesce(own["n"], F.lit(0))
    n_fraud = F.col("_rates.n_fraud") - F.coalesce(own["n_fraud"], F.lit(0))
    joined = folded.join(rates.select(column, F.struct("n", "n_fraud", "by_fold").alias("_rates")), column, "left")
    return joined.select(*folded.columns, F.when(n > 0, n_fraud / n).alias(name))
