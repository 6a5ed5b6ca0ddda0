"""How far the live feed has moved from the payments that a model learned from.

Both distances run from 0, the same distribution, to 1, nothing in common. For
categories it is the share of payments that would have to change their value.
For amounts it is the largest gap between the two running shares.

Amounts are compared exactly without sorting a column in one task. Values fall
into ranges; totals of whole ranges give the running count at which each range
begins, and within a range values are ordered for themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.functions import is_missing, nan_to_null

CATEGORIES = ("age", "gender", "category")
# Ranges per factor of e: neighbouring amounts in a range differ by 0.4 % at most.
RANGES = 256


def value_range(x: Column) -> Column:
    """A whole number that never falls when ``x`` rises."""
    return F.floor(F.signum(x) * F.least(F.ln(1 + F.abs(x)), F.lit(1000.0)) * RANGES).cast("int")


def category_distances(base: DataFrame, weekly: DataFrame) -> DataFrame:
    """(week, feature, distance) of the text columns."""

    def counted(rows: DataFrame, *by: str) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in CATEGORIES]))
        present = rows.select(*by, pairs.alias("p")).select(*by, "p.*").where("value is not null")
        share = F.col("n") / F.sum("n").over(Window.partitionBy(*by, "feature"))
        return present.groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n")).withColumn("share", share).drop("n")

    # Half the sum of all differences equals 1 minus what both sides share, so
    # values of one side only need no row of their own.
    both = counted(weekly, "week").join(counted(base).withColumnRenamed("share", "base"), ["feature", "value"], "left")
    common = F.sum(F.least("share", F.coalesce("base", F.lit(0.0))))
    return both.groupBy("week", "feature").agg(F.greatest(F.lit(0.0), 1 - common).alias("distance"))


def amount_distances(base: DataFrame, weekly: DataFrame, column: str = "amount") -> DataFrame:
    """(week, distance): the largest gap between running shares, over all amounts.

    Between two amounts of a week only the baseline's share moves, and only
    upward, so the gap is largest at a week's amount or right before one.
    """
    x = nan_to_null(F.col(column))
    none = F.lit(None).cast("int")
    base = base.select(none.alias("week"), x.alias("x")).where("x is not null").groupBy("week", "x").agg(F.count(F.lit(1)).alias("n_base"))
    weeks = weekly.select("week", x.alias("x")).where("x is not null").groupBy("week", "x").agg(F.count(F.lit(1)).alias("n"))
    values = base.withColumn("n", F.lit(0)).unionByName(weeks.withColumn("n_base", F.lit(0))).withColumn("range", value_range(F.col("x")))

    # Totals of whole ranges: a few thousand rows, however many payments there are.
    totals = values.groupBy("week", "range").agg(F.sum("n").alias("n"), F.sum("n_base").alias("n_base"))
    below = Window.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    of_week = Window.partitionBy("week")
    totals = totals.select(
        "week", "range",
        F.coalesce(F.sum("n_base").over(below), F.lit(0)).alias("base_before"), F.sum("n_base").over(everything).alias("base_total"),
        F.coalesce(F.sum("n").over(of_week.orderBy("range").rangeBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.sum("n").over(of_week).alias("total"),
    ).where("week is not null")

    in_range = Window.partitionBy("range").orderBy("x")
    placed = values.select(
        "week", "range", "n",
        F.sum("n_base").over(in_range.rangeBetween(Window.unboundedPreceding, 0)).alias("base_here"),
        F.sum("n_base").over(in_range.rangeBetween(0, 0)).alias("base_at"),
        F.sum("n").over(Window.partitionBy("range", "week").orderBy("x")).alias("here"),
    ).where("week is not null")
    joined = placed.join(totals, ["week", "range"])
    base_share = (F.col("base_before") + F.col("base_here")) / F.col("base_total")
    base_until = (F.col("base_before") + F.col("base_here") - F.col("base_at")) / F.col("base_total")
    share = (F.col("before") + F.col("here")) / F.col("total")
    until = (F.col("before") + F.col("here") - F.col("n")) / F.col("total")
    gap = F.greatest(F.abs(share - base_share), F.abs(until - base_until))
    return joined.where("base_total > 0").groupBy("week").agg(F.max(gap).alias("distance"))


def feature_drift(payments: DataFrame, feed: DataFrame) -> DataFrame:
    """(week, feature, n, n_missing, distance) of each week of the feed against all payments.

    Each event counts once; events without a day are left out. ``distance`` is
    null where either side has no value.
    """
    features = (*CATEGORIES, "amount")
    events = feed.where("step is not null").dropDuplicates(["event_id"])
    weekly = events.select(F.floor(F.col("step") / 7).cast("int").alias("week"), *features)
    missing = [F.count_if(is_missing(F.col(c), feed.schema[c].dataType)).alias(c) for c in features]
    sizes = weekly.groupBy("week").agg(F.count(F.lit(1)).alias("n"), *missing)
    sizes = sizes.select("week", "n", F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("n_missing")) for c in features])).alias("f"))
    amounts = amount_distances(payments, weekly).select("week", F.lit("amount").alias("feature"), "distance")
    known = category_distances(payments, weekly).unionByName(amounts)
    # A feature that the baseline lacks altogether has nothing to be compared with.
    present = payments.agg(*[F.count_if(~is_missing(F.col(c), payments.schema[c].dataType)).alias(c) for c in features]).first()
    known = known.where(F.col("feature").isin([c for c in features if present[c]]))
    return sizes.select("week", "f.feature", "n", "f.n_missing").join(known, ["week", "feature"], "left").select("week", "feature", "n", "n_missing", "distance")
