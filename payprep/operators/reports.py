"""Reports on labels and amounts: class balance and exploratory summaries.

Each report is one grouped aggregate. Grouping keys are low-cardinality
(label, day, category) or naturally partitioned (merchant, customer); Spark's
partial aggregation combines rows inside each task before the shuffle, so a
merchant or category that receives a large share of all payments sends one
row per task, not its rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.functions import nan_to_null, percent
from payprep.operators.stats import exact_medians

# What a row of a split is when source rows are compared.
TRAIN, TEST, TEST_FRAUD = 0, 1, 2
# Rows of a split that one task compares.
ROWS_PER_TASK = 1_000_000


def _amount(col: str = "amount") -> F.Column:
    return nan_to_null(F.col(col))


def class_distribution(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Count and share (2 decimals, half up) per label value, tagged 'Fraud'
    for 1 and 'Legitimate' otherwise, ranked by count descending."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    # The grouped table has one row per label value, so the global window
    # below sees only a handful of rows.
    total = F.sum("n").over(Window.partitionBy())
    order = Window.orderBy(F.desc("n"), F.asc(label))
    return counts.select(
        F.col(label).cast("int").alias(label),
        F.when(F.col(label) == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate")).alias("tag"),
        F.col("n"),
        percent(F.col("n"), total, 2).alias("pct"),
        F.row_number().over(order).cast("int").alias("rank"),
    )


CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT fraud, count(*) AS n FROM payments WHERE fraud IS NOT NULL GROUP BY fraud)
SELECT CAST(fraud AS INTEGER) AS fraud,
       CASE WHEN fraud = 1 THEN 'Fraud' ELSE 'Legitimate' END AS tag,
       CAST(n AS BIGINT) AS n,
       round(100.0 * n / sum(n) OVER (), 2) AS pct,
       CAST(row_number() OVER (ORDER BY n DESC, fraud) AS INTEGER) AS rank
FROM c
"""


def imbalance_ratio(df: DataFrame, label: str = "fraud") -> DataFrame:
    """n_legit (label 0), n_fraud (label 1) and n_legit div max(n_fraud, 1)."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).alias("n_legit"),
        F.count_if(F.col(label) == 1).alias("n_fraud"),
    )
    return counts.select(
        "n_legit",
        "n_fraud",
        F.expr("n_legit div greatest(n_fraud, 1)").cast("long").alias("ratio"),
    )


IMBALANCE_RATIO_SQL = """
SELECT CAST(count(*) FILTER (WHERE fraud = 0) AS BIGINT) AS n_legit,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       CAST((count(*) FILTER (WHERE fraud = 0)) // greatest(count(*) FILTER (WHERE fraud = 1), 1) AS BIGINT) AS ratio
FROM payments
"""


def balance_rows(spark, counts_by_dataset: list[tuple[str, dict[object, int]]]) -> DataFrame:
    """Comparison rows from class counts already known on the driver.

    The balanced datasets' class sizes follow from the original ones, so the
    comparison needs no pass over the resampled rows.
    """
    rows = []
    for name, counts in counts_by_dataset:
        n = sum(counts.values())
        legit, fraud = counts.get(0, 0), counts.get(1, 0)
        rows.append((name, n, legit, fraud))
    df = spark.createDataFrame(rows, "dataset string, n_rows bigint, n_legit bigint, n_fraud bigint")
    return df.select(
        "dataset",
        "n_rows",
        "n_legit",
        percent(F.col("n_legit"), F.col("n_rows"), 1).alias("pct_legit"),
        "n_fraud",
        percent(F.col("n_fraud"), F.col("n_rows"), 1).alias("pct_fraud"),
    )


def balanced_counts(counts: dict[object, int]) -> tuple[dict[object, int], dict[object, int]]:
    """Class sizes after oversampling and after undersampling."""
    if not counts:
        return {}, {}
    hi, lo = max(counts.values()), min(counts.values())
    return {c: hi for c in counts}, {c: lo for c in counts}


def balance_comparison(df: DataFrame, label: str = "fraud") -> DataFrame:
    """Original, Oversampled and Undersampled class counts and shares.

    Computed from the original class counts (one small aggregate): resampling
    is exact, so the other two follow.
    """
    counts = {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}
    over, under = balanced_counts(counts)
    return balance_rows(
        df.sparkSession, [("Original", counts), ("Oversampled", over), ("Undersampled", under)]
    )


def balance_comparison_of(
    original: DataFrame, oversampled: DataFrame, undersampled: DataFrame, label: str = "fraud"
) -> DataFrame:
    """The same comparison, counted on three given tables in one pass."""
    tagged = (
        original.select(F.lit("Original").alias("dataset"), label)
        .unionByName(oversampled.select(F.lit("Oversampled").alias("dataset"), label))
        .unionByName(undersampled.select(F.lit("Undersampled").alias("dataset"), label))
    )
    agg = tagged.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col(label) == 0).alias("n_legit"),
        F.count_if(F.col(label) == 1).alias("n_fraud"),
    )
    return agg.select(
        "dataset",
        "n_rows",
        "n_legit",
        percent(F.col("n_legit"), F.col("n_rows"), 1).alias("pct_legit"),
        "n_fraud",
        percent(F.col("n_fraud"), F.col("n_rows"), 1).alias("pct_fraud"),
    )


def split_sizes(split: DataFrame, split_col: str = "split") -> DataFrame:
    return split.groupBy(split_col).agg(F.count(F.lit(1)).alias("n_rows"))


def class_counts_by_split(split: DataFrame, label: str = "fraud", split_col: str = "split") -> DataFrame:
    return split.groupBy(split_col, label).agg(F.count(F.lit(1)).alias("n_rows"))


def train_test_overlap(
    split: DataFrame, label: str = "fraud", key: str = "row_id", split_col: str = "split"
) -> DataFrame:
    """Test rows whose source row also occurs in training (leakage).

    Most source rows occur once, so counting them before they meet would save
    nothing and hold many keys at once. They are dealt by key, a bounded number
    to a task, with a single number that tells what the row is.
    """
    in_test = F.col(split_col) == "test"
    kind = F.when(F.col(split_col) == "train", TRAIN).when(in_test & (F.col(label) == 1), TEST_FRAUD).when(in_test, TEST)
    tasks = max(math.ceil(split.count() / ROWS_PER_TASK), split.sparkSession.sparkContext.defaultParallelism)
    dealt = split.select(key, kind.cast("byte").alias("kind")).repartition(tasks, key)
    per_source = dealt.groupBy(key).agg(
        F.count_if(F.col("kind") == TRAIN).alias("n_train"),
        F.count_if(F.col("kind").isin(TEST, TEST_FRAUD)).alias("n_test"),
        F.count_if(F.col("kind") == TEST_FRAUD).alias("n_test_fraud"),
    )
    return per_source.agg(
        F.sum("n_test").cast("long").alias("n_test"),
        F.sum("n_test_fraud").cast("long").alias("n_test_fraud"),
        F.sum(F.when(F.col("n_train") > 0, F.col("n_test")).otherwise(0)).cast("long").alias("n_test_in_train"),
        F.sum(F.when(F.col("n_train") > 0, F.col("n_test_fraud")).otherwise(0))
        .cast("long")
        .alias("n_test_fraud_in_train"),
    ).select(
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in
          ("n_test", "n_test_fraud", "n_test_in_train", "n_test_fraud_in_train")]
    )


# Exploratory reports over the landed payments.


def fraud_rate_by_category(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("fraud").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
        .select("category", "n", "n_fraud", percent(F.col("n_fraud"), F.col("n")).alias("fraud_pct"))
    )


FRAUD_RATE_BY_CATEGORY_SQL = """
SELECT category, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct
FROM payments WHERE fraud IS NOT NULL GROUP BY category
"""


def fraud_rate_by_age_gender(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("fraud").isNotNull())
        .groupBy("age", "gender")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
        .select("age", "gender", "n", "n_fraud", percent(F.col("n_fraud"), F.col("n")).alias("fraud_pct"))
    )


FRAUD_RATE_BY_AGE_GENDER_SQL = """
SELECT age, gender, CAST(count(*) AS BIGINT) AS n,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct
FROM payments WHERE fraud IS NOT NULL GROUP BY age, gender
"""


CUBE = ("category", "age", "gender", "week")


def fraud_cube(df: DataFrame) -> DataFrame:
    """Payments and frauds for every combination of category, age, gender and week, with all subtotals.

    ``grouped_by`` names the columns of a row's level, so a total over all ages
    and the payments without an age stay apart. Payments are counted at the
    finest level first; subtotals add up those counts, not the payments.
    """
    week = F.floor(F.col("step") / 7).cast("int").alias("week")
    finest = (
        df.where(F.col("fraud").isNotNull())
        .groupBy("category", "age", "gender", week)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fraud") == 1).alias("n_fraud"))
    )
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
    levels = finest.cube(*CUBE).agg(level.alias("grouped_by"), F.sum("n").alias("n"), F.sum("n_fraud").alias("n_fraud"))
    return levels.select("grouped_by", *CUBE, "n", "n_fraud", percent(F.col("n_fraud"), F.col("n")).alias("fraud_pct"))


FRAUD_CUBE_SQL = """
WITH p AS (SELECT category, age, gender, CAST(floor(step / 7.0) AS INTEGER) AS week, fraud FROM payments WHERE fraud IS NOT NULL)
SELECT concat_ws(',', CASE WHEN grouping(category) = 0 THEN 'category' END, CASE WHEN grouping(age) = 0 THEN 'age' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END, CASE WHEN grouping(week) = 0 THEN 'week' END) AS grouped_by,
       category, age, gender, week, CAST(count(*) AS BIGINT) AS n, CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       100.0 * count(*) FILTER (WHERE fraud = 1) / count(*) AS fraud_pct
FROM p GROUP BY CUBE (category, age, gender, week)
"""


def amount_stats_by_class(df: DataFrame) -> DataFrame:
    """n, mean, exact median, population std, min and max of amount per label."""
    amounts = df.where(F.col("fraud").isNotNull()).select("fraud", _amount().alias("amount"))
    labels = [r["fraud"] for r in amounts.select("fraud").distinct().collect()]
    of_class = amounts.select(*[F.when(F.col("fraud") == c, F.col("amount")).alias(str(c)) for c in labels])
    found = exact_medians(of_class, [str(c) for c in labels])
    medians = [(c, found[str(c)]) for c in labels]
    stats = amounts.groupBy("fraud").agg(
        F.count("amount").alias("n"),
        F.avg("amount").alias("mean"),
        F.stddev_pop("amount").alias("std"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )
    by_label = df.sparkSession.createDataFrame(medians, "fraud int, median double")
    return stats.join(by_label, "fraud").select("fraud", "n", "mean", "median", "std", "min_amount", "max_amount")


AMOUNT_STATS_BY_CLASS_SQL = """
WITH p AS (SELECT fraud, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount
           FROM payments WHERE fraud IS NOT NULL)
SELECT fraud, CAST(count(amount) AS BIGINT) AS n, avg(amount) AS mean, median(amount) AS median,
       stddev_pop(amount) AS std, min(amount) AS min_amount, max(amount) AS max_amount
FROM p GROUP BY fraud
"""


def daily_class_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("step").agg(
        F.count_if(F.col("fraud") == 0).alias("n_legit"),
        F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.count_if(F.col("fraud").isNull()).alias("n_unlabelled"),
        F.sum(F.when(F.col("fraud") == 1, _amount())).alias("fraud_amount"),
    )


DAILY_CLASS_COUNTS_SQL = """
SELECT step,
       CAST(count(*) FILTER (WHERE fraud = 0) AS BIGINT) AS n_legit,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       CAST(count(*) FILTER (WHERE fraud IS NULL) AS BIGINT) AS n_unlabelled,
       sum(CASE WHEN fraud = 1 AND NOT isnan(amount) THEN amount END) AS fraud_amount
FROM payments GROUP BY step
"""


def amount_histogram_by_class(df: DataFrame) -> DataFrame:
    x = _amount()
    return (
        df.where(F.col("fraud").isNotNull() & x.isNotNull())
        .select(
            "fraud",
            F.when(F.col("amount") > 0, F.floor(F.log10(F.col("amount")))).cast("int").alias("bin"),
        )
        .groupBy("fraud", "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


AMOUNT_HISTOGRAM_BY_CLASS_SQL = """
SELECT fraud, CAST(CASE WHEN amount > 0 THEN floor(log10(amount)) END AS INTEGER) AS bin,
       CAST(count(*) AS BIGINT) AS n
FROM payments WHERE fraud IS NOT NULL AND amount IS NOT NULL AND NOT isnan(amount)
GROUP BY 1, 2
"""


def merchant_fraud_rates(df: DataFrame) -> DataFrame:
    """Per-merchant counts, distinct customers, spend and fraud share.

    The distinct-customer count is computed on (merchant, customer) pairs,
    which are first reduced map-side, so a very large merchant costs one row
    per distinct customer rather than one per payment.
    """
    base = df.where(F.col("merchant").isNotNull())
    totals = base.groupBy("merchant").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.col("fraud")).alias("n_labelled"),
        F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.sum(_amount()).alias("total_amount"),
    )
    customers = (
        base.where(F.col("customer").isNotNull())
        .select("merchant", "customer")
        .distinct()
        .groupBy("merchant")
        .agg(F.count(F.lit(1)).alias("n_customers"))
    )
    return totals.join(customers, "merchant", "left").select(
        "merchant",
        "n",
        "n_labelled",
        "n_fraud",
        F.coalesce(F.col("n_customers"), F.lit(0).cast("long")).alias("n_customers"),
        "total_amount",
        percent(F.col("n_fraud"), F.col("n_labelled")).alias("fraud_pct"),
    )


MERCHANT_FRAUD_RATES_SQL = """
SELECT merchant, CAST(count(*) AS BIGINT) AS n, CAST(count(fraud) AS BIGINT) AS n_labelled,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       CAST(count(DISTINCT customer) AS BIGINT) AS n_customers,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS total_amount,
       CASE WHEN count(fraud) > 0 THEN 100.0 * count(*) FILTER (WHERE fraud = 1) / count(fraud) END AS fraud_pct
FROM payments WHERE merchant IS NOT NULL GROUP BY merchant
"""


def customer_activity(df: DataFrame) -> DataFrame:
    base = df.where(F.col("customer").isNotNull())
    totals = base.groupBy("customer").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("fraud") == 1).alias("n_fraud"),
        F.sum(_amount()).alias("total_amount"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    merchants = (
        base.where(F.col("merchant").isNotNull())
        .select("customer", "merchant")
        .distinct()
        .groupBy("customer")
        .agg(F.count(F.lit(1)).alias("n_merchants"))
    )
    return totals.join(merchants, "customer", "left").select(
        "customer",
        "n",
        F.coalesce(F.col("n_merchants"), F.lit(0).cast("long")).alias("n_merchants"),
        "n_fraud",
        "total_amount",
        "first_step",
        "last_step",
    )


CUSTOMER_ACTIVITY_SQL = """
SELECT customer, CAST(count(*) AS BIGINT) AS n, CAST(count(DISTINCT merchant) AS BIGINT) AS n_merchants,
       CAST(count(*) FILTER (WHERE fraud = 1) AS BIGINT) AS n_fraud,
       sum(CASE WHEN NOT isnan(amount) THEN amount END) AS total_amount,
       min(step) AS first_step, max(step) AS last_step
FROM payments WHERE customer IS NOT NULL GROUP BY customer
"""
