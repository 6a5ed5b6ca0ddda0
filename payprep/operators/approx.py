"""Approximate statistics for inputs too large for exact ones.

Spark's ``percentile_approx`` keeps a Greenwald-Khanna style summary of fixed
size per group, so quantiles cost one pass and bounded memory whatever the
row count. With accuracy A the rank error is at most n / A.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, NumericType, StringType, StructField, StructType

from payprep.functions import nan_to_null

# Rank error 1/10000 of n: well inside the 0.5% and 1% the reports allow.
QUANTILE_ACCURACY = 10_000

REPORT_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)

APPROX_FILL_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("fill_value", DoubleType(), True),
        StructField("n_missing", LongType(), False),
    ]
)


def approx_median_fill(
    df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Fill missing numbers (null or NaN) with an approximate median, in one pass.

    Returns the table with the filled columns as double, and
    (column_name, fill_value, n_missing).
    """
    cols = columns or [
        f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude
    ]
    values = {c: nan_to_null(F.col(c).cast("double")) for c in cols}
    exprs = []
    for c in cols:
        exprs.append(F.percentile_approx(values[c], 0.5, QUANTILE_ACCURACY).alias("q__" + c))
        exprs.append(F.count_if(values[c].isNull()).alias("m__" + c))
    row = df.agg(*exprs).first()
    fills = {c: row["q__" + c] for c in cols}
    report = df.sparkSession.createDataFrame(
        [(c, None if fills[c] is None else float(fills[c]), int(row["m__" + c])) for c in cols],
        APPROX_FILL_SCHEMA,
    )
    filled = df.select(
        *[
            (F.coalesce(values[c], F.lit(fills[c])) if fills[c] is not None else values[c]).alias(c)
            if c in cols
            else F.col(c)
            for c in df.columns
        ]
    )
    return filled, report


def amount_quantiles(
    df: DataFrame, label: str = "fraud", amount: str = "amount", quantiles: tuple[float, ...] = REPORT_QUANTILES
) -> DataFrame:
    """(label, q, value) for each label value and quantile of its amounts."""
    x = nan_to_null(F.col(amount))
    grouped = (
        df.where(F.col(label).isNotNull())
        .select(label, x.alias("_x"))
        .where(F.col("_x").isNotNull())
        .groupBy(label)
        .agg(F.percentile_approx("_x", list(quantiles), QUANTILE_ACCURACY).alias("_v"))
    )
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return grouped.select(
        F.col(label),
        F.posexplode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("value"))).alias("_i", "_p"),
    ).select(label, F.col("_p.q").alias("q"), F.col("_p.value").alias("value"))


def top_merchants(df: DataFrame, k: int = 20, merchant: str = "merchant") -> DataFrame:
    """The k merchants with the most payments: (merchant, n_est, rank).

    Counting is one grouped aggregate; partial aggregation inside each task
    means even a merchant holding a third of all payments sends one row per
    task to the shuffle. The counts are exact, so they meet any error bound.
    Ties in count are ordered by merchant.
    """
    counts = df.where(F.col(merchant).isNotNull()).groupBy(merchant).agg(
        F.count(F.lit(1)).alias("n_est")
    )
    top = counts.orderBy(F.desc("n_est"), F.asc(merchant)).limit(k)
    # The top-k rows are at most k, so the window below is tiny.
    return top.select(
        merchant,
        "n_est",
        F.row_number().over(Window.orderBy(F.desc("n_est"), F.asc(merchant))).cast("int").alias("rank"),
    )
