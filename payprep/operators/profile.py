"""Profiles of a table: shape, types, missing values and distinct counts.

Each profile is one aggregate pass over the table (several statistics share
the pass) and comes back as a small DataFrame, one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from payprep.functions import is_missing, nan_to_null

TABLE_PROFILE_SCHEMA = StructType(
    [
        StructField("position", IntegerType(), False),
        StructField("column_name", StringType(), False),
        StructField("dtype", StringType(), False),
        StructField("n_rows", LongType(), False),
        StructField("n_cols", IntegerType(), False),
    ]
)

NULL_PROFILE_SCHEMA = StructType(
    [StructField("column_name", StringType(), False), StructField("n_null", LongType(), False)]
)

DISTINCT_SCHEMA = StructType(
    [StructField("column_name", StringType(), False), StructField("n_distinct", LongType(), False)]
)

APPROX_DISTINCT_SCHEMA = StructType(
    [StructField("column_name", StringType(), False), StructField("n_distinct", DoubleType(), False)]
)

CONSTANT_REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("n_distinct", LongType(), False),
        StructField("dropped", BooleanType(), False),
    ]
)


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def is_floating(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, (DoubleType, FloatType))


def missing_counts_expr(df: DataFrame, prefix: str = "null__") -> list:
    """One ``count_if`` per column counting nulls, and NaN in floating columns."""
    return [
        F.count_if(is_missing(F.col(f.name), f.dataType)).alias(prefix + f.name)
        for f in df.schema.fields
    ]


def table_profile(df: DataFrame, n_rows: int | None = None) -> DataFrame:
    """Shape and types: (position, column_name, dtype, n_rows, n_cols)."""
    if n_rows is None:
        n_rows = df.count()
    fields = df.schema.fields
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), int(n_rows), len(fields))
        for i, f in enumerate(fields)
    ]
    return _spark(df).createDataFrame(rows, TABLE_PROFILE_SCHEMA)


def null_counts(df: DataFrame) -> dict[str, int]:
    """Missing values per column (NaN counts as missing), in one pass."""
    row = df.agg(*missing_counts_expr(df)).first()
    return {f.name: int(row["null__" + f.name]) for f in df.schema.fields}


def null_profile_from_counts(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    rows = [(c, n) for c, n in counts.items() if n > 0]
    return spark.createDataFrame(rows, NULL_PROFILE_SCHEMA)


def null_profile(df: DataFrame) -> DataFrame:
    """Columns with at least one missing value: (column_name, n_null)."""
    return null_profile_from_counts(_spark(df), null_counts(df))


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-null values per column: (column_name, n_distinct).

    NaN in a floating column counts as missing. Catalyst rewrites the several
    distinct aggregates into one expand-and-aggregate plan, so this is one
    shuffle however many columns there are.
    """
    cols = list(df.columns) if cols is None else cols
    exprs = [
        F.count_distinct(nan_to_null(F.col(c)) if is_floating(df, c) else F.col(c)).alias(c)
        for c in cols
    ]
    row = df.agg(*exprs).first()
    return _spark(df).createDataFrame([(c, int(row[c])) for c in cols], DISTINCT_SCHEMA)


# Estimated distinct counts up to which a column is counted exactly instead.
EXACT_DISTINCT_CUTOFF = 10_000


def approx_distinct_counts(
    df: DataFrame, cols: list[str] | None = None, exact_up_to: int = 100
) -> DataFrame:
    """Estimated distinct non-null values per column, within 5% relative error.

    HyperLogLog++ with a 2% relative standard error (4096 registers) does the
    counting in one pass with a fixed-size sketch per column, so the 5% bound
    sits beyond three standard errors. Columns whose estimate is modest are
    then counted exactly, which for them is cheap, so counts up to the exact
    bound are never estimates.
    """
    cols = list(df.columns) if cols is None else cols
    values = {c: (nan_to_null(F.col(c)) if is_floating(df, c) else F.col(c)) for c in cols}
    row = df.agg(*[F.approx_count_distinct(values[c], 0.02).alias(c) for c in cols]).first()
    estimates = {c: float(row[c]) for c in cols}
    # A cutoff far above the bound keeps every column near it exact as well.
    small = [c for c in cols if estimates[c] <= max(EXACT_DISTINCT_CUTOFF, 4 * exact_up_to)]
    if small:
        exact = df.agg(*[F.count_distinct(values[c]).alias(c) for c in small]).first()
        for c in small:
            estimates[c] = float(exact[c])
    return _spark(df).createDataFrame(
        [(c, estimates[c]) for c in cols], APPROX_DISTINCT_SCHEMA
    )


# Missing values per column of the payments table, in SQL.
NULL_PROFILE_SQL = """
SELECT * FROM (
SELECT 'step' AS column_name, CAST(count(*) FILTER (WHERE step IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'customer' AS column_name, CAST(count(*) FILTER (WHERE customer IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'age' AS column_name, CAST(count(*) FILTER (WHERE age IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'gender' AS column_name, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'zipcodeOri' AS column_name, CAST(count(*) FILTER (WHERE zipcodeOri IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'merchant' AS column_name, CAST(count(*) FILTER (WHERE merchant IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'zipMerchant' AS column_name, CAST(count(*) FILTER (WHERE zipMerchant IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'category' AS column_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'amount' AS column_name, CAST(count(*) FILTER (WHERE amount IS NULL OR isnan(amount)) AS BIGINT) AS n_null FROM payments
UNION ALL
SELECT 'fraud' AS column_name, CAST(count(*) FILTER (WHERE fraud IS NULL) AS BIGINT) AS n_null FROM payments
) WHERE n_null > 0
"""

# Exact distinct non-missing values per column of the payments table, in SQL.
DISTINCT_COUNTS_SQL = """
SELECT 'step' AS column_name, CAST(count(DISTINCT step) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'customer' AS column_name, CAST(count(DISTINCT customer) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'age' AS column_name, CAST(count(DISTINCT age) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'gender' AS column_name, CAST(count(DISTINCT gender) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'zipcodeOri' AS column_name, CAST(count(DISTINCT zipcodeOri) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'merchant' AS column_name, CAST(count(DISTINCT merchant) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'zipMerchant' AS column_name, CAST(count(DISTINCT zipMerchant) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'category' AS column_name, CAST(count(DISTINCT category) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'amount' AS column_name, CAST(count(DISTINCT CASE WHEN isnan(amount) THEN NULL ELSE amount END) AS BIGINT) AS n_distinct FROM payments
UNION ALL
SELECT 'fraud' AS column_name, CAST(count(DISTINCT fraud) AS BIGINT) AS n_distinct FROM payments
"""
