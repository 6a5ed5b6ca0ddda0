"""Cleaning: NaN to null, constant postcode columns, unlabelled rows, fills.

The order follows the batch cleaning job: NaN amounts become null; each
candidate column holding at most one distinct non-null value is dropped
(decided over all input rows); rows with a missing label are removed; then,
over the remaining rows, string columns are filled with their most frequent
value and numeric columns with their exact median.

Statistics are gathered in as few aggregate passes as possible and come back
to the driver as one value per column; the table itself is only ever
transformed by a projection with literal fill values, so the cleaned plan is
scan, filter, project.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from payprep.config import DEFAULT_ROLES, Roles
from payprep.functions import is_missing, nan_to_null
from payprep.operators import profile as prof
from payprep.operators.stats import exact_medians, exact_modes

FILL_REPORT_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("fill_value", StringType(), True),
        StructField("n_filled", LongType(), False),
    ]
)


# Yes or no facts about a row that are kept in one 64-bit number.
FACTS_PER_NUMBER = 60


@dataclass
class CleanReport:
    """What cleaning saw and did, as small DataFrames."""

    table_profile: DataFrame
    null_profile: DataFrame
    dropped_columns: DataFrame
    fills: DataFrame
    n_input_rows: int
    n_output_rows: int


def nan_to_null_columns(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every floating-point column."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    if not floating:
        return df
    return df.select(
        *[nan_to_null(F.col(c)).alias(c) if c in floating else F.col(c) for c in df.columns]
    )


def constant_column_report(df: DataFrame, candidates: tuple[str, ...] | list[str]) -> DataFrame:
    """(column_name, n_distinct, dropped) for each candidate present in ``df``."""
    present = [c for c in candidates if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], prof.CONSTANT_REPORT_SCHEMA)
    row = df.agg(*[F.count_distinct(c).alias(c) for c in present]).first()
    rows = [(c, int(row[c]), int(row[c]) <= 1) for c in present]
    return df.sparkSession.createDataFrame(rows, prof.CONSTANT_REPORT_SCHEMA)


def drop_constant_columns(
    df: DataFrame, candidates: tuple[str, ...] | list[str] = DEFAULT_ROLES.constant_candidates
) -> tuple[DataFrame, DataFrame]:
    """Drop candidates with at most one distinct non-null value.

    Only the named candidates are considered; an all-null candidate, or one
    value plus nulls, is dropped. Returns the table and the decision report.
    """
    report = constant_column_report(df, candidates)
    dropped = [r["column_name"] for r in report.collect() if r["dropped"]]
    return df.drop(*dropped), report


def drop_null_labels(df: DataFrame, label: str = DEFAULT_ROLES.label) -> DataFrame:
    """Keep rows whose label is present; every other value stays as it is."""
    return df.where(F.col(label).isNotNull())


def _fill_report(spark, fills: dict[str, object], counts: dict[str, int]) -> DataFrame:
    rows = [
        (c, None if v is None else str(v), int(counts[c])) for c, v in fills.items()
    ]
    return spark.createDataFrame(rows, FILL_REPORT_SCHEMA)


def _string_columns(df: DataFrame, exclude: set[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name not in exclude]


def _numeric_columns(df: DataFrame, exclude: set[str]) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]


def _gather(df: DataFrame, cols: list[str]) -> dict[str, int]:
    """Missing counts of ``cols`` (null, or NaN in floating columns)."""
    if not cols:
        return {}
    row = df.agg(*[F.count_if(is_missing(F.col(c), df.schema[c].dataType)).alias("m__" + c) for c in cols]).first()
    return {c: int(row["m__" + c]) for c in cols}


def _count_facts(df: DataFrame, facts: dict[str, F.Column], among: str) -> dict[str, int]:
    """Rows (``n_rows``), rows for which each fact is true, and those for which ``among`` is true as well.

    Facts become the bits of a few numbers, by which rows are counted first.
    The many sums are then taken over the combinations that occur, not over rows.
    """
    place = {name: divmod(i, FACTS_PER_NUMBER) for i, name in enumerate(facts)}
    numbers = []
    for k in range(1 + max(k for k, _ in place.values())):
        bits = [F.when(facts[name], 1 << i).otherwise(0).cast("long") for name, (at, i) in place.items() if at == k]
        numbers.append(sum(bits[1:], bits[0]).alias(f"_{k}"))
    counts = df.select(*numbers).groupBy(*[f"_{k}" for k in range(len(numbers))]).count()
    true = {name: F.getbit(f"_{k}", F.lit(i)) == 1 for name, (k, i) in place.items()}
    sums = [F.sum("count").alias("n_rows")]
    for name, holds in true.items():
        sums.append(F.sum(F.when(holds, F.col("count"))).alias(name))
        sums.append(F.sum(F.when(holds & true[among], F.col("count"))).alias(f"{among} {name}"))
    return {name: int(n or 0) for name, n in counts.agg(*sums).first().asDict().items()}


def _apply_fills(df: DataFrame, fills: dict[str, object], widen: set[str]) -> DataFrame:
    out = []
    for c in df.columns:
        if c in widen:
            value = nan_to_null(F.col(c).cast("double"))
            fill = fills.get(c)
            out.append((F.coalesce(value, F.lit(fill)) if fill is not None else value).alias(c))
        elif c in fills and fills[c] is not None:
            out.append(F.coalesce(F.col(c), F.lit(fills[c])).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def impute_mode(
    df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Fill nulls of string columns with each column's most frequent value.

    Ties go to the smallest value in binary string order; an all-null column
    stays null. Returns the filled table and (column_name, fill_value, n_filled).
    """
    cols = columns if columns is not None else _string_columns(df, set(exclude))
    missing = _gather(df, cols)
    todo = [c for c in cols if missing[c] > 0]
    fills = exact_modes(df, todo)
    return _apply_fills(df, fills, set()), _fill_report(df.sparkSession, fills, missing)


def impute_median(
    df: DataFrame, columns: list[str] | None = None, exclude: tuple[str, ...] = ()
) -> tuple[DataFrame, DataFrame]:
    """Fill missing numbers (null or NaN) with each column's exact median.

    A filled column becomes double, since a median of integers can be
    fractional; an all-missing column stays null. Returns the filled table and
    (column_name, fill_value, n_filled).
    """
    cols = columns if columns is not None else _numeric_columns(df, set(exclude))
    missing = _gather(df, cols)
    todo = [c for c in cols if missing[c] > 0]
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in todo]) if todo else df
    fills = exact_medians(values, todo)
    return _apply_fills(df, fills, set(todo)), _fill_report(df.sparkSession, fills, missing)


def clean(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> tuple[DataFrame, CleanReport]:
    """The batch cleaning job; returns the cleaned table and its report.

    One pass counts rows and missing values (over all rows and over labelled
    rows) and decides the constant candidates. Fill values are then computed
    for the columns that need one. Key columns (``roles.key``, ``roles.copy`` and
    ``roles.extra_keys``) pass through untouched and are never filled.
    """
    spark = df.sparkSession
    keys = {roles.key, roles.copy, *roles.extra_keys}
    df = nan_to_null_columns(df)

    labelled = F.col(roles.label).isNotNull()
    cols = [c for c in df.columns if c not in keys]
    candidates = [c for c in roles.constant_candidates if c in df.columns]
    facts = {"labelled": labelled} | {"m__" + c: F.col(c).isNull() for c in cols}
    for c in candidates:
        # At most one distinct non-null value: none differs from the first one found.
        one = df.select(c).where(F.col(c).isNotNull()).first()
        facts["other__" + c] = F.lit(False) if one is None else F.col(c) != F.lit(one[0])
    stats = _count_facts(df, facts, "labelled")
    n_rows, n_labelled = stats["n_rows"], stats["labelled"]
    input_nulls = {c: stats["m__" + c] for c in cols}
    dropped = [c for c in candidates if not stats["other__" + c]]
    out = df.drop(*dropped)
    if roles.label in out.columns:
        out = drop_null_labels(out, roles.label)
    remaining = [c for c in cols if c not in dropped and c != roles.label]
    missing = {c: stats["labelled m__" + c] for c in remaining}

    strings = [c for c in _string_columns(out, keys) if c in remaining and missing[c] > 0]
    numbers = [c for c in _numeric_columns(out, keys) if c in remaining and missing[c] > 0]
    fill_source = out.select(
        *[F.col(c).cast("double").alias(c) if c in numbers else F.col(c) for c in strings + numbers]
    )
    fills: dict[str, object] = {**exact_modes(fill_source, strings), **exact_medians(fill_source, numbers)}
    fills = {c: fills[c] for c in out.columns if c in fills}
    cleaned = _apply_fills(out, fills, set(numbers))
    report = CleanReport(
        table_profile=prof.table_profile(df, n_rows),
        null_profile=prof.null_profile_from_counts(spark, input_nulls),
        # Exact distinct counts for the report; computed only if it is read.
        dropped_columns=constant_column_report_lazy(df, candidates),
        fills=_fill_report(spark, fills, missing),
        n_input_rows=n_rows,
        n_output_rows=n_labelled,
    )
    return cleaned, report


def constant_column_report_lazy(df: DataFrame, candidates: list[str]) -> DataFrame:
    """(column_name, n_distinct, dropped) as a plan, evaluated when consumed."""
    if not candidates:
        return df.sparkSession.createDataFrame([], prof.CONSTANT_REPORT_SCHEMA)
    counts = df.agg(*[F.count_distinct(c).alias(c) for c in candidates])
    stacked = counts.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n_distinct")) for c in candidates]
            )
        ).alias("r")
    ).select("r.column_name", "r.n_distinct")
    return stacked.withColumn("dropped", F.col("n_distinct") <= 1)


# The cleaned payments in SQL, for tables where zipcodeOri is constant and
# zipMerchant is not (the column list depends on that data-dependent choice).
CLEAN_PAYMENTS_SQL = """
WITH p AS (
  SELECT step, customer, age, gender, merchant, zipMerchant, category,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, fraud
  FROM payments WHERE fraud IS NOT NULL
),
fill AS (
  SELECT
    (SELECT median(step) FROM p) AS step,
    (SELECT customer FROM p WHERE customer IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS customer,
    (SELECT age FROM p WHERE age IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS age,
    (SELECT gender FROM p WHERE gender IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS gender,
    (SELECT merchant FROM p WHERE merchant IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS merchant,
    (SELECT zipMerchant FROM p WHERE zipMerchant IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS zipMerchant,
    (SELECT category FROM p WHERE category IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS category,
    (SELECT median(amount) FROM p) AS amount
)
SELECT CAST(coalesce(p.step, fill.step) AS DOUBLE) AS step,
       coalesce(p.customer, fill.customer) AS customer,
       coalesce(p.age, fill.age) AS age,
       coalesce(p.gender, fill.gender) AS gender,
       coalesce(p.merchant, fill.merchant) AS merchant,
       coalesce(p.zipMerchant, fill.zipMerchant) AS zipMerchant,
       coalesce(p.category, fill.category) AS category,
       coalesce(p.amount, fill.amount) AS amount,
       p.fraud
FROM p, fill
"""


# The decision on the two postcode columns, in SQL.
DROP_CONSTANT_COLUMNS_SQL = """
SELECT 'zipcodeOri' AS column_name, CAST(count(DISTINCT zipcodeOri) AS BIGINT) AS n_distinct,
       count(DISTINCT zipcodeOri) <= 1 AS dropped FROM payments
UNION ALL
SELECT 'zipMerchant', CAST(count(DISTINCT zipMerchant) AS BIGINT), count(DISTINCT zipMerchant) <= 1 FROM payments
"""
