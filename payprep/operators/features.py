"""Category codes, standard scaling and the feature matrix.

Fitted state is kept as two small DataFrames so it can be written, reloaded
and applied to new rows:

- vocabulary ``(column_name, value, code)``: per categorical column, its
  distinct values as text, sorted in binary string order, numbered from 0.
  A missing value is the text ``'nan'``.
- scaler ``(column_name, n, mean, variance, scale)``: population statistics
  of each numeric column; ``scale`` is the standard deviation, or 1 when all
  values are equal.

Encoding joins each categorical column with its slice of the vocabulary. The
vocabulary is tiny next to the table, and its size is checked before it is
broadcast, so the joins run map-side inside one code-generated stage.
Scaling uses the fitted statistics as literals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from payprep.config import DEFAULT_ROLES, Roles

MISSING_CATEGORY = "nan"

# Vocabulary rows up to which the lookup table is broadcast to every task.
BROADCAST_VOCABULARY_ROWS = 2_000_000

SCALER_SCHEMA = StructType(
    [
        StructField("column_name", StringType(), False),
        StructField("n", LongType(), False),
        StructField("mean", DoubleType(), True),
        StructField("variance", DoubleType(), True),
        StructField("scale", DoubleType(), True),
    ]
)


def category_text(col: str) -> F.Column:
    """The text a categorical value is encoded by; missing becomes 'nan'."""
    return F.coalesce(F.col(col).cast("string"), F.lit(MISSING_CATEGORY))


def fit_vocabulary(df: DataFrame, cols: tuple[str, ...] | list[str] = DEFAULT_ROLES.categorical) -> DataFrame:
    """Distinct values per column, sorted as strings and numbered from 0."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], "column_name string, value string, code bigint")
    pairs = df.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), category_text(c).alias("value"))
                    for c in present
                ]
            )
        ).alias("p")
    ).select("p.column_name", "p.value")
    # Map-side combine leaves one row per (column, value) per task before the
    # shuffle, so a value held by most rows costs nothing extra.
    distinct = pairs.distinct()
    order = Window.partitionBy("column_name").orderBy("value")
    return distinct.select(
        "column_name",
        "value",
        (F.row_number().over(order) - 1).cast("long").alias("code"),
    )


def _lookup(vocab: DataFrame, col: str, size: int) -> DataFrame:
    part = vocab.where(F.col("column_name") == F.lit(col)).select(
        F.col("value").alias(f"_v_{col}"), F.col("code").alias(f"_c_{col}")
    )
    return F.broadcast(part) if size <= BROADCAST_VOCABULARY_ROWS else part


def encode(
    df: DataFrame,
    vocab: DataFrame,
    cols: tuple[str, ...] | list[str] = DEFAULT_ROLES.categorical,
    strict: bool = True,
    vocab_size: int | None = None,
) -> DataFrame:
    """Replace each categorical value by its code, keeping names and positions.

    With ``strict`` a value missing from the vocabulary fails the job;
    otherwise its code is null.
    """
    present = [c for c in cols if c in df.columns]
    size = vocab_size if vocab_size is not None else vocab.count()
    out = df
    for c in present:
        look = _lookup(vocab, c, size)
        out = out.join(look, category_text(c) == F.col(f"_v_{c}"), "left")
    projected = []
    for c in df.columns:
        if c in present:
            code = F.col(f"_c_{c}")
            if strict:
                code = F.when(
                    code.isNull(),
                    F.raise_error(
                        F.concat(F.lit(f"value not in the vocabulary of {c}: "), category_text(c))
                    ),
                ).otherwise(code)
            projected.append(code.cast("long").alias(c))
        else:
            projected.append(F.col(c))
    return out.select(*projected)


def decode(
    df: DataFrame,
    vocab: DataFrame,
    cols: tuple[str, ...] | list[str] = DEFAULT_ROLES.categorical,
    vocab_size: int | None = None,
) -> DataFrame:
    """Replace codes by their values; an unknown code fails the job."""
    present = [c for c in cols if c in df.columns]
    size = vocab_size if vocab_size is not None else vocab.count()
    out = df
    for c in present:
        look = _lookup(vocab, c, size)
        out = out.join(look, F.col(c) == F.col(f"_c_{c}"), "left")
    projected = []
    for c in df.columns:
        if c in present:
            value = F.when(
                F.col(f"_v_{c}").isNull() & F.col(c).isNotNull(),
                F.raise_error(F.concat(F.lit(f"code not in the vocabulary of {c}: "), F.col(c).cast("string"))),
            ).otherwise(F.col(f"_v_{c}"))
            projected.append(value.cast("string").alias(c))
        else:
            projected.append(F.col(c))
    return out.select(*projected)


def fit_scaler(df: DataFrame, cols: tuple[str, ...] | list[str] = DEFAULT_ROLES.numeric) -> DataFrame:
    """(column_name, n, mean, variance, scale) over non-missing values, one pass.

    Zero variance is decided by min = max, not by comparing a float with 0.
    """
    present = [c for c in cols if c in df.columns]
    if not present:
        return df.sparkSession.createDataFrame([], SCALER_SCHEMA)
    exprs = []
    for c in present:
        x = F.col(c).cast("double")
        x = F.when(~F.isnan(x), x)
        exprs += [
            F.count(x).alias(f"n__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.var_pop(x).alias(f"var__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    row = df.agg(*exprs).first()
    rows = []
    for c in present:
        var = row[f"var__{c}"]
        constant = row[f"min__{c}"] is not None and row[f"min__{c}"] == row[f"max__{c}"]
        if constant:
            var = 0.0
        scale = None if var is None else (1.0 if constant or var == 0.0 else var**0.5)
        rows.append((c, int(row[f"n__{c}"]), row[f"mean__{c}"], var, scale))
    return df.sparkSession.createDataFrame(rows, SCALER_SCHEMA)


def _scaler_rows(scaler: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}


def scale(df: DataFrame, scaler: DataFrame | dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each fitted numeric column by (x - mean) / scale; missing
    (null or NaN) stays missing, as null."""
    stats = scaler if isinstance(scaler, dict) else _scaler_rows(scaler)
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            x = F.col(c).cast("double")
            x = F.when(~F.isnan(x), x)
            if mean is None or sd is None:
                out.append(F.lit(None).cast("double").alias(c))
            else:
                out.append(((x - F.lit(float(mean))) / F.lit(float(sd))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def unscale(df: DataFrame, scaler: DataFrame | dict[str, tuple[float, float]]) -> DataFrame:
    """Undo :func:`scale`: z * scale + mean."""
    stats = scaler if isinstance(scaler, dict) else _scaler_rows(scaler)
    out = []
    for c in df.columns:
        if c in stats:
            mean, sd = stats[c]
            out.append((F.col(c) * F.lit(float(sd)) + F.lit(float(mean))).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def feature_names(df: DataFrame, roles: Roles = DEFAULT_ROLES) -> list[str]:
    """All columns except identifiers, keys and the label, in table order."""
    skip = roles.not_features()
    return [c for c in df.columns if c not in skip]


def feature_matrix(df: DataFrame, roles: Roles = DEFAULT_ROLES, keep_key: bool = True) -> tuple[DataFrame, list[str]]:
    """Keys (when present), features and label; and the feature names."""
    names = feature_names(df, roles)
    keys = [k for k in (*roles.extra_keys, roles.key) if keep_key and k in df.columns]
    return df.select(*keys, *names, roles.label), names


def encode_and_scale(
    df: DataFrame, roles: Roles = DEFAULT_ROLES
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fit the vocabulary and scaler on ``df`` and apply both.

    Identifiers and label are kept; names and order are those of ``df``.
    Returns (encoded, vocabulary, scaler). ``df`` itself is not changed.
    """
    vocab, size = materialize_small(fit_vocabulary(df, roles.categorical))
    scaler = fit_scaler(df, roles.numeric)
    encoded = scale(encode(df, vocab, roles.categorical, strict=True, vocab_size=size), scaler)
    return encoded, vocab, scaler


# Rows up to which a fitted table is brought to the driver and reused as a
# local relation; a larger one is checkpointed to the shared checkpoint folder.
LOCAL_STATE_ROWS = 100_000


def materialize_small(df: DataFrame, limit: int = LOCAL_STATE_ROWS) -> tuple[DataFrame, int]:
    """Compute a small derived table once, so later joins and writes reuse it."""
    rows = df.limit(limit + 1).collect()
    if len(rows) <= limit:
        return df.sparkSession.createDataFrame(rows, df.schema), len(rows)
    stored = df.checkpoint(eager=True)
    return stored, stored.count()


def vocabulary_sql(cleaned_sql: str) -> str:
    """The vocabulary of a cleaned table given as SQL: codes in binary order from 0."""
    return f"""
WITH c AS ({cleaned_sql}),
v AS (SELECT 'age' AS column_name, coalesce(age, 'nan') AS value FROM c
      UNION SELECT 'gender', coalesce(gender, 'nan') FROM c
      UNION SELECT 'category', coalesce(category, 'nan') FROM c)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS BIGINT) AS code
FROM v
"""
