"""Exact, seeded resampling and stratified splitting.

Every choice comes from a seeded 63-bit hash of the row key (see
:func:`payprep.functions.seeded_hash`), so it does not depend on partitioning
or row order, and sizes are exact.

Ranking a whole class by hash would sort most of the table in one task (one
class usually holds nearly all rows). Instead the hash's top bits give a
bucket, which is a prefix of the hash order. Counting rows per (class, bucket)
is a small aggregate; a running total over those counts tells, for a wanted
number k of rows per class, the bucket in which the k-th row lies. Only that
bucket of each class is sorted, which gives the k-th row. The chosen rows are
those up to it: a filter over one scan, with no shuffle.
Oversampling needs the global hash rank of the rows of the smaller classes;
it is the bucket's offset plus the row number within the bucket.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.config import DEFAULT_SEED, DEFAULT_TEST_SIZE
from payprep.functions import seeded_hash

# Rows per hash bucket the bucket count aims at; bounds every ranking sort.
TARGET_BUCKET_ROWS = 1 << 17
MAX_BUCKET_BITS = 22
# Draws that one task joins with the rows they pick.
DRAWS_PER_TASK = 500_000
HASH_BITS = 63

STRATEGIES = ("oversample", "undersample")


class SamplingError(ValueError):
    """The input cannot be resampled or split as asked."""


def bucket_bits(n_max: int) -> int:
    """Hash-prefix bits so that a bucket holds about TARGET_BUCKET_ROWS rows."""
    if n_max <= TARGET_BUCKET_ROWS:
        return 1
    return min(MAX_BUCKET_BITS, max(1, math.ceil(math.log2(n_max / TARGET_BUCKET_ROWS))))


def class_counts(df: DataFrame, label: str) -> dict[object, int]:
    """Rows per label value: one small aggregate, returned to the driver."""
    return {r[label]: int(r["count"]) for r in df.groupBy(label).count().collect()}


def _hash_and_bucket(df: DataFrame, key_cols: list[str], purpose: str, seed: int, bits: int) -> DataFrame:
    h = seeded_hash(seed, purpose, *key_cols)
    return df.withColumn("_h", h).withColumn("_b", F.shiftright(F.col("_h"), HASH_BITS - bits))


def _label_in(label: str, values) -> F.Column:
    return F.col(label).isin(list(values))


def mark_first_k(
    df: DataFrame,
    label: str,
    key_cols: list[str],
    purpose: str,
    quotas: dict[object, int],
    counts: dict[object, int],
    seed: int = DEFAULT_SEED,
    flag: str = "_selected",
) -> DataFrame:
    """Add boolean ``flag``: the row is among the first ``quotas[class]`` rows of
    its class in seeded hash order.

    The last such row is found first, for which only labels and keys are read.
    Marking is then a comparison with it: a projection of ``df``.
    """
    last = _last_chosen(df.select(label, *key_cols), label, key_cols, purpose, quotas, counts, seed)
    place = F.struct(seeded_hash(seed, purpose, *key_cols), *key_cols)
    types = ["bigint", *[df.schema[c].dataType.simpleString() for c in key_cols]]

    def chosen(c: object) -> F.Column:
        if c in last:
            return place <= F.struct(*[F.lit(v).cast(t) for v, t in zip(last[c], types, strict=True)])
        return F.lit(quotas.get(c, 0) >= counts[c])

    return df.withColumn(flag, F.coalesce(*[F.when(F.col(label) == F.lit(c), chosen(c)) for c in counts], F.lit(False)))


def _last_chosen(
    keys: DataFrame, label: str, key_cols: list[str], purpose: str, quotas: dict[object, int], counts: dict[object, int], seed: int
) -> dict[object, tuple]:
    """(hash, *key) of the last row within the quota, for each class that is not taken whole.

    Counts per hash bucket tell in which bucket it lies; only that one is sorted.
    """
    partial = {c: q for c, q in quotas.items() if 0 < q < counts[c]}
    if not partial:
        return {}
    bits = bucket_bits(max(counts.values()))
    hashed = _hash_and_bucket(keys, key_cols, purpose, seed, bits).where(_label_in(label, partial))
    upto = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(q)) for c, q in partial.items()])
    reached = (
        hashed.groupBy(label, "_b").count()
        .withColumn("_upto", F.sum("count").over(upto))
        .where((F.col("_upto") - F.col("count") < quota) & (quota <= F.col("_upto")))
        .collect()
    )
    in_cut = F.lit(False)
    for r in reached:
        in_cut = in_cut | ((F.col(label) == F.lit(r[label])) & (F.col("_b") == F.lit(r["_b"])))
    need = {r[label]: partial[r[label]] - (r["_upto"] - r["count"]) for r in reached}
    needed = F.coalesce(*[F.when(F.col(label) == F.lit(c), F.lit(n)) for c, n in need.items()])
    order = Window.partitionBy(label).orderBy("_h", *key_cols)
    last = hashed.where(in_cut).withColumn("_r", F.row_number().over(order)).where(F.col("_r") == needed)
    return {r[label]: tuple(r[c] for c in ("_h", *key_cols)) for r in last.collect()}


def _require_classes(counts: dict[object, int], what: str) -> None:
    if len(counts) < 2:
        raise SamplingError(f"{what} needs at least two classes, found {len(counts)}")


def undersample(
    df: DataFrame,
    label: str = "fraud",
    key_cols: list[str] | None = None,
    seed: int = DEFAULT_SEED,
    counts: dict[object, int] | None = None,
) -> DataFrame:
    """Keep the smallest class whole and as many rows of every other class,
    drawn uniformly without replacement."""
    key_cols = key_cols or ["row_id"]
    counts = counts if counts is not None else class_counts(df, label)
    _require_classes(counts, "undersampling")
    n_min = min(counts.values())
    quotas = {c: n_min for c in counts}
    marked = mark_first_k(df, label, key_cols, "under", quotas, counts, seed)
    return marked.where(F.col("_selected")).drop("_selected")


def oversample(
    df: DataFrame,
    label: str = "fraud",
    key_cols: list[str] | None = None,
    copy_col: str = "copy_id",
    seed: int = DEFAULT_SEED,
    counts: dict[object, int] | None = None,
) -> DataFrame:
    """Every row once with ``copy_col`` 0, plus draws with replacement from
    each smaller class (``copy_col`` 1, 2, ...) until it matches the largest.

    Draw j of class c picks the row of hash rank ``1 + hash(j) mod n_c``; the
    draws are an equi-join of a generated range with the ranked rows.
    """
    key_cols = key_cols or ["row_id"]
    spark = df.sparkSession
    counts = counts if counts is not None else class_counts(df, label)
    _require_classes(counts, "oversampling")
    n_max = max(counts.values())
    cols = df.columns
    originals = df.withColumn(copy_col, F.lit(0).cast("long"))
    smaller = {c: n for c, n in counts.items() if n < n_max}
    if not smaller:
        return originals.select(*_with_copy(cols, key_cols, copy_col))

    bits = bucket_bits(max(smaller.values()))
    rows = _hash_and_bucket(df.where(_label_in(label, smaller)), key_cols, "over", seed, bits)
    offsets = (
        rows.groupBy(label, "_b")
        .count()
        .withColumn(
            "_offset",
            F.sum("count").over(
                Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .select(label, "_b", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    )
    in_bucket = Window.partitionBy(label, "_b").orderBy("_h", *key_cols)
    ranked = (
        rows.withColumn("_r", F.row_number().over(in_bucket))
        .join(offsets, [label, "_b"])
        .withColumn("_rank", F.col("_offset") + F.col("_r"))
        .drop("_h", "_b", "_r", "_offset")
    )
    copies = None
    for c, n_c in smaller.items():
        deficit = n_max - n_c
        parts = max(spark.sparkContext.defaultParallelism, math.ceil(deficit / 2_000_000))
        draws = spark.range(1, deficit + 1, numPartitions=parts).withColumnRenamed("id", copy_col)
        # The rank follows from the draw's number, so only numbers are shuffled.
        rank = F.lit(1) + F.pmod(seeded_hash(seed, "over", F.lit(str(c)), F.col(copy_col)), F.lit(n_c))
        tasks = math.ceil(deficit / DRAWS_PER_TASK)
        if tasks > 1:
            draws = draws.repartition(max(tasks, spark.sparkContext.defaultParallelism), rank)
        drawn = draws.join(ranked.where(F.col(label) == F.lit(c)), rank == F.col("_rank"))
        copies = drawn if copies is None else copies.unionByName(drawn)
    return originals.select(*_with_copy(cols, key_cols, copy_col)).unionByName(
        copies.select(*_with_copy(cols, key_cols, copy_col))
    )


def _with_copy(cols: list[str], key_cols: list[str], copy_col: str) -> list[str]:
    keys = [c for c in key_cols if c in cols]
    return [*keys, copy_col, *[c for c in cols if c not in keys]]


def balance(
    df: DataFrame,
    strategy: str = "oversample",
    label: str = "fraud",
    key_cols: list[str] | None = None,
    seed: int = DEFAULT_SEED,
    counts: dict[object, int] | None = None,
) -> DataFrame:
    """Oversample (the default) or undersample by name; any other name fails."""
    check_strategy(strategy)
    if strategy == "oversample":
        return oversample(df, label, key_cols, seed=seed, counts=counts)
    return undersample(df, label, key_cols, seed=seed, counts=counts)


def check_strategy(strategy: str) -> None:
    if strategy not in STRATEGIES:
        raise ValueError(f"Unknown strategy: {strategy!r}; expected one of {STRATEGIES}")


def split_quotas(counts: dict[object, int], test_size: float = DEFAULT_TEST_SIZE) -> tuple[dict[object, int], int, int]:
    """Training rows per class for an exact stratified split.

    ``n_test = ceil(test_size * n)`` in double arithmetic. Class c gets
    ``floor(n_c * n_train / n)`` training rows, and the rows still missing go
    one each to the classes with the largest fractional remainder, ties to the
    lower label. Fails where a stratified split is impossible.
    """
    n = sum(counts.values())
    if any(v < 2 for v in counts.values()):
        raise SamplingError("the least populated class has only 1 member; a stratified split needs 2")
    n_test = math.ceil(float(test_size) * float(n))
    n_train = n - n_test
    k = len(counts)
    if n_test < k:
        raise SamplingError(f"test size {n_test} is smaller than the number of classes {k}")
    if n_train < k:
        raise SamplingError(f"train size {n_train} is smaller than the number of classes {k}")
    quotas = {c: (v * n_train) // n for c, v in counts.items()}
    left = n_train - sum(quotas.values())
    order = sorted(counts, key=lambda c: (-((counts[c] * n_train) % n), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas, n_train, n_test


def stratified_split(
    df: DataFrame,
    label: str = "fraud",
    key_cols: list[str] | None = None,
    test_size: float = DEFAULT_TEST_SIZE,
    seed: int = DEFAULT_SEED,
    split_col: str = "split",
    counts: dict[object, int] | None = None,
) -> DataFrame:
    """Tag every row 'train' or 'test'; class shares are kept and the test set
    has exactly ``ceil(test_size * n)`` rows."""
    key_cols = key_cols or ["row_id"]
    counts = counts if counts is not None else class_counts(df, label)
    quotas, _, _ = split_quotas(counts, test_size)
    marked = mark_first_k(df, label, key_cols, "split", quotas, counts, seed)
    return marked.withColumn(
        split_col, F.when(F.col("_selected"), F.lit("train")).otherwise(F.lit("test"))
    ).drop("_selected")
