"""Exact modes and medians that stay distributed at any size.

No task ever holds all distinct values of a column. Modes come from one
grouped count with a distributed top-1. Medians come from an exact selection
that narrows the value range with approximate quantiles until the few
remaining distinct values can be ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Distinct values up to which the final exact ranking of a narrowed range runs.
RANKING_DISTINCT_LIMIT = 200_000

# Accuracy of the approximate quantiles used to narrow a range (rank error 1/accuracy).
NARROWING_ACCURACY = 10_000


def exact_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value per string column; ties go to the smallest value.

    Strings compare in binary order, which is Spark's own string order.
    An all-null column has mode ``None``.
    """
    return grouped_modes(df, cols) if cols else {}


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of the non-null values of each numeric column.

    An even count gives the mean of the two middle values; an all-null column
    gives ``None``. NaN must already be null. All columns are searched in the
    same passes: one estimates a narrow range around each median, one counts
    exactly, and one ranks the few values in between.
    """
    if not cols:
        return {}
    x = {c: F.col(c).cast("double") for c in cols}
    margin = 3.0 / NARROWING_ACCURACY
    around = [0.5 - margin, 0.5 + margin]
    seen = df.agg(*[F.struct(F.count(v).alias("n"), F.percentile_approx(v, around, NARROWING_ACCURACY).alias("around")) for v in x.values()]).first()
    sizes = {c: s["n"] for c, s in zip(cols, seen, strict=True)}
    ends = {c: s["around"] for c, s in zip(cols, seen, strict=True) if s["n"]}
    medians: dict[str, float | None] = dict.fromkeys(cols)
    if not ends:
        return medians

    # Exact counts tell whether the middle lies between the estimates.
    counts = df.agg(*[F.struct(F.count_if(x[c] < lo).alias("below"), F.count_if(x[c].between(lo, hi)).alias("inside")) for c, (lo, hi) in ends.items()]).first()
    ranks: dict[str, tuple[int, int]] = {}
    for (c, (lo, hi)), counted in zip(ends.items(), counts, strict=True):
        first, second = (k - counted["below"] for k in ((sizes[c] - 1) // 2, sizes[c] // 2))
        held = first >= 0 and second < counted["inside"]
        if held and lo == hi:
            medians[c] = lo
        elif held and counted["inside"] <= RANKING_DISTINCT_LIMIT:
            ranks[c] = first, second
        else:
            medians[c] = _median_by_selection(df.select(x[c].alias("x")))
    if ranks:
        near = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.when(x[c].between(*ends[c]), x[c]).alias("x")) for c in ranks]))
        freq = df.select(near.alias("p")).select("p.*").where("x is not null").groupBy("c", "x").count()
        upto = freq.withColumn("upto", F.sum("count").over(Window.partitionBy("c").orderBy("x")))
        picks = [
            F.min(F.when(F.col("upto") > F.coalesce(*[F.when(F.col("c") == c, k[i]) for c, k in ranks.items()]), F.col("x"))).alias(f"r{i}")
            for i in (0, 1)
        ]
        medians |= {r["c"]: (r["r0"] + r["r1"]) / 2.0 for r in upto.groupBy("c").agg(*picks).collect()}
    return medians


def grouped_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Modes of several string columns with one grouped count.

    Each row becomes (column, value) pairs; partial aggregation counts them
    inside each task, so a value held by a large share of rows sends one row
    per task, and a column with a billion distinct values is spread over the
    shuffle rather than held in one buffer.
    """
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("k"), F.col(c).cast("string").alias("v")) for c in cols])
        ).alias("p")
    ).select("p.k", "p.v").where(F.col("v").isNotNull())
    counts = pairs.groupBy("k", "v").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("k").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("v"))).alias("m"))
    found = {r["k"]: r["m"]["v"] for r in best.collect()}
    return {c: found.get(c) for c in cols}


def _median_by_selection(values: DataFrame) -> float | None:
    values = values.where(F.col("x").isNotNull())
    n = values.count()
    if n == 0:
        return None
    k_lo, k_hi = (n - 1) // 2, n // 2
    lo_val, hi_val = kth_values(values, "x", [k_lo, k_hi], n)
    return (lo_val + hi_val) / 2.0


def kth_values(values: DataFrame, col: str, ranks: list[int], n: int) -> list[float]:
    """Values at the given 0-based ranks of the sorted non-null column.

    The search keeps a value window [lo, hi] known to contain every wanted rank,
    and the count of values below it. While the window holds too many distinct
    values, approximate quantiles of the window give a narrower one, which is
    verified by exact counts (and widened if the estimate missed). The values
    of the final window are ranked exactly.
    """
    x = F.col(col)
    lo: float | None = None
    hi: float | None = None
    below = 0
    n_window = n
    k_min, k_max = min(ranks), max(ranks)
    while True:
        window = _in_range(values, col, lo, hi)
        d_window = window.agg(F.approx_count_distinct(x)).first()[0]
        if d_window <= RANKING_DISTINCT_LIMIT:
            return _rank_exactly(window, col, [k - below for k in ranks])
        margin = 3.0 / NARROWING_ACCURACY
        while True:
            q_lo = max(0.0, (k_min - below) / n_window - margin)
            q_hi = min(1.0, (k_max - below + 1) / n_window + margin)
            new_lo, new_hi = window.agg(
                F.percentile_approx(x, [q_lo, q_hi], NARROWING_ACCURACY)
            ).first()[0]
            counts = window.agg(
                F.count_if(x < F.lit(new_lo)).alias("below"),
                F.count_if((x >= F.lit(new_lo)) & (x <= F.lit(new_hi))).alias("inside"),
            ).first()
            new_below = below + counts["below"]
            if new_below <= k_min and new_below + counts["inside"] > k_max:
                break
            margin *= 4
        if new_lo == new_hi:
            return [float(new_lo)] * len(ranks)
        if counts["inside"] >= n_window:
            # No progress is possible by narrowing; rank the window as it is.
            return _rank_exactly(window, col, [k - below for k in ranks])
        lo, hi, below, n_window = new_lo, new_hi, new_below, counts["inside"]


def _in_range(values: DataFrame, col: str, lo: float | None, hi: float | None) -> DataFrame:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (F.col(col) >= F.lit(lo))
    if hi is not None:
        cond = cond & (F.col(col) <= F.lit(hi))
    return values.where(cond)


def _rank_exactly(window: DataFrame, col: str, ranks: list[int]) -> list[float]:
    # At most RANKING_DISTINCT_LIMIT (value, count) rows reach this single
    # ordered window; the running total locates each wanted rank.
    freq = window.groupBy(col).count()
    cum = freq.withColumn(
        "upto",
        F.sum("count").over(
            Window.orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )
    picks = cum.agg(
        *[
            F.min(F.when(F.col("upto") > F.lit(k), F.col(col))).alias(f"r{i}")
            for i, k in enumerate(ranks)
        ]
    ).first()
    return [float(picks[f"r{i}"]) for i in range(len(ranks))]
