"""Stable, unique row ids for a table that has no key.

A payment table may hold identical rows, so an id cannot be a hash of the row
alone, and ``monotonically_increasing_id`` changes with partitioning. Here
each row falls in one of 2**24 buckets by the top bits of its hash; within its
bucket the rows are ordered by hash and value and numbered. Identical rows
stand next to each other and get consecutive numbers.

That takes one shuffle and one sort of the rows, in tasks of bounded size, and
only of the columns that are asked for. A row repeated very often
would send all its copies to one task, so rows are first counted by a short
prefix of their hash. Where a prefix holds far more rows than others, identical
rows are counted instead (one group row each) and expanded again after they
have been given a range of ids as long as their count.

The id is ``bucket * 2**39 + offset``: unique by construction (no hash
collision can merge two rows), a 64-bit integer, and the same set of
(row, id) pairs for any order or partitioning of the input, because it
depends only on the row values and on which other rows are present.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BITS = 24
OFFSET_BITS = 39
# Hash prefixes by which rows are counted to find those repeated very often.
CELL_BITS = 14
# Rows beyond the average by which a prefix counts as holding such a row.
MANY_COPIES = 100_000
# Copies of one distinct row expanded by one generator row.
EXPANSION_CHUNK = 100_000
# Rows that one task sorts.
ROWS_PER_TASK = 500_000


def assign_row_ids(df: DataFrame, id_col: str = "row_id", cols: list[str] | None = None) -> DataFrame:
    """Return ``id_col`` (bigint) and ``cols``, by default all columns, unchanged.

    Identical rows get distinct ids. Output rows are the input rows exactly,
    as many times as they occur. Ids follow from whole rows, so a row has the
    same one whichever ``cols`` are returned.
    """
    cols = list(df.columns) if cols is None else cols
    hashed = df.select(*cols, F.xxhash64(*df.columns).alias("_h"))
    cell = F.shiftrightunsigned("_h", 64 - CELL_BITS)
    sizes = hashed.groupBy(cell.alias("cell")).count()
    n_rows = sizes.agg(F.sum("count")).first()[0] or 0
    # The bound grows with the table, so the list of prefixes stays short.
    bound = 2 * (n_rows >> CELL_BITS) + max(MANY_COPIES, n_rows // 1000)
    crowded = [r["cell"] for r in sizes.where(F.col("count") > bound).collect()] if n_rows > bound else []
    if not crowded:
        return _number_rows(hashed, id_col, cols, n_rows)
    repeated = cell.isin(crowded)
    return _number_rows(hashed.where(~repeated), id_col, cols, n_rows).unionByName(
        _number_groups(hashed.where(repeated), id_col, cols)
    )


def _with_bucket(hashed: DataFrame) -> DataFrame:
    return hashed.withColumn("_bucket", F.shiftrightunsigned(F.col("_h"), 64 - BUCKET_BITS))


def _row_id(offset: F.Column) -> F.Column:
    fits = F.when(offset < F.lit(1 << OFFSET_BITS), offset)
    return F.shiftleft(F.col("_bucket"), OFFSET_BITS) + F.coalesce(
        fits, F.raise_error(F.lit("row id range of a hash bucket overflowed")).cast("long")
    )


def _number_rows(hashed: DataFrame, id_col: str, cols: list[str], n_rows: int) -> DataFrame:
    """Number the rows of each bucket one by one."""
    tasks = math.ceil(n_rows / ROWS_PER_TASK)
    rows = _with_bucket(hashed)
    if tasks > 1:
        # A number of tasks of its own: Spark joins small partitions by their compressed size.
        rows = rows.repartition(max(tasks, hashed.sparkSession.sparkContext.defaultParallelism), "_bucket")
    # Ordering by the full hash first compares longs almost always; the row
    # values only break the rare tie between different rows of equal hash.
    place = F.row_number().over(Window.partitionBy("_bucket").orderBy("_h", *cols))
    return rows.withColumn("_place", place).select(_row_id(F.col("_place").cast("long") - 1).alias(id_col), *cols)


def _number_groups(hashed: DataFrame, id_col: str, cols: list[str]) -> DataFrame:
    """The same numbers for rows that repeat very often, without bringing their copies together."""
    distinct = _with_bucket(hashed.groupBy("_h", *cols).agg(F.count(F.lit(1)).alias("_n")))
    in_bucket = Window.partitionBy("_bucket").orderBy("_h", *cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = distinct.withColumn("_start", F.sum("_n").over(in_bucket) - F.col("_n"))
    # A row repeated more than a chunk is spread over tasks before it is expanded.
    chunks = ranked.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_n") - 1) / EXPANSION_CHUNK)))
    ).repartition("_h", "_chunk")
    expanded = chunks.withColumn(
        "_copy",
        F.explode(
            F.sequence(
                F.col("_chunk") * EXPANSION_CHUNK,
                F.least(F.col("_n"), (F.col("_chunk") + 1) * EXPANSION_CHUNK) - 1,
            )
        ),
    )
    return expanded.select(_row_id(F.col("_start") + F.col("_copy")).alias(id_col), *cols)
