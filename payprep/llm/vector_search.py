"""Exact nearest vectors by inner product, with a bit-sliced index.

Vectors are cut into blocks of rows. A block keeps, for every component, one
bitmap per binary digit, in which bit r belongs to row r. A query multiplies
and adds whole bitmaps, so one machine word carries 64 rows, and ends with the
scores of all rows, again one bitmap per digit. The best rows are then picked
from the most significant digit downward; rows that stay equal to the last one
picked are told apart by their id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.stages import staged

BLOCK_ROWS = 1 << 15
QUERY_ROWS = 1 << 9


def bit_slices(vectors: np.ndarray) -> np.ndarray:
    """(component, digit, word) bitmaps of whole numbers, raised alike so that none is negative."""
    low = int(vectors.min(initial=0))
    raised = (vectors - low).astype(np.uint64)
    digits = max(1, int(raised.max(initial=0)).bit_length())
    words = -(-len(vectors) // 64)
    bits = np.zeros((vectors.shape[1], digits, words * 64), dtype=np.uint8)
    for d in range(digits):
        bits[:, d, : len(vectors)] = ((raised >> np.uint64(d)) & np.uint64(1)).T
    return np.packbits(bits, axis=-1, bitorder="little").view(np.uint64)


def scores(slices: np.ndarray, turned: np.ndarray, query: np.ndarray) -> list[np.ndarray]:
    """Bitmaps, least significant first, of an order-preserving score of every row.

    A factor is written as a sum of positive and negative powers of two, with
    as few as possible. For each power the component's digits join the columns
    of their place; for a negative one they are turned round, which adds the
    same amount to every row. Adders then reduce every column to one bitmap,
    carrying into the next.
    """
    columns: list[list[np.ndarray]] = []
    for component, opposite, factor in zip(slices, turned, query.tolist(), strict=True):
        shift = 0
        while factor:
            if factor & 1:
                sign = 2 - (factor & 3)
                factor -= sign
                while len(columns) < shift + len(component):
                    columns.append([])
                for digit, bitmap in enumerate(component if sign > 0 else opposite):
                    columns[shift + digit].append(bitmap)
            factor >>= 1
            shift += 1
    out, place = [], 0
    while place < len(columns):
        column = columns[place]
        while len(column) > 1:
            if place + 1 == len(columns):
                columns.append([])
            a, b = column.pop(), column.pop()
            either = a ^ b
            if column:
                c = column.pop()
                columns[place + 1].append((a & b) | (either & c))
                # The new sum waits behind the others, so bitmaps in use stay few.
                column.insert(0, either ^ c)
            else:
                columns[place + 1].append(a & b)
                column.append(either)
        out.append(column[0] if column else np.zeros(slices.shape[-1], dtype=np.uint64))
        place += 1
    return out


def top_rows(digits: list[np.ndarray], rows: np.ndarray, k: int) -> np.ndarray:
    """Indices of at least the k best of the rows set in ``rows``; more only where the last are equal."""
    sure, equal = np.zeros_like(rows), rows.copy()
    for bitmap in reversed(digits):
        better = equal & bitmap
        n = int(np.bitwise_count(sure | better).sum())
        if n <= k:
            sure |= better
            equal &= ~bitmap
            if n == k:
                equal[:] = 0
                break
        else:
            equal = better
    return np.flatnonzero(np.unpackbits((sure | equal).view(np.uint8), bitorder="little"))


def search_block(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best rows of a block for each query, without the query's own; ties to the smaller id."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    slices = bit_slices(vectors)
    turned = ~slices
    everything = np.packbits(np.arange(slices.shape[-1] * 64) < len(ids), bitorder="little").view(np.uint64)
    found: list[tuple[np.ndarray, ...]] = []
    for query_id, query in zip(query_ids, queries, strict=True):
        rows = everything.copy()
        for own in range(*np.searchsorted(ids, [query_id, query_id + 1])):
            rows[own // 64] &= ~(np.uint64(1) << np.uint64(own % 64))
        best = top_rows(scores(slices, turned, query), rows, k)
        exact = vectors[best] @ query
        best_first = np.lexsort((best, -exact))[:k]
        found.append((np.full(len(best_first), query_id), ids[best[best_first]], exact[best_first]))
    merged = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
    return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), merged, strict=True)))


def _matrix(lists: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(lists), width), dtype=np.int64)
    for i, v in enumerate(lists):
        out[i, : len(v)] = v
    return out


def quantised(embeddings: DataFrame, factor: int = 256) -> DataFrame:
    """(vec_id, vector): each component times ``factor``, rounded down.

    Leaves out vectors that are null or hold null, NaN or infinite components.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    whole = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return embeddings.where(F.coalesce(whole, F.lit(False))).select("vec_id", F.transform(x, lambda v: F.floor(v * factor)).alias("vector"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query its k best other vectors.

    Both tables hold (vec_id, vector) with whole numbers. Every block of
    vectors meets every block of queries once; only the k best rows of each
    meeting go on. Shorter vectors count as filled up with zeros. Repeated
    rows of an id are candidates each, but never for a query of that id.
    """
    vectors = staged(vectors, "vectors")
    queries = staged(queries, "queries")
    n, width = vectors.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-queries.count() // QUERY_ROWS) or 1
    numbered = vectors.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
    asked = queries.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(query_blocks)).alias("query_block"))
    left = numbered.withColumn("query_block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))).withColumn("query", F.lit(False))
    right = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumn("query", F.lit(True))

    def meet(rows: pd.DataFrame) -> pd.DataFrame:
        asked = rows["query"].to_numpy(bool)
        matrix, ids = _matrix(rows["vector"], width), rows["vec_id"].to_numpy(np.int64)
        return search_block(ids[~asked], matrix[~asked], ids[asked], matrix[asked], k)

    found = left.unionByName(right).groupBy("block", "query_block").applyInPandas(meet, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
