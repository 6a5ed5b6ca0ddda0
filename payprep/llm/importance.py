"""Drawing documents that look like a target collection.

Words, or runs of them, fall into hashed buckets. Counted over the corpus and
over the target, the buckets tell how much likelier each is in the target. A
document's weight is the mean of that over its features, and documents are
drawn without replacement by adding noise to the weights and taking the highest.

Texts of a batch are joined with a byte that no word holds, so that one pass
finds the words of all of them. Every number is whole from the gains on, so
the draw does not depend on how the documents are spread over tasks.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.stages import staged
from payprep.llm.words import slices

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SEPARATOR = b"\x00"
SLICE_BYTES = 1 << 20


def features(texts: pa.Array, buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of every run of 1 to ``longest`` words, and each text's number of words."""
    parts = texts.cast(pa.binary()).fill_null(b"").to_pylist()
    joined = SEPARATOR.join(parts).lower()  # bytes lower-case A-Z only
    found = [(m.start(), m.group()) for m in WORD.finditer(joined)]
    starts, words = zip(*found, strict=True) if found else ((), ())
    begins = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    text_of = np.searchsorted(begins, np.array(starts, np.int64), side="right") - 1
    hashes = list(map(zlib.crc32, words))
    of, values = [text_of], [np.array(hashes, np.int64)]
    following = [b" " + w for w in words] if longest > 1 else []
    for run in range(1, longest):
        hashes = list(map(zlib.crc32, following[run:], hashes))  # goes on where the shorter run ended
        inside = text_of[run:] == text_of[: len(hashes)]
        of.append(text_of[run:][inside])
        values.append(np.array(hashes, np.int64)[inside])
    return np.concatenate(of), np.concatenate(values) % buckets, np.bincount(text_of, minlength=len(parts))


def bucket_counts(texts: DataFrame, buckets: int, longest: int) -> np.ndarray:
    """How many features of all rows of (text) fall into each bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for part in slices(batches, most=SLICE_BYTES):
            counts += np.bincount(features(part.column("text"), buckets, longest)[1], minlength=buckets)
        held = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.int32()), pa.array(counts[held])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for row in texts.select("text").mapInArrow(run, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the log of how much likelier each bucket is in the target, rounded down."""
    in_corpus, in_target, n = int(corpus.sum()), int(target.sum()), len(corpus)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (in_corpus + n) / ((s + 1) * (in_target + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def weighed(docs: DataFrame, gain: np.ndarray, longest: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight); a text without words has weight 0."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, most=SLICE_BYTES):
            of, bucket, n_words = features(part.column("text"), len(gain), longest)
            total = np.zeros(part.num_rows, np.int64)
            np.add.at(total, of, gain[bucket])
            n = np.bincount(of, minlength=part.num_rows)
            columns = [part.column("doc_id"), *(pa.array(c, pa.int64()) for c in (n_words, n, total // np.maximum(n, 1)))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_features", "weight"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_words long, n_features long, weight long")


def noise(doc_id: F.Column, seed: int) -> F.Column:
    """A whole number of Gumbel distribution, in thousandths, that depends on seed and id alone."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    u = (F.conv(digits, 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    return F.floor(-1000 * F.ln(-F.ln(u)))


def ranked(rows: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add ``rank`` to the ``percent`` highest scores among rows of ``least_words`` words or more.

    Scores are whole numbers of a narrow range, so counting the rows of each
    gives the rank at which it begins. Only rows of equal score are sorted
    together, and the noise in the scores keeps these few.
    """
    able = F.col("n_words") >= least_words
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    levels = staged(
        rows.where(able).groupBy("score").agg(F.count("*").alias("n")).withColumn("before", F.coalesce(F.sum("n").over(higher), F.lit(0))), "levels"
    )
    drawn = percent * (levels.agg(F.sum("n")).first()[0] or 0) // 100
    reached = levels.where(F.col("before") < drawn)
    lowest = reached.agg(F.min("score")).first()[0]
    if lowest is None:
        return rows.withColumn("rank", F.lit(None).cast("long"))
    high = able & (F.col("score") >= lowest)
    in_level = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(in_level)
    top = rows.where(high).join(F.broadcast(reached.select("score", "before")), "score").withColumn("rank", rank)
    top = top.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return top.select(*rows.columns, "rank").unionByName(rows.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 0) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every document.

    ``rank`` counts the drawn documents from 1, highest score first, ties to
    the smaller id; it is null for the others. ``target`` holds texts like
    those wanted. A null or empty text has no features and weight 0. Rows of
    one id are weighed and drawn each for itself. Other columns are left out.
    """
    gain = gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest))
    scored = weighed(docs, gain, longest).withColumn("score", F.col("weight") + noise(F.col("doc_id"), seed))
    return ranked(staged(scored, "weighed"), percent, least_words).select("doc_id", "n_features", "weight", "score", "rank")
