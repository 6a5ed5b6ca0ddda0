"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: str, folds: int) -> Column:
    """A document's fold: the CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def sample_labelled(docs: DataFrame, labels: DataFrame, label: str, where: Column, most: int, columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """(label, *columns) of at most ``most`` labelled documents for which ``where`` holds.

    Documents are drawn by a hash of their id, so reruns draw the same. Only
    ids and labels are broadcast, ``most`` of them at the most.
    """
    chosen = (
        labels.where(where & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id", F.lit(label)), "doc_id")
        .limit(most)
    )
    return docs.select("doc_id", *columns).join(F.broadcast(chosen), "doc_id").select("doc_id", "label", *columns)
