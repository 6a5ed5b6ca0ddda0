"""From crawled documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before it kept, is written as
Parquet, and is read again by the next, so a run can go on from the last
complete stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.llm import mixing, near_duplicates, quality_model, quality_rules, queries
from payprep.llm.stages import staged, table


def whole(docs: DataFrame, *columns: str) -> DataFrame:
    """Each document as one column beside those to work on, so that no result can take the name of another column."""
    return docs.select(F.struct("*").alias("document"), *columns)


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop what the quality classifier takes for bad text."""
    machine = queries.quality_machine(spark, sf_dir, docs)
    return quality_model.score(whole(docs, "text", *queries.METADATA), machine, queries.METADATA, ("document",)).where("predicted = 1").select("document.*")


def by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat themselves or read unlike trusted text."""
    ratios = queries.trusted_ratios(spark, sf_dir, docs)
    return quality_rules.judge(whole(docs, "text"), ratios, columns=("document",)).where("kept").select("document.*")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies, that of the smallest doc_id.

    Ids can be missing or repeated, so rows are compared by a number of their
    own. It is written with them, as it would differ if computed again.
    """
    rows = staged(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("doc_id")), "rows")
    groups = staged(near_duplicates.near_duplicates(rows.select("doc_id", "document.text"), queries.SIMILAR_PERCENT), "groups")
    first = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "doc_id")
    ranked = groups.join(rows.select("doc_id", first.alias("first")), "doc_id")
    kept = ranked.groupBy("component_id").agg(F.min_by("doc_id", "first").alias("doc_id"))
    removed = staged(groups.select("doc_id").join(kept, "doc_id", "left_anti"), "removed")
    return near_duplicates.without(rows, removed).select("document.*")


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their weights; a document can occur up to three times."""
    return mixing.mixed_documents(docs, queries.SOURCE_WEIGHTS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences."""
    return queries.packed(docs)


STAGES = [
    ("quality classifier", good_text),
    ("quality rules", by_rules),
    ("near duplicates", without_near_copies),
    ("source mixing", mixed),
    ("sequence packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
