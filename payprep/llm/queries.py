"""Each operator over the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.llm import filter_audit, importance, labelled, license_scan, mixing, near_duplicates, packing, quality_model, quality_rules, token_counts, toxicity, url_filter, vector_search, warc
from payprep.llm.stages import staged, table
from payprep.session import new_run_dir

# At most so many labelled documents teach a classifier.
QUALITY_EXAMPLES = 8_000
TOXICITY_EXAMPLES = 4_000
# Metadata that the quality model may use beside the text.
METADATA = ("n_chars",)
TOKENIZER = "word_bpe_49k.json"
COUNTED_TOKENIZER = "piece_bpe_32k.model"
MOST_TOKENS = 4096  # longer documents do not fit a model's context
SIMILAR_PERCENT = 75
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def quality_held_out() -> Column:
    return labelled.remainder("doc_id", 3) == 1


def quality_machine(spark: SparkSession, folder: str, docs: DataFrame) -> quality_model.Machine:
    """The quality model, taught by the labels that are not held out."""
    labels = table(spark, folder, "labels")
    return quality_model.train(labelled.sample_labelled(docs, labels, "quality", ~quality_held_out(), QUALITY_EXAMPLES, ("text", *METADATA)), METADATA)


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good text. A third of the labels is held out."""
    docs = table(spark, folder, "documents")
    scored = quality_model.score(docs, quality_machine(spark, folder, docs), METADATA)
    return scored.select("doc_id", quality_held_out().alias("held_out"), "score", "predicted")


def trusted_ratios(spark: SparkSession, folder: str, docs: DataFrame) -> list[float]:
    """How much likelier words are in documents marked as good than in all."""
    trusted = quality_rules.trusted_documents(docs, table(spark, folder, "labels"))
    return quality_rules.log_ratios(trusted, F.col("trusted"))


def judge_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition rules, then how likely each document is in trusted text against the whole corpus."""
    docs = table(spark, folder, "documents")
    return quality_rules.judge(docs, trusted_ratios(spark, folder, docs))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return license_scan.scan(table(spark, folder, "documents"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic. A fifth of the labels is held out."""
    docs = table(spark, folder, "documents")
    held_out = labelled.remainder("doc_id", 5) == 0
    sample = labelled.sample_labelled(docs, table(spark, folder, "labels"), "toxic", ~held_out, TOXICITY_EXAMPLES)
    return toxicity.score(docs, toxicity.train(sample)).select("doc_id", held_out.alias("held_out"), "score", "predicted", "evidence")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = vector_search.quantised(table(spark, folder, "embeddings"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), 5)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a weighted mix of the sources takes from each document."""
    mixed = mixing.mix(table(spark, folder, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"), "source")


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by its URL."""
    return url_filter.judge(table(spark, folder, "pages"), URL_RULES)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048, with a checksum of each piece."""
    return packed(table(spark, folder, "documents"))


def packed(docs: DataFrame) -> DataFrame:
    """The pieces of all documents in their sequences.

    Packing only needs lengths. They are written first, since a task that
    encodes and packs at once keeps two Python processes in memory.
    """
    pieces = packing.tokenised(docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return packing.pack(staged(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), SIMILAR_PERCENT)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, make the archives readable by offset, and read them back."""
    return warc.archive_and_read(table(spark, folder, "pages"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five document filters remove from each source, in every order of the filters."""
    out = new_run_dir(spark, "filter-audit")
    return filter_audit.audit(spark, f"{folder.rstrip('/')}/documents.parquet", table(spark, folder, "labels"), out)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The length of every document in bytes and in tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], COUNTED_TOKENIZER), MOST_TOKENS)


def resample_to_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that reads most like the benchmark, drawn with some chance."""
    return importance.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"), percent=10, seed=2024)
