"""Streaming jobs over the live payment feed.

The feed delivers some payment events twice, and files can land in any order:
parallel writers finish when they finish. Deduplication therefore remembers
every event id and never drops an event for being late. The ids are kept in
Spark's state store, partitioned by id, and grow with the feed; a session that
runs a long feed should keep state on disk by setting
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.

Every job checkpoints its progress and state in a folder the caller names,
so a restart neither loses nor repeats events. ``run_to_completion`` drives
a query over everything available now, which is how the jobs are tested and
how a scheduled catch-up run uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from payprep.config import STEP_EPOCH
from payprep.functions import is_missing, nan_to_null
from payprep.operators import features as feat
from payprep.sources.staging import latest_staged, stage_once

# Days after its day starts by which an event must have arrived to be on time.
ON_TIME_DAYS = 3


def as_glob(path: str) -> str:
    """A glob matching exactly ``path``, file or folder.

    File stream sources take folders or globs; wrapping the last character in
    brackets lets one landed Parquet file be a source too.
    """
    path = path.rstrip("/")
    if any(ch in path for ch in "*?[{"):
        return path
    return f"{path[:-1]}[{path[-1]}]"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed (a Parquet folder whose new files are new deliveries) as a stream."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(as_glob(path))


def dedup_events(feed: DataFrame, key: str = "event_id") -> DataFrame:
    """Each event once, as first delivered, however late or out of order it lands."""
    return feed.dropDuplicates([key])


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")


def latest_report(counts: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Bring a running report up to date and return it as of the last batch.

    Each batch writes the whole report to a folder of its own beside the
    progress. So a run that finds nothing new returns the last one, and a batch
    that is repeated after a stop changes nothing.
    """
    spark, reports = counts.sparkSession, f"{checkpoint_dir.rstrip('/')}/reports"

    def keep(report: DataFrame, batch: int) -> None:
        stage_once(report, f"{reports}/{batch:012d}")

    query = (
        counts.writeStream.foreachBatch(keep)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("complete")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    last = latest_staged(spark, reports)
    return spark.read.schema(counts.schema).parquet(last) if last else spark.createDataFrame([], counts.schema)


def dedup_to_table(feed: DataFrame, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Append each distinct event to a Parquet table; return the table."""
    query = (
        dedup_events(feed)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return feed.sparkSession.read.parquet(table_dir)


def class_distribution_stream(feed: DataFrame, checkpoint_dir: str, label: str = "fraud") -> DataFrame:
    """Running class counts over distinct events; the result after the last batch.

    The count table is small (one row per label), so it is kept in complete
    mode: every batch emits the whole, updated report.
    """
    counts = (
        dedup_events(feed)
        .where(F.col(label).isNotNull())
        .groupBy(label)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    result = latest_report(counts, checkpoint_dir)
    # The report has one row per label, so this global window is tiny.
    total = F.sum("n").over(Window.partitionBy())
    return result.select(
        F.col(label),
        F.when(F.col(label) == 1, F.lit("Fraud")).otherwise(F.lit("Legitimate")).alias("tag"),
        F.col("n"),
        (F.col("n") * F.lit(100.0) / total).alias("pct"),
    )


def on_time(step: str = "step", arrival: str = "arrival_ts") -> F.Column:
    """True if the event arrived before the start of day ``step + ON_TIME_DAYS``."""
    deadline = F.timestamp_add(
        "DAY", F.col(step) + F.lit(ON_TIME_DAYS), F.to_timestamp_ntz(F.lit(STEP_EPOCH))
    )
    return F.col(arrival) < deadline


def daily_counts_with_late(feed: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Per day: on-time events, frauds and amount, and late events apart.

    Lateness is a property of the event (its day and its arrival time), so the
    result does not depend on how the feed is batched.
    """
    events = dedup_events(feed).where(F.col("step").isNotNull()).withColumn("_on_time", on_time())
    counts = events.groupBy("step").agg(
        F.count_if(F.col("_on_time")).alias("n_events"),
        F.count_if(F.col("_on_time") & (F.col("fraud") == 1)).alias("n_fraud"),
        F.sum(F.when(F.col("_on_time"), nan_to_null(F.col("amount")))).alias("amount"),
        F.count_if(~F.col("_on_time")).alias("n_late"),
    )
    return latest_report(counts, checkpoint_dir)


def null_profile_stream(feed: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Running missing-value counts per column over every delivered row."""
    fields = feed.schema.fields
    counts = feed.agg(
        *[F.count_if(is_missing(F.col(f.name), f.dataType)).alias(f.name) for f in fields]
    )
    result = latest_report(counts, checkpoint_dir)
    stacked = result.select(
        F.explode(
            F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).alias("n_null")) for f in fields])
        ).alias("r")
    ).select("r.column_name", "r.n_null")
    return stacked.where(F.col("n_null") > 0)


def encode_scale_stream(
    feed: DataFrame,
    vocab: DataFrame,
    scaler: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    categorical: tuple[str, ...] = ("age", "gender", "category"),
) -> DataFrame:
    """Encode and scale arriving rows with stored state; append them to a table.

    The stored vocabulary and scaler are read once when the query starts; the
    vocabulary is a static side of a stream-static broadcast join. A value
    missing from the vocabulary fails the query.
    """
    local_vocab, size = feat.materialize_small(vocab)
    stats = {r["column_name"]: (r["mean"], r["scale"]) for r in scaler.collect()}
    encoded = feat.scale(feat.encode(feed, local_vocab, categorical, True, size), stats)
    query = (
        encoded.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return feed.sparkSession.read.parquet(table_dir)


def score_stream(
    feed: DataFrame,
    model,
    vocab: DataFrame,
    vocab_size: int,
    stats: dict[str, tuple[float, float]],
    features: list[str],
    table_dir: str,
    checkpoint_dir: str,
    categorical: tuple[str, ...] = ("age", "gender", "category"),
    key: str = "event_id",
) -> DataFrame:
    """Score each distinct event once with a model loaded before the query starts.

    Rows are encoded with the stored state; gaps never stop scoring (see
    :func:`payprep.plans.model.fill_features`). Scores are appended to a
    Parquet table with exactly-once file-sink semantics.
    """
    from payprep.plans.model import fill_features, score

    events = dedup_events(feed)
    encoded = feat.scale(feat.encode(events, vocab, categorical, False, vocab_size), stats)
    scored = score(model, fill_features(encoded.select(key, *features), features)).select(key, "score")
    query = (
        scored.writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    run_to_completion(query)
    return feed.sparkSession.read.parquet(table_dir)
