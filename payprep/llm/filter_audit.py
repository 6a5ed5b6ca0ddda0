"""What each of several filters removes, in every order in which they can run.

Which filters a document fails is a set, kept as a mask of bits. Counted by
part and mask, the documents give every figure of the audit, whatever the order.

One filter removes texts that a smaller id holds already, so its verdict can
change while files arrive. Files are therefore read as a stream. A state keyed
by text holds the document with the smallest id so far. When a smaller id
arrives, the earlier document's mask is taken back from the counters and the
document is counted as a copy. A later run over new files goes on from there.

The state is a table of changes, one part for each micro-batch, in which the
smallest id of a text is the one that counts. So it may outgrow any memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payprep.sources.staging import stage_once, staged_copies
from payprep.streaming.feed import as_glob, run_to_completion

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#$%&*|]")
NOT_CAPITAL = bytes(b for b in range(256) if not 65 <= b <= 90)

KIND = ("part", "mask", "good", "toxic")
COUNTERS = "part string, mask int, good boolean, toxic boolean, n long, n_first long"
FIRST = "struct<doc_id: bigint, part: string, mask: int, good: boolean, toxic: boolean>"
CHANGES = f"text_key binary, first {FIRST}, before {FIRST}"
REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def failed(text: str) -> int:
    """The mask of the filters A to D that a text fails."""
    words = WORD.findall(text)
    return (
        (len(words) < 50)
        | (100 * len(set(words)) < 65 * len(words)) << 1
        | (100 * len(text.encode().translate(None, NOT_CAPITAL)) > 5 * len(text)) << 2
        | (SYMBOL.search(text) is not None) << 3
    )


def judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text_key, doc_id, part, mask, good, toxic): each text shrunk to a digest and its failures."""

    @F.arrow_udf("int")
    def mask(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in columns:
            yield pa.array((failed(t.as_py()) for t in texts), pa.int32())

    text = F.coalesce(F.col("text"), F.lit(""))
    # A missing id counts as larger than all others.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id")
    slim = docs.select(doc_id, F.coalesce("source", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_key"), mask(text).alias("mask"))
    flags = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    joined = slim.join(flags, "doc_id", "left")
    return joined.select("text_key", "doc_id", "part", "mask", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")))


def changed(state: DataFrame, arrived: DataFrame) -> DataFrame:
    """Texts whose document with the smallest id is a new one, and the one ``before`` it."""
    new = arrived.select("text_key", F.struct("doc_id", *KIND).alias("first"), F.lit(None).cast(FIRST).alias("before"))
    old = state.select("text_key", "first", F.col("first").alias("before"))
    smallest = old.unionByName(new).groupBy("text_key").agg(F.min("first").alias("first"), F.min("before").alias("before"))
    return smallest.where(F.col("before").isNull() | (F.col("first") < F.col("before")))


def count_stream(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """Bring the counters in ``folder`` up to date with a stream of documents; return them.

    ``n`` counts documents and ``n_first`` those with the smallest id of their
    text. Each micro-batch stages what it finds under its number, so one that
    is repeated after a stop counts once.
    """
    spark = docs.sparkSession

    def so_far(name: str, schema: str, before: str = "~") -> DataFrame:
        copies = [c for c in staged_copies(spark, f"{folder}/{name}") if c.split("/")[-2] < before]
        return spark.read.schema(schema).parquet(*copies) if copies else spark.createDataFrame([], schema)

    def take_in(batch: DataFrame, number: int) -> None:
        turn = f"{number:012d}"
        arrived = stage_once(judged(batch, labels), f"{folder}/documents/{turn}")
        stage_once(arrived.groupBy(*KIND).agg(F.count("*").alias("n"), F.lit(0).cast("long").alias("n_first")), f"{folder}/totals/{turn}")
        stage_once(changed(so_far("changes", CHANGES, turn), arrived), f"{folder}/changes/{turn}")

    query = docs.writeStream.foreachBatch(take_in).option("checkpointLocation", f"{folder}/progress").trigger(availableNow=True).start()
    run_to_completion(query)
    changes = so_far("changes", CHANGES)
    counted = changes.select("first.*", F.lit(1).alias("by")).unionByName(changes.where("before is not null").select("before.*", F.lit(-1).alias("by")))
    firsts = counted.groupBy(*KIND).agg(F.lit(0).cast("long").alias("n"), F.sum("by").alias("n_first"))
    return so_far("totals", COUNTERS).unionByName(firsts).groupBy(*KIND).agg(F.sum("n").alias("n"), F.sum("n_first").alias("n_first"))


def report(counters: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step, from the counters."""
    orders = ["".join(p) for p in permutations(FILTERS)]
    steps = pd.DataFrame([(order, step + 1) for order in orders for step in range(len(order))], columns=["filter_order", "step"])
    own = np.array([1 << FILTERS.index(order[step - 1]) for order, step in steps.itertuples(index=False)])
    earlier = np.array([sum(1 << FILTERS.index(f) for f in order[: step - 1]) for order, step in steps.itertuples(index=False)])
    masks = np.arange(1 << len(FILTERS))
    fails, lost = (masks & own[:, None]) != 0, (masks & earlier[:, None]) != 0
    removes = fails & ~lost
    only = masks == own[:, None]

    def of_part(key: tuple[str], rows: pd.DataFrame) -> pd.DataFrame:
        def per_mask(chosen: pd.DataFrame) -> np.ndarray:
            counts = np.zeros(len(masks), np.int64)
            np.add.at(counts, chosen["mask"], chosen["n_first"])
            np.add.at(counts, chosen["mask"] | COPY, chosen["n"] - chosen["n_first"])
            return counts

        n = per_mask(rows)
        removed = removes @ n
        in_all = np.bincount(own, removed).astype(np.int64)
        return steps.assign(
            part=key[0], kept=(~fails & ~lost) @ n, removed=removed, redundant=(fails & lost) @ n, unique_fails=only @ n,
            good_lost=removes @ per_mask(rows[rows["good"]]), toxic_lost=removes @ per_mask(rows[rows["toxic"]]), shapley=in_all[own],
        )

    return counters.groupBy("part").applyInPandas(of_part, REPORT)


def audit(spark: SparkSession, documents: str, labels: DataFrame, folder: str, batches: int = 4) -> DataFrame:
    """Audit the filters over every document in the Parquet files at ``documents``.

    ``part`` is a document's source, empty where it is null. A null text counts
    as empty. Of rows that repeat both id and text, all but one are copies.
    Labels are matched by id. An empty table gives no rows. Files not yet seen
    are read in about ``batches`` micro-batches; ``folder`` keeps the state and
    the stream's progress.
    """
    table = spark.read.parquet(documents)
    files = -(-len(table.inputFiles()) // batches) or 1
    docs = spark.readStream.schema(table.schema).option("maxFilesPerTrigger", files).parquet(as_glob(documents))
    return report(count_stream(docs.select("doc_id", "text", "source"), labels, folder))
