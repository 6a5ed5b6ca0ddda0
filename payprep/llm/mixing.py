"""Mixing sources to target weights.

Every source gets a share of the corpus by its weight. A source that must give
more than it holds is read in complete epochs first; the rest of its target is
a draw without replacement in which good documents come early: document i gets
the key ``-ln(u_i) / quality_i`` with u_i uniform, and documents are taken in
order of their keys until the words are used up (Efraimidis and Spirakis).

A draw needs no sort of a source. Keys fall into cells, the words of each cell
are summed, and only the cell in which the target is reached is put in order.
That gives one cut-off per source, so the mix is a filter over one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.stages import staged

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 4096
MOST_EPOCHS = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality(text: Column) -> Column:
    """1 for plain prose, down to 0.1 as the share of mark-up and symbols grows."""
    symbols = F.regexp_count(text, F.lit(r"[#*$%&|<>{}\[\]\\^_~=+@]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 10 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(0.1))


def draw_key(doc_id: Column, weight: Column, seed: int) -> Column:
    """The document's key, mapped to 0..1 without changing the order."""
    u = (F.shiftrightunsigned(F.xxhash64(doc_id, F.lit(seed)), 11) + 1) / F.lit(float(1 << 53))
    return 1 - F.exp(F.ln(u) / weight)


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int = MOST_EPOCHS) -> DataFrame:
    """(source, source_size, target) from (source, source_size), one row per source.

    Sources in order of code points, null last, take the ``weights`` in turn. A
    target ends at ``most_epochs`` times the source; the others share what is
    over by weight. A source is full if all targets still fit in the total
    when the level of words per weight has risen to its own limit.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1)
    limit = (F.col("source_size") * most_epochs).cast("double")
    rows = sizes.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    rows = rows.withColumn("level", F.col("limit") / F.col("weight"))
    upward = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, 0)
    below = F.sum("limit").over(upward) + F.col("level") * (F.sum("weight").over(everything) - F.sum("weight").over(upward))
    rows = rows.withColumns({"full": below <= F.sum("source_size").over(everything), "total": F.sum("source_size").over(everything)})
    over = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    shared = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least(F.col("limit"), over * F.col("weight") / shared))
    return rows.select("source", "source_size", target.alias("target"))


def cut_offs(rows: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """What each source gives, from (doc_id, source, size, key).

    ``epochs`` complete readings, then every document up to ``last`` (key and
    id), then ``extra``: the document left that best fills the remaining gap.
    """
    cell = F.least(F.floor(F.col("key") * CELLS), F.lit(CELLS - 1))
    cells = rows.groupBy("source", cell.alias("cell")).agg(F.sum("size").alias("size"))
    targets = source_targets(cells.groupBy("source").agg(F.sum("size").alias("source_size")), weights)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("epochs", epochs).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))

    # The first cell that holds the end of the rest, and the words before it.
    up_to = F.sum("size").over(Window.partitionBy("source").orderBy("cell"))
    cells = cells.withColumn("before", up_to - F.col("size"))
    reached = (
        _by_source(cells, targets, "source", "source_size", "target", "epochs", "rest")
        .where(F.col("before") <= F.col("rest"))
        .groupBy("source", "source_size", "target", "epochs", "rest")
        .agg(F.max_by(F.struct("cell", "before"), "cell").alias("end"))
        .select("*", F.col("end.cell").alias("end_cell"), F.col("end.before").alias("before"))
        .drop("end")
    )
    reached = staged(reached, "reached")

    in_order = Window.partitionBy("source").orderBy("key", "doc_id")
    last = (
        _by_source(rows, reached, "source", "rest", "end_cell", "before")
        .where(cell == F.col("end_cell"))
        .withColumn("sum", F.col("before") + F.sum("size").over(in_order))
        .where(F.col("sum") <= F.col("rest"))
        .groupBy("source")
        .agg(F.max(F.struct("key", "doc_id")).alias("last"), F.max("sum").alias("sum"))
    )
    no_id = F.lit(None).cast(rows.schema["doc_id"].dataType)
    edge = F.struct((F.col("end_cell") / CELLS).alias("key"), no_id.alias("doc_id"))
    plan = _by_source(reached, last, "source", "last", "sum", how="left").select(
        "source", "source_size", "target", "epochs", F.coalesce("last", edge).alias("last"),
        (F.col("rest") - F.coalesce("sum", "before")).alias("gap"),
    )
    plan = staged(plan, "plan")

    off = F.abs(F.col("size") - F.col("gap"))
    extra = (
        _by_source(rows, plan, "source", "last", "gap")
        .where((F.struct("key", "doc_id") > F.col("last")) & (off < F.col("gap")))
        .groupBy("source")
        .agg(F.min_by("doc_id", F.struct(off, "key", "doc_id")).alias("extra"))
    )
    return staged(_by_source(plan, extra, "source", "extra", how="left").drop("gap"), "cut_offs")


def _by_source(left: DataFrame, right: DataFrame, *columns: str, how: str = "inner") -> DataFrame:
    """Join on the source, where null is a source like any other."""
    right = right.select(F.col("source").alias("_source"), *columns[1:])
    return left.join(right, left["source"].eqNullSafe(right["_source"]), how).drop("_source")


def with_times(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add how often the mix takes each document to rows of (doc_id, source, key, ...)."""
    joined = _by_source(rows, plan, "source", "source_size", "target", "epochs", "last", "extra", how="left")
    drawn = (F.struct("key", "doc_id") <= F.col("last")) | F.coalesce(F.col("doc_id") == F.col("extra"), F.lit(False))
    return joined.withColumn("times", F.col("epochs") + drawn.cast("long")).drop("epochs", "last", "extra")


def weighed(docs: DataFrame, *columns: str, seed: int = 1) -> DataFrame:
    return docs.select(*columns, word_count(F.col("text")).alias("size"), draw_key(F.col("doc_id"), quality(F.col("text")), seed).alias("key"))


def mix(docs: DataFrame, weights: tuple[int, ...], seed: int = 1) -> DataFrame:
    """(doc_id, source, size, source_size, target, times) for every document.

    ``times`` is how often the mix takes it. A source's taken words differ from
    its target by less than one document. A null or empty text has no words
    and is taken or left without effect; rows of one id are taken together.
    """
    rows = staged(weighed(docs, "doc_id", "source", seed=seed), "weighed")
    return with_times(rows, cut_offs(rows, weights)).drop("key")


def mixed_documents(docs: DataFrame, weights: tuple[int, ...], seed: int = 1) -> DataFrame:
    """The mix itself: every document as often as it is taken, with its own columns."""
    plan = cut_offs(staged(weighed(docs, "doc_id", "source", seed=seed), "weighed"), weights)
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "source", draw_key(F.col("doc_id"), quality(F.col("text")), seed).alias("key"))
    return with_times(rows, plan).where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("document.*")
