"""Rules on repetition and length, then a language-model test without a model.

Words and word pairs are hashed into cells. Counted over the whole corpus and
over its trusted documents, the cells give two multinomials. A document's
verdict is the mean, over its words and pairs, of how much likelier each is in
trusted text, against a fixed threshold. All of it is built-in expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payprep.llm.near_duplicates import possibly_in

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
CELLS = 1 << 15
PRIOR = 5.0  # rarely seen cells say little
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED = 20  # percent of words
THRESHOLD = -0.12


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, though ``body`` uses it for every element of an array."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def hashes_of(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def pairs_of(hashes: Column) -> Column:
    """A hash of each word and the next; the last word is paired with the end."""
    return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def repeated_words(hashes: Column, pairs: Column) -> Column:
    """Words that stand in a window of five words found twice or more."""
    windows = F.slice(
        F.transform(pairs, lambda p, i: F.xxhash64(p, F.get(pairs, i + 2), F.get(hashes, i + 4))),
        F.lit(1), F.greatest(F.lit(0), F.size(hashes) - (WINDOW - 1)),
    )

    def places(ordered: Column) -> Column:
        def twice(x: Column, i: Column) -> Column:
            before, after = F.get(ordered, i - 1)["h"], F.get(ordered, i + 1)["h"]
            return F.coalesce(before == x["h"], F.lit(False)) | F.coalesce(after == x["h"], F.lit(False))

        return F.sort_array(F.transform(F.filter(ordered, twice), lambda x: x["i"]))

    def covered(w: Column) -> Column:
        ordered = F.sort_array(F.transform(w, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        start = F.struct(F.lit(0).alias("words"), F.lit(-WINDOW).alias("last"))
        return F.aggregate(
            let(ordered, places), start, lambda a, i: F.struct((a["words"] + F.least(F.lit(WINDOW), i - a["last"])).alias("words"), i.alias("last"))
        )["words"]

    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(covered(w)))


def log_ratios(docs: DataFrame, trusted: Column) -> list[float]:
    """For each cell, the log of how much likelier it is in trusted documents than in all."""
    grams = let(hashes_of(words_of(F.col("text"))), lambda h: F.concat(h, pairs_of(h)))
    cells = docs.select(trusted.alias("trusted"), F.explode(grams).alias("gram"))
    counts = cells.groupBy(F.col("gram").bitwiseAND(CELLS - 1).alias("cell")).agg(F.count("*").alias("n"), F.count_if("trusted").alias("n_trusted")).collect()
    share = sum(r.n_trusted for r in counts) / max(1, sum(r.n for r in counts))
    out = [0.0] * CELLS
    for r in counts:
        out[r.cell] = math.log((r.n_trusted + PRIOR) / (r.n * share + PRIOR))
    return out


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``columns`` of every document with its counts, ``likelihood`` and ``kept``.

    ``ratios`` become a constant of the query. A null text counts as empty: it
    has no words and fails the rules. Repeated rows are judged each.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.6g}" for r in ratios)), ",").cast("array<double>")
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_grams(words: Column, hashes: Column, pairs: Column) -> Column:
        total = F.aggregate(F.concat(hashes, pairs), F.lit(0.0), lambda a, g: a + F.get(table, g.bitwiseAND(CELLS - 1).cast("int")))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            repeated_words(hashes, pairs).cast("long").alias("n_repeat_words"), (total / F.greatest(F.lit(1), 2 * F.size(words))).alias("likelihood"),
        )

    of_words = let(words_of(text), lambda w: let(hashes_of(w), lambda h: let(pairs_of(h), lambda p: of_grams(w, h, p))))
    rows = docs.select(
        F.struct(*columns).alias("document"), of_words.alias("w"), F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return (
        rows.select("document.*", "w.n_words", "w.word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words", "w.likelihood")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood") >= threshold))
    )


def trusted_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, trusted) for every document; trusted are all that people marked as good text.

    A bitmap of the marked ids tells most other documents apart, so only texts
    that may be trusted are moved to meet their label, at every size alike.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    marked = possibly_in(docs.select("doc_id", "text"), good)
    unsure = marked.where("possible").join(good.withColumn("good", F.lit(True)).hint("merge"), "doc_id", "left")
    return unsure.select("text", F.col("good").isNotNull().alias("trusted")).unionByName(marked.where("not possible").select("text", F.lit(False).alias("trusted")))
