"""URLs judged by rules, and where no rule fits by how they are spelled.

Rules allow or block a host with all its subdomains below a path; the longest
that fits decides. The URLs they decide teach two character models, one of
allowed and one of blocked URLs. Each model mixes contexts of zero to
``ORDER`` characters, longer ones counting the more the better they are known.
Any other URL is judged by the difference of its two log-likelihoods for each
character, against a threshold calibrated on URLs that the models did not see.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payprep.llm.stages import staged
from payprep.llm.words import slices, sums_by_text, text_bytes

ORDER = 4
BLOCK_BITS = 12  # 4096 URLs are scored together
SLICE = 1 << 19  # bytes of URLs handled at once
CALIBRATION_SHARE = 8  # every eighth judged URL is kept for the threshold
SMOOTHING = 2.0


class Rule(NamedTuple):
    verdict: str  # allow or block
    host: str
    path: str

    def __str__(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    rest = F.substring_index(url, "://", 1)
    after = F.when(F.length(rest) < F.length(url), F.expr("substring(url, length(substring_index(url, '://', 1)) + 4)"))
    return F.coalesce(F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    rest = F.substring_index(url, "://", 1)
    after = F.when(F.length(rest) < F.length(url), F.expr("substring(url, length(substring_index(url, '://', 1)) + 4)"))
    return F.coalesce(F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(host: Column, path: Column, rules: tuple[Rule, ...]) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits; null where none does."""
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(str(r))):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        rule, verdict = F.when(fits, F.lit(str(r))).otherwise(rule), F.when(fits, F.lit(r.verdict)).otherwise(verdict)
    return rule, verdict


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every length of context and byte: the number of context and byte, and that of the context.

    Different contexts have different numbers, so none shares its count.
    """
    data, bounds = text_bytes(texts)
    codes = data.astype(np.int64) + 1
    place = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    context = np.zeros(len(data), dtype=np.int64)
    joint, alone = [], []
    for k in range(ORDER + 1):
        if k:
            before = np.zeros(len(data), dtype=np.int64)
            before[k:] = codes[:-k]
            before[place < k] = 0  # the start of the URL
            context = context * 257 + before
        joint.append((context * 257 + codes) | (2 * k + 1) << 56)
        alone.append(context | (2 * k + 2) << 56)
    return np.array(joint), np.array(alone), bounds


def train(judged: DataFrame) -> DataFrame:
    """(gram, allowed, blocked): how often (url, verdict) have each context, alone and with its next byte."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "url", SLICE):
            joint, alone, bounds = _grams(part.column("url"))
            blocked = np.repeat(np.asarray(part.column("blocked")), np.diff(bounds)) == 1
            grams, at, n = np.unique(np.concatenate([joint, alone]), return_inverse=True, return_counts=True)
            n_blocked = np.bincount(at.reshape(-1, len(blocked))[:, blocked].ravel(), minlength=len(grams))
            yield pa.RecordBatch.from_pydict({"gram": grams, "allowed": n - n_blocked, "blocked": n_blocked})

    marked = judged.where("url != ''").select("url", (F.col("verdict") == "block").cast("int").alias("blocked"))
    return marked.mapInArrow(count, "gram long, allowed long, blocked long").groupBy("gram").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))


def difference(texts: pa.Array, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood as an allowed URL less that as a blocked one, for each character.

    ``counts`` holds a row for each model and a column for each of the
    ascending ``grams``, and ends with a column of zeros for all others.
    """

    def places(wanted: np.ndarray) -> np.ndarray:
        at = np.searchsorted(grams, wanted)
        return np.where(np.append(grams, -1)[at] == wanted, at, len(grams))

    joint, alone, bounds = _grams(texts)
    chance = np.full((2, joint.shape[1]), 1 / 256)
    for k in range(ORDER + 1):
        chance = (counts[:, places(joint[k])] + SMOOTHING * chance) / (counts[:, places(alone[k])] + SMOOTHING)
    logs = np.log(chance)
    return sums_by_text(logs[0] - logs[1], bounds) / np.maximum(1, np.diff(bounds))


def score(urls: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``difference`` to rows of (row, url, ...), where ``row`` is a written, unique number.

    Neighbouring rows form a block. Each block asks once for every context it
    has, so what is joined and held in a task is small however many there are.
    """
    urls = urls.withColumn("block", F.shiftright("row", BLOCK_BITS))

    def ask(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "url", SLICE):
            joint, alone, bounds = _grams(part.column("url"))
            block = np.repeat(np.asarray(part.column("block")), np.diff(bounds))
            for b in np.unique(block):
                grams = np.unique(np.concatenate([joint[:, block == b], alone[:, block == b]]))
                yield pa.RecordBatch.from_pydict({"block": np.full(len(grams), b), "gram": grams})

    def answer(rows: pa.Table, known: pa.Table) -> pa.Table:
        grams, first = np.unique(np.asarray(known["gram"], dtype=np.int64), return_index=True)
        found = np.array([np.append(np.asarray(known[c], dtype=np.float64)[first], 0) for c in ("allowed", "blocked")])
        scores = [difference(part.column("url"), grams, found) for part in slices(rows.to_batches(), "url", SLICE)]
        return rows.append_column("difference", pa.array(np.concatenate([np.zeros(0), *scores])))

    known = urls.select("block", "url").mapInArrow(ask, "block long, gram long").join(counts, "gram").select("block", "gram", "allowed", "blocked")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in urls.schema)
    return urls.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(answer, f"{fields}, difference double").drop("block")


def threshold(calibration: DataFrame) -> float:
    """The difference at equal distance, in standard deviations, from allowed and blocked URLs.

    0 where one of them was never seen.
    """
    rows = calibration.groupBy("verdict").agg(F.avg("difference").alias("mean"), F.stddev_pop("difference").alias("spread")).collect()
    by = {r.verdict: (r["mean"], max(r["spread"], 1e-6)) for r in rows}
    if len(by) < 2:
        return 0.0
    (allowed, a), (blocked, b) = by["allow"], by["block"]
    return (allowed * b + blocked * a) / (a + b)


def judge(pages: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(page_id, host, path, rule, verdict, difference) for every page.

    A url that is null or has no ``://`` has an empty host and path and fits no
    rule. The models read the whole url, with its query and fragment; one that
    is null or empty is allowed. Where the rules decide
    no URL at all, or all alike, the models cannot differ and the others are
    judged by a threshold of 0.
    """
    urls = pages.select("page_id", "url").select("page_id", F.coalesce("url", F.lit("")).alias("url"))
    urls = urls.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rule, verdict = apply_rules(F.col("host"), F.col("path"), rules)
    urls = urls.withColumns({"rule": rule, "verdict": verdict})
    kept_back = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_SHARE)) == 0
    urls = staged(urls.withColumn("row", F.monotonically_increasing_id()), "urls")
    judged = F.col("verdict").isNotNull()
    scored = staged(score(urls, staged(train(urls.where(judged & ~kept_back)), "counts")), "scored")
    least = threshold(scored.where(judged & kept_back))
    by_model = F.when((F.col("url") == "") | (F.col("difference") >= least), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("verdict", by_model).alias("verdict"), "difference")
