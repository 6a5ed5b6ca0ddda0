"""Text quality scored by a factorisation machine.

A document becomes a sparse vector of three kinds of features: its distinct
words, hashed; statistics of its structure, each cut into ranges; and metadata
columns. The machine weighs every feature and, through low-rank factors, every
pair of features. With the identity

    sum over pairs <v_i, v_j> x_i x_j = (|sum v_i x_i|^2 - sum |v_i x_i|^2) / 2

a document is scored in time linear in its features.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.llm.words import SPACES, Splitter, slices, sums_by_text

WORD_BUCKETS = 1 << 16
RANGES = 24  # ranges for each statistic of structure
STATISTICS = ("bytes a word", "capitals", "digits", "symbols", "other marks", "repeated next word", "distinct words", "words a line", "words")
METADATA_RANGES = 64


@dataclass
class Features:
    """Sparse rows: features ``index`` with ``value``; row i ends where i+1 begins."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, rows: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._raw(rows)[0], -30, 30)))

    def _raw(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        scaled = self.factors[rows.index] * rows.value[:, None]
        starts = rows.bounds[:-1]
        total = np.add.reduceat(scaled, starts, axis=0)
        pairs = 0.5 * (total**2 - np.add.reduceat(scaled**2, starts, axis=0)).sum(axis=1)
        return self.bias + np.add.reduceat(self.weights[rows.index] * rows.value, starts) + pairs, total, scaled


def _range_of(share: np.ndarray) -> np.ndarray:
    # Ranges get finer towards 0, where a small share already tells much.
    return np.clip(np.sqrt(np.clip(share, 0, 1)) * RANGES, 0, RANGES - 1).astype(np.int64)


def features(texts: pa.Array, metadata: list[pa.Array], splitter: Splitter) -> Features:
    """Every row has features, also an empty text: those of its structure."""
    words = splitter.split(texts)
    n, data, bounds = len(words.first) - 1, words.data, words.bounds
    count = words.counts
    of = words.text_of
    keys = np.unique((of.astype(np.uint64) << np.uint64(32)) | (words.hashes % np.uint64(WORD_BUCKETS)))
    rows, index = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    distinct = np.bincount(rows, minlength=n)

    kinds = _BYTE_KINDS[data]
    size = np.maximum(1, np.diff(bounds))
    capitals, digits, symbols, marks, lines = (sums_by_text(kinds == k, bounds) for k in range(1, 6))
    same = np.zeros(len(of), dtype=bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (of[1:] == of[:-1])
    some = np.maximum(1, count)
    stats = (
        np.log2(1 + size / some) / 10, capitals / size, digits / size, symbols / size, marks / size,
        np.bincount(of[same], minlength=n) / some, distinct / some, np.log2(1 + count / (1 + lines)) / 16, np.log2(1 + count) / 24,
    )
    ranges = [WORD_BUCKETS + k * RANGES + _range_of(x) for k, x in enumerate(stats)]
    base = WORD_BUCKETS + len(STATISTICS) * RANGES
    for k, column in enumerate(metadata):
        number = np.asarray(column.cast(pa.float64()).fill_null(-1.0))
        step = np.where(number >= 0, 1 + np.log2(1 + np.maximum(0, np.nan_to_num(number))), 0)
        ranges.append(base + k * METADATA_RANGES + np.clip(step, 0, METADATA_RANGES - 1).astype(np.int64))

    each = len(ranges)
    all_rows = np.concatenate([rows, np.tile(np.arange(n), each)])
    order = np.argsort(all_rows, kind="stable")
    value = np.concatenate([1 / np.sqrt(np.maximum(1, distinct[rows])), np.full(n * each, 1 / np.sqrt(each))])
    return Features(np.concatenate([index, *ranges])[order], value[order].astype(np.float32), np.concatenate([[0], np.cumsum(distinct + each)]))


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, dtype=np.uint8)
    kinds[65:91] = 1
    kinds[48:58] = 2
    kinds[list(b"#*$%&|<>{}[]\\^_~=+@")] = 3
    kinds[list(b"!?.,;:'\"()-/")] = 4
    kinds[10] = 5
    return kinds


_BYTE_KINDS = _byte_kinds()


def _rows(all_rows: Features, chosen: np.ndarray) -> Features:
    length = np.diff(all_rows.bounds)[chosen]
    bounds = np.concatenate([[0], np.cumsum(length)])
    at = np.arange(bounds[-1]) + np.repeat(all_rows.bounds[chosen] - bounds[:-1], length)
    return Features(all_rows.index[at], all_rows.value[at], bounds)


def fit(rows: Features, labels: np.ndarray, size: int, rank: int = 4, rounds: int = 6, batch: int = 64, step: float = 0.1, penalty: float = 1e-5) -> Machine:
    """Minimise the logistic loss over the given rows by adaptive gradient steps."""
    draw = np.random.default_rng(7)
    share = float(np.clip(labels.mean(), 0.01, 0.99)) if len(labels) else 0.5
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(size, np.float32), draw.normal(0, 0.05, (size, rank)).astype(np.float32))
    seen = np.full((size, rank + 1), 1e-6)
    for _ in range(rounds if len(labels) else 0):
        order = draw.permutation(len(labels))
        for i in range(0, len(order), batch):
            part = order[i : i + batch]
            x = _rows(rows, part)
            raw, total, scaled = machine._raw(x)
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) / len(part)
            of = np.repeat(np.arange(len(part)), np.diff(x.bounds))
            by_feature = np.column_stack([error[of] * x.value, (error[of] * x.value)[:, None] * (total[of] - scaled)])
            used, at = np.unique(x.index, return_inverse=True)
            slope = np.column_stack([np.bincount(at, by_feature[:, k], len(used)) for k in range(rank + 1)])
            slope += penalty * np.column_stack([machine.weights[used], machine.factors[used]])
            seen[used] += slope**2
            move = step * slope / np.sqrt(seen[used])
            machine.weights[used] -= move[:, 0]
            machine.factors[used] -= move[:, 1:]
            machine.bias -= step * float(error.sum())
    return machine


def train(sample: DataFrame, metadata: tuple[str, ...] = ()) -> Machine:
    """Fit on (label, text, *metadata), a sample of documents small enough for the driver.

    Only features leave the executors: a few kilobytes a document.
    """

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(SPACES)
        for part in slices(batches):
            x = features(part.column("text"), [part.column(c) for c in metadata], splitter)
            lists = [pa.ListArray.from_arrays(pa.array(x.bounds, pa.int32()), pa.array(v)) for v in (x.index.astype(np.int32), x.value)]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("label"), *lists], names=["doc_id", "label", "index", "value"])

    got = sample.mapInArrow(extract, "doc_id long, label int, index array<int>, value array<float>").toArrow().sort_by("doc_id").combine_chunks()
    index, value = (got[c].combine_chunks() if isinstance(got[c], pa.ChunkedArray) else got[c] for c in ("index", "value"))
    bounds = np.concatenate([[0], np.cumsum(np.asarray(index.value_lengths(), dtype=np.int64))]) if len(index) else np.zeros(1, dtype=np.int64)
    rows = Features(np.asarray(index.flatten(), dtype=np.int64), np.asarray(value.flatten(), dtype=np.float32), bounds)
    size = WORD_BUCKETS + len(STATISTICS) * RANGES + len(metadata) * METADATA_RANGES
    return fit(rows, np.asarray(got["label"], dtype=np.float64), size)


def score(docs: DataFrame, machine: Machine, metadata: tuple[str, ...] = (), columns: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """(*columns, score, predicted) for every document.

    ``score`` is the chance, 0 to 1, that it is good text. A null text counts
    as empty and is scored by its structure. Repeated rows are scored each.
    Only the scores come back from Python; ``columns`` never go there.
    """

    @F.arrow_udf("double")
    def good(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = Splitter(SPACES)
        for batch in batches:
            parts = slices([pa.RecordBatch.from_struct_array(batch)])
            scores = [machine.score(features(p.column("text"), [p.column(c) for c in metadata], splitter)) for p in parts]
            yield pa.array(np.concatenate(scores).astype(np.float64) if scores else [], pa.float64())

    scored = docs.select(*columns, good(F.struct("text", *metadata)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
