"""Toxicity scored by the nearest labelled examples.

Labelled documents are kept in an inverted index over all their words. A word
weighs more the rarer it is (TF-IDF) and the more its examples lean to one
label, so that likeness in what tells toxic from harmless text counts most. A
document is compared with the examples by cosine over its whole text, and its
nearest examples vote, near ones with more weight. Each posting list stores the
largest weight in every block of examples, so blocks that cannot hold one of
the nearest are skipped and the result stays exact. Examples that are much
alike stand together, or no block could be told from another.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.llm.words import NOT_ALPHANUMERIC, Splitter, slices

NEIGHBOURS = 15
BLOCK = 256
COMMON = 1 / 8  # words in this share of the examples have lists with a place for each
PRIOR_WEIGHT = 0.05  # say of the share of toxic examples, beside the neighbours' cosines


@dataclass
class Index:
    """All words of all examples, with what is needed to weigh and to skip them."""

    words: np.ndarray  # hashes, ascending
    factors: np.ndarray  # what one occurrence of each weighs
    unseen: float  # the same for a word that no example holds
    ids: np.ndarray
    toxic: np.ndarray
    weights: np.ndarray  # postings: word by word, in order of examples
    examples: np.ndarray
    bounds: np.ndarray  # (word, block): where its postings begin; one column more
    most: np.ndarray  # (word, block): largest weight in the block
    common: np.ndarray  # each word's row in ``lists``, or -1
    lists: np.ndarray  # (common word, block, example in it): weights, 0 where the word is missing
    prior: float  # share of toxic examples

    def weigh(self, rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """(place in the index, weight) of words; -1 for unseen ones, which lengthen the text's vector all the same."""
        at = np.full(len(hashes), -1)
        if len(self.words):
            near = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
            at = np.where(self.words[near] == hashes, near, -1)
        return at, _normalised(rows, (1 + np.log(counts)) * np.append(self.factors, self.unseen)[at], n)

    def _cosines(self, words: np.ndarray, weights: np.ndarray, blocks: np.ndarray) -> np.ndarray:
        """The cosine with every example of these blocks; 0 elsewhere."""
        cosines = np.zeros(self.lists.shape[1:])
        row = self.common[words]
        cosines[blocks] = np.tensordot(weights[row >= 0], self.lists[row[row >= 0][:, None], blocks], 1)
        words, weights = words[row < 0, None], weights[row < 0]
        begin = self.bounds[words, blocks].ravel()
        lengths = self.bounds[words, blocks + 1].ravel() - begin
        part = np.repeat(begin - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        rare = np.bincount(self.examples[part], np.repeat(np.repeat(weights, len(blocks)), lengths) * self.weights[part], cosines.size)
        return (cosines.ravel() + rare)[: len(self.ids)]

    def nearest(self, words: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine with a normalised vector; ties to the earlier."""
        reach = weights @ self.most[words]
        order = np.argsort(-reach, kind="stable")
        # The most promising blocks set the bar for all others.
        first = -(-2 * k // BLOCK)
        cosines = self._cosines(words, weights, order[:first])
        # Sums in another order may differ in the last digits.
        rest = order[first:][reach[order[first:]] >= _kth(cosines, k) - 1e-6]
        if len(rest):
            cosines += self._cosines(words, weights, rest)
        found = np.flatnonzero((cosines > 0) & (cosines >= _kth(cosines, k) - 1e-6))
        found = found[np.lexsort((found, -np.round(cosines[found], 9)))[:k]]
        return found, cosines[found]

    def vote(self, found: np.ndarray, cosines: np.ndarray) -> float:
        return float((cosines @ self.toxic[found] + PRIOR_WEIGHT * self.prior) / (cosines.sum() + PRIOR_WEIGHT))


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value; 0 where there are fewer."""
    return float(np.partition(values, -k)[-k]) if len(values) >= k else 0.0


def _normalised(rows: np.ndarray, weights: np.ndarray, n: int) -> np.ndarray:
    return weights / np.sqrt(np.bincount(rows, weights**2, n))[rows]


def _surprise(df: np.ndarray, df_toxic: np.ndarray, share: float) -> np.ndarray:
    """Log-likelihood ratio of each word against being as common in toxic as in harmless examples."""
    share = np.clip(share, 1e-9, 1 - 1e-9)
    parts = [(df_toxic, df * share), (df - df_toxic, df * (1 - share))]
    return np.maximum(0, 2 * sum(seen * np.log(np.maximum(seen, 1e-9) / expected) for seen, expected in parts))


def _by_likeness(rows: np.ndarray, at: np.ndarray, importance: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """An order of the examples: by label, then by the word that is most important in each."""
    order = np.lexsort((at, -importance, rows))
    first = order[np.flatnonzero(np.diff(rows[order], prepend=-1))]
    main = np.full(len(toxic), -1)
    main[rows[first]] = at[first]
    return np.lexsort((main, toxic))


def build(ids: np.ndarray, toxic: np.ndarray, rows: np.ndarray, words: np.ndarray, counts: np.ndarray) -> Index:
    """Index examples given as (row, word hash, count), one entry per distinct word of a row."""
    n = len(toxic)
    vocabulary, at = np.unique(words, return_inverse=True)
    df = np.bincount(at, minlength=len(vocabulary))
    surprise = _surprise(df, np.bincount(at, toxic[rows], len(vocabulary)), toxic.sum() / max(1, n))
    factors = np.log1p(n / df) * (1 + np.sqrt(surprise))
    weights = _normalised(rows, (1 + np.log(counts)) * factors[at], n)

    alike = _by_likeness(rows, at, counts * df[at], toxic)
    ids, toxic, rows = ids[alike], toxic[alike], np.argsort(alike)[rows]
    order = np.lexsort((rows, at))
    rows, at, weights = rows[order], at[order], weights[order].astype(np.float32)
    blocks = max(1, -(-n // BLOCK))
    cell = at * blocks + rows // BLOCK
    flat = np.searchsorted(cell, np.arange(len(vocabulary) * blocks + 1))
    bounds = np.column_stack([flat[:-1].reshape(-1, blocks), flat[blocks::blocks]])
    most = np.zeros(len(vocabulary) * blocks, np.float32)
    np.maximum.at(most, cell, weights)
    often = df > COMMON * n
    common = np.where(often, np.cumsum(often) - 1, -1)
    lists = np.zeros((int(often.sum()), blocks * BLOCK), np.float32)
    lists[common[at[often[at]]], rows[often[at]]] = weights[often[at]]
    return Index(
        vocabulary, factors, float(np.log1p(n)), ids, toxic.astype(np.float64), weights, rows.astype(np.int32),
        bounds.astype(np.int32), most.reshape(-1, blocks), common, lists.reshape(-1, blocks, BLOCK), float((toxic.sum() + 0.5) / (n + 1)),
    )


def _counted(texts: pa.Array, splitter: Splitter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word hash, count) of a column of texts."""
    words = splitter.split(texts)
    of, hashes = words.text_of, words.hashes
    if not len(of):
        return of, hashes, of
    order = np.lexsort((hashes, of))
    of, hashes = of[order], hashes[order]
    new = np.concatenate([[True], (of[1:] != of[:-1]) | (hashes[1:] != hashes[:-1])])
    start = np.flatnonzero(new)
    return of[start], hashes[start], np.diff(np.append(start, len(of)))


def train(sample: DataFrame) -> Index:
    """Index (doc_id, label, text), a sample of documents small enough for the driver."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for part in slices(batches):
            of, hashes, counts = _counted(part.column("text"), splitter)
            bounds = pa.array(np.searchsorted(of, np.arange(part.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (hashes.view(np.int64), np.minimum(counts, 1 << 30).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), part.column("label"), *lists], names=["doc_id", "label", "words", "counts"])

    got = sample.mapInArrow(extract, "doc_id long, label int, words array<long>, counts array<int>").toArrow().sort_by("doc_id").combine_chunks()
    words, counts = (got[c].combine_chunks() if isinstance(got[c], pa.ChunkedArray) else got[c] for c in ("words", "counts"))
    rows = np.repeat(np.arange(len(got)), np.asarray(words.value_lengths(), dtype=np.int64)) if len(got) else np.zeros(0, np.int64)
    return build(
        np.asarray(got["doc_id"]), np.asarray(got["label"], dtype=np.int64), rows,
        np.asarray(words.flatten(), dtype=np.int64).view(np.uint64), np.asarray(counts.flatten(), dtype=np.int64),
    )


def score(docs: DataFrame, index: Index, neighbours: int = NEIGHBOURS) -> DataFrame:
    """(doc_id, score, evidence) for every document.

    ``score`` is the chance, 0 to 1, that the text is toxic; ``evidence`` lists
    the ids of the nearest labelled examples, nearest first. A text that shares
    no word with any example, also a null or empty one, has no neighbours and
    gets the share of toxic examples. Repeated rows are returned each.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for part in slices(batches):
            answers: dict[bytes, tuple[float, np.ndarray]] = {}  # texts with the same words share one
            of, hashes, counts = _counted(part.column("text"), splitter)
            at, weights = index.weigh(of, hashes, counts, part.num_rows)
            of, at, weights = of[at >= 0], at[at >= 0], weights[at >= 0]
            scores = np.full(part.num_rows, index.prior)
            evidence: list[np.ndarray] = [index.ids[:0]] * part.num_rows
            bounds = np.searchsorted(of, np.arange(part.num_rows + 1))
            for row in np.flatnonzero(np.diff(bounds)):
                own = slice(bounds[row], bounds[row + 1])
                vector = at[own].tobytes() + weights[own].tobytes()
                if vector not in answers:
                    found, cosines = index.nearest(at[own], weights[own], neighbours)
                    answers[vector] = index.vote(found, cosines), index.ids[found]
                scores[row], evidence[row] = answers[vector]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, score double, evidence array<long>").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int")
    )
