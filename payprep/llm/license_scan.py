"""Licence notices found through their rarest words.

The words of all notices are counted over the whole corpus. Each notice is
then indexed by its few rarest words and their positions in it. Where a
document holds such words at the distances they have in the notice, the notice
is laid over the document at that place: its mandatory phrases must be there,
and the share of its words found in place is the score.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payprep.llm.license_notices import NAMES, NOTICES, Notice
from payprep.llm.words import NOT_ALPHANUMERIC, Splitter, slices

RARE_WORDS = 4  # a notice is looked up by so many of its words
DRIFT = 8  # words by which a phrase may have moved from its place


def _words(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


@dataclass
class Template:
    label: str
    words: np.ndarray  # hashes in order
    phrases: list[np.ndarray]
    rare: int  # how many rare words must agree on a place


@dataclass
class PositionalIndex:
    templates: list[Template]
    words: np.ndarray  # hashes of the rare words, ascending
    postings: list[list[tuple[int, int]]]  # per rare word: (template, position)
    names: list[tuple[np.ndarray, str]]


def document_counts(docs: DataFrame, vocabulary: list[str]) -> dict[str, int]:
    """In how many documents each word occurs; one row per word leaves a task."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        hashes = np.array([splitter.hash_of(w) for w in vocabulary], dtype=np.uint64)
        order = np.argsort(hashes)
        total = np.zeros(len(vocabulary), dtype=np.int64)
        for part in slices(batches):
            words = splitter.split(part.column("text"))
            at = np.searchsorted(hashes[order], words.hashes)
            at[at == len(order)] = 0
            hit = hashes[order][at] == words.hashes
            pairs = np.unique(words.text_of[hit] * len(order) + at[hit])
            total[order] += np.bincount(pairs % len(order), minlength=len(order))
        yield pa.RecordBatch.from_pydict({"word": vocabulary, "documents": total})

    rows = docs.select("text").mapInArrow(count, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("documents"))
    return {r.word: r.documents for r in rows.collect()}


def build_index(documents: dict[str, int], notices: tuple[Notice, ...] = NOTICES, names: dict[str, str] = NAMES, rare_words: int = RARE_WORDS) -> PositionalIndex:
    splitter = Splitter(NOT_ALPHANUMERIC)

    def hashes(words: list[str]) -> np.ndarray:
        return np.array([splitter.hash_of(w) for w in words], dtype=np.uint64)

    templates, postings = [], defaultdict(list)
    for notice in notices:
        words = _words(notice.text)
        rarest = sorted(set(words), key=lambda w: (documents.get(w, 0), w))[:rare_words]
        for position, word in enumerate(words):
            if word in rarest:
                postings[splitter.hash_of(word)].append((len(templates), position))
        templates.append(Template(notice.label, hashes(words), [hashes(_words(p)) for p in notice.phrases], -(-len(rarest) // 2)))
    ordered = sorted(postings)
    return PositionalIndex(templates, np.array(ordered, dtype=np.uint64), [postings[w] for w in ordered], [(hashes(_words(p)), label) for p, label in names.items()])


def _places(words: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    """Starts of a phrase in a row of words."""
    last = len(words) - len(phrase) + 1
    if last <= 0:
        return np.zeros(0, dtype=np.int64)
    at = np.flatnonzero(words[:last] == phrase[0])
    for k in range(1, len(phrase)):
        at = at[words[at + k] == phrase[k]]
    return at


def match_notices(words: np.ndarray, positions: np.ndarray, rare: np.ndarray, index: PositionalIndex) -> dict[str, float]:
    """Label and score of each notice in a document.

    ``positions`` are where its rare words stand and ``rare`` their places in
    the index. A place for a notice needs half of the notice's rare words.
    """
    votes: dict[tuple[int, int], int] = defaultdict(int)
    for position, word in zip(positions.tolist(), rare.tolist(), strict=True):
        for template, at in index.postings[word]:
            votes[template, position - at] += 1
    found: dict[str, float] = {}
    for (number, start), n in votes.items():
        template = index.templates[number]
        if n < template.rare:
            continue
        near = words[max(0, start - DRIFT) : max(0, start + len(template.words) + DRIFT)]
        if all(len(_places(near, phrase)) for phrase in template.phrases):
            i, j = max(0, start), min(len(words), start + len(template.words))
            share = np.count_nonzero(words[i:j] == template.words[i - start : j - start]) / len(template.words)
            found[template.label] = max(found.get(template.label, 0.0), share)
    return found


SCHEMA = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan(docs: DataFrame, notices: tuple[Notice, ...] = NOTICES, names: dict[str, str] = NAMES) -> DataFrame:
    """Licences of every document: one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where
    one of ``names`` stands word for word; ``labels`` adds those of notices.
    ``score`` is the largest share of a notice found in place, 0 without one.
    A null text counts as empty: no words, no labels.
    """
    vocabulary = sorted({w for n in notices for w in _words(n.text)})
    index = build_index(document_counts(docs, vocabulary), notices, names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(NOT_ALPHANUMERIC)
        for part in slices(batches):
            words = splitter.split(part.column("text"))
            of, n = words.text_of, part.num_rows
            places: dict[int, list[int]] = defaultdict(list)
            labels: dict[int, set[str]] = defaultdict(set)
            for phrase, label in index.names:
                at = _places(words.hashes, phrase)
                for i in at[of[at] == of[at + len(phrase) - 1]].tolist():
                    places[of[i]].append(i - int(words.first[of[i]]))
                    labels[of[i]].add(label)
            base = {i: ",".join(sorted(x)) for i, x in labels.items()}

            at = np.minimum(np.searchsorted(index.words, words.hashes), len(index.words) - 1)
            hits = np.flatnonzero(index.words[at] == words.hashes)
            scores = np.zeros(n)
            starts = np.flatnonzero(np.concatenate([[True], np.diff(of[hits]) != 0])) if len(hits) else hits
            for i, j in zip(starts, np.append(starts[1:], len(hits))[: len(starts)], strict=True):
                text = of[hits[i]]
                own = slice(words.first[text], words.first[text + 1])
                found = match_notices(words.hashes[own], hits[i:j] - own.start, at[hits[i:j]], index)
                labels[text].update(found)
                scores[text] = max(found.values(), default=0.0)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"), pa.array(words.counts.astype(np.int64)), pa.array([len(places.get(i, ())) for i in range(n)], pa.int64()),
                    pa.array([min(places[i]) if i in places else None for i in range(n)], pa.int64()),
                    pa.array([max(places[i]) if i in places else None for i in range(n)], pa.int64()),
                    pa.array([base.get(i, "") for i in range(n)]), pa.array([",".join(sorted(labels.get(i, ()))) for i in range(n)]), pa.array(scores),
                ],
                names=["doc_id", *(c.split()[0] for c in SCHEMA.split(", "))],
            )

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, {SCHEMA}")
