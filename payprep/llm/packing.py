"""Packing documents into training sequences of a fixed length.

Documents become token ids. Pieces are packed best-fit, largest first, inside
each task. Nearly full sequences are finished; the others go on as if they were
pieces themselves and are packed again, a few tasks' leftovers together, by
fewer tasks each time. Best fit leaves a task at most one sequence that is half
empty or more, so the tree can end where its tasks are full: another round
could save less than one sequence a task.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from payprep.llm.stages import staged
from payprep.llm.words import slices

LENGTH = 2048
NEARLY_FULL = 8  # free places that are not worth another round
FAN_IN = 8  # tasks whose leftovers meet in one
TASK_PIECES = 200_000  # pieces or sequences packed together
_CACHED = 600_000  # encoded words that a task remembers
_ENCODED = 5_000  # words encoded at once
_TOGETHER = 100  # words in one call's text
_MARK = "~"  # stands between them
# Punctuation behind a word. What ends a special token is not among it.
_CLOSING = re.compile(r"(?<=[A-Za-zÀ-ÖØ-öø-ÿ])([!-/:;=?@\[-`{}~]+)(?= |\Z)")
# Letters and accents that take another form when small letters are made too early.
_CASE_MATTERS = re.compile("[\u0130\u03a3\u0300-\u036f]")


def _encoded(encoder: Tokenizer, words: list[str]) -> Iterator[tuple[str, bytes]]:
    """Each word with its ids. Words share a text, since a text of its own costs more than a word."""
    (mark,) = encoder.encode(_MARK, add_special_tokens=False).ids
    for word in (w for w in words if _MARK in w):
        yield word, np.array(encoder.encode(word, add_special_tokens=False).ids, dtype="<u4").tobytes()
    words = [w for w in words if _MARK not in w]
    for i in range(0, len(words), _ENCODED):
        some = words[i : i + _ENCODED]
        texts = [f" {_MARK} ".join([*some[k : k + _TOGETHER], ""]) for k in range(0, len(some), _TOGETHER)]
        ids = np.concatenate([np.array(e.ids, dtype="<u4") for e in encoder.encode_batch_fast(texts, add_special_tokens=False)])
        ends, data, start = (4 * np.flatnonzero(ids == mark)).tolist(), ids.tobytes(), 0
        for word, end in zip(some, ends, strict=True):
            yield word, data[start:end]
            start = end + 4


def _words(text: str) -> list[str]:
    """Parts of a text with the same ids as the whole: small words, and the punctuation behind them."""
    # Special tokens are found as they are written.
    if "<|" not in text and (text.isascii() or not _CASE_MATTERS.search(text)):
        text = text.lower()
    return _CLOSING.sub(r" \1", text.replace("\n", " ")).split(" ")


def tokenised(docs: DataFrame, tokenizer: str, length: int = LENGTH, end: int = 0) -> DataFrame:
    """(doc_id, piece, start, length, ids) with ids as little-endian 32-bit numbers.

    Each document's ids are followed by ``end``. Only documents longer than
    ``length`` are cut, into pieces of that length and a last, shorter one. A
    null text is empty: its only id is ``end``. ``tokenizer`` is the path of a
    tokenizer file that ignores case, whose tokens never cross white space or
    join letters and punctuation, with one for ``~`` alone; its content travels
    with the job. Words and the punctuation behind them are encoded once and
    remembered.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        encoder = Tokenizer.from_str(definition)
        known: dict[str, bytes] = {"": b""}
        last = np.array([end], dtype="<u4").tobytes()
        for part in slices(batches, most=1 << 20):
            texts = [_words(t or "") for t in part.column("text").to_pylist()]
            new = list(set().union(*texts) - known.keys())
            if len(known) + len(new) > _CACHED:
                known = {"": b""}
                new = list(set().union(*texts) - known.keys())
            known.update(_encoded(encoder, new))
            rows = []
            for doc_id, words in zip(part.column("doc_id").to_pylist(), texts, strict=True):
                ids = b"".join(map(known.__getitem__, words)) + last
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    rows.append((doc_id, piece, at // 4, len(own) // 4, own))
            columns = zip(*rows, strict=True)
            kinds = (part.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["doc_id", "piece", "start", "length", "ids"])

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, piece int, start long, length long, ids binary")


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin, offset) of every item and the fill of every bin, largest items first.

    An item goes to the fullest bin that has room. Open bins are kept by their
    free room, so finding one takes a search in at most ``capacity`` sizes.
    """
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    fills: list[int] = []
    open_bins: dict[int, list[int]] = {}
    rooms: list[int] = []
    for item in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[item])
        at = bisect_left(rooms, size)
        if at == len(rooms):
            chosen, fill = len(fills), 0
            fills.append(0)
        else:
            room = rooms[at]
            chosen = open_bins[room].pop()
            fill = capacity - room
            if not open_bins[room]:
                del open_bins[room], rooms[at]
        bins[item], offsets[item] = chosen, fill
        fills[chosen] = fill + size
        if room := capacity - fill - size:
            if room not in open_bins:
                open_bins[room] = []
                insort(rooms, room)
            open_bins[room].append(chosen)
    return bins, offsets, np.array(fills, np.int64)


def _packed(items: pd.DataFrame, capacity: int, first_id: int) -> pd.DataFrame:
    """Add the sequence of every item, its offset there, the sequence's fill and whether it goes on."""
    bins, offsets, fills = best_fit(items["length"].to_numpy(), capacity)
    goes_on = fills < capacity - NEARLY_FULL
    return items.assign(sequence_id=first_id + bins, offset=offsets, fill=fills[bins], goes_on=goes_on[bins])


def _pack_tasks(items: DataFrame, capacity: int, level: int) -> DataFrame:
    """Pack each partition for itself. Sequences are numbered by level, partition and turn."""

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        following = (level << 58) | (TaskContext.get().partitionId() << 34)
        waiting: list[pd.DataFrame] = []
        for frame in frames:
            waiting.append(frame)
            if sum(map(len, waiting)) >= TASK_PIECES:
                out = _packed(pd.concat(waiting, ignore_index=True), capacity, following)
                following, waiting = following + len(out), []
                yield out
        if any(map(len, waiting)):
            yield _packed(pd.concat(waiting, ignore_index=True), capacity, following)

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return items.mapInPandas(run, f"{fields}, sequence_id long, offset long, fill long, goes_on boolean")


def pack(pieces: DataFrame, capacity: int = LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    Every piece is placed once, sequences have no gaps, and none is longer
    than ``capacity``. Columns of these names in the input are replaced.
    """
    pieces = pieces.drop("sequence_id", "offset", "fill", "goes_on")
    placed = staged(_pack_tasks(pieces, capacity, 0), "level-0")
    tasks = placed.rdd.getNumPartitions()
    moves, level, last = [], 0, placed
    while True:
        leftovers = last.where("goes_on and offset = 0").select(F.col("sequence_id").alias("item"), F.col("fill").alias("length"))
        fewer = max(1, -(-tasks // FAN_IN), -(-leftovers.count() // TASK_PIECES))
        if level and fewer >= tasks:
            break
        level, tasks = level + 1, fewer
        ordered = leftovers.repartition(tasks, "item").sortWithinPartitions("length", "item")
        last = staged(_pack_tasks(ordered, capacity, level), f"level-{level}")
        moves.append(last)

    # Follow sequences from the last level back to the first.
    final = None
    for move in reversed(moves):
        move = move.select("item", F.col("sequence_id").alias("to"), F.col("offset").alias("by"))
        if final is not None:
            onward = final.select(F.col("item").alias("to"), F.col("to").alias("then"), F.col("by").alias("more"))
            move = move.join(onward, "to", "left").select("item", F.coalesce("then", "to").alias("to"), (F.col("by") + F.coalesce("more", F.lit(0))).alias("by"))
        final = move
    final = staged(final, "moves").withColumnRenamed("item", "sequence_id")
    joined = placed.join(final, "sequence_id", "left")
    return joined.select(*pieces.columns, F.coalesce("to", "sequence_id").alias("sequence_id"), (F.col("offset") + F.coalesce("by", F.lit(0))).alias("offset"))
