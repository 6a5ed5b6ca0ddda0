"""Counting the tokens of whole texts without keeping any of them.

Texts reach Python in Arrow batches and leave it as one number each. A batch is
taken in slices of about equal bytes. Texts are cut where no token can cross,
and the different parts of a slice are encoded together, each once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from payprep.llm.words import slices

SPACE_MARK = "▁"  # how the tokenizer writes a space
SLICE_BYTES = 8 << 20
# A space after anything but a space. The next part gets its mark back when it
# is encoded, so there has to be one.
BOUNDARY = re.compile(rf"(?<=[^ {SPACE_MARK}]) (?!\Z)")


def check_boundaries(encoder: SentencePieceProcessor) -> None:
    """Fail unless tokens hold spaces only at their start, so that none crosses a boundary."""
    for i in range(encoder.vocab_size()):
        piece = encoder.id_to_piece(i)
        if SPACE_MARK in piece.lstrip(SPACE_MARK):
            raise ValueError(f"token {i} ({piece!r}) goes on after a space; texts cannot be cut there")
    if encoder.encode("a") + encoder.encode("b") != encoder.encode("a b") or len(encoder.encode("a  b ")) == len(encoder.encode("a b")):
        raise ValueError("this tokenizer changes spaces; texts cannot be cut there")


def token_counter(tokenizer: str) -> Callable[[Column], Column]:
    """A function of a text column giving its number of tokens; null counts as empty.

    ``tokenizer`` is the path of a SentencePiece model. Its content travels
    with the job. Nothing is added to a text, cut off, or read as a special token.
    """
    with open(tokenizer, "rb") as file:
        model = file.read()
    check_boundaries(SentencePieceProcessor(model_proto=model))

    @F.arrow_udf("long")
    def n_tokens(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = SentencePieceProcessor(model_proto=model)
        for texts in columns:
            yield pa.array(lengths(encoder, texts), pa.int64())

    return n_tokens


def lengths(encoder: SentencePieceProcessor, texts: pa.Array) -> list[int]:
    out: list[int] = []
    for part in slices([pa.RecordBatch.from_arrays([texts], names=["text"])], most=SLICE_BYTES):
        cut = [_parts(text) for text in part.column("text").to_pylist()]
        known = _encoded(encoder, set().union(*cut))
        out += [sum(map(known.__getitem__, parts)) for parts in cut]
    return out


def _parts(text: str) -> list[str]:
    if not text:
        return []
    # Where no two spaces meet, every space is a boundary, but for one at either end.
    plain = "  " not in text and SPACE_MARK not in text and text[0] != " " != text[-1]
    return text.split(" ") if plain else BOUNDARY.split(text)


def _encoded(encoder: SentencePieceProcessor, parts: Iterable[str]) -> dict[str, int]:
    parts = list(parts)
    return dict(zip(parts, map(len, encoder.encode(parts, num_threads=1)), strict=True))


def count_tokens(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row; ``over_limit`` marks more than ``limit`` tokens.

    A null or empty text has no bytes and no tokens. Repeated rows are counted
    each, and other columns, whatever their names, are left out.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), token_counter(tokenizer)(text).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
