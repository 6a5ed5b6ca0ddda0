"""Filter audit, token counts and resampling, against plain calculations over small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from payprep.llm import filter_audit, importance, queries, token_counts

SCHEMA = "doc_id long, text string, source string, n_tokens string, mask string, score string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def invented_documents() -> list[tuple]:
    """Invented words in random order, with copies, and rows of odd content."""
    draw = random.Random(3)
    words = ["".join(draw.choice("abcdeäß") for _ in range(draw.randint(2, 6))) for _ in range(200)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(5, 150))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[40], None, "", None, " \n\t ", "SHOUTED " * 60, "a # b", "x" * 100_000, " two  spaces ▁ and a mark▁ ", "é\x00語 <s> </s>\r\n"]
    draw.shuffle(texts)
    # The last columns clash with names that operators use themselves.
    return [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash", "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def labels():
    return [(i, int(i % 4 == 0), int(i % 5 == 0)) for i in range(0, 60, 2)]


def audit_by_hand(rows, labels) -> set[tuple]:
    """Run the filters one after another, for every part and order."""
    smallest: dict[str, int] = {}
    for doc_id, text, *_ in rows:
        smallest[text or ""] = min(doc_id, smallest.get(text or "", doc_id))
    good, toxic = {i for i, g, _ in labels if g}, {i for i, _, t in labels if t}
    parts: dict[str, list] = {}
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)), "E": smallest[text] < doc_id,
        }
        parts.setdefault(source or "", []).append((doc_id, {f for f, x in fails.items() if x}))
    out = set()
    for part, docs in parts.items():
        lines, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            left = docs
            for step, own in enumerate(order, 1):
                removed = {i for i, fails in left if own in fails}
                left = [d for d in left if own not in d[1]]
                redundant = sum(own in fails for _, fails in docs) - len(removed)
                shapley[own] += len(removed)
                lines.append((part, order, step, len(left), len(removed), redundant, sum(fails == {own} for _, fails in docs), len(removed & good), len(removed & toxic)))
        out |= {(*line, shapley[line[1][line[2] - 1]]) for line in lines}
    return out


@pytest.mark.parametrize("batches", [1, 6])
def test_audit_matches_filters_run_in_every_order(spark, tmp_path, rows, labels, batches):
    # Larger ids come first, so that documents counted as first are taken back.
    frame = spark.createDataFrame(rows, SCHEMA)
    for turn in range(6):
        frame.where(f"doc_id div 12 = {5 - turn}").coalesce(1).write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    got = filter_audit.audit(spark, str(tmp_path / "documents.parquet"), known, str(tmp_path / "audit"), batches).collect()
    assert len(got) == 4 * 600 and {tuple(r) for r in got} == audit_by_hand(rows, labels)


def test_audit_goes_on_with_new_files(spark, tmp_path, rows, labels):
    documents, folder = str(tmp_path / "documents.parquet"), str(tmp_path / "audit")
    frame, known = spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    frame.where("doc_id >= 30").write.parquet(documents)
    filter_audit.audit(spark, documents, known, folder)
    frame.where("doc_id < 30").write.mode("append").parquet(documents)
    for _ in range(2):  # the second time nothing is new
        assert {tuple(r) for r in filter_audit.audit(spark, documents, known, folder).collect()} == audit_by_hand(rows, labels)


def test_audit_of_no_documents_is_empty(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(spark, str(tmp_path / "documents.parquet"), known, str(tmp_path / "audit")).count() == 0


def test_token_counts_equal_encoding_whole_texts(spark, rows):
    encoder = SentencePieceProcessor(model_file=TOKENIZER)
    got = token_counts.count_tokens(spark.createDataFrame([*rows, rows[0]], SCHEMA).repartition(3), TOKENIZER, 100).collect()
    expected = [(i, len((t or "").encode()), len(encoder.encode(t or ""))) for i, t, *_ in [*rows, rows[0]]]
    assert sorted(map(tuple, got)) == sorted((*e, e[2] > 100) for e in expected)


def test_no_token_crosses_where_texts_are_cut():
    encoder, draw = SentencePieceProcessor(model_file=TOKENIZER), random.Random(1)
    parts = ["a", "b", "the", " ", " ", "  ", "▁", "\n", "\t", "é", "語", "\x00", "<s>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(5000)]
    assert token_counts.lengths(encoder, pa.array(texts)) == [len(encoder.encode(t)) for t in texts]


def draw_by_hand(rows, target, percent, least, buckets, longest, seed) -> set[tuple]:
    def found(text: str | None) -> tuple[int, list[int]]:
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    docs = [(i, *found(t)) for i, t, *_ in rows]
    corpus, wanted = Counter(b for *_, bs in docs for b in bs), Counter(b for t in target for b in found(t)[1])
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((corpus[b] + 1) * (t + buckets)))) for b in range(buckets)]
    scored = []
    for doc_id, n_words, bs in docs:
        weight = sum(gain[b] for b in bs) // len(bs) if bs else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        scored.append((doc_id, n_words, len(bs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in scored if r[1] >= least), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i for i, r in enumerate(able[: percent * len(able) // 100], 1)}
    return {(r[0], *r[2:], rank.get(r[0])) for r in scored}


@pytest.mark.parametrize(("percent", "longest", "buckets"), [(10, 1, 10_000), (50, 3, 64), (0, 1, 7), (100, 2, 1000)])
def test_resampling_matches_plain_calculation(spark, rows, percent, longest, buckets):
    target = [rows[1][1], rows[5][1], None, "Baß ab"]
    got = importance.resample(
        spark.createDataFrame(rows, SCHEMA).repartition(4), spark.createDataFrame([(t,) for t in target], "text string"), percent, 20, buckets, longest, 9
    ).collect()
    assert len(got) == len(rows) and {tuple(r) for r in got} == draw_by_hand(rows, target, percent, 20, buckets, longest, 9)


def test_resampling_prefers_the_target(spark):
    rows = [(i, ("wanted words " if i % 2 else "other text ") * 15) for i in range(400)]  # made up
    target = spark.createDataFrame([("wanted words " * 1000,)], "text string")
    drawn = importance.resample(spark.createDataFrame(rows, "doc_id long, text string"), target, 10).where("rank > 0").collect()
    # The other words are e**7 times less likely in the target, far beyond the noise.
    assert len(drawn) == 40 and all(r.doc_id % 2 for r in drawn)


def test_measures_of_a_folder(spark, tmp_path, rows, labels):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("ab äa",)], "text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert {tuple(r) for r in queries.audit_filters(spark, str(tmp_path)).collect()} == audit_by_hand(rows, labels)
    assert queries.count_tokens(spark, str(tmp_path)).where("over_limit").count() == 1
    assert {tuple(r) for r in queries.resample_to_benchmark(spark, str(tmp_path)).collect()} == draw_by_hand(rows, ["ab äa"], 10, 20, 10_000, 1, 2024)


def test_no_documents(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(nothing, TOKENIZER, 10).count() == 0
    assert importance.resample(nothing, nothing, 10).count() == 0
