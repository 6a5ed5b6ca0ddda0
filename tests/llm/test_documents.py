"""Operators on documents, against plain calculations over small made-up rows."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from payprep.llm import labelled, license_scan, mixing, near_duplicates, packing, quality_model, quality_rules, queries, toxicity
from payprep.llm.stages import staged
from payprep.llm.words import mix

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def invented_documents() -> list[tuple]:
    """Invented words in random order, with near copies, repeats, and rows of odd content."""
    draw = random.Random(5)
    words = ["".join(draw.choice("abcdeäß") for _ in range(draw.randint(2, 6))) for _ in range(300)]
    texts: list[str | None] = [" ".join(draw.choices(words, k=draw.randint(1, 120))) for _ in range(60)]
    for i in range(20):  # edited copies
        copy = texts[i].split(" ")
        copy[draw.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0], None, "", " \n\t ", "one", "one", "again and again " * 40, "x" * 200_000, "line\n\nline\n#a b\n", " no break \x00 nul"]
    # The last two columns clash with names that operators use themselves.
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", None if i % 11 == 0 else len(t or ""), "clash", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return invented_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def groups_by_all_pairs(rows) -> dict:
    """(set size, component, kept) of each document, from a comparison of every pair."""
    sets = {r[0]: shingle_set(r[1]) for r in rows}
    component = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    before = None
    while before != component:
        before = dict(component)
        for a, b in linked:
            component[a] = component[b] = min(component[a], component[b])
    return {i: (len(sets[i]), component[i], component[i] == i) for i in sets}


def test_near_duplicates_match_comparison_of_all_pairs(docs, rows):
    got = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups_by_all_pairs(rows)


def test_copies_around_the_threshold_match_comparison_of_all_pairs(spark):
    draw = random.Random(11)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(150):  # made-up copies with none to nine words changed
        copy = list(original)
        for at in draw.sample(range(150), i % 10):
            copy[at] = f"new{draw.randrange(3)}"
        rows.append((i, " ".join(copy)))
    expected = groups_by_all_pairs(rows)
    assert 5 < len({component for _, component, _ in expected.values()}) < 100
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected


def test_large_groups_are_searched_without_meeting_in_blocks(spark, monkeypatch):
    draw = random.Random(12)
    original = [f"w{i}" for i in range(150)]
    rows = []
    for i in range(200):  # made-up copies with words changed, left out or added, some alike
        copy = list(original)
        for at in draw.sample(range(150), i % 9):
            copy[at] = draw.choice([f"new{draw.randrange(3)}", "", f"w{at} more"])
        rows.append((i, " ".join(copy)))
    monkeypatch.setattr(near_duplicates, "BLOCK", 8)
    compared, within = [], near_duplicates._within_bands

    def watched(placed, *args, **kwargs):
        compared.append(placed.groupBy("band", "value").count().agg(F.max("count")).first()[0] or 0)
        return within(placed, *args, **kwargs)

    monkeypatch.setattr(near_duplicates, "_within_bands", watched)
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == groups_by_all_pairs(rows)
    assert max(compared) <= 8


def test_differences_from_a_centre_find_every_similar_pair(spark):
    draw = random.Random(13)
    sets = {0: set(range(60))}
    for i in range(1, 150):  # made-up sets around the first one, many just too different from it
        gone, new = draw.sample(range(60), draw.randrange(14)), draw.sample(range(60, 90), draw.randrange(14))
        sets[i] = (sets[0] - set(gone)) | set(new)
    similar = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    near = {0} | {b for a, b in similar if a == 0}
    members = spark.createDataFrame([(i, 0 if i in near else i, 0) for i in sets], "doc_id long, component long, centre long")
    frame = spark.createDataFrame([(i, sorted(s)) for i, s in sets.items()], "doc_id long, shingles array<long>")
    wanted = {(a, b) for a, b in similar if not (a in near and b in near)}
    assert len(wanted) > 20
    assert wanted <= {tuple(r) for r in near_duplicates.pairs_by_differences(members, frame, 75).collect()}


def test_parity_bitmaps_never_differ_more_than_their_sets():
    draw = np.random.default_rng(4)
    for n in (1, 40, 3000):
        a, b = (np.unique(draw.integers(0, 2 * n, n, dtype=np.uint64)) for _ in range(2))
        of = np.repeat([0, 1], [len(a), len(b)])
        one, other = near_duplicates.parities(of, np.concatenate([a, b]), 2)
        differing, apart = int(np.bitwise_count(one ^ other).sum()), len(np.setxor1d(a, b))
        assert differing <= apart and (apart - differing) % 2 == 0
        assert n > 40 or differing >= 0.9 * apart


def test_a_group_cut_into_blocks_yields_every_pair_between_components(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    same = [7] * near_duplicates.BANDS  # equal sketches meet in every band
    nodes = spark.createDataFrame([(i, 50, same) for i in range(30)], "doc_id long, n_shingles long, bands array<long>")
    members = spark.createDataFrame([(b, 7, i, i % 3) for b in (0, 5) for i in range(30)], "band int, value long, doc_id long, component long")
    got = near_duplicates._within_bands(members, nodes, 75).collect()
    assert sorted(map(tuple, got)) == [(i, j) for i in range(30) for j in range(i + 1, 30) if i % 3 != j % 3]


def test_parity_columns_let_every_similar_pair_through(spark):
    rows = []
    for i in range(0, 60, 2):  # made-up pairs that share 79 % of their union
        original = [f"w{i}x{k}" for k in range(304)]
        copy = [f"new{k}" if k % 40 == 20 else w for k, w in enumerate(original)]
        rows += [(i, " ".join(original)), (i + 1, " ".join(copy))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    pairs = [(i, i + 1) for i in range(0, 60, 2)]
    sets = near_duplicates.shingle_sets(docs, spark.createDataFrame(pairs, "a long, b long"))
    nodes = near_duplicates.sketches(docs).join(sets.select("doc_id", "parity"), "doc_id")
    members = nodes.select(F.posexplode("bands").alias("band", "value"), "doc_id", F.col("doc_id").alias("component"))
    assert sorted(map(tuple, near_duplicates._within_bands(members, nodes, 75).collect())) == pairs


def test_near_duplicates_of_an_empty_table(nothing):
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_sketch_of_a_union_is_the_larger_register():
    draw = np.random.default_rng(3)
    a, b = (np.unique(mix(draw.integers(0, 1 << 62, n, dtype=np.uint64))) for n in (900, 1000))
    one, other, union = (near_duplicates.sketch(np.zeros(len(x), np.int64), x, 1)[0] for x in (a, b, np.union1d(a, b)))
    assert (np.maximum(one, other) == union).mean() > 0.98  # a few points lie beyond the latest time of the union


def test_documents_not_removed_stay(docs, spark):
    removed = spark.createDataFrame([(1,), (4,), (9999,)], "doc_id long")
    kept = near_duplicates.without(docs, removed)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} == {r.doc_id for r in docs.select("doc_id").collect()} - {1, 4}


def test_one_row_of_each_group_stays_with_repeated_and_missing_ids(spark):
    one, other, third = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    made = [(7, one), (7, one), (3, one + " more"), (None, one), (None, other), (None, other), (5, third), (5, third)]
    docs = spark.createDataFrame(made, "doc_id long, text string").repartition(3)
    got = corpus_pipeline.without_near_copies(spark, docs, "")
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(3, one + " more"), (None, other), (5, third)], key=str)


def test_pipeline_keeps_columns_whatever_their_names(spark, tmp_path):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    # Names that the operators give to their own results.
    own = {c: F.concat(F.lit(c), F.col("doc_id").cast("string")) for c in ("score", "kept", "n_words", "predicted", "base_failed", "possible", "trusted", "size", "document")}
    docs = spark.read.parquet(f"{source}/documents.parquet").withColumns(own)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    known = {r.doc_id: tuple(r) for r in docs.collect()}
    good = {r.doc_id for r in labels.where("quality = 1").collect()}
    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = Counter(r.doc_id for r in left.collect())
        left = stage(spark, left, str(tmp_path)).cache()
        rows = [tuple(r) for r in left.collect()]
        assert left.columns == docs.columns and rows and all(r == known[r[0]] for r in rows), name
        assert {r[0] for r in rows} <= before.keys()
        if name == "quality classifier":
            assert len(good & {r[0] for r in rows}) >= 0.9 * len(good)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {r.doc_id for r in left.collect()}


def rule_counts(text: str | None) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text or "") if w]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules_count_as_plain_code_does(docs, rows):
    got = quality_rules.judge(docs, [0.0] * quality_rules.CELLS).collect()
    counts = {r[0]: rule_counts(r[1]) for r in rows}
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in got} == counts
    assert {r.doc_id: r.base_failed for r in got} == {i: c[0] < 10 or 100 * c[4] > 20 * c[0] for i, c in counts.items()}


def test_text_unlike_the_trusted_is_dropped(spark):
    draw = random.Random(2)
    plain, noise = [f"w{i}" for i in range(50)], [f"zz{i}" for i in range(50)]
    made = [(i, " ".join(draw.choices(noise if i % 4 == 0 else plain, k=60))) for i in range(200)]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    ratios = quality_rules.log_ratios(docs.withColumn("trusted", F.col("doc_id") % 4 == 1), F.col("trusted"))
    assert {r.doc_id for r in quality_rules.judge(docs, ratios).where("kept").collect()} == {i for i, _ in made if i % 4}


def test_every_document_marked_as_good_is_trusted(spark, tmp_path, monkeypatch):
    spark.range(60_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("quality")).write.parquet(f"{tmp_path}/labels.parquet")
    monkeypatch.setattr(quality_rules, "log_ratios", lambda docs, trusted: docs.groupBy(trusted).count().collect())
    docs = spark.range(60_010).select(F.col("id").alias("doc_id"), F.lit("a word").alias("text"))
    assert dict(queries.trusted_ratios(spark, str(tmp_path), docs)) == {True: 60_000, False: 10}


def test_packing_round_trip(docs, rows, nothing):
    expected = {}
    tokenizer = Tokenizer.from_file(TOKENIZER)
    for row in rows:
        ids = [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 128):
            expected[row[0], k // 128] = (k, ids[k : k + 128])
    pieces = packing.pack(packing.tokenised(docs, TOKENIZER, 128), 128).collect()
    assert {(r.doc_id, r.piece): (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in pieces} == expected
    filled: dict[int, int] = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 128
    assert len(filled) <= 1.02 * sum(filled.values()) / 128 + 1
    assert packing.pack(packing.tokenised(nothing, TOKENIZER)).count() == 0


def test_words_are_encoded_as_in_their_text(spark):
    odd = ["Straße, STRASSE!! ÉCOLE. İstanbul. ΣΊΣΥΦΟΣ, it's 'Quoted' DON'T. e\u0301, E\u0301. ª. 12. x~, ~ ~~", "A<|endoftext|>, <|ENDOFTEXT|>. <|endoftext|>", "(a) [B]: c++; $$$ D### e.g. ...", "ǅ, \u0130. «Oui», -x- _y_ z_"]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = packing.tokenised(spark.createDataFrame(list(enumerate(odd)), "doc_id long, text string"), TOKENIZER).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in got} == {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(odd)}


def test_no_task_encodes_and_packs_at_once(docs, monkeypatch):
    monkeypatch.setattr(packing, "pack", lambda pieces: pieces)
    pieces = queries.packed(docs)
    assert "ids" not in pieces.columns
    assert "MapInArrow" not in pieces._jdf.queryExecution().toString()


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows])], names=["n"])

    docs = spark.range(0, 40, numPartitions=1).select(F.repeat(F.lit("made up "), 1 << 16).alias("text"))
    got = [r.n for r in staged(docs.mapInArrow(sizes, "n long"), "sizes").collect()]
    assert sum(got) == 40 and max(got) <= 9


def test_packing_merges_leftovers_of_full_tasks(spark, monkeypatch):
    monkeypatch.setattr(packing, "TASK_PIECES", 50)
    pieces = spark.range(0, 1200, 1, 12).select("id", F.when(F.col("id") % 3 == 0, 30).otherwise(60).cast("long").alias("length"))
    placed = packing.pack(pieces, 100).collect()
    assert sorted(r.id for r in placed) == list(range(1200))
    filled: dict[int, int] = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    # No two pieces of 60 fit together, so 800 sequences are the fewest.
    assert max(filled.values()) <= 100 and len(filled) <= 800 + 12


def test_mix_meets_targets(docs, rows, nothing):
    sizes = {r[0]: len([w for w in re.split(r"[\x20\x09-\x0D]+", r[1] or "") if w]) for r in rows}
    got = mixing.mix(docs, (5, 2, 1)).collect()
    assert {r.doc_id: r["size"] for r in got} == sizes
    by_source = {r.source: r for r in got}
    total, largest = sum(sizes.values()), max(sizes.values())
    assert sum(r.target for r in by_source.values()) == pytest.approx(total)
    for source, r in by_source.items():
        assert r.source_size == sum(x["size"] for x in got if x.source == source)
        assert r.target <= 3 * r.source_size + 1e-6
        assert abs(sum(x["size"] * x.times for x in got if x.source == source) - r.target) <= largest
    assert max(r.times for r in got) <= 3
    assert {(r.doc_id, r.times) for r in mixing.mix(docs, (5, 2, 1)).collect()} == {(r.doc_id, r.times) for r in got}
    copies = Counter(r.doc_id for r in mixing.mixed_documents(docs, (5, 2, 1)).select("doc_id").collect())
    assert copies == Counter({r.doc_id: r.times for r in got if r.times})
    assert mixing.mix(nothing, (5, 2, 1)).count() == 0


def test_licence_phrases_and_notices(spark, docs, rows, nothing):
    texts = [
        "Released under the MIT License.", "mit\nLICENSE and an Apache-license", None, "", "the mit licenses", "Licensed under CC BY-NC 4.0. thanks",
        "intro words " * 30 + "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1.",
    ]
    got = {r.doc_id: r for r in license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels, got[i].labels) for i in range(7)] == [
        (5, 1, 3, 3, "mit", "mit"), (6, 2, 0, 4, "apache,mit", "apache,mit"), (0, 0, None, None, "", ""), (0, 0, None, None, "", ""),
        (3, 0, None, None, "", ""), (8, 0, None, None, "", "cc-by-nc"), (82, 0, None, None, "", "bsd"),
    ]
    assert all(0 <= r.score <= 1 for r in got.values())
    words = {r[0]: len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r[1] or "").lower())) for r in rows}
    assert {r.doc_id: r.n_words for r in license_scan.scan(docs).collect()} == words
    assert license_scan.scan(nothing).count() == 0


@pytest.fixture(scope="module")
def real(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def held_out_accuracy(scored, labels, label: str, held_out) -> float:
    right = (F.col("predicted") == F.col(label)).cast("int")
    return scored.join(labels, "doc_id").where(held_out).agg(F.avg(right)).first()[0]


def test_quality_on_held_out_labels(real, docs, nothing):
    texts, labels = real
    held_out = labelled.remainder("doc_id", 3) == 1
    machine = quality_model.train(labelled.sample_labelled(texts, labels, "quality", ~held_out, 4000))
    assert held_out_accuracy(quality_model.score(texts, machine), labels, "quality", held_out) > 0.98
    odd = quality_model.score(docs, machine).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality_model.score(nothing, machine).count() == 0


def test_toxicity_on_held_out_labels(real, docs, nothing):
    texts, labels = real
    held_out = labelled.remainder("doc_id", 5) == 0
    index = toxicity.train(labelled.sample_labelled(texts, labels, "toxic", ~held_out, 4000))
    assert held_out_accuracy(toxicity.score(texts, index), labels, "toxic", held_out) > 0.97
    odd = toxicity.score(docs, index).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.score(nothing, index).count() == 0


def test_one_word_does_not_decide_a_long_text(spark):
    """Made-up examples: a third of them hold the word that marks toxic text."""
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=4)) for _ in range(400)]
    examples = [(i, int(i % 3 == 0), " ".join(draw.choices(words, k=30) + ["zzz"] * (i % 3 == 0))) for i in range(600)]
    index = toxicity.train(spark.createDataFrame(examples, "doc_id long, label int, text string"))
    asked = ["zzz", " ".join(draw.choices(words, k=25)) + " zzz", " ".join(draw.choices(words, k=25)), " ".join(draw.choices(words, k=8000)) + " zzz", "", "unseen"]
    scored = toxicity.score(spark.createDataFrame(list(enumerate(asked)), "doc_id long, text string"), index).orderBy("doc_id").collect()
    assert [r.predicted for r in scored] == [1, 1, 0, 0, 0, 0]
    assert scored[4].evidence == [] and scored[4].score == scored[5].score == pytest.approx(1 / 3, abs=0.01)


def test_nearest_examples_are_exact():
    draw = np.random.default_rng(4)
    n, words = 900, mix(np.arange(40, dtype=np.uint64))
    toxic = (np.arange(n) % 3 == 0).astype(np.int64)
    held = [np.unique(draw.integers(0 if t else 35, 40, 6)) for t in toxic]
    rows, at = np.repeat(np.arange(n), [len(h) for h in held]), np.concatenate(held)
    index = toxicity.build(np.arange(n), toxic, rows, words[at], np.ones(len(at), np.int64))
    dense = np.zeros((len(index.ids), len(index.words)))
    for word in range(len(index.words)):
        part = slice(index.bounds[word, 0], index.bounds[word, -1])
        dense[index.examples[part], word] = index.weights[part]
    for _ in range(50):
        asked = np.unique(draw.integers(0, len(index.words), 4))
        weights = np.full(len(asked), len(asked) ** -0.5)
        exact = dense[:, asked] @ weights
        found, cosines = index.nearest(asked, weights, 15)
        assert cosines == pytest.approx(np.sort(exact)[::-1][: len(cosines)])
        assert found.tolist() == np.lexsort((np.arange(len(exact)), -np.round(exact, 9)))[: len(found)].tolist()
