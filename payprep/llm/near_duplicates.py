"""Near-duplicate documents by SetSketch registers.

A document is the set of its five-word shingles. Every shingle draws random
points in time from its own hash, each for a random register; a register keeps
the earliest point over all shingles, on an exponential scale. Sketches of two
sets agree in a register with a chance close to their Jaccard similarity, and
the sketch of a union is the register-wise maximum of the sketches.

Documents that agree in all registers of a band are compared: first by the
likelihood of their registers for a similarity of at least the threshold, then
on the full sets. Four registers a band and 32 bands miss a pair at the
threshold of 0.75 once in 200,000, and more similar pairs far less often.

No group is ever expanded into all its pairs. Equal sets become one node. In
each band a node is compared with one representative; whoever is linked through
representatives needs no further comparison. Where a band still holds several
components, their members are linked to their nearest, and what is apart even
then is compared, by bitmaps that leave few pairs for the full sets. In a large
group, members are described by what sets them apart from its representative:
a link that it does not bring about needs such differences in common, and rare
ones among them, by which the members are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payprep.llm.stages import staged
from payprep.llm.words import SPACES, Splitter, Words, mix, slices
from payprep.operators.components import connected_components
from payprep.session import new_run_dir

SHINGLE = 5
REGISTERS = 128
BAND = 4  # four 16-bit registers make one 64-bit band value
BANDS = REGISTERS // BAND
BASE = 1.01  # ratio of neighbouring register values
LATEST = np.log(REGISTERS) + 5  # points later than this, over the set's size, are not drawn
UNLIKELY = 12.0  # a pair is dropped when the threshold is e**12 times less likely than the best fit
BLOCK = 512
PAIRS = 1 << 15  # compared at once in a task
BITS = 1 << 26
PARITY_WORDS = 64  # 4096 bits


def shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of each text's distinct shingles, in order; a shorter text is one shingle."""
    h, of, counts = words.hashes, words.text_of, words.counts
    n = len(h)
    last = words.first[of + 1] if n else of  # end of each word's text
    total = mix(h) if n else h
    for k in range(1, SHINGLE):
        after = np.zeros(n, dtype=np.uint64)
        after[: max(0, n - k)] = h[k:]
        after[np.arange(n) + k >= last] = k  # the text is shorter
        total = mix(total * np.uint64(3) + after)
    start = (np.arange(n) + SHINGLE <= last) | ((counts[of] < SHINGLE) & (np.arange(n) == words.first[of])) if n else np.zeros(0, bool)
    of, total = of[start], total[start]
    order = np.lexsort((total, of))
    of, total = of[order], total[order]
    new = np.ones(len(of), dtype=bool)
    new[1:] = (of[1:] != of[:-1]) | (total[1:] != total[:-1])
    return of[new], total[new]


def sketch(of: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """(text, register) values of ``n`` sets given as rows of (text, shingle hash).

    Points of a shingle follow each other at exponential distances, so most
    shingles of a large set are done after the first.
    """
    earliest = np.full(n * REGISTERS, np.inf)
    latest = LATEST / np.maximum(1, np.bincount(of, minlength=n))
    time, turn = np.zeros(len(of)), 0
    while len(of):
        turn += 1
        draw = mix(hashes + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(12)) + np.uint64(1)) * 2.0**-52) / REGISTERS
        early = time <= latest[of]
        of, hashes, time, draw = of[early], hashes[early], time[early], draw[early]
        np.minimum.at(earliest, of * REGISTERS + (draw % np.uint64(REGISTERS)).astype(np.int64), time)
    with np.errstate(divide="ignore"):
        level = 20_000 - np.log(earliest) / np.log(BASE)
    return np.where(np.isfinite(earliest), np.clip(level, 1, 65_535), 0).astype(np.uint16).reshape(n, REGISTERS)


def unlikely(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: float) -> np.ndarray:
    """Whether registers and sizes of pairs speak clearly against ``similarity`` or more.

    For sets of known sizes, the chances that one register is larger, smaller
    or equal are functions of the similarity. Their joint likelihood at the
    threshold is compared with that at the best lower similarity.
    """
    larger, smaller = (a > b).sum(axis=1), (a < b).sum(axis=1)
    equal = REGISTERS - larger - smaller
    u, v = size_a / (size_a + size_b), size_b / (size_a + size_b)

    def likelihood(j: float) -> np.ndarray:
        def chance(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-np.clip(x, 1e-12, 1) * (BASE - 1) / BASE) / np.log(BASE)

        more, less = chance(u - v * j), chance(v - u * j)
        return larger * np.log(more) + smaller * np.log(less) + equal * np.log(np.maximum(1e-12, 1 - more - less))

    best = np.max([likelihood(j) for j in np.linspace(0, similarity, 16)], axis=0)
    too_different = np.minimum(size_a, size_b) < similarity * np.maximum(size_a, size_b)
    return too_different | (best - likelihood(similarity) > UNLIKELY)


def sketches(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, bands): the two hashes are equal for equal sets."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(SPACES)
        for part in slices(batches):
            n = part.num_rows
            of, hashes = shingles(splitter.split(part.column("text")))
            sizes, bounds = np.bincount(of, minlength=n), np.searchsorted(of, np.arange(n + 1))
            sums = []
            for salt in (1, 2):
                total = np.zeros(len(of) + 1, dtype=np.uint64)
                np.cumsum(mix(hashes ^ np.uint64(salt)), out=total[1:])
                sums.append(pa.array((total[bounds[1:]] - total[bounds[:-1]]).view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes.astype(np.int64)), *sums, _lists(sketch(of, hashes, n))], names=["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    columns = docs.select("doc_id", "text").where("doc_id is not null")
    return columns.mapInArrow(run, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, n_shingles long, set_a long, set_b long, bands array<long>")


def _lists(rows: np.ndarray) -> pa.Array:
    """Rows of 64-bit words as a column of lists."""
    values = rows.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32()), pa.array(values.ravel()))


def _registers(bands: pa.Array) -> np.ndarray:
    return np.asarray(bands.flatten(), dtype=np.int64).view(np.uint16).reshape(-1, REGISTERS)


def likely_pairs(pairs: DataFrame, nodes: DataFrame, similarity: float) -> DataFrame:
    """Those of (a, b) whose sketches do not rule out the similarity."""
    one = nodes.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("bands").alias("bands_a"))
    other = nodes.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("bands").alias("bands_b"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            size_a, size_b = (np.asarray(part.column(c), dtype=np.float64) for c in ("size_a", "size_b"))
            out = unlikely(_registers(part.column("bands_a")), _registers(part.column("bands_b")), size_a, size_b, similarity)
            yield part.select(["a", "b"]).filter(pa.array(~out))

    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "size_a", "size_b", "bands_a", "bands_b")
    return joined.mapInArrow(run, "a long, b long")


def possibly_in(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``possible`` to documents: false only for ids that are not ``wanted``.

    Ids are hashed to the bits of a bitmap of fixed size, 8 MB, which is
    broadcast. So most texts need not be moved to be told apart by id.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(BITS))
    bitmap = wanted.groupBy(F.bitmap_bucket_number(bit).alias("_bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("_bits"))
    at = F.bitmap_bit_position(bit)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = byte.bitwiseAND(F.pow(F.lit(2), at % 8).cast("int")) != 0
    joined = docs.join(F.broadcast(bitmap), F.bitmap_bucket_number(bit) == F.col("_bucket"), "left")
    return joined.select(*docs.columns, F.coalesce(hit, F.lit(False)).alias("possible"))


def without(docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The documents whose doc_id is not in ``removed``, with their own columns."""
    marked = possibly_in(docs, removed)
    unsure = marked.where("possible").join(removed.select("doc_id"), "doc_id", "left_anti")
    return marked.where("not possible").select(docs.columns).unionByName(unsure.select(docs.columns))


def parities(of: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """(text, 64-bit word) of each set's parity bitmap: every shingle flips one bit.

    Bitmaps differ in no more bits than the sets in shingles, which bounds from
    above what two sets can share.
    """
    bits = np.zeros(n * PARITY_WORDS, dtype=np.uint64)
    at = mix(hashes)
    np.bitwise_xor.at(bits, of * PARITY_WORDS + (at >> np.uint64(6)).astype(np.int64) % PARITY_WORDS, np.uint64(1) << (at & np.uint64(63)))
    return bits.reshape(n, PARITY_WORDS)


def shingle_sets(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """(doc_id, shingles, parity) of the documents that occur in ``pairs`` of (a, b)."""
    wanted = pairs.select(F.col("a").alias("doc_id")).unionByName(pairs.select(F.col("b").alias("doc_id"))).distinct()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = Splitter(SPACES)
        for part in slices(batches):
            of, hashes = shingles(splitter.split(part.column("text")))
            n = part.num_rows
            bounds = pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32())
            sets = pa.ListArray.from_arrays(bounds, pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), sets, _lists(parities(of, hashes, n))], names=["doc_id", "shingles", "parity"])

    texts = possibly_in(docs.select("doc_id", "text"), wanted).where("possible").join(wanted, "doc_id", "left_semi")
    return texts.mapInArrow(run, "doc_id long, shingles array<long>, parity array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of (a, b) whose full sets share at least ``percent`` of their union."""
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x")), "a").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y")), "b")
    both = F.size(F.array_intersect("x", "y"))
    return joined.where((100 + percent) * both >= percent * (F.size("x") + F.size("y"))).select("a", "b")


def _run_ends(*columns: np.ndarray) -> np.ndarray:
    """For each row, the end of its run of equal values in all ``columns``."""
    rows = np.arange(len(columns[0]))
    last = np.ones(len(rows), dtype=bool)
    last[:-1] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    ends = np.flatnonzero(last) + 1
    return ends[np.searchsorted(ends, rows, side="right")]


def _whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew so that rows of equal ``keys`` stay together."""
    waiting = None
    for part in batches:
        if not part.num_rows:
            continue
        if waiting is not None:
            part = pa.Table.from_batches([waiting, part]).combine_chunks().to_batches()[0]
        ends = _run_ends(*(part.column(k).to_numpy() for k in keys))
        begun = int(np.searchsorted(ends, part.num_rows))
        if begun:
            yield part.slice(0, begun)
        waiting = part.slice(begun)
    if waiting is not None:
        yield waiting


def _nearest(i: np.ndarray, j: np.ndarray, alike: np.ndarray) -> np.ndarray:
    """Positions of the pairs that are some row's most alike pair."""
    pairs = np.arange(len(i))
    rows, pairs, alike = np.concatenate([i, j]), np.concatenate([pairs, pairs]), np.concatenate([alike, alike])
    order = np.lexsort((pairs, -alike, rows))
    first = np.ones(len(order), dtype=bool)
    first[1:] = rows[order][1:] != rows[order][:-1]
    return np.unique(pairs[order][first])


def _within_bands(placed: DataFrame, nodes: DataFrame, percent: int, nearest: bool = False) -> DataFrame:
    """Likely pairs of different components within a band value, as (a, b).

    With ``nearest``, only each document's most alike partner is returned.

    ``placed`` holds (band, value, doc_id, component), ``nodes`` the sketches.
    Where these have a parity bitmap, it must allow the similarity too. A large group is cut
    into blocks, and every two blocks meet as a group of their own. Most groups
    have a few rows, so a task compares many groups at once.
    """
    # Bands whose members are all in one component have nothing left to find.
    sizes = placed.groupBy("band", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"), F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").drop("x", "y")
    dealt = placed.join(sizes, ["band", "value"]).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    met = dealt.withColumn("other", F.explode(others)).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    has_parity = "parity" in nodes.columns
    sketched = ["n_shingles", "bands", *(["parity"] if has_parity else [])]
    met = met.join(nodes.select("doc_id", *sketched), "doc_id").select("band", "value", "low", "high", "block", "doc_id", "component", *sketched)
    keys = ["band", "value", "low", "high"]

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_groups(batches, keys):
            group = [part.column(k).to_numpy() for k in keys]
            block, ids, component, size = (part.column(c).to_numpy() for c in ("block", "doc_id", "component", "n_shingles"))
            registers = _registers(part.column("bands"))
            bands = registers.view(np.int64)
            # Bits of signed numbers are counted without their sign.
            parity = np.asarray(part.column("parity").flatten()).view(np.uint64).reshape(-1, PARITY_WORDS) if has_parity else None
            # Partners of a row stand together: in a block of its own, what
            # follows its component; between two blocks, the other block.
            partner = np.where(group[2] == group[3], _run_ends(*group, component), _run_ends(*group, block))
            before = np.concatenate([[0], np.cumsum(_run_ends(*group) - partner)])
            row = 0
            while row < part.num_rows:
                until = max(row + 1, int(np.searchsorted(before, before[row] + PAIRS, side="right")) - 1)
                i = np.repeat(np.arange(row, until), np.diff(before[row : until + 1]))
                j = partner[i] + np.arange(before[row], before[until]) - before[i]
                row = until
                apart = component[i] != component[j]
                i, j = i[apart], j[apart]
                first = (bands[i] == bands[j]).argmax(axis=1) == group[0][i]  # others met in an earlier band
                i, j = i[first], j[first]
                near = ~unlikely(registers[i], registers[j], size[i].astype(float), size[j].astype(float), percent / 100)
                i, j = i[near], j[near]
                if has_parity:
                    both = size[i] + size[j]
                    shared_twice = both - np.bitwise_count(parity[i] ^ parity[j]).sum(axis=1, dtype=np.int64)  # at the most
                    enough = (100 + percent) * shared_twice >= 2 * percent * both
                    i, j = i[enough], j[enough]
                alike = (registers[i] == registers[j]).sum(axis=1)
                if nearest:
                    best = _nearest(i, j, alike)
                    i, j, alike = i[best], j[best], alike[best]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ids[i], ids[j])), pa.array(np.maximum(ids[i], ids[j])), pa.array(alike)], names=["a", "b", "alike"])

    ordered = met.repartition(*keys).sortWithinPartitions(*keys, "block", "component", "doc_id")
    pairs = ordered.mapInArrow(compare, "a long, b long, alike long")
    if nearest:
        sides = pairs.select("a", "b", "alike", F.explode(F.array("a", "b")).alias("of"))
        pairs = sides.groupBy("of").agg(F.max(F.struct("alike", "a", "b")).alias("best")).select("best.a", "best.b")
    return pairs.select("a", "b").distinct()


def pairs_by_differences(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) of different components around a centre, with every pair that shares ``percent`` of its union.

    ``members`` holds (doc_id, component, centre), where whoever is similar to
    the centre is in its component. ``sets`` holds the shingles of both.

    Two sets differ by what sets each apart from the centre, less twice what
    these differences have in common. So if one of them is not similar to the
    centre, a similar pair must have a certain number of differences in common,
    and thus one among the rarest of each. Only those are joined.
    """
    more, less = 100 + percent, 100 - percent  # similar: more * differing <= less * (sum of both sizes)
    own = sets.select("doc_id", "shingles")
    centres = sets.select(F.col("doc_id").alias("centre"), F.col("shingles").alias("middle"))
    apart = F.concat(F.array_except("shingles", "middle"), F.array_except("middle", "shingles"))
    rows = members.join(own, "doc_id").join(centres, "centre").select("centre", "doc_id", "component", apart.alias("apart"), F.size("shingles").alias("size"), (less * F.size("middle")).alias("slack"))
    rows = rows.withColumn("n", F.size("apart")).withColumn("excess", more * F.col("n") - less * F.col("size")).withColumn("near", F.col("excess") <= F.col("slack"))
    # The fewest common differences with a partner far from the centre, and with one near it.
    with_far = F.floor((F.col("excess") + F.col("slack")) / (2 * more)) + 1
    with_near = F.greatest(F.lit(1), F.ceil((F.col("excess") - F.col("slack")) / 200))
    rows = rows.withColumn("for_far", F.col("n") - with_far + 1).withColumn("for_near", F.when(F.col("near"), 0).otherwise(F.col("n") - with_near + 1))
    listed = rows.select("centre", "doc_id", "component", "near", "for_far", "for_near", F.explode("apart").alias("shingle"))
    listed = staged(listed, "differences")
    common = listed.groupBy("centre", "shingle").agg(F.count("*").alias("having"))
    rarest = F.row_number().over(Window.partitionBy("centre", "doc_id").orderBy("having", "shingle"))
    placed = listed.join(common, ["centre", "shingle"]).withColumn("place", rarest)
    placed = staged(placed.where("having > 1 and place <= greatest(for_far, for_near)"), "rare-differences")
    one, other = placed.where("not near").alias("one"), placed.where("place <= for_far").alias("other")
    reached = F.expr("one.component != other.component and if(other.near, one.place <= one.for_near, one.place <= one.for_far)")
    met = one.join(other, (F.col("one.centre") == F.col("other.centre")) & (F.col("one.shingle") == F.col("other.shingle")) & reached)
    return met.select(F.least("one.doc_id", "other.doc_id").alias("a"), F.greatest("one.doc_id", "other.doc_id").alias("b")).distinct()


def _placed(members: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component of every member; one without links is its own."""
    return members.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))


def near_duplicates(docs: DataFrame, percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every document.

    Documents are linked when their sets share ``percent`` of their union, and
    a component takes its smallest doc_id, the one that is kept. A text that is
    null, empty or only white space has no shingles and is linked with nothing.
    Rows without a doc_id are left out; rows of one id are returned each.
    """
    folder = new_run_dir(docs.sparkSession, "llm")
    rows = staged(sketches(docs), "sketches")
    by_set = rows.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("doc_id").alias("node"))
    classes = staged(rows.select("doc_id", "n_shingles", "set_a", "set_b").join(by_set, ["set_a", "set_b", "n_shingles"], "left").select("doc_id", "n_shingles", F.coalesce("node", "doc_id").alias("node")), "classes")
    nodes = staged(rows.where("n_shingles > 0").join(classes.where("doc_id = node").select("doc_id").distinct(), "doc_id", "left_semi").dropDuplicates(["doc_id"]), "nodes")

    banded = nodes.select("doc_id", F.posexplode("bands").alias("band", "value"))
    shared = banded.groupBy("band", "value").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(banded.join(shared, ["band", "value"]), "members")
    # An original agrees with its edited copies more often than they do with
    # each other, so the member with the most company represents a group.
    company = staged(members.groupBy("doc_id").agg(F.sum("n").alias("company")), "company")
    centres = staged(members.join(company, "doc_id").groupBy("band", "value").agg(F.min_by("doc_id", F.struct(-F.col("company"), "doc_id")).alias("centre")), "centres")
    stars = members.join(centres, ["band", "value"]).where("doc_id != centre")
    stars = stars.select(F.least("centre", "doc_id").alias("a"), F.greatest("centre", "doc_id").alias("b")).distinct()
    likely = staged(likely_pairs(stars, nodes, percent / 100), "likely")
    links = staged(confirmed(likely, staged(shingle_sets(docs, likely), "sets"), percent), "links")

    # Large groups are searched by differences from their centres, which is complete.
    placed = _placed(members, staged(connected_components(links, folder), "components"))
    large = placed.where(F.col("n") > BLOCK)
    parted = large.groupBy("band", "value").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").join(centres, ["band", "value"])
    around = staged(large.join(parted, ["band", "value"]).select("doc_id", "component", "centre").distinct(), "around")
    sets = staged(shingle_sets(docs, around.select(F.col("doc_id").alias("a"), F.col("centre").alias("b"))), "sets")
    likely = staged(likely_pairs(pairs_by_differences(around, sets, percent), nodes, percent / 100), "likely")
    links = staged(links.unionByName(confirmed(likely, sets, percent)), "links")

    # Linking everyone to their nearest joins most of what the other groups still
    # have apart. Whoever has a likely partner at all has a nearest one, so the
    # last comparison, which is complete, needs no other documents.
    members = members.where(F.col("n") <= BLOCK)
    placed = _placed(members, staged(connected_components(links, folder), "components"))
    nearest = staged(_within_bands(placed, nodes, percent, nearest=True), "nearest")
    sets = staged(shingle_sets(docs, nearest), "sets")
    links = staged(links.unionByName(confirmed(nearest, sets, percent)), "links")

    placed = _placed(members, staged(connected_components(links, folder), "components"))
    nodes = staged(nodes.join(sets.select("doc_id", "parity"), "doc_id"), "nodes")
    rest = staged(_within_bands(placed.join(nodes, "doc_id", "left_semi"), nodes, percent), "rest")
    links = links.unionByName(confirmed(rest, sets, percent))
    components = staged(connected_components(links, folder), "components")

    found = classes.join(components, "node", "left").withColumn("component_id", F.coalesce("component", "node"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
