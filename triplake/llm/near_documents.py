"""Near-duplicate documents by a chosen-path set similarity join.

A document is the set of its distinct runs of five words. Two documents are
linked when their sets have a Jaccard similarity of at least 0.75; linked
documents form classes.

Search. Every document carries minima of its set under several hash
functions. A tree starts with one of them: documents with the same minimum
share a node, which two documents do with a probability equal to their
similarity. Independent trees raise the recall.

The first trees connect large groups of alike documents: a large node is dealt
into blocks of bounded size that share a few pivot documents, which takes time
linear in its size.

The other trees find what is left. All documents of a node are compared, block
by block, except for two of its largest class. Documents that are alike, but
not near, hardly part along a path, so that every further level would only
multiply their rows; comparing their sketches takes less. Only in a node with
too many pairs each document goes on along further minima, chosen by the node
itself; on average 1 / 0.75 of them, so a pair at the limit stays together in
about one child per level while less similar documents part.

Confirmation. Minima only select pairs, and a finer sketch of the sets drops
those that are clearly less similar before their texts are read. Every link is confirmed on the full
sets, of which each task gets those of one bounded group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.components import components
from triplake.llm.tables import groups, root_of, settle
from triplake.llm.words import mix, ngram_hashes, pieces, seeds, split_words

SHINGLE_WORDS = 5
MINIMA = 32
# A pair at the limit may have too few equal minima to be confirmed this often.
MISSED = 5e-5
# A sketch deals a set's hashes into BINS and keeps one byte of each bin's
# smallest; equal bytes estimate the similarity. Pairs up to SPREAD standard
# deviations below the limit are confirmed.
BINS = 128
SPREAD = 4.0
# Pairs whose sketches are compared at once.
PAIRS = 1 << 16
NODE = 128
PIVOTS = 2
# Documents of one block where a large node is compared in full.
BLOCK = 512
# Pairs of documents that a node compares in full before its documents go on.
NODE_PAIRS = 1 << 26
# Words of 64 bits that mark the texts to confirm: at most some 25 MB in all.
MARKS = 1 << 19
# Trees that connect large groups, and those of the search with the levels that
# their paths may have.
GROUPING = (0, 3)
SEARCH = (3, 12, 5)
# After comparisons that joined classes: brings those whose paths left such a
# class to it.
STRAYS = (12, 20)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text and where each set starts.

    A text of one to four words has one shingle, the whole sequence. A null
    text, or one without words, has the empty set.
    """
    words = split_words(texts)
    grams, starts = ngram_hashes(words.hashes, words.first, SHINGLE_WORDS)
    counts = np.diff(words.first)
    sets = []
    for i, n in enumerate(counts):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(grams[starts[i] : starts[i + 1]]))
        elif n:
            short = words.hashes[words.first[i] : words.first[i + 1]]
            sets.append(mix((short * seeds(n * 64, n)).sum(dtype=np.uint64, keepdims=True) + np.uint64(n)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int64)


def sketches(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """One row of ``BINS`` bytes for each sorted set; 0 marks an empty bin."""
    owner = np.repeat(np.arange(len(sizes)), sizes)
    bins = (grams >> np.uint64(57)).astype(np.int64)
    cell = owner * BINS + bins
    first = np.diff(cell, prepend=-1) != 0
    out = np.zeros(len(sizes) * BINS, np.uint8)
    out[cell[first]] = grams[first] % np.uint64(255) + np.uint64(1)
    return out.reshape(-1, BINS)


def likely_minima(percent: int) -> int:
    """Equal minima, of ``MINIMA``, that make a pair worth confirming."""
    p, missed, k = percent / 100, 0.0, 0
    while k < MINIMA and (missed := missed + math.comb(MINIMA, k) * p**k * (1 - p) ** (MINIMA - k)) <= MISSED:
        k += 1
    return k


def maybe_near(a: np.ndarray, b: np.ndarray, limit: float, spread: float = SPREAD) -> np.ndarray:
    """Whether the sets behind the sketches ``a`` and ``b``, row by row, may
    have a similarity of ``limit``: up to ``spread`` deviations below it."""
    filled = ((a | b) != 0).sum(axis=1)
    equal = ((a == b) & (a != 0)).sum(axis=1)
    return equal >= limit * filled - spread * np.sqrt(limit * (1 - limit) * filled)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint, minima and sketch of each document's set."""
    factors = seeds(9000, MINIMA)
    for batch in batches:
        for part in pieces(batch, "text"):
            grams, starts = shingle_sets(part.column("text"))
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            minima = np.zeros((part.num_rows, MINIMA), np.int32)
            print_ = np.zeros((part.num_rows, 2), np.int64)
            if len(full):
                at = starts[full]
                for j, f in enumerate(factors):
                    minima[full, j] = (np.minimum.reduceat(mix_fast(grams, f), at) >> np.uint64(32)).astype(np.uint32).view(np.int32)
                print_[full, 0] = np.add.reduceat(grams, at).view(np.int64)
                print_[full, 1] = np.add.reduceat(mix(grams), at).view(np.int64)
            yield pa.record_batch(
                [
                    part.column("id"),
                    pa.array(sizes),
                    pa.array(print_[:, 0]),
                    pa.array(print_[:, 1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(minima.ravel()), MINIMA).cast(pa.list_(pa.int32())),
                    pa.array([row.tobytes() for row in sketches(grams, sizes)], pa.binary()),
                ],
                ["id", "size", "print1", "print2", "minima", "sketch"],
            )


def mix_fast(x: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One hash function of the family behind the minima."""
    x = x * factor
    return (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)


def _likely(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each leaf, the documents that may be near one of another class,
    as groups to confirm: ``team`` is the group's first id."""
    enough = likely_minima(percent)
    for table, starts in groups(batches, ["node", "block"]):
        ids, known, node, size = (table.column(c).to_numpy() for c in ("id", "component", "node", "size"))
        minima = table.column("minima").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, BINS)
        team = []
        for lo, hi in zip(starts[:-1], starts[1:]):
            if hi - lo < 2 or (known[lo:hi] == known[lo]).all():
                continue
            m, k, n = minima[lo:hi], known[lo:hi], size[lo:hi]
            alike = np.zeros((hi - lo, hi - lo), np.int8)
            for j in range(m.shape[1]):
                alike += m[:, j, None] == m[None, :, j]
            fits = 100 * n[:, None] >= percent * n[None, :]
            ok = (alike >= enough) & (k[:, None] != k[None, :]) & fits & fits.T
            i, j = np.nonzero(np.triu(ok, 1))
            cuts = range(0, len(i), PAIRS)
            near = np.concatenate([np.zeros(0, bool), *(maybe_near(sketch[lo + i[c : c + PAIRS]], sketch[lo + j[c : c + PAIRS]], percent / 100) for c in cuts)])
            i, j = i[near], j[near]
            parent: dict[int, int] = {}
            for a, b in zip(i.tolist(), j.tolist()):
                a, b = root_of(parent, a), root_of(parent, b)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            for x in np.unique(np.concatenate([i, j])).tolist():
                root = root_of(parent, x)
                team.append((int(ids[lo + root]), int(node[lo]), x + lo))
        if team:
            who = np.array([t[2] for t in team])
            yield pa.record_batch(
                [pa.array([t[0] for t in team], pa.int64()), pa.array([t[1] for t in team], pa.int64()), pa.array(ids[who]), pa.array(known[who])],
                ["team", "node", "id", "component"],
            )


def joining_links(grams: np.ndarray, starts: np.ndarray, known: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Pairs of sets at least ``percent`` alike that join two classes.

    ``known`` holds each set's class so far. One set is compared with all later
    ones at once, and only while one of them is still of another class.
    """
    sizes = np.diff(starts)
    _, code, holders = np.unique(grams, return_inverse=True, return_counts=True)
    shared = holders[code] > 1
    owner = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)[shared]
    code = code[shared]
    first = np.searchsorted(owner, np.arange(len(sizes) + 1))
    label, held = known.copy(), np.zeros(len(holders), bool)
    for i in range(len(sizes) - 1):
        later = sizes[i + 1 :]
        wanted = (label[i + 1 :] != label[i]) & (100 * later >= percent * sizes[i]) & (100 * sizes[i] >= percent * later)
        if not wanted.any():
            continue
        own, rest = code[first[i] : first[i + 1]], slice(first[i + 1], None)
        held[own] = True
        both = np.bincount(owner[rest][held[code[rest]]], minlength=len(sizes))[i + 1 :]
        held[own] = False
        for j in np.flatnonzero(wanted & (100 * both >= percent * (sizes[i] + later - both))) + i + 1:
            if label[j] != label[i]:
                label[label == label[j]] = label[i]
                yield i, int(j)


def _confirmed(percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join classes, confirmed on full sets within each team."""
    for table, starts in groups(batches, ["team", "node"]):
        ids, known = table.column("id").to_numpy(), table.column("component").to_numpy()
        for lo, hi in zip(starts[:-1], starts[1:]):
            grams, at = shingle_sets(table.column("text").slice(lo, hi - lo))
            found = [(ids[lo + i], ids[lo + j]) for i, j in joining_links(grams, at, known[lo:hi], percent)]
            if found:
                yield pa.record_batch([pa.array([f[k] for f in found], pa.int64()) for k in (0, 1)], ["a", "b"])


def _marked(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` is in ``asked``, and a few others.

    Every id sets one of a fixed number of bits, so that what is broadcast stays
    bounded; the more ids there are, the more other rows pass.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(64 * MARKS))
    bit = F.expr("shiftleft(1L, cast(place % 64 as int))")
    marks = asked.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(F.bit_or(bit).alias("bits"))
    placed = docs.withColumn("place", place)
    held = (F.shiftright("place", 6) == F.col("word")) & (F.col("bits").bitwiseAND(bit) != 0)
    return placed.join(F.broadcast(marks), held, "left_semi").drop("place")


def _roots(docs: DataFrame, first: int, last: int) -> DataFrame:
    """Each document in the root nodes of the trees ``first`` .. ``last``."""
    roots = F.array(*[F.xxhash64(F.lit(t), F.get("minima", F.lit(t))) for t in range(first, last)])
    return docs.select("id", "component", F.explode(roots).alias("node"))


def _chosen(node: Column, minima: str = "minima") -> Column:
    """Children of a node for one document: one further minimum, and a second
    one in a third of the nodes."""
    pick = lambda k: F.pmod(F.xxhash64(node, F.lit(k)), F.lit(MINIMA)).cast("int")
    child = lambda k: F.xxhash64(node, pick(k), F.get(minima, pick(k)))
    return F.when(F.pmod(F.xxhash64(node, F.lit(-1)), F.lit(3)) == 0, F.array(child(0), child(1))).otherwise(F.array(child(0)))


def _pivot_leaves(docs: DataFrame, first: int, last: int) -> DataFrame:
    """Leaves ``node, block, id, component`` of root nodes dealt into blocks of
    bounded size, which share a few pivots."""
    rows = _roots(docs, first, last)
    chance = lambda p: F.xxhash64("id", "node", F.lit(p))
    pivots = F.array(*[F.min_by("id", chance(p)) for p in range(PIVOTS)]).alias("pivots")
    nodes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("members"), F.min("component").alias("low"), F.max("component").alias("high"), pivots)
    nodes = nodes.where("low != high").select("node", "pivots", F.ceil(F.col("members") / NODE).alias("blocks"))
    own = F.array(F.pmod(F.xxhash64("id", "node"), F.col("blocks")))
    every = F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)
    blocks = F.when(F.array_contains("pivots", F.col("id")), every).otherwise(own)
    return rows.join(nodes, "node").select("node", F.explode(blocks).alias("block"), "id", "component")


def _met_blocks() -> Column:
    """Blocks of one document of a node in which every two documents meet,
    unless both are of the node's largest class ``lead``."""
    # Blocks of the other documents come first, then those of the largest class.
    others, rest = F.ceil(F.col("others") / BLOCK), F.ceil((F.col("members") - F.col("others")) / BLOCK)
    leads, chance = F.col("component") == F.col("lead"), F.xxhash64("id", "node")
    own = F.when(leads, others + F.pmod(chance, rest)).otherwise(F.pmod(chance, others))
    met = F.sequence(F.lit(0).cast("bigint"), F.when(leads, others).otherwise(others + rest) - 1)
    pairs = F.transform(met, lambda b: F.least(own, b) * (others + rest) + F.greatest(own, b))
    return F.when(F.col("members") <= BLOCK, F.array(F.lit(0).cast("bigint"))).otherwise(pairs)


def _full_leaves(docs: DataFrame, first: int, last: int, levels: int) -> tuple[DataFrame, bool]:
    """Leaves ``node, block, id, component`` in which all documents of a node
    meet, and whether some documents went on along paths before."""
    rows, leaves = _roots(docs, first, last), None
    for level in range(levels):
        classes = rows.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
        lead = F.max_by("component", F.struct("n", "component")).alias("lead")
        nodes = classes.groupBy("node").agg(lead, F.sum("n").alias("members"), (F.sum("n") - F.max("n")).alias("others")).where("others > 0")
        mixed = settle(rows.join(nodes, "node"), "path-nodes")
        ends = F.lit(level + 1 == levels) | (F.col("others") <= NODE) | (F.col("others") * F.col("members") <= NODE_PAIRS)
        here = mixed.where(ends).select("node", F.explode(_met_blocks()).alias("block"), "id", "component")
        leaves = here if leaves is None else leaves.unionByName(here)
        large = mixed.where(~ends).select("id", "component", "node")
        if level + 1 == levels or large.isEmpty():
            return leaves, level > 0
        rows = large.join(docs.select("id", "minima"), "id").select("id", "component", F.explode(_chosen(F.col("node"))).alias("node")).distinct()


def near_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document with its set size and class.

    Returns ``id_col``, ``n_shingles``, ``component_id`` (smallest id of the
    class) and ``kept`` (true for that document). Words are split at ASCII
    white space after lower-casing A-Z. Texts that are null or without words
    have an empty set and stand alone; texts of one to four words link with
    the same sequence only. Ids must be unique integers. An empty table gives
    an empty result.
    """
    given = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    signed = settle(
        given.mapInArrow(_signed, "id bigint, size bigint, print1 bigint, print2 bigint, minima array<int>, sketch binary"), "document-minima"
    )
    # Equal sets are one class from the start; its smallest id stands for it.
    alike = ["size", "print1", "print2"]
    classes = signed.where("size > 0").groupBy(*alike).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    twins = signed.select("id", *alike).join(classes.where("copies > 1"), alike).select("id", "first")
    twins = settle(twins, "equal-documents")
    single = signed.where("size > 0").join(twins.where("id != first").select("id"), "id", "left_anti")

    known = single.withColumn("component", F.col("id"))
    links, named = None, known.select("id", "component").limit(0)

    def join_classes(leaves: DataFrame) -> bool:
        """Confirm the likely pairs of the leaves and join their classes;
        whether there were any."""
        nonlocal links, named, known
        dealt = leaves.join(signed.select("id", "size", "minima", "sketch"), "id").repartition("node", "block").sortWithinPartitions("node", "block")
        teams = settle(dealt.mapInArrow(partial(_likely, percent), "team bigint, node bigint, id bigint, component bigint"), "likely-groups")
        # Trees find the same group again and again; one of the equal ones is enough.
        same = teams.groupBy("team", "node").agg(F.bit_xor(F.xxhash64("id")).alias("who"), F.count(F.lit(1)).alias("n"))
        once = same.groupBy("team", "who", "n").agg(F.min("node").alias("node")).select("team", "node")
        asked = settle(teams.join(once, ["team", "node"]), "groups-to-confirm")
        # The list grows with the corpus, so it is never broadcast; marks of it keep
        # most texts that nobody asks for out of the shuffle.
        texts = asked.hint("merge").join(_marked(given, asked), "id").repartition("team", "node").sortWithinPartitions("team", "node")
        found = settle(texts.mapInArrow(partial(_confirmed, percent), "a bigint, b bigint"), "document-links")
        if found.isEmpty():
            return False
        links = found if links is None else links.unionByName(found)
        named = components(links, "a", "b").withColumnRenamed("node", "id")
        known = single.join(named, "id", "left").withColumn("component", F.coalesce("component", "id"))
        return True

    join_classes(_pivot_leaves(known, *GROUPING))
    leaves, parted = _full_leaves(known, *SEARCH)
    if join_classes(leaves) and parted:
        join_classes(_pivot_leaves(known, *STRAYS))
    rows = signed.select("id", "size").join(twins, "id", "left").withColumn("first", F.coalesce("first", "id"))
    final = rows.join(named.withColumnRenamed("id", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return final.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate classes of all ``documents``."""
    return near_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
