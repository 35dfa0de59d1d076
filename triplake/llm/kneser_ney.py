"""An interpolated modified Kneser-Ney language model over words.

Spark counts the corpus; the model lies in files of sorted 64-bit keys that
every worker maps into memory to score texts. Tokens are words and one end
per text, and a word's context is the word before it, or the text's start.

Tasks pass on counts as packed arrays, already added up, cut by key range.
Keys are hashes, so every range has about the same share, however frequent
one word is, and the ranges in order form one sorted array.

1. Words: hash -> count. A word's id is its place in the sorted array.
2. Pairs: both ids of a pair fill 64 bits, which a reversible mix turns into
   an evenly spread key -> count.
3. From the distinct pairs: before how many words a word stands, after how
   many it stands, and how many of its followers were seen once, twice, more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.files import map_array, save_array
from triplake.llm.tables import groups, settle, share_of
from triplake.llm.words import mix, pieces, split_words
from triplake.session import work_dir

END = np.uint64(0x9E3779B97F4A7C15)
# Distinct keys that one range should hold, and that a task keeps before it
# passes them on.
RANGE_KEYS = 3_000_000
HELD_KEYS = 6_000_000
PACKED = "kind string, part bigint, keys binary, counts binary"


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of the texts, the end included, and where each begins."""
    words = split_words(texts)
    return np.insert(words.hashes, words.first[1:], END), words.first + np.arange(len(words.first))


def unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def add_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct sorted keys with their summed counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def range_starts(parts: int) -> np.ndarray:
    """Smallest key of each of ``parts`` equal ranges of 64-bit keys."""
    return np.array([(i << 64) // parts for i in range(parts)], np.uint64)


def pack(kind: str, keys: np.ndarray, counts: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
    """Sorted keys and counts, a row for each range that has any."""
    cut = np.append(np.searchsorted(keys, starts), len(keys))
    full = np.flatnonzero(np.diff(cut))
    counts = counts.astype(np.uint32)
    return pa.record_batch(
        [
            pa.array([kind] * len(full), pa.string()),
            pa.array(full, pa.int64()),
            pa.array([keys[cut[i] : cut[i + 1]].tobytes() for i in full], pa.binary()),
            pa.array([counts[cut[i] : cut[i + 1]].tobytes() for i in full], pa.binary()),
        ],
        ["kind", "part", "keys", "counts"],
    )


def _counting(keys_of: Callable[[], Callable[[pa.Array], np.ndarray]], parts: int):
    """Count the keys that ``keys_of()`` finds in texts, task by task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, starts = keys_of(), range_starts(parts)
        held, size = [], 0
        for batch in batches:
            for p in pieces(batch, "text"):
                held.append(np.unique(find(p.column("text")), return_counts=True))
                size += len(held[-1][0])
                if size > HELD_KEYS:
                    held = [add_up(*(np.concatenate(x) for x in zip(*held)))]
                    size = len(held[0][0])
                    if size > HELD_KEYS // 2:
                        yield pack("", *held[0], starts)
                        held, size = [], 0
        if held:
            yield pack("", *add_up(*(np.concatenate(x) for x in zip(*held))), starts)

    return run


def _merged(table: pa.Table, lo: int, hi: int) -> tuple[np.ndarray, np.ndarray]:
    whole = lambda name, kind: np.frombuffer(b"".join(table.column(name).slice(lo, hi - lo).to_pylist()), kind)
    return add_up(whole("keys", np.uint64), whole("counts", np.uint32).astype(np.int64))


def count_of_counts(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3 and 4."""
    return [int((counts == i).sum()) for i in (1, 2, 3, 4)]


def by_range(packed: DataFrame, parts: int) -> DataFrame:
    """One task for each key range."""
    return packed.repartitionById(parts, F.col("part").cast("int"))


WRITTEN = "part bigint, keys string, counts string, size bigint, total bigint, once array<bigint>"


def _write_words(folder: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["part"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                keys, counts = _merged(table, lo, hi)
                row = [table.column("part")[int(lo)].as_py(), save_array(folder, "words", keys), save_array(folder, "word-counts", counts.astype(np.uint64)), len(keys), int(counts.sum()), []]
                yield pa.record_batch([pa.array([row[0]], pa.int64()), pa.array([row[1]]), pa.array([row[2]]), pa.array([row[3]], pa.int64()), pa.array([row[4]], pa.int64()), pa.array([row[5]], pa.list_(pa.int64()))], ["part", "keys", "counts", "size", "total", "once"])

    return run


class Sorted:
    """Sorted keys with counts, in mapped files by key range."""

    def __init__(self, rows: list, parts: int, kind: str):
        self.starts = range_starts(parts)
        self.keys: list = [np.zeros(0, np.uint64)] * parts
        self.counts: list = [np.zeros(0, kind)] * parts
        sizes = np.zeros(parts + 1, np.int64)
        for r in rows:
            self.keys[r["part"]], self.counts[r["part"]] = map_array(r["keys"], "uint64"), map_array(r["counts"], kind)
            sizes[r["part"] + 1] = r["size"]
        self.before = np.cumsum(sizes)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place (-1 if unknown) and count (0 if unknown) of sorted keys."""
        place, count = np.full(len(keys), -1, np.int64), np.zeros(len(keys), np.int64)
        cut = np.append(np.searchsorted(keys, self.starts), len(keys))
        for i in np.flatnonzero(np.diff(cut)):
            own, asked = self.keys[i], keys[cut[i] : cut[i + 1]]
            if len(own):
                at = np.minimum(np.searchsorted(own, asked), len(own) - 1)
                hit = np.flatnonzero(own[at] == asked)
                place[cut[i] + hit] = self.before[i] + at[hit]
                count[cut[i] + hit] = self.counts[i][at[hit]]
        return place, count


def _pair_keys(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix((context.astype(np.uint64) << np.uint64(32)) | word.astype(np.uint64))


def contexts(ids: np.ndarray, first: np.ndarray, start: int) -> np.ndarray:
    """The id before each token; ``start`` before the first one of a text."""
    before = np.empty_like(ids)
    before[1:] = ids[:-1]
    before[first[:-1]] = start
    return before


def _write_pairs(folder: str, id_parts: int, vocabulary: int):
    """Write pair counts; pass on what each range says about single words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = -(-(vocabulary + 1) // id_parts)
        edges = (np.arange(id_parts) * step).astype(np.uint64)
        for table, starts in groups(batches, ["part"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                keys, counts = _merged(table, lo, hi)
                pair = unmix(keys)
                context, word = pair >> np.uint64(32), pair & np.uint64(0xFFFFFFFF)
                row = {"keys": save_array(folder, "pairs", keys), "counts": save_array(folder, "pair-counts", counts.astype(np.uint32)), "size": len(keys), "once": count_of_counts(counts)}
                yield _mixed("file", [int(table.column("part")[int(lo)].as_py())], [b""], [b""], row)
                for kind, which, ids in (("before", counts > 0, word), ("one", counts == 1, context), ("two", counts == 2, context), ("more", counts > 2, context)):
                    b = pack(kind, *np.unique(ids[which], return_counts=True), edges)
                    if b.num_rows:
                        yield _mixed(kind, *(b.column(i).to_pylist() for i in (1, 2, 3)))

    return run


MIXED = "kind string, part bigint, packed_keys binary, packed_counts binary, keys string, counts string, size bigint, once array<bigint>"


def _mixed(kind: str, part: list, keys: list, counts: list, row: dict | None = None) -> pa.RecordBatch:
    row, n = row or {}, len(part)
    cols = [pa.array([kind] * n), pa.array(part, pa.int64()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())]
    cols += [pa.array([row.get(k)] * n, t) for k, t in (("keys", pa.string()), ("counts", pa.string()), ("size", pa.int64()), ("once", pa.list_(pa.int64())))]
    return pa.record_batch(cols, ["kind", "part", "packed_keys", "packed_counts", "keys", "counts", "size", "once"])


WORD_FACTS = ("before", "one", "two", "more")


def _write_facts(folder: str, id_parts: int, vocabulary: int):
    """Dense arrays by word id of the four ``WORD_FACTS``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = -(-(vocabulary + 1) // id_parts)
        for table, starts in groups(batches, ["part"]):
            kinds = table.column("kind").to_pylist()
            for lo, hi in zip(starts[:-1], starts[1:]):
                part = table.column("part")[int(lo)].as_py()
                facts = np.zeros((len(WORD_FACTS), step), np.uint32)
                for i in range(lo, hi):
                    ids = np.frombuffer(table.column("keys")[i].as_py(), np.uint64).astype(np.int64) - part * step
                    facts[WORD_FACTS.index(kinds[i]), ids] += np.frombuffer(table.column("counts")[i].as_py(), np.uint32)
                before = facts[0]
                once = [*count_of_counts(before), int((before > 0).sum())]
                yield pa.record_batch([pa.array([part], pa.int64()), pa.array([save_array(folder, "facts", facts)]), pa.array([int(before.sum())], pa.int64()), pa.array([once], pa.list_(pa.int64()))], ["part", "path", "total", "once"])

    return run


def discounts(n: np.ndarray) -> np.ndarray:
    """Discount of a count of 0, 1, 2 and 3 or more, from counts of counts."""
    n1, n2, n3, n4 = (float(x) for x in n[:4])
    y = n1 / (n1 + 2 * n2) if n1 else 0.0
    ratio = lambda a, b: a / b if b else 0.0
    d = [0.0, 1 - 2 * y * ratio(n2, n1), 2 - 3 * y * ratio(n3, n2), 3 - 4 * y * ratio(n4, n3)]
    return np.array([min(max(x, 0.1 if i else 0.0), i) for i, x in enumerate(d)])


@dataclass
class Model:
    """Where the model's files are, and its totals."""

    words: list = field(default_factory=list)
    word_parts: int = 1
    pairs: list = field(default_factory=list)
    pair_parts: int = 1
    facts: list = field(default_factory=list)
    fact_step: int = 1
    vocabulary: int = 0
    total: int = 0
    texts: int = 0

    def open(self) -> Scorer:
        return Scorer(self)


class Scorer:
    """The mapped model in one worker."""

    def __init__(self, model: Model):
        self.model = model
        self.words = Sorted(model.words, model.word_parts, "uint64")
        self.pairs = Sorted(model.pairs, model.pair_parts, "uint32")
        self.facts = {r["part"]: map_array(r["path"], "uint32").reshape(len(WORD_FACTS), -1) for r in model.facts}
        self.pair_discount = discounts(np.sum([r["once"] for r in model.pairs], axis=0) if model.pairs else np.zeros(4))
        seen = np.sum([r["once"] for r in model.facts], axis=0) if model.facts else np.zeros(5)
        self.word_discount = discounts(seen)
        self.kinds = sum(r["total"] for r in model.facts)
        d = self.word_discount
        left = d[1] * seen[0] + d[2] * seen[1] + d[3] * (seen[4] - seen[0] - seen[1])
        self.unseen = (left / self.kinds if self.kinds else 1.0) / (model.vocabulary + 1)

    def ids(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Word ids (-1: unknown) and counts."""
        keys, which = np.unique(hashes, return_inverse=True)
        place, count = self.words.find(keys)
        return place[which], count[which]

    def about(self, ids: np.ndarray) -> np.ndarray:
        """The word facts of sorted ids; zeros for unknown ones."""
        out = np.zeros((len(WORD_FACTS), len(ids)))
        step = self.model.fact_step
        for part, facts in self.facts.items():
            lo, hi = np.searchsorted(ids, [part * step, (part + 1) * step])
            out[:, lo:hi] = facts[:, ids[lo:hi] - part * step]
        return out

    def log10(self, ids: np.ndarray, counts: np.ndarray, first: np.ndarray) -> np.ndarray:
        """log10 probability of every token after the one before it."""
        m = self.model
        before = contexts(ids, first, m.vocabulary)
        total = np.where(before == m.vocabulary, m.texts, contexts(counts, first, 0)).astype(float)
        kinds, which = np.unique(np.concatenate([ids, before]), return_inverse=True)
        facts = self.about(kinds)
        stands, followed = facts[0][which[: len(ids)]], facts[1:, which[len(ids) :]]
        alone = np.maximum(stands - self.word_discount[np.minimum(stands, 3).astype(int)], 0) / max(self.kinds, 1) + self.unseen
        known = np.flatnonzero((ids >= 0) & (before >= 0))
        keys, which = np.unique(_pair_keys(before[known], ids[known]), return_inverse=True)
        together = np.zeros(len(ids))
        together[known] = self.pairs.find(keys)[1][which]
        d = self.pair_discount
        seen = np.maximum(together - d[np.minimum(together, 3).astype(int)], 0)
        rest = d[1:] @ followed
        return np.log10(np.where(total > 0, (seen + rest * alone) / np.maximum(total, 1), alone))


def train(texts: DataFrame, folder: str) -> Model:
    """Count all rows of ``text`` and write the model under ``folder``.

    A null text counts as empty and has its end alone. Without any rows, the
    model gives every token probability one.
    """
    size = texts.agg(F.count(F.lit(1)), F.sum(F.octet_length("text"))).first()
    model = Model(texts=size[0])
    if not size[0]:
        return model
    guess = (size[1] or 0) // 6 + size[0]
    model.word_parts = 1 + guess // (8 * RANGE_KEYS)
    counted = texts.mapInArrow(_counting(lambda: lambda t: tokens(t)[0], model.word_parts), PACKED)
    words = settle(by_range(counted, model.word_parts).mapInArrow(_write_words(folder), WRITTEN), "model-words")
    model.words = [r.asDict() for r in words.collect()]  # a row per file
    model.vocabulary, model.total = (sum(r[k] for r in model.words) for k in ("size", "total"))

    def pair_finder() -> Callable[[pa.Array], np.ndarray]:
        known = Scorer(model)

        def find(part: pa.Array) -> np.ndarray:
            hashes, first = tokens(part)
            ids = known.ids(hashes)[0]
            return _pair_keys(contexts(ids, first, model.vocabulary), ids)

        return find

    model.pair_parts = 1 + guess // (2 * RANGE_KEYS)
    fact_parts = 1 + model.vocabulary // RANGE_KEYS
    model.fact_step = -(-(model.vocabulary + 1) // fact_parts)
    counted = texts.mapInArrow(_counting(pair_finder, model.pair_parts), PACKED)
    pairs = settle(by_range(counted, model.pair_parts).mapInArrow(_write_pairs(folder, fact_parts, model.vocabulary), MIXED), "model-pairs")
    about = pairs.where("kind != 'file'").select("kind", "part", F.col("packed_keys").alias("keys"), F.col("packed_counts").alias("counts"))
    facts = settle(by_range(about, fact_parts).mapInArrow(_write_facts(folder, fact_parts, model.vocabulary), "part bigint, path string, total bigint, once array<bigint>"), "model-facts")
    model.pairs = [r.asDict() for r in pairs.where("kind = 'file'").select("part", "keys", "counts", "size", "once").collect()]
    model.facts = [r.asDict() for r in facts.collect()]
    return model


def score_texts(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score whole texts: ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under add-one word
    frequencies) and ``score`` (log10 probability under the model). The
    perplexity of a text is ``10 ** (-score / n_tokens)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = None
        for batch in batches:
            scorer = scorer or model.open()
            for p in pieces(batch, "text"):
                hashes, first = tokens(p.column("text"))
                ids, counts = scorer.ids(hashes)
                at = first[:-1]
                base = np.log10((counts + 1) / (model.total + model.vocabulary + 1))
                sums = lambda x: pa.array(np.add.reduceat(x, at))
                yield pa.record_batch(
                    [
                        p.column("id"),
                        pa.array(np.diff(first)),
                        sums((counts > 0).astype(np.int64)),
                        pa.array(np.full(len(at), model.total, np.int64)),
                        sums(base),
                        sums(scorer.log10(ids, counts, first)),
                    ],
                    ["id", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train on ``documents`` outside the held-out seventh and score them all."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = share_of("doc_id", 7) == 2
    model = train(documents.where(~held_out).select("text"), work_dir(spark, "kneser-ney"))
    scored = score_texts(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])
