"""Toxicity scores from a small convolutional text classifier.

Each word is the sum of three hashed embeddings: two independent places for
the whole word, so that chance collisions hardly ever match both, and one
for its first letters, so that inflected forms share what was learnt.
Filters one, two and three words wide slide over the text; the strongest
response of each filter anywhere in the text decides. The model is trained on
all labelled texts: in each round, every group of some thousand texts trains
the same model on, and the mean of their changes is the next round's model.

The score that separates toxic from clean texts best differs by language. It
is measured on all labelled texts, for each language as a text model
recognises it, and scores are bent so that it becomes 0.7 everywhere. Language labels are never read when a text is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.language import ROWS_AT_ONCE, LanguageModel, fit_languages, refit_languages
from triplake.llm.sampling import labelled_sample
from triplake.llm.tables import SUMS, added, groups, settle, share_of, sums_batch
from triplake.llm.words import mix, pieces, split_words

ROWS = 1 << 17
WIDTH = 8
FILTERS = {1: 12, 2: 6, 3: 6}
STEM_BYTES = 5
LIMIT = 0.7
# Texts looked at in training at least, over as many passes as that takes.
LOOKS = 24_000
# Texts that one model is trained on in each round, before the mean is taken.
GROUP = 4000
ROUNDS = 4
# Arrays in which the changes of the embeddings are added up.
PIECES = 16
# Equal steps of the scores among which the limits are sought.
STEPS = 10_000
# Texts of each language from which its clusters start.
LANGUAGE_START = 200


def word_places(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of every word (three each) and each text's first word."""
    words = split_words(texts, stem_bytes=STEM_BYTES)
    rows = np.uint64(ROWS - 1)
    h = words.hashes
    return np.stack([h & rows, (h >> np.uint64(32)) & rows, mix(words.stems) & rows], axis=1).astype(np.int32), words.first


@dataclass
class ToxicityModel:
    """``table``: embeddings; ``taps[w]``: the filters of width ``w`` as
    (place in the filter, embedding, filter); ``out``: weight of each filter."""

    table: np.ndarray
    taps: dict[int, np.ndarray]
    bias: np.ndarray
    out: np.ndarray
    base: float
    languages: LanguageModel | None = None
    limits: np.ndarray | None = None

    def responses(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each text, and where it is."""
        pooled, where = [], []
        for w, taps in self.taps.items():
            x = np.einsum("ne,pef->pnf", words, taps) if len(words) < 64 else np.stack([words @ t for t in taps])
            r = x[0].copy()
            for j in range(1, w):
                r[:-j] += x[j][j:]
                # A filter may reach over the end of a text, but not into the next one.
                for back in range(1, j + 1):
                    cut = first[1:-1] - back
                    cut = cut[cut >= 0]
                    inner = cut + j < len(words)
                    r[cut[inner]] -= x[j][cut[inner] + j]
            pooled.append(r)
        r = np.concatenate(pooled, axis=1)
        full = np.diff(first) > 0
        best = np.zeros((len(full), r.shape[1]), np.float32)
        if full.any():
            best[full] = np.maximum.reduceat(r, first[:-1][full])
        return best, r

    def raw(self, words: np.ndarray, first: np.ndarray) -> np.ndarray:
        best, _ = self.responses(words, first)
        return _logistic(np.maximum(best + self.bias, 0) @ self.out + self.base)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Scores from 0 to 1; 0.7 is the limit of every language."""
        places, first = word_places(texts)
        p = self.raw(self.table[places].sum(axis=1), first)
        if self.limits is None:
            return p
        limit = self.limits[self.languages.nearest(texts)[0]]
        return np.clip(np.where(p < limit, p / limit * LIMIT, LIMIT + (p - limit) / np.maximum(1 - limit, 1e-9) * (1 - LIMIT)), 0, 1)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _untrained() -> tuple[ToxicityModel, dict]:
    """A model to start from and the squared slopes that set its step sizes."""
    rng = np.random.default_rng(5)
    filters = sum(FILTERS.values())
    model = ToxicityModel(
        rng.normal(0, 0.02, (ROWS, WIDTH)).astype(np.float32),
        {w: rng.normal(0, 0.5, (w, WIDTH, n)).astype(np.float32) for w, n in FILTERS.items()},
        np.zeros(filters, np.float32),
        np.full(filters, 0.5, np.float32),
        -1.0,
    )
    past = {"table": np.full(ROWS, 1e-6, np.float32), "bias": np.full(filters, 1e-6), "out": np.full(filters, 1e-6), "base": 1e-6}
    return model, past | {w: np.full(taps.shape, 1e-6) for w, taps in model.taps.items()}


def _small(model: ToxicityModel, past: dict) -> list[np.ndarray]:
    """Everything that training changes except the embeddings."""
    slopes = [past[k] for k in (*model.taps, "bias", "out", "base")]
    return [np.asarray(x, np.float64) for x in (*model.taps.values(), model.bias, model.out, model.base, *slopes)]


def _moved(model: ToxicityModel, past: dict, table: np.ndarray, small: np.ndarray) -> tuple[ToxicityModel, dict]:
    """The model and its slopes after adding changes to them."""
    old = _small(model, past)
    cuts = np.cumsum([x.size for x in old])[:-1]
    new = [x + y.reshape(x.shape) for x, y in zip(old, np.split(small, cuts))]
    n = len(model.taps)
    taps = {w: x.astype(np.float32) for w, x in zip(model.taps, new)}
    moved = ToxicityModel((model.table + table[:, :-1]).astype(np.float32), taps, new[n].astype(np.float32), new[n + 1].astype(np.float32), float(new[n + 2]))
    return moved, {"table": (past["table"] + table[:, -1]).astype(np.float32), **dict(zip((*model.taps, "bias", "out", "base"), new[n + 3 :]))}


def _train(model: ToxicityModel, past: dict, places: list[np.ndarray], labels: np.ndarray, passes: int, seed: int) -> tuple[ToxicityModel, dict]:
    """Adagrad on the logistic loss, from the given model on; gradients pass
    through the strongest response of each filter only."""
    rng = np.random.default_rng(seed)
    filters = sum(FILTERS.values())
    model, past = replace(model, table=model.table.copy(), taps=dict(model.taps)), past | {"table": past["table"].copy()}

    def step(key: str | int, value: np.ndarray | float, slope: np.ndarray | float, rate: float) -> np.ndarray | float:
        past[key] = past[key] + slope**2
        return value - rate * slope / np.sqrt(past[key])

    for _ in range(passes):
        order = rng.permutation(len(labels))
        for at in range(0, len(order), 16):
            some = order[at : at + 16]
            first = np.concatenate([[0], np.cumsum([len(places[i]) for i in some])])
            rows = np.concatenate([places[i] for i in some])
            if not len(rows):
                continue
            words = model.table[rows].sum(axis=1)
            best, r = model.responses(words, first)
            open_ = np.maximum(best + model.bias, 0)
            wrong = (_logistic(open_ @ model.out + model.base) - labels[some]) / len(some)
            back = wrong[:, None] * model.out * (best + model.bias > 0)
            back[np.diff(first) == 0] = 0
            top = np.array([r[a:b].argmax(axis=0) + a if b > a else np.zeros(filters, int) for a, b in zip(first[:-1], first[1:])])
            ends = np.repeat(first[1:, None], filters, axis=1)
            touched, pulls, lo = [], [], 0
            for w, taps in model.taps.items():
                hi = lo + taps.shape[2]
                slope = np.zeros_like(taps)
                for j in range(w):
                    place = top[:, lo:hi] + j
                    g = back[:, lo:hi] * (place < ends[:, lo:hi])
                    e = words[np.minimum(place, len(words) - 1)]
                    slope[j] = np.einsum("df,dfe->ef", g, e)
                    touched.append(np.minimum(place, len(words) - 1).ravel())
                    pulls.append((g[:, :, None] * taps[j].T[None]).reshape(-1, WIDTH))
                model.taps[w] = step(w, taps, slope, 0.05).astype(np.float32)
                lo = hi
            touched, pulls = np.concatenate(touched), np.concatenate(pulls)
            live = np.abs(pulls).sum(axis=1) > 0
            table_rows = rows[touched[live]].ravel()
            if len(table_rows):
                ids, inverse = np.unique(table_rows, return_inverse=True)
                slope = np.zeros((len(ids), WIDTH), np.float32)
                np.add.at(slope, inverse, np.repeat(pulls[live], rows.shape[1], axis=0))
                past["table"][ids] += (slope**2).mean(axis=1)
                model.table[ids] -= 0.1 * slope / np.sqrt(past["table"][ids])[:, None]
            model.out = step("out", model.out, open_.T @ wrong, 0.05).astype(np.float32)
            model.bias = step("bias", model.bias, back.sum(axis=0), 0.02).astype(np.float32)
            model.base = float(step("base", model.base, float(wrong.sum()), 0.05))
    return model, past


def _best_limit(clean: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap between the scores that split best, from
    the number of clean and of toxic texts at each of the equal score steps."""
    at = np.flatnonzero(clean + toxic)
    s = np.concatenate([[0.0], (at + 0.5) / len(clean), [1.0]])
    # Errors when everything from place i on is called toxic.
    errors = np.concatenate([[0], np.cumsum(toxic[at])]) + np.concatenate([np.cumsum(clean[at][::-1])[::-1], [0]])
    gaps = np.where(errors == errors.min(), np.diff(s), -1)
    i = int(gaps.argmax())
    return float(np.clip((s[i] + s[i + 1]) / 2, 0.05, 0.95))


def _round(labelled: DataFrame, model: ToxicityModel, past: dict, passes: int, seed: int) -> tuple[ToxicityModel, dict]:
    """Train on every group of texts from the same model on, and move the model
    by the mean change. An embedding moves by the mean of the groups that
    have its words."""
    spark = labelled.sparkSession
    shared = spark.sparkContext.broadcast((model, past))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, past = shared.value
        start = np.concatenate([x.ravel() for x in _small(model, past)])
        table, small = np.zeros((ROWS, WIDTH + 2)), np.zeros(len(start) + 1)
        for rows, starts in groups(batches, ["part"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                places = []
                for b in rows.slice(lo, hi - lo).to_batches():
                    for p in pieces(b, "text", 1 << 18):
                        found, first = word_places(p.column("text"))
                        places += [found[i:j] for i, j in zip(first[:-1], first[1:])]
                labels = rows.column("label").slice(lo, hi - lo).to_numpy().astype(np.float32)
                own, slopes = _train(model, past, places, labels, passes, seed)
                change = np.column_stack([own.table - model.table, slopes["table"] - past["table"], np.ones(ROWS)])
                met = slopes["table"] != past["table"]
                table[met] += (hi - lo) * change[met]
                small += (hi - lo) * np.append(np.concatenate([x.ravel() for x in _small(own, slopes)]) - start, 1)
        if small[-1]:
            yield sums_batch(TaskContext.get().partitionId(), {-1: small, **dict(enumerate(np.split(table, PIECES)))})

    # A task hands over one change for all its groups, so few tasks send little.
    sums = added(labelled.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(run, SUMS))
    table = np.concatenate([sums[i] for i in range(PIECES)]).reshape(ROWS, -1)
    small = sums[-1]
    return _moved(model, past, table[:, :-1] / np.maximum(table[:, -1:], 1), small[:-1] / small[-1])


def _limits(labelled: DataFrame, model: ToxicityModel, languages: LanguageModel) -> np.ndarray:
    """The score that separates the labels best in each language; one over all
    languages where a language has fewer than ten texts of a label."""
    shared = labelled.sparkSession.sparkContext.broadcast((model, languages))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, languages = shared.value
        for batch in batches:
            for p in pieces(batch, "text", 1 << 18, ROWS_AT_ONCE):
                step = np.minimum(model.score(p.column("text")) * STEPS, STEPS - 1).astype(np.int32)
                yield pa.record_batch([pa.array(languages.nearest(p.column("text"))[0].astype(np.int32)), pa.array(step), p.column("label")], ["lang", "step", "label"])

    counts = np.zeros((len(languages.names), 2, STEPS), np.int64)
    scored = labelled.select("text", "label").mapInArrow(run, "lang int, step int, label int")
    # At most one row for each language, label and step.
    for r in scored.groupBy("lang", "label", "step").count().collect():
        counts[r["lang"], r["label"], r["step"]] = r["count"]
    general = _best_limit(*counts.sum(axis=0))
    return np.array([_best_limit(*c) if c.sum(axis=1).min() >= 10 else general for c in counts])


def fit_toxicity(labelled: DataFrame | pa.Table, languages: LanguageModel, looks: int = LOOKS) -> ToxicityModel:
    """Fit on all ``text, label`` rows (1: toxic), in parallel on groups of
    texts whose changes are averaged after each round. Few texts are looked at
    several times, until ``looks`` is reached. All of them set the limits.

    A hash of all columns deals the rows into groups, so an id column spreads
    copies of one text over them.
    """
    if isinstance(labelled, pa.Table):
        labelled = SparkSession.active().createDataFrame(labelled)
    known = labelled.where("text is not null and label is not null")
    n = known.count()
    model, past = _untrained()
    if not n:
        return model
    parts = -(-n // GROUP)
    rows = known.select("text", (F.col("label") == 1).cast("int").alias("label"), F.xxhash64(*labelled.columns).alias("order"))
    dealt = rows.withColumn("part", F.pmod("order", F.lit(parts)).cast("int")).repartition(parts, "part")
    rows = settle(dealt.sortWithinPartitions("part", "order", "text").drop("order"), "labelled-texts")
    for i in range(ROUNDS):
        model, past = _round(rows, model, past, -(-looks // (n * ROUNDS)), i)
    if languages.names:
        model.limits = _limits(rows, model, languages)
        model.languages = languages
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score, predicted`` for the whole text of every document;
    ``predicted`` is 1 from a score of 0.7. A null text counts as empty."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in pieces(batch, "text", 1 << 18, ROWS_AT_ONCE):
                score = shared.value.score(p.column("text")).astype(np.float64)
                yield pa.record_batch([p.column("id"), pa.array(score), pa.array((score >= LIMIT).astype(np.int32))], ["id", "score", "predicted"])

    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, score double, predicted int").withColumnRenamed("id", id_col)


def drop_toxic(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents, with all their columns, that score below 0.7."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    place = documents.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.record_batch([batch.column(place)], ["text"])
            clean = [shared.value.score(p.column("text")) < LIMIT for p in pieces(texts, "text", 1 << 18, ROWS_AT_ONCE)]
            yield batch.filter(pa.array(np.concatenate([*clean, np.zeros(0, bool)])))

    return documents.mapInArrow(run, documents.schema)


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all labelled texts of the two thirds of the documents that are
    not held out."""
    learnt = documents.where(share_of("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("label"))
    start = fit_languages(labelled_sample(learnt.select("id", "text"), learnt.select("id", "label"), LANGUAGE_START))
    marks = labels.where("toxic is not null").where(share_of("doc_id", 3) != 1).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    # Ids and marks take some 40 bytes a row; a shuffle would move every text.
    return fit_toxicity(learnt.select("id", "text").join(F.broadcast(marks), "id"), refit_languages(start, learnt))


def detect_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document of ``documents``."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = learn_toxicity(documents, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(documents, model).select("doc_id", (share_of("doc_id", 3) == 1).alias("held_out"), "score", "predicted")
