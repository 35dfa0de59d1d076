"""Language identification by nearest centroids of n-gram vectors.

A text becomes the TF-IDF vector of its byte trigrams, hashed into a fixed
number of places and scaled to length one. Each language has several
centroids, found by clustering its sample texts, so that different kinds of
text in one language need not share a centre. A text gets the language of
the centroid with the highest cosine. It counts as rejected when it is
farther from that centroid than almost all sample texts of the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.sampling import labelled_sample
from triplake.llm.tables import SUMS, added, share_of, sums_batch
from triplake.llm.words import pieces, text_buffer

PLACES = 4096
CENTROIDS = 3
SAMPLE_PER_LANGUAGE = 600
ROWS_AT_ONCE = 256
REJECT_SHARE = 0.001
# Passes over all texts that move the centroids.
PASSES = 2
UNKNOWN = "und"

# Lower-case ASCII letters, keep other letters' bytes, and read digits, signs
# and white space as one gap.
_PLAIN = np.zeros(256, np.uint32)
_PLAIN[97:123] = _PLAIN[65:91] = np.arange(1, 27)
_PLAIN[128:] = np.arange(27, 155)


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Hashed trigram counts, a row per text."""
    data, at = text_buffer(texts)
    rows = len(at) - 1
    counts = np.zeros((rows, PLACES), np.float32)
    step = 1 << 20
    for lo in range(0, max(len(data) - 2, 0), step):
        b = _PLAIN[data[lo : lo + step + 2]]
        key = b[:-2] * np.uint32(24025) + b[1:-1] * np.uint32(155) + b[2:]
        place = (key * np.uint32(2654435761)) >> np.uint32(20)
        first = np.searchsorted(at, lo, side="right") - 1
        last = np.searchsorted(at, lo + len(key), side="left")
        owner = np.repeat(np.arange(last - first), np.diff(np.clip(at[first : last + 1] - lo, 0, len(key))))
        fine = (key > 0) & (np.arange(len(key)) + lo + 2 < at[first + 1 + owner])
        seen = np.bincount(owner[fine] * PLACES + place[fine], minlength=(last - first) * PLACES)
        counts[first:last] += seen.reshape(-1, PLACES)
    return counts


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def _idf(holders: np.ndarray, texts: float) -> np.ndarray:
    """Weight of each n-gram place, which ``holders`` of the texts have."""
    return (np.log((1 + texts) / (1 + holders)) + 0.1).astype(np.float32)


@dataclass
class LanguageModel:
    names: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    nearest_allowed: np.ndarray

    def vectors(self, texts: pa.Array) -> np.ndarray:
        return _unit(np.log1p(ngram_counts(texts)) * self.idf)

    def nearest(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language index, cosine, and whether the text is rejected."""
        if not self.names:
            none = np.zeros(len(texts))
            return none.astype(int) - 1, none, np.ones(len(texts), bool)
        cosine = self.vectors(texts) @ self.centroids.T
        best = cosine.argmax(axis=1)
        score = np.clip(cosine[np.arange(len(best)), best], 0, 1)
        return self.owner[best], score, score < self.nearest_allowed[best]


def _clusters(x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means, started from far-apart texts."""
    chosen = [x.mean(axis=0)]
    while len(chosen) < min(k, len(x)):
        chosen.append(x[(x @ np.array(chosen).T).max(axis=1).argmin()])
    centres = _unit(np.array(chosen))
    for _ in range(10):
        own = (x @ centres.T).argmax(axis=1)
        centres = _unit(np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres, (x @ centres.T).argmax(axis=1)


def fit_languages(sample: pa.Table, centroids: int = CENTROIDS) -> LanguageModel:
    """Fit on ``text, label`` rows; an empty sample knows no language."""
    labels = np.array(sample.column("label").to_pylist(), object)
    counts = [ngram_counts(p.column("text")) for b in sample.to_batches(ROWS_AT_ONCE) for p in pieces(b, "text", 1 << 18)]
    x = np.concatenate([*counts, np.zeros((0, PLACES), np.float32)])
    idf = _idf((x > 0).sum(axis=0), len(x))
    x = _unit(np.log1p(x) * idf)
    names = sorted(set(labels))
    centres, owner, allowed = [], [], []
    for i, name in enumerate(names):
        own = x[labels == name]
        found, member = _clusters(own, centroids)
        near = (own @ found.T).max(axis=1)
        for j, c in enumerate(found):
            centres.append(c)
            owner.append(i)
            allowed.append(np.quantile(near[member == j], REJECT_SHARE) if (member == j).any() else 1.0)
    return LanguageModel(names, idf, np.array(centres, np.float32), np.array(owner), np.array(allowed))


def refit_languages(model: LanguageModel, texts: DataFrame) -> LanguageModel:
    """The model with the weights of its n-grams and its centroids taken from
    all ``text, label`` rows.

    The given centroids are only where the clustering starts: each pass gives
    every text to the nearest centroid of its own language and moves the
    centroids to the middle of their texts.
    """
    if not model.names:
        return model
    rows = texts.where("text is not null").where(F.col("label").isin(model.names)).select("text", "label")

    def summed(count: Callable[[LanguageModel, np.ndarray, np.ndarray], dict[int, np.ndarray]]) -> dict[int, np.ndarray]:
        shared = texts.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[int, np.ndarray] = {}
            place = {name: i for i, name in enumerate(shared.value.names)}
            for batch in batches:
                for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                    for p in pieces(batch.slice(i, ROWS_AT_ONCE), "text", 1 << 20):
                        label = np.array([place[x] for x in p.column("label").to_pylist()])
                        for piece, sums in count(shared.value, ngram_counts(p.column("text")), label).items():
                            total[piece] = total.get(piece, 0) + sums
            yield sums_batch(TaskContext.get().partitionId(), total)

        return added(rows.mapInArrow(run, SUMS))

    def held(_: LanguageModel, counts: np.ndarray, label: np.ndarray) -> dict[int, np.ndarray]:
        return {0: np.append((counts > 0).sum(axis=0), len(counts)).astype(np.float64)}

    def members(model: LanguageModel, counts: np.ndarray, label: np.ndarray) -> dict[int, np.ndarray]:
        x = _unit(np.log1p(counts) * model.idf)
        nearest = np.where(model.owner == label[:, None], x @ model.centroids.T, -1).argmax(axis=1)
        return {int(i): x[nearest == i].sum(axis=0, dtype=np.float64) for i in np.unique(nearest)}

    seen = summed(held).get(0)
    if seen is None:
        return model
    model = replace(model, idf=_idf(seen[:-1], seen[-1]))
    for _ in range(PASSES):
        middle = summed(members)
        model = replace(model, centroids=_unit(np.array([middle.get(i, c) for i, c in enumerate(model.centroids)])).astype(np.float32))
    return model


def identify(documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, lang_pred, score, rejected`` for every document.

    ``lang_pred`` is ``und`` with score 0 for a text that is null or has no
    letter, and whenever the model knows no language.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.names, UNKNOWN], object)
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS_AT_ONCE):
                for p in pieces(batch.slice(i, ROWS_AT_ONCE), "text"):
                    which, score, rejected = shared.value.nearest(p.column("text"))
                    letters = np.asarray(p.column("letters").fill_null(False))
                    which = np.where(letters, which, -1)
                    yield pa.record_batch(
                        [p.column("id"), pa.array(names[which], pa.string()), pa.array(np.where(which >= 0, score, 0.0).astype(np.float64)), pa.array(rejected | (which < 0))],
                        ["id", "lang_pred", "score", "rejected"],
                    )

    text = F.col(text_col)
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), text.rlike(r"\p{L}").alias("letters"))
    return rows.mapInArrow(run, "id bigint, lang_pred string, score double, rejected boolean").withColumnRenamed("id", id_col)


def identify_languages(spark: SparkSession, sf_dir: str, per_language: int = SAMPLE_PER_LANGUAGE) -> DataFrame:
    """Predict the language of every document of ``documents``.

    Learns from at most ``per_language`` texts of each language, outside the
    held-out quarter of the documents.
    """
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    held_out = share_of("doc_id", 4) == 2
    labels = documents.where(~held_out).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    model = fit_languages(labelled_sample(documents.select(F.col("doc_id").alias("id"), "text"), labels, per_language))
    return identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
