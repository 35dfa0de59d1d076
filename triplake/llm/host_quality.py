"""Quality rules for documents and for the hosts that they come from.

Each document is measured once, over its whole text. Its own verdict uses two
rules on these measures; three more rules are too weak for one document but
tell a lot about a host when most of its documents break them. For every rule
the failures are added up by host, and each host's rate is drawn toward the
rate of all hosts by a beta prior. The prior is fitted to the hosts' own
rates, so a host with a handful of documents is not condemned for a bad start,
and one with thousands is judged by its own record. Documents of a host that
breaks a rule too often are not kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.tables import settle
from triplake.llm.words import mix, ngram_hashes, pieces, seeds, split_words, text_buffer

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"]
SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
WINDOW = 3

# Rules that reject a document by itself, as conditions on its measures.
DOCUMENT_RULES = {
    "short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
}
# Rules that only count toward the verdict on a host.
HOST_RULES = {
    "odd_words": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
# A host is rejected when its drawn-in rate of failures of one rule reaches this.
HOST_LIMIT = 0.5
# Parts into which the documents of every host are dealt for the join with the verdicts.
HOST_PARTS = 32

# Whether a byte begins a character inside a word, and whether it is a symbol.
_CHARACTER = np.array([(b & 0xC0) != 0x80 and b not in BLANKS for b in range(256)])
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


def _by_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Number of set flags in each text, whose bytes lie between two of ``at``."""
    out = np.zeros(len(at) - 1, np.int64)
    full = np.flatnonzero(np.diff(at))
    if len(full):
        out[full] = np.add.reduceat(flags, at[full], dtype=np.int64)
    return out


def _lines(text: bytes) -> tuple[int, int]:
    """Lines with a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split(b"\n") if line.strip(BLANKS)]
    return len(lines), len(lines) - len(set(lines))


def repeated_words(hashes: np.ndarray, first: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Words of each text inside a run of ``window`` words that the text holds
    twice or more, the first occurrence included."""
    runs, starts = ngram_hashes(hashes, first, window)
    own = np.repeat(np.arange(len(first) - 1), np.diff(starts))
    _, which, counts = np.unique(mix(runs + own.astype(np.uint64) * seeds(0, 1)[0]), return_inverse=True, return_counts=True)
    again = np.flatnonzero(counts[which] > 1)
    begins = again + (first[:-1] - starts[:-1])[own[again]]
    covered = np.zeros(len(hashes), bool)
    for j in range(window):
        covered[begins + j] = True
    return np.diff(np.concatenate([[0], np.cumsum(covered)])[first])


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """The ``MEASURES`` of each text; a null text counts as empty."""
    data, at = text_buffer(texts)
    words = split_words(texts, lower=False)
    raw = data.tobytes()
    lines = np.array([_lines(raw[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())], np.int64).reshape(-1, 2)
    return {
        "n_words": np.diff(words.first),
        "word_chars": _by_text(_CHARACTER[data], at),
        "n_symbols": _by_text(_SYMBOL[data], at),
        "n_dup_lines": lines[:, 1],
        "n_repeat_words": repeated_words(words.hashes, words.first),
        "n_lines": lines[:, 0],
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in pieces(batch, "text"):
            found = measure(piece.column("text"))
            yield pa.record_batch([piece.column("id"), piece.column("host"), *[pa.array(found[m], pa.int64()) for m in MEASURES]], ["id", "host", *MEASURES])


@dataclass(frozen=True)
class Prior:
    """A beta distribution of failure rates: ``failures`` and ``passes`` that
    every host is given beside its own."""

    failures: float
    passes: float

    def rate(self, failures: Column, documents: Column) -> Column:
        return (failures + F.lit(self.failures)) / (documents + F.lit(self.failures + self.passes))


def fit_prior(hosts: int, documents: float, failures: float, spread: float, squares: float) -> Prior:
    """Fit a prior by moments to ``hosts`` rates.

    ``spread`` is the sum over hosts of failures squared by documents, and
    ``squares`` that of documents squared. What the rates vary beyond pure
    chance is the prior's variance. Without such an excess all hosts share
    one rate, and the prior weighs as much as all documents.
    """
    if not documents:
        return Prior(0.5, 0.5)
    mean = failures / documents
    chance = mean * (1 - mean)
    excess = spread - failures * mean - (hosts - 1) * chance
    room = documents - squares / documents
    variance = excess / room if room > 0 else 0.0
    weight = min(max(chance / variance - 1, 1.0), documents) if variance > 0 else documents
    return Prior(mean * weight, (1 - mean) * weight)


def reject_hosts(measured: DataFrame, rules: dict[str, str], limit: float = HOST_LIMIT) -> DataFrame:
    """``host, broken``: hosts whose drawn-in failure rate reaches ``limit``
    for at least one rule, with the names of those rules.

    A missing host groups nothing, so its documents are left out here.
    """
    judged = measured.where("host is not null").groupBy("host")
    hosts = settle(judged.agg(F.count(F.lit(1)).alias("documents"), *[F.count_if(F.expr(r)).alias(name) for name, r in rules.items()]), "host-failures")
    sums = [F.count(F.lit(1)).alias("hosts"), F.sum("documents").alias("documents"), F.sum(F.col("documents").cast("double") ** 2).alias("squares")]
    for name in rules:
        sums += [F.sum(name).alias(name), F.sum(F.col(name).cast("double") ** 2 / F.col("documents")).alias(f"{name}_spread")]
    total = hosts.agg(*sums).first()
    broken = []
    for name in rules:
        prior = fit_prior(total["hosts"], total["documents"] or 0, total[name] or 0, total[f"{name}_spread"] or 0.0, total["squares"] or 0.0)
        broken.append(F.when(prior.rate(F.col(name), F.col("documents")) >= limit, F.lit(name)))
    return hosts.select("host", F.array_compact(F.array(*broken)).alias("broken")).where(F.size("broken") > 0)


def judge_documents(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", limit: float = HOST_LIMIT
) -> DataFrame:
    """Every document with its ``MEASURES``, ``base_failed`` (it breaks a rule
    for documents), ``host_broken`` (rules that its host breaks too often,
    null if none) and ``kept``.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no words and fail. Documents without a host are judged by
    themselves alone. Repeated ids give repeated rows, an empty table none,
    and other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(host_col).cast("string").alias("host"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    measured = settle(rows.mapInArrow(_measured, f"id {kind}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES)), "document-measures")
    rejected = reject_hosts(measured, {**DOCUMENT_RULES, **HOST_RULES}, limit)

    # A busy host's documents are dealt into parts, and its verdict is repeated for each.
    parts = F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1)))
    verdicts = rejected.select(F.col("host").alias("judged"), F.col("broken").alias("host_broken"), parts.alias("for_part"))
    dealt = measured.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(HOST_PARTS)).cast("int"))
    joined = dealt.join(verdicts, (F.col("host") == F.col("judged")) & (F.col("part") == F.col("for_part")), "left")
    failed = F.greatest(*map(F.expr, DOCUMENT_RULES.values()))
    return joined.select(
        F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), "host_broken", (~failed & F.col("host_broken").isNull()).alias("kept")
    )


def filter_by_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality verdict on every document of ``documents``; its source is the host."""
    return judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
