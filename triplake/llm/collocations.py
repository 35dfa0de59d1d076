"""Phrases whose words stand together more often than chance, by relational
mining of occurrences.

Texts are cut at punctuation and line ends into pieces, and those into words.
The occurrences of phrases of one length form a relation of place and phrase,
sorted by place and kept in a file for each block of texts. Places count up
within a piece and skip a number between pieces, so two occurrences at
neighbouring places always belong to one piece. Each round

1. counts the phrases: every block passes on its own sums, dealt into parts
   that one task each can add up;
2. keeps the frequent ones and drops all other occurrences from the relation
   (a semi-join by block);
3. joins the relation with itself at the next place, by merging, which gives
   the phrases one word longer whose two halves are both frequent.

Every frequent phrase gets a number, and a longer one is known by the numbers
of its first and last part; only words are known by 64-bit hashes. Most
phrases are rare, so what a block passes on is packed: sorted keys as
compressed differences.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from triplake.llm.files import create, locate
from triplake.llm.kneser_ney import add_up, range_starts
from triplake.llm.tables import groups, settle
from triplake.llm.words import mix, pieces, split_words, text_buffer
from triplake.session import work_dir

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
# A block holds texts of about this many bytes, and one text at least.
BLOCK_BYTES = 12 << 20
# Occurrences whose counts one task adds up.
PART_KEYS = 4_000_000
PART_BYTES = 32 << 20
# Parts in which the phrases of one language are ranked before they meet.
PARTS = 32

# Lower-cases A-Z and turns every byte that ends a piece into a line feed.
_PLAIN = bytes(10 if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))


def occurrences(texts: pa.Array, langs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[bytes]]:
    """All words of the texts: places and codes, and for each code its key (a
    hash of word and language), its count, the number of the first text that
    has it, and the word."""
    data, at = text_buffer(texts)
    plain = data.tobytes().translate(_PLAIN)
    words = split_words(pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.tobytes()), pa.py_buffer(plain)]), lower=False)
    counts = np.diff(words.first)
    keys = mix(words.hashes + np.repeat(langs, counts))
    # A gap before the first word of a text and the first behind a line feed.
    gaps = np.zeros(len(keys) + 1, np.int32)
    gaps[words.first[:-1]] = 1
    gaps[np.searchsorted(words.begin, np.flatnonzero(words.data == 10))] = 1
    places = np.arange(len(keys), dtype=np.int32) + np.cumsum(gaps[:-1], dtype=np.int32)
    begin, end, first = words.begin, words.end, words.first
    del words
    keys, sample, codes, sums = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    found = [plain[a:b] for a, b in zip(begin[sample].tolist(), end[sample].tolist())]
    return places, codes, keys, sums, np.searchsorted(first, sample, side="right") - 1, found


def _save(folder: str, name: str, table: pa.Table, **options) -> str:
    out, path = create(folder, name)
    with out:
        pq.write_table(table, out, **options)
    return path


def _load(path: str) -> pa.Table:
    store, inner = locate(path)
    with store.open_input_file(inner) as f:
        return pq.read_table(f)


def save_relation(folder: str, places: np.ndarray, codes: np.ndarray) -> str:
    """Write the occurrences of a block, sorted by place; returns the path."""
    packed = {"place": "DELTA_BINARY_PACKED", "code": "DELTA_BINARY_PACKED"}
    columns = {"place": pa.array(places, pa.int32()), "code": pa.array(codes, pa.int32())}
    return _save(folder, "occurrences", pa.table(columns), use_dictionary=False, column_encoding=packed)


def _first_relation(folder: str, block_bytes: int, parts: int):
    """Write the occurrences of words and the words; pass on counts by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in pieces(batch, "text", block_bytes):
                places, codes, keys, counts, text, words = occurrences(piece.column("text"), piece.column("lang_key").to_numpy().view(np.uint64))
                if not len(places):
                    continue
                named = pa.table({"lang": piece.column("lang").take(pa.array(text)), "word": pa.array(words, pa.binary()).cast(pa.string())})
                totals = named.append_column("n", pa.array(counts)).group_by("lang").aggregate([("n", "sum")])
                cut = np.append(np.searchsorted(keys, range_starts(parts)), len(keys))
                yield from _packed(block, save_relation(folder, places, codes), _save(folder, "words", named, compression="zstd"), keys, counts, cut, totals)
                block += 1

    return run


PACKED = "part bigint, block bigint, path string, texts string, start bigint, keys binary, counts binary, langs array<string>, words array<bigint>"


def _packed(
    block: int, path: str, texts: str | None, keys: np.ndarray, counts: np.ndarray, cut: np.ndarray, totals: pa.Table | None = None
) -> Iterator[pa.RecordBatch]:
    """The counts of a block, whose codes ``cut[p]`` to ``cut[p + 1]`` go to
    part ``p``. The first row also holds the block's words by language."""
    counts = counts.astype(np.uint32)
    langs, words = ([totals.column(c).to_pylist() for c in ("lang", "n_sum")]) if totals else (None, None)
    for p in np.flatnonzero(np.diff(cut)).tolist():
        a, b = int(cut[p]), int(cut[p + 1])
        yield pa.record_batch(
            {
                "part": [p],
                "block": [block],
                "path": [path],
                "texts": pa.array([texts], pa.string()),
                "start": [a],
                "keys": [squeeze(keys[a:b])],
                "counts": [counts[a:b].tobytes()],
                "langs": pa.array([langs], pa.list_(pa.string())),
                "words": pa.array([words], pa.list_(pa.int64())),
            }
        )
        langs = words = None


def lengthen(places: np.ndarray, codes: np.ndarray, ids: np.ndarray, known: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Join a relation with itself at the next place.

    ``ids`` holds the number of each code's phrase, below ``known``, or -1 if
    it is dropped. Returns the new places and codes, and for each code its key
    (the first part's number times ``known`` plus the last part's) and count.
    """
    numbers = ids[codes]
    kept = numbers >= 0
    places, numbers = places[kept], numbers[kept].astype(np.uint64)
    next_to = np.flatnonzero(places[1:] == places[:-1] + 1)
    keys, codes, counts = np.unique(numbers[next_to] * np.uint64(known) + numbers[next_to + 1], return_inverse=True, return_counts=True)
    return places[next_to], codes, keys, counts


def squeeze(keys: np.ndarray) -> bytes:
    """Sorted keys as compressed differences, equal bytes of all keys side by side."""
    steps = np.diff(keys, prepend=np.uint64(0))
    return pa.compress(np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), codec="zstd", asbytes=True)


def unsqueeze(packed: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, decompressed_size=8 * n, codec="zstd"), np.uint8).reshape(8, n)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def _next_relation(folder: str, known: int, parts: int):
    """Write the occurrences of longer phrases; pass on their counts by part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["block"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                rows = table.slice(lo, hi - lo).combine_chunks()
                relation = _load(rows.column("path")[0].as_py())
                places, codes = (relation.column(c).to_numpy() for c in ("place", "code"))
                ids = np.full(int(codes.max()) + 1, -1)
                for n, own, numbers in zip(*(rows.column(c).to_pylist() for c in ("n", "codes", "ids"))):
                    ids[unsqueeze(own, n).astype(np.int64)] = unsqueeze(numbers, n)
                places, codes, keys, counts = lengthen(places, codes, ids, known)
                if not len(places):
                    continue
                # Runs of neighbouring keys stay together, which packs them well,
                # and are dealt by hash, which spreads the partners of a common word.
                part = (mix(keys >> np.uint64(12)) % np.uint64(parts)).astype(np.int64)
                order = np.argsort(part, kind="stable")
                renamed = np.empty(len(order), np.int32)
                renamed[order] = np.arange(len(order), dtype=np.int32)
                cut = np.searchsorted(part[order], np.arange(parts + 1))
                path = save_relation(folder, places, renamed[codes])
                yield from _packed(rows.column("block")[0].as_py(), path, None, keys[order], counts[order], cut)

    return run


def _add_up(known: int, parts: int, min_count: int):
    """Sum the counts of each part. Frequent phrases are passed on with a
    number, and to each block the numbers of its own. ``new`` lists the codes
    that no block before has in this part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["part"]):
            for lo, hi in zip(starts[:-1], starts[1:]):
                rows = table.slice(lo, hi - lo)
                part = rows.column("part")[0].as_py()
                counts = [np.frombuffer(c.as_buffer(), np.uint32) for c in rows.column("counts")]
                keys = [unsqueeze(k.as_py(), len(c)) for k, c in zip(rows.column("keys"), counts)]
                for langs, words in zip(rows.column("langs"), rows.column("words")):
                    if langs.is_valid:
                        yield _either(len(langs), {"lang": langs.values, "n": words.values})
                found, sums = add_up(np.concatenate(keys), np.concatenate(counts).astype(np.int64))
                found, sums = found[sums >= min_count], sums[sums >= min_count]
                if not len(found):
                    continue
                phrase = {"id": part + parts * np.arange(len(found)), "first": found // np.uint64(known), "last": found % np.uint64(known), "n": sums}
                yield _either(len(found), {k: pa.array(v.astype(np.int64)) for k, v in phrase.items()})
                told = np.zeros(len(found), bool)
                for i, own in enumerate(keys):
                    at = np.minimum(np.searchsorted(found, own), len(found) - 1)
                    hit = np.flatnonzero(found[at] == own)
                    if len(hit):
                        at, codes = at[hit], hit + rows.column("start")[i].as_py()
                        ids, new = part + parts * at, ~told[at]
                        told[at] = True
                        columns = {name: rows.column(name).slice(i, 1).combine_chunks() for name in ("block", "path", "texts")}
                        columns |= {"n": pa.array([len(hit)]), "codes": pa.array([squeeze(codes.astype(np.uint64))]), "ids": pa.array([squeeze(ids.astype(np.uint64))])}
                        columns |= {name: pa.array([v[new]], pa.list_(pa.int64())) for name, v in (("new", codes), ("new_ids", ids))}
                        yield _either(1, columns)

    return run


_EITHER = pa.schema(
    [(name, pa.int64()) for name in ("id", "first", "last", "n", "block")]
    + [(name, pa.string()) for name in ("path", "texts", "lang")]
    + [("codes", pa.binary()), ("ids", pa.binary()), ("new", pa.list_(pa.int64())), ("new_ids", pa.list_(pa.int64()))]
)


def _either(rows: int, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """Rows for a phrase (``id``), for what a block is told of its phrases
    (``block``) or for a part of a language's words (``lang``)."""
    return pa.record_batch([columns.get(f.name, pa.nulls(rows, f.type)) for f in _EITHER], schema=_EITHER)


def _counted(packed: DataFrame, known: int, parts: int, min_count: int) -> DataFrame:
    """The rows of ``_EITHER``, written: each part is added up by one task."""
    by_part = packed.repartitionById(parts, F.col("part").cast("int")).sortWithinPartitions("part")
    return settle(by_part.mapInArrow(_add_up(known, parts, min_count), from_arrow_schema(_EITHER)), "frequent-phrases")


def _phrases(counted: DataFrame) -> DataFrame:
    return counted.where("id is not null").select("id", "first", "last", "n")


def _read_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    path, words = None, None
    for batch in batches:
        for i, texts in enumerate(batch.column("texts").to_pylist()):
            if texts != path:
                path, words = texts, _load(texts)
            chosen = words.take(batch.column("new")[i].values).combine_chunks()
            ids = pa.table({"id": batch.column("new_ids")[i].values, "lang": chosen.column("lang"), "word": chosen.column("word")})
            yield from ids.combine_chunks().to_batches()


def cut_scores(words: int, total: str = "total") -> Column:
    """The lowest-scoring cut of phrases of ``words`` words, as a struct of
    ``score``, ``cut`` (words in the first part), ``l`` and ``r``."""
    wide = lambda c: c.cast("decimal(19,0)")
    cuts = []
    for k in range(1, words):
        left, right = F.get("firsts", F.lit(k - 1)), F.get("lasts", F.lit(words - k - 1))
        above = (wide(F.col("n")) * wide(F.col(total))).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)")
        score = F.call_function("div", above, wide(left) * wide(right))
        cuts.append(F.struct(score.alias("score"), F.lit(k).alias("cut"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    longest: int = LONGEST,
    min_count: int = MIN_COUNT,
    absorbed: int = 100,
    top: int | None = TOP,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` of the best phrases by language.

    ``a`` counts a phrase, ``n`` all words of the language, ``l`` and ``r`` the
    two parts of the cut with the lowest ``1000 * a * n / (l * r)``, rounded
    down. A phrase is left out if a longer one that holds it has at least
    ``absorbed`` percent of its occurrences. Texts of a null language are
    counted as ``und``, null texts as empty; a table without frequent phrases
    gives no rows. Other columns are ignored, and repeated rows count again.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrase-occurrences")
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.xxhash64(lang).alias("lang_key"), F.col(text_col).alias("text"))
    parts = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES + 1
    counted = _counted(texts.mapInArrow(_first_relation(folder, block_bytes, parts), PACKED), 1, parts, min_count)
    totals = counted.where("lang is not null").groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = _phrases(counted)
    # Each frequent word is read from the first block that has it.
    named = counted.where(F.size("new") > 0).repartition("block").sortWithinPartitions("texts")
    named = settle(named.select("texts", "new", "new_ids").mapInArrow(_read_words, "id bigint, lang string, word string"), "frequent-words")
    known = named.join(frequent, "id").select(
        "id", "lang", "n", F.col("word").alias("phrase"), F.col("word").alias("end"), F.array("n").alias("firsts"), F.array("n").alias("lasts")
    )
    levels = []
    for words in range(2, longest + 1):
        size = frequent.agg(F.max("id"), F.sum("n")).first()
        ids, parts = (size[0] or 0) + 1, (size[1] or 0) // PART_KEYS + 1
        blocks = counted.where("block is not null").select("block", "path", "n", "codes", "ids")
        tasks = max(1, blocks.select("block").distinct().count())
        by_block = blocks.repartition(tasks, "block").sortWithinPartitions("block")
        counted = _counted(by_block.mapInArrow(_next_relation(folder, ids, parts), PACKED), ids, parts, min_count)
        frequent = _phrases(counted)

        heads = known.select(F.col("id").alias("first"), "lang", "phrase", "firsts")
        tails = known.select(F.col("id").alias("last"), "end", "lasts")
        longer = frequent.join(heads, "first").join(tails, "last").select(
            "id", "lang", "n", F.concat_ws(" ", "phrase", "end").alias("phrase"), "end",
            F.array_append("firsts", F.col("n")).alias("firsts"), F.array_append("lasts", F.col("n")).alias("lasts"),
        )
        if words > 2:
            levels.append((words - 1, _outlasting(known, frequent, absorbed)))
        known = settle(longer, "known-phrases")
    levels.append((longest, known))
    scored = [
        rows.join(totals, "lang").withColumn("best", cut_scores(words)).select(
            "lang", "phrase", F.col("n").alias("a"), "best.l", "best.r", F.col("total").alias("n"), "best.score"
        )
        for words, rows in levels
    ]
    return _ranked(reduce(DataFrame.unionByName, scored), top)


def _outlasting(phrases: DataFrame, longer: DataFrame, absorbed: int) -> DataFrame:
    """Phrases that no longer one holds ``absorbed`` percent of.

    It is enough to look one word further: a phrase between the two has at
    least as many occurrences as the longest.
    """
    parts = longer.select(F.explode(F.array("first", "last")).alias("part"), F.col("n").alias("within"))
    most = parts.groupBy("part").agg(F.max("within").alias("within"))
    joined = phrases.join(most, F.col("id") == F.col("part"), "left")
    return joined.where(~(F.coalesce(F.col("within"), F.lit(0)) * 100 >= F.col("n") * absorbed)).drop("part", "within")


def _ranked(scored: DataFrame, top: int | None) -> DataFrame:
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rows = scored
    if top is not None:
        within = Window.partitionBy("lang", "part").orderBy(*order)
        rows = rows.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).withColumn("rank", F.row_number().over(within)).where(F.col("rank") <= top)
    rows = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint"))
    rows = rows if top is None else rows.where(F.col("rank") <= top)
    return rows.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best 2000 phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{sf_dir}/documents.parquet"))
