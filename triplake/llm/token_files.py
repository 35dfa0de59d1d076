"""Token ids of a corpus in files with random access to every token.

Directly addressable codes: each id is cut into chunks of eight bits, the
lowest first. Level 0 holds the first chunk of every id. A bitmap marks the
ids that go on, and level 1 holds the second chunks of those alone, and so
forth. A directory with the number of marks before every 64 bits turns a
place on one level into the place on the next, so any token is read in a few
steps without decoding its neighbours.

Layout, little-endian: the magic text, then int64 numbers of documents,
tokens and levels; the document ids (int64), a byte for each that is null,
and the place behind each document's last token (int64); then for each level
its number of chunks (int64), the chunks, and, except on the last level, the
bitmap in 64-bit words and the directory (uint32). Every part is padded to
eight bytes.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.files import create, map_array
from triplake.llm.tables import settle
from triplake.llm.words import pieces, split_words
from triplake.session import work_dir

MAGIC = b"DACTOK01"
# Tokens that a task holds before it writes a file, and words that it remembers.
FILE_TOKENS = 1 << 23
KNOWN_WORDS = 700_000
# Bytes of text that are encoded at once; the arrays for it take many times as much.
PIECE_BYTES = 1 << 20
END_ID = 1


# Letters up to U+024F whose lower case does not depend on their neighbours.
_PLAIN = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u01bf\u01c4-\u024f]+")
STOPS = b".,;:!?"


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: itself if it
    can be printed, else the next one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)}


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word once.

    For byte-level tokenizers that lower-case the text, drop white space and
    split letters from punctuation: plain words then go to the vocabulary
    directly, others through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = byte_letters()
        self.forget()

    def forget(self) -> None:
        """Start with no known words. Each is a hash with the place and number
        of its ids in one array, about 30 bytes in all."""
        self.hashes, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.uint32)
        self.places, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def word_ids(self, word: str) -> list[int]:
        if not _PLAIN.fullmatch(word):
            return self.tokenizer.encode(word, add_special_tokens=False).ids
        word = word.lower()
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.letters)
        return [t.id for t in self.model.tokenize(word)]

    def learn(self, hashes: np.ndarray, begin: np.ndarray, end: np.ndarray, data: bytes) -> None:
        """Encode those of the words, given by sorted hash and place in ``data``, that are new."""
        if len(self.hashes) > KNOWN_WORDS:
            self.forget()
        at = np.searchsorted(self.hashes, hashes)
        new = (at == len(self.hashes)) | (np.append(self.hashes, np.uint64(0))[at] != hashes)
        coded, sizes = array("I"), []
        for a, b in zip(begin[new].tolist(), end[new].tolist()):
            ids = self.word_ids(data[a:b].decode())
            coded.extend(ids)
            sizes.append(len(ids))
        sizes = np.array(sizes, np.int64)
        self.places = np.insert(self.places, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
        self.sizes = np.insert(self.sizes, at[new], sizes)
        self.hashes = np.insert(self.hashes, at[new], hashes[new])
        self.ids = np.concatenate([self.ids, np.array(coded, np.uint32)])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, ``end_id`` behind each, and the texts' lengths."""
        # Only names of special tokens, as <|end|>, depend on the case.
        special = pc.any(pc.match_substring(texts, "<|")).as_py()
        words = split_words(texts, lower=not special, stops=STOPS)
        hashes, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        self.learn(hashes, words.begin[sample], words.end[sample], words.data.tobytes())
        at = np.searchsorted(self.hashes, hashes)
        places, sizes = np.append(self.places[at], len(self.ids)), np.append(self.sizes[at], 1)
        which = np.insert(which, words.first[1:], len(hashes))  # the end behind each text
        counts = sizes[which]
        upto = np.concatenate([[0], np.cumsum(counts)])
        ids = np.append(self.ids, np.uint32(end_id))[np.repeat(places[which] - upto[:-1], counts) + np.arange(upto[-1])]
        return ids, np.diff(upto[words.first + np.arange(len(words.first))])


def _padding(size: int) -> bytes:
    return bytes(-size % 8)


def dump(doc_ids: list[int | None], lengths: np.ndarray, *ids: np.ndarray) -> Iterator[bytes]:
    """The parts of a token file. The ids may come in several arrays, which are
    cut into chunks one by one, so that no second copy of all ids is needed."""
    size = sum(map(len, ids))
    levels = max([1, *((int(x.max(initial=0)).bit_length() + 7) // 8 for x in ids)])
    yield MAGIC + np.array([len(doc_ids), size, levels], np.int64).tobytes()
    yield np.array([d or 0 for d in doc_ids], np.int64).tobytes()
    yield bytes(d is None for d in doc_ids) + _padding(len(doc_ids))
    yield np.cumsum(lengths).astype(np.int64).tobytes()
    for level in range(levels):
        size = sum(map(len, ids))
        yield np.array([size], np.int64).tobytes()
        for x in ids:
            yield x.astype(np.uint8).tobytes()  # keeps the lowest eight bits
        yield _padding(size)
        if level + 1 < levels:
            bits = np.packbits(np.concatenate([x > 255 for x in ids]), bitorder="little").tobytes()
            marks = np.frombuffer(bits + _padding(len(bits)), np.uint64)
            yield marks.tobytes()
            counts = np.bitwise_count(marks).astype(np.uint32)
            before = (np.cumsum(counts, dtype=np.uint32) - counts).tobytes()
            yield before + _padding(len(before))
            ids = [x[x > 255] >> np.uint32(8) for x in ids]


class TokenFile:
    """A token file, memory-mapped; ``tokens`` reads any places of it."""

    def __init__(self, path: str):
        self.raw = map_array(path, "uint8")
        if self.raw[:8].tobytes() != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.at = 8
        docs, self.size, levels = (int(x) for x in self._part(3, np.int64))
        ids, null = self._part(docs, np.int64), self._part(docs, np.uint8)
        self.doc_ids = pa.array(ids, mask=null.astype(bool))
        self.ends = self._part(docs, np.int64)
        self.levels = []
        for level in range(levels):
            n = int(self._part(1, np.int64)[0])
            chunks = self._part(n, np.uint8)
            words = -(-n // 64) if level + 1 < levels else 0
            self.levels.append((chunks, self._part(words, np.uint64), self._part(words, np.uint32)))

    def _part(self, n: int, kind: type) -> np.ndarray:
        size = n * np.dtype(kind).itemsize
        part = self.raw[self.at : self.at + size].view(kind)
        if len(part) != n:
            raise ValueError("the token file is cut off")
        self.at += size + -size % 8
        return part

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """Ids at any places, in the order asked for."""
        out = np.zeros(len(places), np.uint32)
        asked = np.arange(len(places))
        for level, (chunks, marks, before) in enumerate(self.levels):
            out[asked] |= chunks[places].astype(np.uint32) << np.uint32(8 * level)
            if not len(marks):
                break
            word, bit = marks[places >> 6], (places & 63).astype(np.uint64)
            more = (word >> bit) & np.uint64(1) == 1
            places, word, bit, asked = places[more], word[more], bit[more], asked[more]
            places = before[places >> 6].astype(np.int64) + np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        return out


def _written(folder: str, tokenizer_file: str, end_id: int, file_tokens: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(tokenizer_file)
        task, part = TaskContext.get().partitionId(), 0
        docs, lengths, ids, held = [], [], [], 0

        def flush() -> pa.RecordBatch:
            out, path = create(folder, "tokens")
            with out:
                for x in dump(docs, np.concatenate(lengths), *ids):
                    out.write(x)
            return pa.record_batch(
                [pa.array([task], pa.int64()), pa.array([part], pa.int64()), pa.array([path]), pa.array([held], pa.int64())],
                ["task", "part", "path", "tokens"],
            )

        for batch in batches:
            for p in pieces(batch, "text", PIECE_BYTES):
                more, sizes = encoder.encode(p.column("text"), end_id)
                docs += p.column("id").to_pylist()
                lengths.append(sizes)
                ids.append(more.astype(np.uint32))
                held += len(more)
                if held >= file_tokens:
                    yield flush()
                    part, docs, lengths, ids, held = part + 1, [], [], [], 0
        if docs:
            yield flush()

    return run


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int = END_ID,
    id_col: str = "doc_id",
    text_col: str = "text",
    order: list[Column] | None = None,
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Encode whole texts and write them in ascending id order (or ``order``).

    Returns the written list of files: ``path``, ``tokens`` and ``start``,
    the number of tokens in all files before. A null text counts as empty,
    and every document ends with ``end_id``; null ids come first. An empty
    table gives an empty list.
    """
    order = order or [F.col(id_col)]
    named = {f"key{i}": c for i, c in enumerate(order)}
    rows = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), *[c.alias(k) for k, c in named.items()])
    dealt = rows.repartitionByRange(*named).sortWithinPartitions(*named).select("id", "text")
    run = _written(folder, tokenizer_file, end_id, file_tokens)
    files = settle(dealt.mapInArrow(run, "task bigint, part bigint, path string, tokens bigint"), "token-files")
    # One row per file, so this single ordered partition stays small.
    before = Window.orderBy("task", "part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0).cast("bigint"))).select("path", "tokens", "start")


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
            file = TokenFile(path)
            ends = np.asarray(file.ends)
            begins = np.concatenate([[0], ends[:-1]])
            lo = 0
            while lo < len(ends):  # about a million tokens at a time
                hi = max(lo + 1, int(np.searchsorted(ends, begins[lo] + (1 << 20))))
                raw = file.tokens(np.arange(begins[lo], ends[hi - 1])).astype("<u4")
                cuts = zip(begins[lo:hi] - begins[lo], ends[lo:hi] - begins[lo])
                sums = [zlib.crc32(raw[a:b].data) for a, b in cuts]
                yield pa.record_batch(
                    [file.doc_ids.slice(lo, hi - lo), pa.array(start + begins[lo:hi]), pa.array(ends[lo:hi] - begins[lo:hi]), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )
                lo = hi


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: its id, the number of tokens of all
    documents before it, its own number, and the crc32 of its ids."""
    spread = files.repartition(max(1, files.count()))
    return spread.mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def tokenize_corpus(spark: SparkSession, sf_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents`` and read the files back."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return read_token_files(write_token_files(documents, work_dir(spark, "tokens"), tokenizer_file))
