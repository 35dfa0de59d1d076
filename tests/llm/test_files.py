import base64
import hashlib
import os
import struct
import tracemalloc
import zlib

import numpy as np
import pytest
import zstandard

from triplake.llm import kneser_ney, token_files, warc

TEXTS = [None, "", "a  b", "It's <|startoftext|>x <|ENDOFTEXT|> \u0130 \u03a3\u03a3 e\u0301", "word, " * 5000, "I'LL don't 12,5", "x" * 4000]


def test_token_files_round_trip(spark, tmp_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, start string")
    files = token_files.write_token_files(docs, tmp_dir, path, file_tokens=50)
    got = sorted(tuple(r) for r in token_files.read_token_files(files).collect())
    want, start = [], 0
    for i, t in enumerate(TEXTS):
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert got == want
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), tmp_dir, path)).count() == 0


def test_any_token_is_read_by_its_place(tmp_dir):
    ids = np.random.default_rng(0).choice([3, 255, 256, 70_000, 2**31], 3000).astype(np.uint32)
    path = f"{tmp_dir}/tokens"
    with open(path, "wb") as f:
        f.writelines(token_files.dump([5, None], np.array([1000, 2000]), ids))
    places = np.array([2999, 0, 64, 63, 1500])
    file = token_files.TokenFile(path)
    assert file.tokens(places).tolist() == ids[places].tolist() and file.doc_ids.to_pylist() == [5, None]


def test_token_files_are_written_without_copies_of_all_ids():
    ids = np.random.default_rng(1).integers(0, 49_000, 1 << 20, np.uint32)
    whole = b"".join(token_files.dump([5], np.array([len(ids)]), ids))
    cut = np.split(ids, [0, 1001, 300_000, 600_000])
    assert b"".join(token_files.dump([5], np.array([len(ids)]), *cut)) == whole
    tracemalloc.start()
    for _ in token_files.dump([5], np.array([len(ids)]), *cut):
        pass
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 2 * ids.nbytes


def test_archives_round_trip(spark, tmp_dir):
    html = ["<p>a</p>", None, "", "<p>a</p>", "\u00e9" * 50_000, "<p>b</p>"]
    pages = spark.createDataFrame([(i, "http://a/\r\nX: y" if i else None, h, "z") for i, h in enumerate(html)], "page_id bigint, url string, html string, digest string")
    archives = warc.write_archives(pages, tmp_dir)
    last = {(h or ""): i for i, h in enumerate(html)}
    want = []
    for i, h in enumerate(html):
        raw = (h or "").encode()
        first = last[h or ""]
        want.append((i, len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode(), "response" if first == i else "revisit", None if first == i else first))
    records = warc.read_archives(archives)
    assert sorted(tuple(r) for r in warc.page_digests(records).collect()) == want
    assert sorted(tuple(r) for r in warc.page_digests(warc.read_archives(archives, payloads=False)).collect()) == want
    read = {r["record_id"]: (r["url"], bytes(r["payload"])) for r in records.collect()}
    assert read == {f"<urn:page:{i}>": ("http://a/%0D%0AX:%20y" if i else None, (h or "").encode() if last[h or ""] == i else b"") for i, h in enumerate(html)}
    assert warc.read_archives(warc.write_archives(pages.limit(0), tmp_dir)).count() == 0
    path = archives.first()["path"].removeprefix("file:")
    with open(path, "rb") as f:
        cut = f.read()[:-3]
    with open(f"{tmp_dir}/cut", "wb") as f:
        f.write(cut)
    with pytest.raises(ValueError):
        list(warc.read_records(f"{tmp_dir}/cut"))


def test_archives_of_other_writers_are_read(spark, tmp_dir):
    # Made-up records: header names in any case, a folded and a repeated field.
    page = b"HTTP/1.1 200 OK\r\ncontent-TYPE: text/html\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n<p>page</p>\r\n\r\n"

    def record(kind, block, more=""):
        head = f"WARC/1.0\r\nwarc-type: {kind}\r\nWARC-RECORD-ID: <urn:uuid:{kind}>\r\n{more}content-length:{len(block)}\r\n\r\n"
        return head.encode() + block + b"\r\n\r\n"

    digest = base64.b32encode(hashlib.sha1(b"<p>page</p>\r\n\r\n").digest()).decode()
    http = "Content-Type: application/http;\r\n msgtype=response\r\nWARC-Target-URI: http://a/\r\n"
    records = [record("warcinfo", b"software: x\r\n"), record("response", page, http + f"WARC-Payload-Digest: sha1:{digest}\r\n"), record("metadata", b"")]
    trained = zstandard.train_dictionary(4096, [b"WARC/1.0 %d made up for the test %d" % (i, i * i) for i in range(2000)])
    packed = zstandard.ZstdCompressor().compress(trained.as_bytes())
    with_dictionary = zstandard.ZstdCompressor(dict_data=trained)
    files = {
        "packed": struct.pack("<II", 0x184D2A5D, len(packed)) + packed + b"".join(map(with_dictionary.compress, records)),
        "plain": b"".join(map(zstandard.ZstdCompressor().compress, records)),
        "empty": b"",
    }
    for name, content in files.items():
        with open(f"{tmp_dir}/{name}", "wb") as f:
            f.write(content)
    for name in ("packed", "plain"):
        got = {r["record_type"]: r for r in warc.read_archives(spark.createDataFrame([(f"{tmp_dir}/{name}",)], "path string")).collect()}
        assert {k: bytes(r["payload"]) for k, r in got.items()} == {"warcinfo": b"software: x\r\n", "response": b"<p>page</p>\r\n\r\n", "metadata": b""}
        assert (got["response"]["url"], got["response"]["record_id"]) == ("http://a/", "<urn:uuid:response>")
        assert got["response"]["http_headers"] == {"content-type": "text/html", "set-cookie": "a, b"}
    assert not list(warc.read_records(f"{tmp_dir}/empty"))
    with pytest.raises(ValueError):
        warc.parse_record(records[1].replace(b"<p>page", b"<p>pagE"))


def test_language_model_probabilities_add_up(spark, tmp_dir):
    texts = spark.createDataFrame([("a b a c",), ("b a",), (None,), ("a b d",)], "text string")
    model = kneser_ney.train(texts, tmp_dir)
    assert (model.vocabulary, model.total) == (5, 13)
    # After the word "a": each known word or end, and one unknown word.
    docs = spark.createDataFrame([(i, f"a {w}".strip()) for i, w in enumerate(["", "a", "b", "c", "d", "new"])], "doc_id bigint, text string")
    rows = {r["doc_id"]: r for r in kneser_ney.score_texts(docs, model).collect()}
    scorer = model.open()
    import pyarrow as pa

    total = 0.0
    for text in ["a", "a a", "a b", "a c", "a d", "a new"]:
        hashes, first = kneser_ney.tokens(pa.array([text]))
        total += 10 ** scorer.log10(*scorer.ids(hashes), first)[1]
    assert abs(total - 1) < 1e-9
    assert rows[5]["n_known"] == 2 and rows[0]["n_tokens"] == 2 and all(r["score"] < 0 for r in rows.values())
    empty = kneser_ney.score_texts(docs, kneser_ney.train(texts.limit(0), tmp_dir)).first()
    assert (empty["score"], empty["base_score"], empty["n_known"]) == (0.0, 0.0, 0)
