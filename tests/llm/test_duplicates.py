import random
import re

import numpy as np

from triplake.llm import near_documents as search
from triplake.llm.near_documents import joining_links, maybe_near, near_documents, sketches
from triplake.llm.near_vectors import near_vectors


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _shingles(text):
    w = _words(text)
    return {tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else ({tuple(w)} if w else set())


def _classes(ids, linked):
    """Smallest id reachable from each, by brute force."""
    name = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            changed |= name[a] != low or name[b] != low
            name[a] = name[b] = low
    return name


def test_documents_match_brute_force(spark):
    # Made-up texts: copies with more and more words changed, and odd rows.
    rng = random.Random(1)
    texts = [None, "", " \t", "one two", "One  TWO", "one two three", "a b c d e", "x " * 30_000]
    for _ in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(120)]
        for changes in (0, 0, 1, 2, 3, 5, 9):
            copy = list(base)
            for _ in range(changes):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10_000)}"
            texts.append(" ".join(copy))
    sets = {i: _shingles(t) for i, t in enumerate(texts)}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    want = _classes(sets, linked)
    docs = spark.createDataFrame([(i, t, "other", 7) for i, t in enumerate(texts)], "doc_id bigint, text string, component string, size int")
    got = {r["doc_id"]: r for r in near_documents(docs).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in got.items()} == {i: (len(s), want[i], want[i] == i) for i, s in sets.items()}
    assert near_documents(docs.limit(0)).count() == 0


def test_sketches_keep_pairs_at_the_limit():
    rng = np.random.default_rng(3)
    for size in (4, 40, 400, 4000):
        near, far = [], []
        for _ in range(200):
            hashes = rng.integers(0, 1 << 64, 2 * size, np.uint64)
            shared = hashes[: size * 6 // 7 + 1]  # 6/7 of each set: a similarity of 0.75
            pair = lambda common: [np.unique(np.concatenate([common, x])) for x in np.split(hashes[len(common) :][: 2 * (size - len(common))], 2)]
            for found, sets in ((near, pair(shared)), (far, pair(shared[: size // 4]))):
                a, b = sketches(np.concatenate(sets), np.array([len(x) for x in sets]))
                found.append(maybe_near(a[None], b[None], 0.75)[0])
        assert all(near)
        assert size < 40 or not any(far)


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(20, 16))
    vectors = [(c + rng.normal(size=16) * 0.2).tolist() for c in centres for _ in range(8)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [], vectors[0], [1.0, 2.0]]
    unit = np.array([np.array(v) / np.linalg.norm(v) for v in vectors + [vectors[0]]])
    place = [*range(len(vectors)), len(vectors) + 6]
    near = unit @ unit.T >= 0.95
    linked = [(place[i], place[j]) for i in range(len(place)) for j in range(i) if near[i, j]]
    want = _classes(range(len(vectors) + len(odd)), linked)
    links = {p: int(near[i].sum()) - 1 for i, p in enumerate(place)}
    rows = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id bigint, embedding array<double>")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in near_vectors(rows).collect()}
    assert got == {i: (links.get(i, 0), c, c == i) for i, c in want.items()}
    assert near_vectors(rows.limit(0)).count() == 0


def test_copies_near_their_original_only_form_one_class(spark):
    # Made-up texts: 200 words, of which every copy has five others, far apart.
    rng = random.Random(4)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join(base)]
    for i in range(3000):
        copy = list(base)
        for k in range(5):
            copy[40 * k + rng.randrange(5, 35)] = f"n{i}-{k}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    assert near_documents(docs).where("kept").count() == 1


def test_alike_documents_that_are_not_near_keep_few_rows(spark, monkeypatch):
    # Made-up texts: 200 words, of which every copy has eight others, far apart.
    rng = random.Random(6)
    texts = []
    for i in range(600):
        copy = [f"w{k}" for k in range(200)]
        for k in range(8):
            copy[25 * k + rng.randrange(3, 22)] = f"n{i}-{k}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate([*texts, texts[0] + " end"])), "doc_id bigint, text string")
    written, settle = [], search.settle

    def counted(rows, name):
        table = settle(rows, name)
        written.extend([table.count()] if name == "path-nodes" else [])
        return table

    monkeypatch.setattr(search, "settle", counted)
    assert near_documents(docs).where("not kept").count() == 1
    assert sum(written) <= 12 * len(texts)


def test_texts_to_confirm_are_picked_before_they_are_shuffled(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr("id", "string(id) AS text")
    asked = spark.range(0, 20_000, 50).union(spark.range(10))
    wanted = {r["id"] for r in asked.collect()}
    found = [r["id"] for r in search._marked(docs, asked).collect()]
    assert wanted <= set(found) and len(found) == len(set(found)) < 1.1 * len(wanted)
    # With too few bits, other rows pass, but none is lost.
    monkeypatch.setattr(search, "MARKS", 2)
    assert wanted <= {r["id"] for r in search._marked(docs, asked).collect()}


def test_many_equal_vectors_count_without_being_paired(spark):
    # Made-up vectors: many copies of one, a scaled copy, a near one and a far one.
    base, near, far = [1.0, 2.0, 3.0], [1.0, 2.0, 3.1], [3.0, -1.0, 0.0]
    rows = [(i, base) for i in range(5, 100_005)] + [(1, near), (2, far), (3, [2.0, 4.0, 6.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(8)
    got = near_vectors(table).groupBy("component_id", "n_links").count().collect()
    assert sorted(map(tuple, got)) == [(1, 100_001, 100_002), (2, 0, 1)]


def test_joining_links_connect_what_brute_force_links():
    rng = np.random.default_rng(5)
    for percent in (50, 75, 100):
        base = rng.integers(0, 1 << 60, 40).astype(np.uint64)
        sets = [np.unique(np.concatenate([base[rng.random(40) < 0.85], rng.integers(0, 1 << 60, n).astype(np.uint64)])) for n in (0, 0, 2, 5, 9, 30) * 5]
        sets += [sets[0], base[:1], base[:1]]
        linked = [
            (i, j) for j in range(len(sets)) for i in range(j)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= percent * len(np.union1d(sets[i], sets[j]))
        ]
        starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        found = list(joining_links(np.concatenate(sets), starts, np.arange(len(sets)), percent))
        assert set(found) <= set(linked)
        assert _classes(range(len(sets)), found) == _classes(range(len(sets)), linked)


def test_documents_link_at_other_limits(spark):
    # Made-up texts: pairs of which one is 1.7 times as long as the other.
    texts = [" ".join(f"w{i}-{k}" for k in range(n)) for i in range(40) for n in (100, 170)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert near_documents(docs, percent=50).where("kept").count() == 40
    assert near_documents(docs).where("kept").count() == 80
