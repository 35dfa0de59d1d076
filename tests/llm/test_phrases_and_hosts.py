import random
import re
from collections import Counter, defaultdict

from triplake.llm.collocations import collocations
from triplake.llm.host_quality import Prior, fit_prior, judge_documents


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _measures(text):
    words, lines, seen, again = _words(text), (text or "").split("\n"), set(), 0
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    inside = {i + k for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for k in range(3)}
    for line in lines:
        if _words(line):
            again += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), again, len(inside)


def test_measures_match_brute_force(spark):
    # Made-up texts, odd ones first.
    rng = random.Random(5)
    texts = [None, "", " \n\t\r\n", "a", "a b c a b c", "été 世界 \U0001f600 x y", "a\nb\n\nb\n b\nb", "# * $ % & | < >", "x y z " * 40_000]
    texts += [rng.choice(["\n", " "]).join(rng.choice("abcdef*<ß") * rng.randrange(1, 4) for _ in range(rng.randrange(200))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, 1, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, source string, n_words int, host string")
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], _measures(t)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, i
        assert r["base_failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r["kept"] is not r["base_failed"]
    assert judge_documents(docs.limit(0)).count() == 0


def test_a_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(60)), "too short"
    rows = [("mill", bad if i % 10 else good) for i in range(400)]  # nine of ten fail
    rows += [(f"site{h}", bad if i == 0 else good) for h in range(50) for i in range(20)]
    rows += [("new", bad), ("new", good)]  # half fail, but of two
    rows += [(None, bad)] * 30 + [(None, good)]
    docs = spark.createDataFrame([(i, h, t) for i, (h, t) in enumerate(rows)], "doc_id bigint, source string, text string")
    got = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    for i, (host, text) in enumerate(rows):
        assert got[i]["kept"] == (text == good and host != "mill"), (host, text)
        assert got[i]["host_broken"] == (["short"] if host == "mill" else None)


def test_prior_follows_the_spread_of_the_rates():
    assert fit_prior(0, 0, 0, 0.0, 0.0) == Prior(0.5, 0.5)
    alike = [(100, 10)] * 50
    apart = [(100, 0)] * 45 + [(100, 100)] * 5
    fitted = [fit_prior(len(h), sum(n for n, _ in h), sum(f for _, f in h), sum(f * f / n for n, f in h), sum(n * n for n, _ in h)) for h in (alike, apart)]
    for prior in fitted:
        assert abs(prior.failures / (prior.failures + prior.passes) - 0.1) < 1e-9
    assert fitted[0].passes > 1000 > 2 > fitted[1].passes


def _phrases(docs, min_count, top):
    """Every phrase counted and scored with Python's whole numbers."""
    counts, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= min_count and len(p) > 1}
        held = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= f[p[i : i + k]]}
        rows = []
        for p, a in frequent.items():
            if p not in held:
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, n, p.decode(), -a, left, right, total[lang], -s) for n, (s, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return out


def test_phrases_match_brute_force(spark):
    # Made-up texts over few words, so that phrases repeat; odd rows and copies beside them.
    rng = random.Random(6)
    vocabulary = ["New", "york", "the", "city", "of", "Été", "a"]
    docs = [(None, "a a a a a a. a a"), ("en", None), ("en", ""), ("en", " .,\n"), ("de", "new york " * 3000), ("en", "new\x0byork\xa0city")]
    for _ in range(400):
        text = "".join(rng.choice(vocabulary) + rng.choice([" ", " ", "  ", "\t", ", ", "\n", "."]) for _ in range(rng.randrange(60)))
        docs.append((rng.choice(["en", "de", None]), text))
    docs += docs[-5:]
    table = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, n int, phrase string")
    for top in (30, 10_000):
        got = [tuple(r) for r in collocations(table, min_count=5, top=top, block_bytes=2000).collect()]
        assert sorted(got) == sorted(_phrases(docs, 5, top))
    assert collocations(table.limit(0)).count() == 0
