import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from triplake.llm import decontamination, language, sampling, source_mixing, toxicity, url_rules


@pytest.fixture(scope="module")
def sf_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_languages_of_held_out_texts(spark, sf_dir):
    found = language.identify_languages(spark, sf_dir).where("held_out")
    langs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    assert found.join(langs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = language.fit_languages(spark.createDataFrame([("der die das", "de"), ("the of and", "en")], "text string, label string").toArrow())
    odd = spark.createDataFrame([(1, None, 0), (2, "12 ?", 0), (3, "", 0), (4, "the and " * 30_000, 0)], "doc_id bigint, text string, score int")
    assert [r["lang_pred"] for r in language.identify(odd, model).orderBy("doc_id").collect()] == ["und", "und", "und", "en"]


def test_samples_rank_a_frequent_label_in_parts(spark):
    labels = spark.range(200_000).select("id", (F.col("id") % 100 == 0).cast("int").alias("label"))
    chosen = sampling.first_of_each(labels, 1500)
    first = lambda label: labels.where(F.col("label") == label).orderBy(F.xxhash64("id", F.lit(17)), "id").limit(1500)
    assert {tuple(r) for r in chosen.collect()} == {tuple(r) for r in first(0).unionByName(first(1)).collect()}
    plan = chosen._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Window \[row_number.*\], \[label#\d+, part#\d+L?\]", plan)


def test_toxicity_of_held_out_texts(spark, sf_dir):
    scored = toxicity.detect_toxicity(spark, sf_dir).where("held_out")
    rows = scored.join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").select("toxic", "predicted").toPandas()
    assert rows.predicted[rows.toxic == 1].mean() > 0.8 and rows.predicted[rows.toxic == 0].mean() < 0.02


def test_every_labelled_text_is_learnt_from(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_toxicity", lambda labelled, languages: labelled)
    documents = spark.range(9000).selectExpr("id AS doc_id", "concat('w', id) AS text", "CAST(NULL AS string) AS lang")
    labels = documents.selectExpr("doc_id", "int(doc_id % 9 = 0) AS toxic")
    learnt = {r["id"] for r in toxicity.learn_toxicity(documents, labels).select("id").collect()}
    assert learnt == {i for i in range(9000) if zlib.crc32(str(i).encode()) % 3 != 1}


def test_centroids_are_the_middle_of_all_texts(spark):
    rows = spark.createDataFrame([("der die das", "de"), ("the of and", "en"), ("the of it", "en"), (None, "en"), ("x", None)], "text string, label string")
    start = language.fit_languages(rows.limit(2).toArrow(), centroids=1)
    model, whole = language.refit_languages(start, rows), language.fit_languages(rows.limit(3).toArrow(), centroids=1)
    assert np.allclose(model.idf, whole.idf) and np.allclose(model.centroids, whole.centroids, atol=1e-6)


def test_toxic_rows_go_and_others_keep_their_columns(spark):
    # Made-up texts with one made-up insult.
    rng = np.random.default_rng(3)
    text = lambda bad: " ".join([f"w{rng.integers(300)}" for _ in range(30)] + ["fribbler"] * bad)
    rows = [(text(i % 2), i % 2) for i in range(200)]
    sample = spark.createDataFrame(rows, "text string, label int").toArrow()
    model = toxicity.fit_toxicity(sample, language.fit_languages(sample.slice(0, 0)), 4000)
    docs = spark.createDataFrame([(1, None, 1.5), (2, "", 2.5), (3, text(1), 3.5), (4, text(0), 4.5)], "doc_id bigint, text string, score double")
    assert [tuple(r)[::2] for r in toxicity.drop_toxic(docs, model).orderBy("doc_id").collect()] == [(1, 1.5), (2, 2.5), (4, 4.5)]


def test_urls_follow_the_longest_rule_then_mined_ones(spark):
    urls = {
        "http://A.Example.net/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/de/1": ("example.net", "/de/1", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
        "http://shop.com/pills/7": ("shop.com", "/pills/7", None, "block"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    labelled = [(f"http://site{i}.com/{'pills' if i % 3 == 0 else 'news'}/{i}", i % 3 == 0) for i in range(90)] + [(None, None)]
    rules = url_rules.mine_rules(spark.createDataFrame(labelled, "url string, unwanted boolean"))
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, verdict string")
    got = [tuple(r)[1:5] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()]
    assert got == list(urls.values())


def test_a_small_host_gives_a_rule_in_a_large_table(spark):
    # Made-up urls: 25 unwanted pages of one host among 40,000 labelled ones.
    url = F.expr("if(id < 25, concat('http://pills.biz/', id), concat('http://site', id % 1000, '.com/', id))")
    rules = url_rules.mine_rules(spark.range(40_000).select(url.alias("url"), (F.col("id") < 25).alias("unwanted")))
    pages = spark.createDataFrame([(1, "http://pills.biz/new"), (2, "http://site7.com/new")], "page_id bigint, url string")
    assert [r["verdict"] for r in url_rules.judge_urls(pages, rules).orderBy("page_id").collect()] == ["block", "allow"]


def test_sources_stay_within_one_block_of_their_share(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.expr("case when id % 10 < 7 then 'big' when id % 10 < 9 then 'mid' end").alias("source"), F.lit(1).alias("slot"))
    weights = spark.createDataFrame([("big", 5.0), ("mid", 3.0), (None, 2.0)], "source string, weight double")
    rows = source_mixing.mix_positions(docs, weights, block_rows=4).toPandas()
    assert len(rows) == 6000 and rows.position.is_unique
    blocks = rows.fillna({"source": "none"}).drop_duplicates("slot").sort_values("slot")
    assert blocks.slot.is_unique
    share = {"big": 0.5, "mid": 0.3, "none": 0.2}
    full = blocks.slot[blocks.source == "none"].max()  # the first source to run out
    for name, part in share.items():
        slots = blocks.slot[blocks.source == name].to_numpy()
        at = np.arange(1, full)
        assert np.abs(np.searchsorted(slots, at) - at * part).max() < 1
    assert source_mixing.mix_positions(docs.limit(0)).count() == 0


def test_items_inside_long_documents_are_found(spark):
    item = " ".join(f"q{i}" for i in range(40))
    filler = " ".join(f"f{i}" for i in range(20_000))
    docs = [(1, f"{filler} {item.upper()} {filler}", "a"), (2, " ".join(item.split()[:34]), "a"), (3, " ".join(item.split()[:20]), "a"), (4, None, "a"), (5, "short  item", "a"), (6, "a short item", "a")]
    documents = spark.createDataFrame(docs, "doc_id bigint, text string, item_id string")
    bench = spark.createDataFrame([(7, item), (7, item), (8, "Short item"), (9, None), (None, "")], "item_id bigint, text string")
    found = decontamination.find_contained(documents, bench)
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(1, 7), (2, 7), (5, 8)]
    assert decontamination.find_contained(documents, bench.limit(0)).count() == 0
    assert decontamination.find_contained(documents.limit(0), bench).count() == 0


def test_shared_parameters_give_few_rules_and_the_same_verdicts(spark):
    from itertools import combinations

    # Made-up urls: unwanted pages share ten parameters, some good pages share one host.
    shared = "&".join(f"p{i}=v{i}" for i in range(10))
    rows = [(f"http://shop{i % 3}.test/list?{shared}&n={i}", True) for i in range(30)]
    rows += [(f"http://news.test/{i % 2}/a{i}", i % 5 == 0) for i in range(60)] + [("http://bad.test/x", True)] * 25 + [("http://bad.test/y", False)] * 3
    labelled = spark.createDataFrame(rows, "url string, unwanted boolean")
    rules = url_rules.mine_rules(labelled)
    assert 0 < rules.select("tokens").distinct().count() < 10

    asked = ["http://any.test/?p3=z", "http://any.test/?v7", "http://bad.test/", "http://bad.test/y", "http://news.test/0/a5", "http://shop0.test/", "http://x.test/list", None]
    pages = spark.createDataFrame(list(enumerate(asked)), "page_id bigint, url string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules, host_rules=()).collect()}
    # Plain search: all combinations of up to three tokens that imply an unwanted page.
    tokens = lambda frame: [set(r[0]) for r in frame.select(url_rules.url_tokens(frame["url"])).collect()]
    known, proven = list(zip(tokens(labelled), (u for _, u in rows))), set()
    for held in tokens(pages):
        for n in (1, 2, 3):
            for rule in combinations(sorted(held), n):
                hits = [bad for have, bad in known if have >= set(rule)]
                if sum(hits) >= 20 and sum(hits) >= 0.8 * len(hits):
                    proven.add(rule)
    assert got == {i: "block" if any(held >= set(r) for r in proven) else "allow" for i, held in enumerate(tokens(pages))}
