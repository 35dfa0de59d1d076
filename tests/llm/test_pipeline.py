import numpy as np

import corpus_pipeline


def test_all_stages_keep_exactly_the_good_documents(spark, tmp_dir):
    # Made-up texts; toxic ones hold a made-up insult.
    rng = np.random.default_rng(9)
    text = lambda words=60: " ".join(f"w{rng.integers(400)}" for _ in range(words))
    texts = [text() + " fribbler" * (i % 2) for i in range(400)]
    good = {i for i in range(400) if i % 2 == 0}
    texts += [texts[0], texts[2] + " end", "Start " + texts[4]]  # 400 to 402 are copies
    item = text(20)
    texts += [f"{text()} {item} {text()}", text(), None, ""]  # 403 holds a benchmark item
    good |= {404, 405, 406}
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(4).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(i, 1, i % 2) for i in range(400)], "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    spark.createDataFrame([(1, item), (2, text(20)), (3, None)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, tmp_dir).orderBy("start").collect()
    assert {r["doc_id"] for r in kept} == good and len(kept) == len(good)
    assert [r["start"] for r in kept] == np.cumsum([0] + [r["n_tokens"] for r in kept])[:-1].tolist()
