"""Find benchmark items inside long documents by MinHash containment.

An item is found in a document that holds at least 0.75 of its distinct runs
of five words. Whole documents are far larger than items, and the minima of
two sets of such different size hardly ever agree. So a document is first
reduced to the shingles that occur in the benchmark at all, which keeps every
containment as it is. Items and reduced documents are then partitioned by
size. For each pair of size classes the containment gives a least Jaccard
similarity, and that the number of minima to compare so that fewer than one
pair in a million is missed. Documents whose reduced set is much larger than
an item are looked up by every shingle instead. All pairs found are verified
on the exact sets.

Everything here is a DataFrame expression; no Python runs on the rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.tables import settle

SHINGLE_WORDS = 5
CONTAINMENT = 0.75
MISSED = 1e-6
# Size classes are powers of two. A reduced document up to this many classes
# above an item is compared by minima.
CLASSES_ABOVE = 1
# Up to so many distinct benchmark shingles (16 bytes each) are broadcast.
BROADCAST_SHINGLES = 2_000_000
_SPACE = r"[\x20\x09-\x0D]+"


def shingles(text: Column) -> Column:
    """Distinct hashes of the runs of five words; of the whole sequence for one
    to four words. A null or blank text has none."""
    plain = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = F.filter(F.split(plain, _SPACE), lambda w: w != "")
    runs = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - SHINGLE_WORDS + 1), lambda i: F.xxhash64(F.slice(w, i, SHINGLE_WORDS)))
    hashed = lambda w: F.when(F.size(w) >= SHINGLE_WORDS, runs(w)).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))
    # One pass over a single-element array names the words, which would
    # otherwise be split anew at each use.
    return F.coalesce(F.flatten(F.transform(F.array(words), hashed)), F.array().cast("array<bigint>"))


def minima_needed(classes_above: int, containment: float = CONTAINMENT) -> int:
    """Minima to compare when the reduced document's size class lies so many
    above the item's: its largest size is ``2 ** (classes_above + 1)`` times
    the item's smallest."""
    least = containment / (2 ** (classes_above + 1) + 1 - containment)
    return math.ceil(math.log(MISSED) / math.log(1 - min(least, 0.999)))


def _minima(grams: Column, number: Column | int) -> Column:
    number = F.lit(number) if isinstance(number, int) else number
    return F.transform(F.sequence(F.lit(0), number - 1), lambda i: F.array_min(F.transform(grams, lambda g: F.xxhash64(g, i))))


def _size_class(grams: str) -> Column:
    return F.floor(F.log2(F.size(grams))).cast("int")


def find_contained(
    documents: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", containment: float = CONTAINMENT
) -> DataFrame:
    """``id_col, item_id, containment`` for every item found in a document.

    ``benchmark`` holds ``item_id, text``; repeated rows count once. Items and
    texts that are null or blank match nothing, items of one to four words
    only a document with exactly these words. Either table may be empty.
    """
    items = benchmark.select("item_id", shingles(F.col("text")).alias("all")).select("item_id", F.array_distinct("all").alias("grams"))
    items = settle(items.where(F.size("grams") > 0).distinct().withColumn("item", F.xxhash64("item_id", "grams")), "benchmark-items")
    known = settle(items.select(F.explode("grams").alias("gram")).distinct(), "benchmark-shingles")
    if known.count() <= BROADCAST_SHINGLES:
        known = F.broadcast(known)
    each = documents.select(F.col(id_col).alias("id"), F.explode(shingles(F.col(text_col))).alias("gram"))
    reduced = each.join(known, "gram", "left_semi").groupBy("id").agg(F.collect_set("gram").alias("held"))
    reduced = settle(reduced.withColumn("doc_class", _size_class("held")), "reduced-documents")
    items = items.withColumn("item_class", _size_class("grams"))

    most = minima_needed(CLASSES_ABOVE, containment)
    by_minimum = reduced.select("id", "doc_class", F.posexplode(_minima(F.col("held"), most)).alias("i", "key"))
    asked = items.select("item", "item_class", F.posexplode(_minima(F.col("grams"), most)).alias("i", "key"))
    above = F.col("doc_class") - F.col("item_class")
    enough = F.lit(False)
    for k in range(-1, CLASSES_ABOVE + 1):  # a smaller class than -1 cannot hold the item
        enough = enough | ((above == k) & (F.col("i") < minima_needed(k, containment)))
    alike = by_minimum.join(asked, ["i", "key"]).where(enough).select("id", "item")

    lowest = items.agg(F.min("item_class").alias("lowest"))
    wide = reduced.join(F.broadcast(lowest), F.col("doc_class") > F.col("lowest") + CLASSES_ABOVE)
    by_shingle = wide.select("id", "doc_class", F.explode("held").alias("key"))
    looked_up = by_shingle.join(items.select("item", "item_class", F.explode("grams").alias("key")), "key").where(above > CLASSES_ABOVE)

    pairs = alike.unionByName(looked_up.select("id", "item")).distinct()
    both = pairs.join(reduced.select("id", "held"), "id").join(items.select("item", "item_id", "grams"), "item")
    share = F.size(F.array_intersect("held", "grams")) / F.size("grams")
    return both.select(F.col("id").alias(id_col), "item_id", share.alias("containment")).where(F.col("containment") >= containment)


def find_benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_contained(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
