"""Near-duplicate vectors by Euclidean p-stable hashing.

Vectors are normalised, so a cosine of at least ``c`` is a distance of at
most ``sqrt(2 - 2c)``. Each hash table adds up several quantised random
projections, ``floor((a.x + b) / width)``; near vectors share a whole bucket
with a known probability, and the number of tables follows from it and the
wanted recall. The vectors of a bucket are then compared exactly, in double
precision. Equal vectors are compared as one that counts several times. Large
buckets are cut into blocks and every pair of blocks is a task of its own, so
no task holds a whole bucket.

Links are counted, not written out: a pair counts in the first table in
which it meets, and each task passes on only a count per vector and the
links that keep its groups connected.

Vectors that are null, zero, or hold a null or non-finite component link
with nothing. Vectors of different length never link.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.components import components
from triplake.llm.tables import groups, root_of, settle
from triplake.llm.words import mix, seeds

WIDTH = 2.0
BUCKET_LOAD = 128
BLOCK = 1024


def meeting_chance(distance: float, width: float = WIDTH) -> float:
    """Chance that one quantised projection puts two vectors this far apart
    into the same cell."""
    u = width / distance
    tail = 0.5 * math.erfc(u / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * u) * (1 - math.exp(-u * u / 2))


def plan_tables(rows: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table and number of tables.

    Unrelated vectors (at right angles) should leave about ``BUCKET_LOAD``
    others in a bucket; a pair exactly at the limit is found with ``recall``.
    """
    far = meeting_chance(math.sqrt(2))
    depth = max(1, math.ceil(math.log(max(rows, 1) / BUCKET_LOAD) / -math.log(far)))
    near = meeting_chance(math.sqrt(2 - 2 * cosine)) ** depth
    return depth, max(1, math.ceil(math.log(1 - recall) / math.log(1 - near)))


def _hashed(depth: int, tables: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            ids, vectors = batch.column(0), batch.column(1).cast(pa.large_list(pa.float64()))
            sizes = np.diff(np.asarray(vectors.offsets))
            usable = np.asarray(vectors.is_valid()) & (sizes > 0)
            for size in np.unique(sizes[usable]):
                if size not in planes:
                    rng = np.random.default_rng(int(size))
                    planes[size] = rng.standard_normal((size, depth * tables)), rng.uniform(0, WIDTH, depth * tables)
                at = np.flatnonzero(usable & (sizes == size))
                x = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                top = np.abs(x).max(axis=1, keepdims=True)
                fine = np.isfinite(top[:, 0]) & (top[:, 0] > 0)
                x, at = x[fine] / top[fine], at[fine]
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                a, b = planes[size]
                cells = np.floor((x @ a + b) / WIDTH).astype(np.int64).view(np.uint64).reshape(len(x), tables, depth)
                keys = mix((cells * seeds(size, depth)).sum(axis=2, dtype=np.uint64) + np.uint64(size))
                yield pa.record_batch(
                    [
                        ids.take(pa.array(at)).cast(pa.int64()),
                        pa.array([r.tobytes() for r in x], pa.binary()),
                        pa.array([r.tobytes() for r in keys], pa.binary()),
                        pa.array(list((keys >> np.uint64(1)).astype(np.int64)), pa.list_(pa.int64())),
                    ],
                    ["id", "unit", "keys", "buckets"],
                )

    return run


def _compared(cosine: float):
    """Compare the two blocks of each task; see the module's docstring."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in groups(batches, ["slot", "bucket", "left", "right"]):
            ids = table.column("id").to_numpy()
            part = table.column("block").to_numpy()
            slot, left, right = (table.column(c).to_numpy() for c in ("slot", "left", "right"))
            units, keys, copies = table.column("unit").chunk(0), table.column("keys").chunk(0), table.column("copies").to_numpy()
            counts: dict[int, int] = {}
            parent: dict[int, int] = {}
            for lo, hi in zip(starts[:-1], starts[1:]):
                if hi - lo < 2:
                    continue
                x = np.frombuffer(b"".join(units.slice(lo, hi - lo).to_pylist())).reshape(hi - lo, -1)
                k = np.frombuffer(b"".join(keys.slice(lo, hi - lo).to_pylist()), np.uint64).reshape(hi - lo, -1)
                one = np.flatnonzero(part[lo:hi] == left[lo])
                two = np.flatnonzero(part[lo:hi] == right[lo])
                near = x[one] @ x[two].T >= cosine
                i, j = np.nonzero(np.triu(near, 1) if left[lo] == right[lo] else near)
                i, j = one[i], two[j]
                new = np.ones(len(i), bool)
                for t in range(slot[lo]):
                    new &= k[i, t] != k[j, t]
                i, j = lo + i[new], lo + j[new]
                ends, which = np.unique(ids[np.concatenate([i, j])], return_inverse=True)
                for v, n in zip(ends.tolist(), np.bincount(which, np.concatenate([copies[j], copies[i]]), len(ends)).tolist()):
                    counts[v] = counts.get(v, 0) + int(n)
                i, j = ids[i], ids[j]
                for a, b in zip(i.tolist(), j.tolist()):
                    a, b = root_of(parent, a), root_of(parent, b)
                    if a != b:
                        parent[max(a, b)] = min(a, b)
            found = list(counts)
            yield pa.record_batch(
                [
                    pa.array(found, pa.int64()),
                    pa.array([root_of(parent, v) for v in found], pa.int64()),
                    pa.array([counts[v] for v in found], pa.int64()),
                ],
                ["id", "root", "links"],
            )

    return run


def near_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", cosine: float = 0.95, recall: float = 0.9999
) -> DataFrame:
    """One row per vector with its links and component.

    Returns ``id_col``, ``n_links`` (other vectors at ``cosine`` or more),
    ``component_id`` (smallest id reachable over links, its own if none) and
    ``kept`` (true for that smallest one). Ids must be unique integers. A
    pair exactly at the limit is found with probability ``recall``, a nearer
    one with a higher one. An empty table gives an empty result.
    """
    given = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).alias("vector"))
    depth, tables = plan_tables(given.count(), cosine, recall)
    hashed = settle(
        given.mapInArrow(_hashed(depth, tables), "id bigint, unit binary, keys binary, buckets array<bigint>"), "vector-keys"
    )
    # Of equal vectors the one with the smallest id stands for all.
    groups_ = hashed.groupBy("unit").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("keys").alias("keys"), F.first("buckets").alias("buckets"))
    different = settle(groups_, "different-vectors")
    entries = different.select("id", F.posexplode("buckets").alias("slot", "bucket"))
    sizes = entries.groupBy("slot", "bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = entries.join(sizes, ["slot", "bucket"]).withColumn("blocks", F.ceil(F.col("size") / BLOCK))
    placed = met.withColumn("block", F.pmod(F.xxhash64("id", "slot"), F.col("blocks")))
    # A block meets itself and every other block of its bucket.
    tasks = placed.select("*", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)).alias("other")).select(
        "id", "slot", "bucket", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")
    )
    keys = ["slot", "bucket", "left", "right"]
    dealt = tasks.join(different.select("id", "unit", "keys", "copies"), "id").repartition(*keys).sortWithinPartitions(*keys)
    found = settle(dealt.mapInArrow(_compared(cosine), "id bigint, root bigint, links bigint"), "vector-links")
    named = components(found, "id", "root")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    repeated = different.where("copies > 1").select("unit", F.col("id").alias("stands"), "copies")
    members = hashed.select("id", "unit").join(repeated, "unit").select("id", "stands", "copies")
    rows = given.select("id").join(members, "id", "left").withColumn("stands", F.coalesce("stands", "id"))
    rows = rows.join(links.withColumnRenamed("id", "stands"), "stands", "left").join(named.withColumnRenamed("node", "stands"), "stands", "left")
    component = F.coalesce("component", "stands")
    return rows.select(
        F.col("id").alias(id_col),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all vectors of ``embeddings`` at cosine 0.95."""
    return near_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
