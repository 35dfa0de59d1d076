"""Hard negatives: rows of another label that score almost as high with an
anchor as its positives do.

Scores are inner products of whole-number codes, so they are exact. The search
is a threshold join of the anchors with all rows. Each block of rows is
indexed by dimension, the weakest dimensions first. For a threshold, a row
leaves out of the index the leading dimensions whose norm cannot reach it with
any anchor. Scores are added up over the indexed dimensions, pairs that the
norms of the remaining ones cannot lift to the threshold are dropped, and only
the others are finished.

Every anchor has windows of scores to fill with its best rows. The threshold
starts near the top of each window and is lowered, round by round, for the
anchors whose windows are not yet full, down to the bottom of the window. The
result is therefore complete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.files import create, locate
from triplake.llm.tables import settle
from triplake.session import work_dir

# Codes per unit of a component.
SCALE = 256
BLOCK_ROWS = 8192
# Anchors that are compared with a block at once, and in one file.
GROUP = 256
BLOCK_ANCHORS = 2048
# Steps in which the dimensions of a row leave the index.
STEPS = 8
# How far below the top of a window each round looks; the last sees all of it.
DEPTHS = (0.125, 0.25, 1.0)
# Doubles add whole numbers exactly below this.
EXACT = 2.0**53
LIMIT = 2**63 - 1


def code(vector: str, scale: int = SCALE) -> Column:
    """Whole-number codes of a vector column; null unless all components are finite."""
    x = F.transform(F.col(vector), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return F.when(finite, F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))))


def _matrix(lists: pa.Array, width: int = 0) -> np.ndarray:
    """Rows of doubles from lists, filled up with zeros to one width."""
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    row = np.repeat(np.arange(len(sizes)), sizes)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _saved(folder: str, name: str, rows: int):
    """Write Arrow files of at most ``rows`` rows; returns their paths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def flush() -> pa.RecordBatch:
            out, path = create(folder, name)
            with out, pa.ipc.new_file(out, held[0].schema) as writer:
                for b in held:
                    writer.write_batch(b)
            return pa.record_batch([pa.array([path])], [name])

        for batch in batches:
            while batch.num_rows:
                room = rows - sum(b.num_rows for b in held)
                held.append(batch.slice(0, room))
                batch = batch.slice(room)
                if sum(b.num_rows for b in held) == rows:
                    yield flush()
                    held = []
        if held:
            yield flush()

    return run


def save_blocks(rows: DataFrame, name: str, size: int) -> DataFrame:
    """Write rows to files of about ``size`` rows; one row per file, column ``name``."""
    parts = max(1, -(-rows.count() // size))
    folder = work_dir(rows.sparkSession, name)
    return settle(rows.repartition(parts).mapInArrow(_saved(folder, name, size), f"{name} string"), f"{name}-files")


def _load(path: str) -> pa.Table:
    store, inner = locate(path)
    with store.open_input_file(inner) as f:
        return pa.ipc.open_file(f).read_all().combine_chunks()


class Block:
    """Rows indexed by dimension, from the weakest of the block to the strongest."""

    def __init__(self, table: pa.Table):
        self.ids, self.labels = table.column("id").to_numpy(), table.column("label").to_numpy()
        self.lists = table.column("codes").combine_chunks()
        x = _matrix(self.lists)
        self.order = np.argsort((x**2).sum(0), kind="stable")
        self.x = x[:, self.order]
        edges = np.linspace(0, x.shape[1], STEPS + 1).astype(int)
        squares = np.concatenate([np.zeros((len(x), 1)), np.cumsum(self.x**2, axis=1)], axis=1)
        self.edges, self.lead = edges, np.sqrt(squares[:, edges])  # norm of the first dimensions
        self.norms = self.lead[:, -1]

    def candidates(self, anchors: np.ndarray, floors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Anchors, rows and scores of a matrix that holds every pair whose
        score reaches the anchor's floor; pairs below it may be among them."""
        width = max(anchors.shape[1], self.x.shape[1])
        a = np.pad(anchors, ((0, 0), (0, width - anchors.shape[1])))[:, self.order]
        norms = np.sqrt((anchors**2).sum(1))
        slack = 1e-9 * norms * self.norms.max(initial=0) + 0.5
        need = floors - slack
        # A row's first dimensions are no use to any anchor below this norm.
        with np.errstate(divide="ignore", invalid="ignore"):
            useless = np.where(norms > 0, need / norms, np.where(need > 0, np.inf, -np.inf)).min(initial=np.inf)
        left_out = (self.lead < useless).sum(1) - 1  # steps outside the index; -1 if all are in
        for step in np.unique(left_out):
            if step == STEPS:
                continue  # such rows reach no threshold at all
            rows, cut = np.flatnonzero(left_out == step), self.edges[max(step, 0)]
            part = a[:, cut:] @ self.x[rows, cut:].T
            rest = np.sqrt((a[:, :cut] ** 2).sum(1))
            alive = part + rest[:, None] * self.lead[rows, max(step, 0)] >= need[:, None]
            i, j = np.flatnonzero(alive.any(1)), np.flatnonzero(alive.any(0))
            if len(i) and len(j):
                yield i, rows[j], part[np.ix_(i, j)] + a[i, :cut] @ self.x[rows[j], :cut].T


def _exact(scores: np.ndarray, a: pa.Array, b: pa.Array, i: np.ndarray, j: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whole scores of pairs; those that doubles might round are added up anew,
    and held at the limits of 64 bits."""
    out = np.where(bounds < EXACT, scores, 0).astype(np.int64)
    for n in np.flatnonzero(bounds >= EXACT):
        total = sum(p * q for p, q in zip(a[int(i[n])].as_py(), b[int(j[n])].as_py()))
        out[n] = max(-LIMIT, min(LIMIT, total))
    return out


def best_of(anchor: np.ndarray, window: np.ndarray, ids: np.ndarray, scores: np.ndarray, wanted: int) -> np.ndarray:
    """Places of the first ``wanted`` entries of every anchor's window, by score, then id."""
    order = np.lexsort((ids, -scores, window, anchor))
    new = np.ones(len(order), bool)
    new[1:] = (anchor[order][1:] != anchor[order][:-1]) | (window[order][1:] != window[order][:-1])
    begins = np.flatnonzero(new)
    return order[np.arange(len(order)) - np.repeat(begins, np.diff(begins, append=len(order))) < wanted]


def _search(wanted: int, same_label: bool):
    """Join files of anchors with files of rows; passes on the best rows of
    each window within each pair of files."""

    def within(block: Block, table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
        ids, labels, lists = table.column("id").to_numpy(), table.column("label").to_numpy(), table.column("codes").combine_chunks()
        codes, lows, highs = _matrix(lists), table.column("lows").combine_chunks(), table.column("highs").combine_chunks()
        slots = table.column("slots").combine_chunks().flatten().to_numpy()
        sizes = np.diff(lows.offsets.to_numpy())
        anchor, nth = np.repeat(np.arange(len(ids)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        low, high = lows.flatten().to_numpy(), highs.flatten().to_numpy()
        floors = np.full(len(ids), np.inf)
        np.minimum.at(floors, anchor, low.astype(float))
        norms = np.sqrt((codes**2).sum(1))
        for i, j, scores in block.candidates(codes, floors):
            fits = (labels[i][:, None] == block.labels[j]) == same_label
            fits &= ids[i][:, None] != block.ids[j]
            bounds = norms[i][:, None] * block.norms[j]
            place = np.full(len(ids), -1)
            place[i] = np.arange(len(i))
            for s in range(int(sizes.max(initial=0))):
                own = np.flatnonzero((nth == s) & (place[anchor] >= 0))
                at = place[anchor[own]]
                slack = np.where(bounds[at] < EXACT, 0, 1e-9 * bounds[at])
                inside = fits[at] & (scores[at] >= low[own][:, None] - slack) & (scores[at] <= high[own][:, None] + slack)
                if inside.shape[1] > 4 * wanted:
                    # Below the worst of the wanted ones nothing counts; equal scores stay.
                    ranked = np.where(inside, scores[at], -np.inf)
                    worst = np.partition(ranked, -wanted, axis=1)[:, -wanted]
                    inside &= scores[at] >= worst[:, None] - 2 * slack
                p, q = np.nonzero(inside)
                whole = _exact(scores[at[p], q], lists, block.lists, i[at[p]], j[q], bounds[at[p], q])
                ok = (whole >= low[own[p]]) & (whole <= high[own[p]])
                yield ids[i[at[p]]][ok], slots[own[p]][ok], block.ids[j[q]][ok], whole[ok]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, block = None, None
        for batch in batches:
            for rows, anchors in zip(batch.column("rows").to_pylist(), batch.column("anchors").to_pylist()):
                if rows != path:
                    path, block = rows, Block(_load(rows))
                table = _load(anchors)
                for lo in range(0, table.num_rows, GROUP):
                    found = list(within(block, table.slice(lo, GROUP).combine_chunks()))
                    if found:
                        anchor, window, ids, scores = (np.concatenate(x) for x in zip(*found))
                        top = best_of(anchor, window, ids, scores, wanted)
                        yield pa.record_batch(
                            [pa.array(anchor[top]), pa.array(window[top], pa.int32()), pa.array(ids[top]), pa.array(scores[top])],
                            ["anchor_id", "slot", "row_id", "score"],
                        )

    return run


FOUND = "anchor_id bigint, slot int, row_id bigint, score bigint"


def fill_windows(blocks: DataFrame, anchors: DataFrame, windows: DataFrame, wanted: int, same_label: bool, depths: tuple[float, ...] = DEPTHS) -> DataFrame:
    """The best ``wanted`` rows, or all there are, in every window of every anchor.

    ``blocks`` lists files of rows, ``anchors`` holds ``id, label, codes`` and
    ``windows`` holds ``id, slot, low, high``. Returns ``anchor_id, slot,
    row_id, score, rank``.
    """
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(F.col("score").desc(), "row_id")
    filled = []
    for depth in depths:
        last = depth == depths[-1]
        raised = F.ceil(F.col("high") - (F.col("high").cast("double") - F.col("low")) * F.lit(depth))
        floor = F.col("low") if last else F.greatest("low", raised)
        asked = windows.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("slot", floor.alias("low"), "high"))).alias("w"))
        lists = [F.col("w.slot").alias("slots"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs")]
        files = save_blocks(settle(anchors.join(asked, "id").select("id", "label", "codes", *lists), "open-anchors"), "anchors", BLOCK_ANCHORS)
        # Only names of files are paired: every file of anchors meets every file of rows.
        pairs = settle(blocks.crossJoin(files), "file-pairs")
        spread = pairs.repartition(max(1, pairs.count())).sortWithinPartitions("rows")
        ranked = spread.mapInArrow(_search(wanted, same_label), FOUND).withColumn("rank", F.row_number().over(by_score))
        found = settle(ranked.where(F.col("rank") <= wanted), "window-rows")
        if last:
            filled.append(found)
            break
        full = found.where(F.col("rank") == wanted).select(F.col("anchor_id").alias("id"), "slot")
        filled.append(found.join(full.withColumnRenamed("id", "anchor_id"), ["anchor_id", "slot"], "left_semi"))
        windows = settle(windows.join(full, ["id", "slot"], "left_anti"), "open-windows")
        if windows.isEmpty():
            break
    return reduce(DataFrame.unionByName, filled)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    label: Column,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 5,
    lowest: int = 80,
    highest: int = 100,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are its ``positives`` best other rows of the same
    label. For each, the first ``negatives`` rows of another label are
    returned that score between ``lowest`` and ``highest`` percent of the
    positive. Equal scores are ordered by id.

    ``is_anchor`` and ``label`` are columns over ``vectors``; labels are whole
    numbers. Rows with a null id, label or vector or a component that is not
    finite take no part, and of rows with one id only one does. A shorter
    vector counts as filled up with zeros. An empty table gives no rows.
    """
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), label.cast("bigint").alias("label"), code(vector_col).alias("codes"), is_anchor.alias("asks"))
    rows = settle(rows.where("id is not null and label is not null and codes is not null").dropDuplicates(["id"]), "coded-vectors")
    blocks = save_blocks(rows.select("id", "label", "codes"), "rows", BLOCK_ROWS)
    anchors = rows.where("asks").select("id", "label", "codes")

    norm = F.sqrt(F.aggregate("codes", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double")))
    longest = rows.agg(F.max(norm)).first()[0] or 0.0
    reach = F.least(F.ceil(norm * F.lit(longest) * F.lit(1.000001)) + 1, F.lit(LIMIT))
    whole = anchors.select("id", F.lit(0).alias("slot"), (-reach).alias("low"), reach.alias("high"))
    near = fill_windows(blocks, anchors, whole, positives, same_label=True)
    near = settle(near.select(F.col("anchor_id").alias("id"), F.col("rank").alias("slot"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    share = lambda percent: F.col("positive_score").cast("decimal(19,0)") * F.lit(percent) / F.lit(100)
    windows = near.select("id", "slot", F.ceil(share(lowest)).cast("bigint").alias("low"), F.floor(share(highest)).cast("bigint").alias("high"))
    far = fill_windows(blocks, anchors, windows.where("low <= high"), negatives, same_label=False)
    far = far.select(F.col("anchor_id").alias("id"), "slot", F.col("row_id").alias("negative_id"), F.col("score").alias("negative_score"), "rank")
    return near.join(far, ["id", "slot"]).select(F.col("id").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mine_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives of every hundredth vector of ``embeddings``.

    Every seventh vector counts under the next label, which gives anchors some
    near rows that are labelled apart.
    """
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors, F.col("vec_id") % 100 == 0, label)
