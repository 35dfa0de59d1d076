"""Written tables, grouped Arrow batches and hash helpers shared by the jobs here."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.session import work_dir

SUMS = "piece int, task int, sums binary"


def settle(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to the cluster's shared work folder and read them back.

    Cuts the lineage: a lost executor costs at most the stage that is
    running, and later steps see one fixed version of the rows.
    """
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def share_of(key: str, parts: int) -> Column:
    """crc32 of a column's text modulo ``parts``: a fixed split into folds."""
    return F.crc32(F.col(key).cast("string")) % F.lit(parts)


def added(rows: DataFrame) -> dict[int, np.ndarray]:
    """Sum of the arrays of each ``piece``, of the columns ``SUMS``.

    Every task hands over one array of doubles for each piece. They are added
    on the executors, in the order of ``task``, so a repeated run gives the
    same sums; the driver receives one array for each piece.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for piece, sums in zip(batch.column("piece").to_pylist(), batch.column("sums")):
                part = np.frombuffer(sums.as_buffer(), np.float64)
                total[piece] = total[piece] + part if piece in total else part.copy()
        for piece, sums in total.items():
            yield sums_batch(0, {piece: sums})

    met = rows.repartition("piece").sortWithinPartitions("piece", "task").mapInArrow(add, SUMS)
    return {r["piece"]: np.frombuffer(r["sums"], np.float64) for r in met.collect()}


def sums_batch(task: int, pieces: dict[int, np.ndarray]) -> pa.RecordBatch:
    """One task's arrays, by piece, as a batch of the columns ``SUMS``."""
    blobs = [np.asarray(x, np.float64).tobytes() for x in pieces.values()]
    return pa.record_batch([pa.array(list(pieces), pa.int32()), pa.array([task] * len(pieces), pa.int32()), pa.array(blobs, pa.binary())], ["piece", "task", "sums"])


def groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Whole groups from batches sorted by integer ``keys``.

    Yields tables that hold complete runs of equal keys, with the starts of
    the runs and the end. Only the run still open is carried to the next
    batch, so memory follows one batch and the largest group.
    """
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        new = np.zeros(batch.num_rows, bool)
        for c in cols:
            new[1:] |= c[1:] != c[:-1]
        new[0] = last is None or any(c[0] != x for c, x in zip(cols, last))
        last = [c[-1] for c in cols]
        at = np.flatnonzero(new)
        if not len(at):
            held.append(batch)
            continue
        if held or at[0]:
            yield _runs(pa.Table.from_batches([*held, batch.slice(0, at[0])]), keys)
        if at[-1] > at[0]:
            yield _runs(pa.Table.from_batches([batch.slice(at[0], at[-1] - at[0])]), keys)
        held = [batch.slice(at[-1])]
    if held:
        yield _runs(pa.Table.from_batches(held), keys)


def _runs(table: pa.Table, keys: list[str]) -> tuple[pa.Table, np.ndarray]:
    table = table.combine_chunks()
    new = np.zeros(table.num_rows + 1, bool)
    new[[0, -1]] = True
    for k in keys:
        c = table.column(k).to_numpy()
        new[1:-1] |= c[1:] != c[:-1]
    return table, np.flatnonzero(new)


def root_of(parent: dict[int, int], x: int) -> int:
    """Union-find root with path halving; unknown nodes are their own root."""
    while (up := parent.get(x, x)) != x:
        parent[x] = parent.get(up, up)
        x = parent[x]
    return x
