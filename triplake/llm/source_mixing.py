"""Interleave sources so that every stretch follows the target weights.

Each source's documents are cut into blocks of equal size. With ``a`` of the
``period`` slots due to a source, its block ``k`` is released at slot
``(k - 1) * period / a`` and due by ``k * period / a``. Every slot goes to the
released block with the earliest deadline (Pfair scheduling), so at any slot
each source is less than one block away from its exact share.

The weights are whole numbers, so the schedule repeats after one period. Only
that period is worked out step by step; every block of the corpus then finds
its slot from its number alone, in parallel. A source that has run out leaves
its slots empty, and the others keep their proportions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.tables import settle

BLOCK_ROWS = 64
SLOTS = 1000
# Documents that one task numbers; a larger source is numbered in parts.
PART_ROWS = 20_000


def slot_shares(sizes: DataFrame, weight: Column, slots: int = SLOTS) -> DataFrame:
    """Whole slots per period for each row of ``source, rows``: ``weight`` over
    its sum times ``slots``, rounded, one at least."""
    total = F.sum(weight).over(Window.partitionBy())  # a row per source
    return sizes.select("source", F.greatest(F.lit(1), F.round(weight / total * slots)).cast("bigint").alias("share"))


def period_schedule(shares: DataFrame) -> DataFrame:
    """``source, nth, slot, share, period`` for every slot of one period."""
    listed = shares.agg(F.array_sort(F.collect_list(F.struct("source", "share"))).alias("sources"))
    listed = listed.where(F.size("sources") > 0).withColumn("period", F.aggregate("sources", F.lit(0).cast("bigint"), lambda n, s: n + s["share"]))
    state = F.struct(
        F.transform("sources", lambda s: F.lit(0).cast("bigint")).alias("done"), F.array().cast("array<int>").alias("order")
    )

    def next_slot(now: Column, slot: Column) -> Column:
        def waiting(source: Column, i: Column) -> Column:
            share, done = source["share"], F.get(now["done"], i)
            deadline = F.ceil((done + 1) * F.col("period") / share)
            return F.when((done * F.col("period") <= slot * share + share - 1) & (done < share), F.struct(deadline.alias("deadline"), i.alias("i")))

        chosen = F.array_min(F.transform("sources", waiting))["i"]
        done = F.transform(now["done"], lambda d, i: d + (i == chosen).cast("bigint"))
        return F.struct(done.alias("done"), F.concat(now["order"], F.array(chosen)).alias("order"))

    order = F.aggregate(F.sequence(F.lit(0).cast("bigint"), F.col("period") - 1), state, next_slot)["order"]
    slots = listed.select("sources", "period", F.posexplode(order).alias("slot", "i")).select(
        F.get("sources", F.col("i")).alias("s"), F.col("slot").cast("bigint").alias("slot"), "period"
    )
    nth = F.row_number().over(Window.partitionBy("s").orderBy("slot")) - 1
    return slots.select("s.source", "s.share", nth.cast("bigint").alias("nth"), "slot", "period")


def mix_positions(
    documents: DataFrame,
    weights: DataFrame | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    block_rows: int = BLOCK_ROWS,
    slots: int = SLOTS,
) -> DataFrame:
    """``id, source, slot, position`` for every document with an id.

    Reading documents by ``position`` interleaves the sources; within a source
    they come in random order. ``weights`` holds ``source, weight``; a source
    without a positive weight there gets the smallest share. By default the
    weights are the square roots of the sources' sizes, which lifts small
    sources. Null is a source like any other. An empty table gives no rows.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source")).where("id is not null")
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
    if weights is None:
        wanted = sizes.withColumn("weight", F.sqrt("rows"))
    else:
        named = weights.select(F.col("source").alias("name"), "weight").dropDuplicates(["name"])
        wanted = sizes.join(named, F.col("source").eqNullSafe(F.col("name")), "left").drop("name")
    shares = settle(slot_shares(wanted, F.greatest(F.lit(0.0), F.coalesce("weight", F.lit(0.0)))), "source-shares")
    schedule = settle(period_schedule(shares), "source-schedule")

    # Number each source's documents: count by part, then within the part.
    same = lambda a, b: F.col(a).eqNullSafe(F.col(b))
    parts = sizes.select(F.col("source").alias("of"), F.ceil(F.col("rows") / PART_ROWS).alias("parts"))
    # A row for each source: as few as there are slots in a period at most.
    dealt = rows.join(F.broadcast(parts), same("source", "of")).withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts"))).drop("of", "parts")
    counted = dealt.groupBy("source", "part").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counted.select(F.col("source").alias("of"), F.col("part").alias("at"), F.coalesce(F.sum("n").over(upto), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "part").orderBy(F.xxhash64("id", F.lit(3)), "id")
    ranked = dealt.withColumn("place", F.row_number().over(within) - 1)
    placed = ranked.join(before, same("source", "of") & (F.col("part") == F.col("at"))).withColumn("place", F.col("place") + F.col("before"))

    block = F.floor(F.col("place") / block_rows)
    first = schedule.select(F.col("source").alias("name"), "share", "period").distinct()
    numbered = placed.select("id", "source", "place", block.alias("block")).join(F.broadcast(first), same("source", "name")).drop("name")
    turn = schedule.select(F.col("source").alias("name"), F.col("nth"), F.col("slot").alias("at"))
    found = numbered.join(F.broadcast(turn), same("source", "name") & (F.col("block") % F.col("share") == F.col("nth")))
    slot = F.floor(F.col("block") / F.col("share")) * F.col("period") + F.col("at")
    return found.select("id", "source", slot.alias("slot"), (slot * block_rows + F.col("place") % block_rows).alias("position"))


def mixed(documents: DataFrame, positions: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, all columns, sorted by position; null ids come last.

    Every row stays once: rows that repeat an id share its first position.
    """
    place = positions.groupBy("id").agg(F.min("position").alias("position"))
    rows = documents.select(F.col(id_col).alias("of"), F.struct("*").alias("document"))
    return rows.join(place, F.col("of") == F.col("id"), "left").orderBy(F.col("position").asc_nulls_last()).select("document.*")


def mix_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place of every document of ``documents`` in a training mixture."""
    return mix_positions(spark.read.parquet(f"{sf_dir}/documents.parquet")).withColumnRenamed("id", "doc_id")
